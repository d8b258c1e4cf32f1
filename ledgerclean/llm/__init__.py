"""Operators that prepare text corpora for language-model training.

Each operator takes and returns DataFrames and reads documents as rows with
``doc_id`` and ``text``.  They run on whole tables: Spark partitions, shuffles
and aggregates, and Python tasks see bounded slices of text.

* ``quality``         -- repetitive and incompressible text by compression bands.
* ``lines``           -- boilerplate lines that recur on many sites.
* ``near_duplicates`` -- documents that share most of their word shingles.
* ``mixing``          -- sources repeated or thinned to target weights.
* ``packing``         -- length buckets and token-budget batches.
* ``token_counts``    -- exact token totals for every context limit.
* ``personal_data``   -- emails, addresses, cards, phones and account secrets.
* ``language_model``  -- log-probabilities from a smoothed n-gram automaton.
* ``languages``       -- language identification with letter n-gram profiles.
* ``fingerprints``    -- hash trees that test equality and locate edits.
* ``neighbours``      -- nearest vectors along shifted space-filling curves.
* ``divergence``      -- how the sources of a language differ in vocabulary.
* ``ranked_search``   -- the documents that match each query text best, exactly.
* ``queries``         -- one function of ``(spark, data_dir)`` for each operator.
"""

import sys

from pyspark import cloudpickle

# Ship the helpers with the functions that use them, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
