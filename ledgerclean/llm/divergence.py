"""How the sources of a language differ in their vocabulary.

Every source of a language uses every term with a certain share, smoothed so
that no share is zero.  Two sources are compared by the chi-square distance of
their shares, summed over all terms; and for each source the terms are listed
that it uses more than the language as a whole.

Most sources use few of the terms, and many terms have the same counts in the
same sources.  So each term is a path of its nonzero counts in the order of the
sources, and paths are merged into a frequent-pattern tree.  A pair of sources
starts from the value it would have if no term occurred in either.  What a term
adds by occurring in one of them follows from the number of terms with that
count.  What it adds by occurring in both is worked out once for each tree node
and each ancestor, however many terms pass through the node.

All arithmetic is in integers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerclean.llm.tables import written
from ledgerclean.llm.texts import slices, term_column, word_codes

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SHARES = 1_000_000_000
SALTS = 16
COUNT_BYTES = 8 << 20
TREE_ELEMENTS = 1 << 20


def slice_counts(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the documents ``docs`` holding it.

    Counts cover a slice of the documents at a time, so terms recur.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=COUNT_BYTES):
            codes, dictionary, offsets = word_codes(term_column(batch.column("text"), digits=False))
            if len(codes) == 0:
                continue
            langs, sources = (batch.column(name).dictionary_encode() for name in ("lang", "source"))
            group = (langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary)
                     + sources.indices.to_numpy())
            row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            held, times = np.unique(row * len(dictionary) + codes, return_counts=True)
            key = group[held // len(dictionary)] * len(dictionary) + held % len(dictionary)
            order = np.argsort(key, kind="stable")
            key, first = np.unique(key[order], return_index=True)
            lang, source = np.divmod(key // len(dictionary), len(sources.dictionary))
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)),
                 dictionary.take(pa.array(key % len(dictionary))),
                 pa.array(np.add.reduceat(times[order], first)),
                 pa.array(np.diff(np.append(first, len(held))))], ["lang", "source", "term", "n", "docs"])

    return (documents.select("lang", "source", "text")
            .mapInArrow(count, "lang string, source string, term string, n long, docs long"))


def _share(n: Column | int, total: Column, terms: Column) -> Column:
    """The smoothed share of a term with ``n`` of ``total`` occurrences, in billionths."""
    n = n if isinstance(n, Column) else F.lit(n)
    scaled = F.lit(SHARES).cast("decimal(10,0)") * (n + 1).cast("decimal(19,0)")
    whole = F.greatest(total + terms, F.lit(1)).cast("decimal(19,0)")
    return 1 + F.call_function("div", scaled, whole)


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _spread(df: DataFrame) -> DataFrame:
    """Every row once for each salt, so that one language is joined in several tasks."""
    return df.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))


def _salt(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(SALTS)).cast("int").alias("salt")


def shared_corrections(paths: DataFrame) -> DataFrame:
    """What terms add to a pair of sources by occurring in both.

    ``paths`` has ``lang``, ``terms`` (how many have this path) and ``path``,
    an array of ``source``, ``n``, its share ``p`` and the share ``zero`` of an
    absent term, by source.  Returns ``lang``, ``source``, ``item`` and ``value``.
    """
    def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    def tree(lang: str, terms: np.ndarray, lengths: np.ndarray, fields: list[np.ndarray],
             sources: pa.Array) -> Iterator[pa.RecordBatch]:
        source, n, p, zero = fields
        starts = np.cumsum(lengths) - lengths
        # One level of nodes after the other: rows that agree so far lie side by side.
        levels, alike = [], np.ones(len(terms), bool)
        alike[0] = False
        node_of = np.zeros(len(terms), np.int64)
        for depth in range(int(lengths.max())):
            deep = np.flatnonzero(lengths > depth)
            at = starts[deep] + depth
            joined = np.zeros(len(deep), bool)
            joined[1:] = (alike[deep[1:]] & (np.diff(deep) == 1)
                          & (source[at[1:]] == source[at[:-1]]) & (n[at[1:]] == n[at[:-1]]))
            alike[:] = False
            alike[deep] = joined
            first = np.flatnonzero(~joined)
            levels.append((at[first], np.add.reduceat(terms[deep], first), node_of[deep[first]]))
            node_of[deep] = np.cumsum(~joined) - 1
        keys, values = [], []
        for depth, (node, weight, parent) in enumerate(levels):
            for above in range(depth - 1, -1, -1):
                up = levels[above][0][parent]
                parent = levels[above][2][parent]
                for one, other in ((node, up), (up, node)):
                    keys.append(source[one] * len(sources) + source[other])
                    values.append(weight * (
                        distance(p[one], p[other]) - distance(p[one], zero[other])
                        - distance(zero[one], p[other]) + distance(zero[one], zero[other])))
        if keys:
            pair, place = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.zeros(len(pair), np.int64)
            np.add.at(total, place, np.concatenate(values))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(pair), pa.string()), sources.take(pa.array(pair // len(sources))),
                 sources.take(pa.array(pair % len(sources))), pa.array(total)],
                ["lang", "source", "item", "value"])

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            codes = langs.indices.to_numpy()
            all_lengths = pc.list_value_length(batch.column("path")).to_numpy()
            # A subtree that is cut in two only repeats the nodes on the cut.
            part = np.cumsum(all_lengths, dtype=np.int64) // TREE_ELEMENTS
            edges = np.flatnonzero((np.diff(codes) != 0) | (np.diff(part) != 0)) + 1
            for start, stop in zip([0, *edges], [*edges, batch.num_rows]):
                if start == stop:
                    continue
                run = batch.slice(start, stop - start)
                elements = run.column("path").flatten()
                source = elements.field("source").dictionary_encode()
                fields = [source.indices.to_numpy().astype(np.int64),
                          *(elements.field(name).to_numpy() for name in ("n", "p", "zero"))]
                yield from tree(langs.dictionary[codes[start]].as_py(), run.column("terms").to_numpy(),
                                all_lengths[start:stop], fields, source.dictionary)

    return (paths.where(F.size("path") > 1)
            .repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
            .select("lang", "terms", "path")
            .mapInArrow(correct, "lang string, source string, item string, value long"))


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS,
                      top_terms: int = TOP_TERMS) -> DataFrame:
    """How far the sources of each language are apart, and by which terms.

    ``documents`` has ``text``, ``lang`` and ``source``; nulls are empty.  A
    term is a run of letters and characters beyond ASCII, with A-Z in lower
    case; each language keeps those in at least ``min_documents`` of its
    documents.  A term's share in a group is ``1 + floor(10**9 * (n + 1) /
    (N + V))``, with ``N`` the group's occurrences of all ``V`` kept terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has every other source of the language, with ``(p - q)**2 /
    q`` summed over all kept terms: ``p`` is the share in ``source``, ``q`` in
    ``item``.  Part ``term`` has the ``top_terms`` terms that the source uses
    more than its language, by the same measure.  Ties go to the smaller item.
    A source without terms is compared too; a language without kept terms has
    only values of 0.  Repeated rows count each time.  An empty table gives no
    rows.
    """
    named = documents.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
                               for name in ("lang", "source")], "text")
    kept = written(slice_counts(named)
                   .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                   .groupBy("lang", "term")
                   .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"),
                        F.collect_list(F.struct("source", "n")).alias("held"))
                   .where(F.col("docs") >= min_documents).drop("docs"), "kept-terms")
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    single = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("held"))
    totals = single.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (named.select("lang", "source").distinct()
              .join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
              .na.fill(0, ["total", "terms", "lang_total"]))
    groups = written(groups.withColumn("zero", _share(0, F.col("total"), F.col("terms"))), "groups")

    shares = written(single.join(groups, ["lang", "source"])
                     .withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms"))), "shares")
    q = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (shares.withColumn("q", q).where("p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     _distance(F.col("p"), F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))

    other = _spread(groups.select("lang", F.col("source").alias("item"), F.col("zero").alias("item_zero")))
    absent = (groups.select("lang", "source", "zero", "terms", _salt("source"))
              .join(other, ["lang", "salt"]).where("source != item")
              .select("lang", "source", "item",
                      (F.col("terms") * _distance(F.col("zero"), F.col("item_zero"))).alias("value")))
    alone = (shares.groupBy("lang", "source", "p", "zero").agg(F.count("*").alias("terms"))
             .withColumn("salt", _salt("source", "p"))
             .join(other, ["lang", "salt"]).where("source != item"))
    forth, back = (
        F.col("terms") * (_distance(*present) - _distance(*missing)) for present, missing in (
            ((F.col("p"), F.col("item_zero")), (F.col("zero"), F.col("item_zero"))),
            ((F.col("item_zero"), F.col("p")), (F.col("item_zero"), F.col("zero")))))
    alone = alone.select("lang", F.inline(F.array(
        F.struct("source", "item", forth.alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"), back.alias("value")))))
    paths = (shares.groupBy("lang", "term")
             .agg(F.array_sort(F.collect_list(F.struct("source", "n", "p", "zero"))).alias("path"))
             .groupBy("lang", "path").agg(F.count("*").alias("terms")))
    pairs = (absent.unionByName(alone).unionByName(shared_corrections(paths))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
             .withColumn("rank", F.row_number().over(order)))
    return pairs.unionByName(terms)
