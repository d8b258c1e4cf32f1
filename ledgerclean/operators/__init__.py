"""DataFrame -> DataFrame operators.

* ``standardize`` -- raw rows to clean typed rows.
* ``resolve``     -- match keys, duplicate clusters, golden records, remaps.
* ``components``  -- connected components in DataFrame rounds.
* ``positions``   -- skew-proof ordinal positions.
* ``profile``     -- source quality flags and duplicate review pairs.
* ``rules``       -- validation issues.
* ``checks``      -- gates and reconciliation.
* ``load``        -- target constraints, keys, upserts, quarantine, lineage.
* ``ingest``      -- JSON batch validity, records, gates and application.
"""
