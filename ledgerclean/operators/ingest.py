"""Ingest of JSON batch files into the four raw source tables.

A batch file is one JSON object with the arrays ``clientes``,
``productos``, ``facturas`` and ``detalles``.  The pipeline:

1. ``batch_facts`` -- validity (strict RFC 8259), root kind and array sizes.
   A batch too large for one row comes as JSON Lines instead, one record per
   line (``json_line_records``, ``json_line_facts``).
2. ``*_records``   -- each array split into typed, renamed records; ids may
   be JSON integers or integer strings, money is rounded half away from
   zero to cents.  Files, or the lines of a large file, parse in parallel.
3. Gates: key/required-field constraints, record-count minimums, foreign
   keys, non-negative amounts.
4. ``decide_batches`` -- the outcome of every batch as if files were applied
   one at a time in order.  Most checks are local to a file; only foreign
   keys that a file does not satisfy itself depend on earlier files.  Full
   refreshes never look at stored tables, so their outcomes are local, and
   the remaining dependency is monotone: a fixpoint over "which earlier
   incremental files load" converges in as many rounds as the longest chain
   of files that depend on each other (usually one).  No per-file loop runs
   on the Spark driver.
5. ``merge_batches`` -- the tables after all loaded files: the last loaded
   full refresh (or the stored tables) overlaid, per id, by the record of
   the latest loaded file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerclean.functions.json import UNLIMITED, integer_from_text, json_root_kind, money_from_text
from ledgerclean.operators.positions import rank_in_groups, running_max_before
from ledgerclean.schemas import BATCH_ARRAYS, MONEY
from ledgerclean.session import cut_lineage, ensure_checkpoint_dir, new_workspace, remove_folder

DEFAULT_MIN_CUSTOMERS = 1000
PAYLOAD_HEAD = 2000

# Failure codes in the order the checks run.
FAIL_ORDER = ["constraint", "too_few_customers", "no_products", "orphan_customer",
              "orphan_invoice", "orphan_product", "bad_amount"]
CONSTRAINT_CHECKS = ["repeated_key", "required_null", "negative_amount",
                     "quantity_not_positive"]

ENTITY_ID = {"customer": "customer_id", "product": "product_id",
             "invoice": "invoice_id", "line": "line_id"}

_ARRAYS_SCHEMA = "struct<" + ",".join(f"{a}:array<string>" for a in BATCH_ARRAYS) + ">"

# Foreign keys: (child entity, reference column, parent entity, failure code).
REFERENCES = [("invoice", "customer_id", "customer", "orphan_customer"),
              ("line", "invoice_id", "invoice", "orphan_invoice"),
              ("line", "product_id", "product", "orphan_product")]

RECORD_COLUMNS = {
    "customer": ["document", "first_name", "last_name", "email", "phone", "address",
                 "city", "birth_date", "signup_date", "status"],
    "product": ["code", "name", "category", "price", "status"],
    "invoice": ["invoice_number", "customer_id", "issue_date", "status", "subtotal",
                "tax", "total"],
    "line": ["invoice_id", "product_id", "quantity", "unit_price", "discount",
             "line_total"],
}
REQUIRED = {"customer": [], "product": [],
            "invoice": ["invoice_number", "customer_id", "subtotal", "tax", "total"],
            "line": ["invoice_id", "product_id", "quantity", "unit_price", "line_total"]}
MONEY_COLUMNS = {"customer": [], "product": ["price"],
                 "invoice": ["subtotal", "tax", "total"],
                 "line": ["unit_price", "discount", "line_total"]}


COUNT_COLUMNS = ["customers_read", "products_read", "invoices_read", "lines_read"]


def batch_facts(payloads: DataFrame) -> DataFrame:
    """One row per batch file: validity, root kind, the arrays as raw element
    text, the number of elements in each array (0 when missing), and the hash
    and head of the payload for the logs."""
    kind = json_root_kind(F.col("payload"))
    arrays = F.when(F.col("root_kind") == "object", F.from_json("payload", _ARRAYS_SCHEMA, UNLIMITED))
    facts = payloads.withColumn("root_kind", kind).withColumn("arrays", arrays)
    sizes = [F.coalesce(F.size(F.col(f"arrays.{a}")), F.lit(0)).cast("long").alias(n)
             for a, n in zip(BATCH_ARRAYS, COUNT_COLUMNS)]
    return facts.select(*[c for c in facts.columns if c != "payload"],
                        F.col("root_kind").isNotNull().alias("is_valid"), *sizes,
                        F.sha2("payload", 256).alias("sha256"),
                        F.substring("payload", 1, PAYLOAD_HEAD).alias("payload_head"))


def json_line_records(lines: DataFrame) -> DataFrame:
    """One row per line of the JSON Lines files in ``lines`` (``batch_id``, ``value``).

    A line is an object with one field: the name of an array, holding one of
    its records.  ``array`` is NULL for fields with another name, and
    ``is_valid`` tells whether the line is one well-formed object.
    """
    valid = F.coalesce(json_root_kind(F.col("value")) == "object", F.lit(False))
    fields = "struct<" + ",".join(f"{name}:string" for name in BATCH_ARRAYS) + ">"
    name = F.get(F.json_object_keys("value"), 0)
    parsed = lines.select(
        "batch_id", "value", valid.alias("is_valid"), F.when(valid & name.isin(*BATCH_ARRAYS), name).alias("array"),
        F.from_json("value", fields, UNLIMITED).alias("held"))
    return parsed.select("batch_id", "value", "is_valid", "array",
                         F.coalesce(*[F.col(f"held.{name}") for name in BATCH_ARRAYS]).alias("element"))


def json_line_facts(files: DataFrame, records: DataFrame) -> DataFrame:
    """What ``batch_facts`` gives, for files that came as JSON Lines.

    ``files`` has one row per batch.  One bad line makes its file invalid; a
    file without lines is valid and holds nothing.  As lines may come in any
    order, the hash covers them as a set with repeats, and the head is that of
    the smallest line.
    """
    counts = [F.count_if(F.col("array") == name).alias(column)
              for name, column in zip(BATCH_ARRAYS, COUNT_COLUMNS)]
    content = F.concat_ws(" ", F.count("*").cast("string"), *[
        F.sum(F.conv(F.substring(F.sha2("value", 256), at, 15), 16, 10).cast("decimal(38,0)")).cast("string")
        for at in (1, 16, 31, 46)])
    found = records.groupBy("batch_id").agg(
        F.bool_and("is_valid").alias("is_valid"), *counts, F.sha2(content, 256).alias("sha256"),
        F.min(F.substring("value", 1, PAYLOAD_HEAD)).alias("payload_head"))
    filled = files.join(found, "batch_id", "left").na.fill(0, COUNT_COLUMNS).na.fill(True, ["is_valid"])
    return (filled.withColumn("root_kind", F.when(F.col("is_valid"), "object"))
            .withColumn("sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256)))
            .withColumn("payload_head", F.coalesce("payload_head", F.lit(""))))


def json_validity_check(payloads: DataFrame) -> DataFrame:
    """``(batch_id, is_valid)`` for every received file."""
    return payloads.select("batch_id", json_root_kind(F.col("payload")).isNotNull()
                           .alias("is_valid"))


def _records(files: DataFrame, array: str) -> DataFrame:
    """The parsed records of one array, from ``batch_facts`` or ``json_line_records``.

    Lines have no order, so their ``record_index`` is NULL.
    """
    schema = "struct<" + ",".join(f"`{k}`:string" for k in BATCH_ARRAYS[array]) + ">"
    if "element" in files.columns:
        elements = files.where(F.col("array") == array).select(
            "batch_id", F.lit(None).cast("int").alias("record_index"), "element")
    else:
        elements = files.where(F.col("root_kind") == "object").select(
            "batch_id", F.posexplode(F.col(f"arrays.{array}")).alias("record_index", "element"))
    return elements.select("batch_id", "record_index", F.from_json("element", schema, UNLIMITED).alias("r"))


def _raw(key: str) -> Column:
    return F.col(f"r.`{key}`")


def customer_records(facts: DataFrame) -> DataFrame:
    """Typed, renamed records of every ``clientes`` array."""
    keys = BATCH_ARRAYS["clientes"]
    cols = [integer_from_text(_raw("idClienteOrigen")).alias("customer_id")]
    cols += [_raw(k).alias(c) for k, c in keys.items() if c != "customer_id"]
    return _records(facts, "clientes").select("batch_id", "record_index", *cols)


def product_records(facts: DataFrame) -> DataFrame:
    """Typed, renamed records of every ``productos`` array."""
    return _records(facts, "productos").select(
        "batch_id", "record_index",
        integer_from_text(_raw("idProductoOrigen")).alias("product_id"),
        _raw("codigo").alias("code"), _raw("nombre").alias("name"),
        _raw("categoria").alias("category"), money_from_text(_raw("precio")).alias("price"),
        _raw("estado").alias("status"))


def invoice_records(facts: DataFrame) -> DataFrame:
    """Typed, renamed records of every ``facturas`` array."""
    return _records(facts, "facturas").select(
        "batch_id", "record_index",
        integer_from_text(_raw("idFacturaOrigen")).alias("invoice_id"),
        _raw("numeroFactura").alias("invoice_number"),
        integer_from_text(_raw("idClienteOrigen")).alias("customer_id"),
        _raw("fechaEmision").alias("issue_date"), _raw("estado").alias("status"),
        money_from_text(_raw("subtotal")).alias("subtotal"),
        money_from_text(_raw("iva")).alias("tax"),
        money_from_text(_raw("total")).alias("total"))


def line_records(facts: DataFrame) -> DataFrame:
    """Typed, renamed records of every ``detalles`` array; a missing or NULL
    discount is 0.00."""
    discount = F.when(_raw("descuento").isNull(), F.lit(0).cast(MONEY)).otherwise(
        money_from_text(_raw("descuento")))
    return _records(facts, "detalles").select(
        "batch_id", "record_index",
        integer_from_text(_raw("idDetalleOrigen")).alias("line_id"),
        integer_from_text(_raw("idFacturaOrigen")).alias("invoice_id"),
        integer_from_text(_raw("idProductoOrigen")).alias("product_id"),
        integer_from_text(_raw("cantidad")).try_cast("int").alias("quantity"),
        money_from_text(_raw("precioUnitario")).alias("unit_price"),
        discount.alias("discount"),
        money_from_text(_raw("totalLinea")).alias("line_total"))


@dataclass
class BatchRecords:
    """Per-file facts and the four record tables."""
    facts: DataFrame
    customers: DataFrame
    products: DataFrame
    invoices: DataFrame
    lines: DataFrame

    def by_entity(self) -> dict[str, DataFrame]:
        return {"customer": self.customers, "product": self.products,
                "invoice": self.invoices, "line": self.lines}


def split_batches(payloads: DataFrame, materialize: bool = False) -> BatchRecords:
    """Parse every file once and split it into the four record tables."""
    facts = batch_facts(payloads)
    if not materialize:
        return BatchRecords(facts, customer_records(facts), product_records(facts),
                            invoice_records(facts), line_records(facts))
    ensure_checkpoint_dir(payloads.sparkSession)
    facts = cut_lineage(facts)
    tables = [cut_lineage(f(facts)) for f in
              (customer_records, product_records, invoice_records, line_records)]
    return BatchRecords(facts.drop("arrays"), *tables)


def split_json_lines(files: DataFrame, lines: DataFrame) -> BatchRecords:
    """Split JSON Lines files into the four record tables; lines are parsed once.

    Records of an invalid file are left out, as it changes nothing.
    """
    records = cut_lineage(json_line_records(lines.join(files.select("batch_id"), "batch_id", "left_semi")))
    facts = cut_lineage(json_line_facts(files, records))
    usable = records.join(facts.where("is_valid").select("batch_id"), "batch_id", "left_semi")
    return BatchRecords(facts, *[cut_lineage(f(usable)) for f in
                                 (customer_records, product_records, invoice_records, line_records)])


def _record_flags(recs: BatchRecords) -> DataFrame:
    """``(batch_id, entity, id, required_null, negative, bad_quantity)``."""
    parts = []
    for entity, df in recs.by_entity().items():
        id_col = ENTITY_ID[entity]
        required = F.col(id_col).isNull()
        for c in REQUIRED[entity]:
            required = required | F.col(c).isNull()
        negative = F.lit(False)
        for c in MONEY_COLUMNS[entity]:
            negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
        bad_qty = (F.coalesce(F.col("quantity") <= 0, F.lit(False)) if entity == "line"
                   else F.lit(False))
        parts.append(df.select("batch_id", F.lit(entity).alias("entity"),
                               F.col(id_col).alias("id"), required.alias("required_null"),
                               negative.alias("negative"), bad_qty.alias("bad_quantity")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def constraint_counts(recs: BatchRecords) -> DataFrame:
    """Per valid batch: repeated keys, required NULLs, negative money and
    non-positive quantities (0 when there is nothing to count)."""
    flags = _record_flags(recs)
    repeated = (flags.where(F.col("id").isNotNull())
                .groupBy("batch_id", "entity", "id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1)
                .groupBy("batch_id").agg(F.sum("n").alias("repeated_key")))
    others = flags.groupBy("batch_id").agg(
        F.count_if("required_null").alias("required_null"),
        F.count_if("negative").alias("negative_amount"),
        F.count_if("bad_quantity").alias("quantity_not_positive"))
    valid = recs.facts.where("is_valid").select("batch_id")
    out = valid.join(repeated, "batch_id", "left").join(others, "batch_id", "left")
    return out.select("batch_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                    for c in CONSTRAINT_CHECKS])


def ingest_constraint_check(recs: BatchRecords) -> DataFrame:
    """Four rows per valid batch: ``(batch_id, check, violations, passed)``."""
    counts = constraint_counts(recs)
    return (counts.unpivot("batch_id", CONSTRAINT_CHECKS, "check", "violations")
            .withColumn("passed", F.col("violations") == 0))


def ingest_volume_gate(recs: BatchRecords, min_customers: int = DEFAULT_MIN_CUSTOMERS
                       ) -> DataFrame:
    """Record-count minimums per valid batch."""
    ok = (F.col("products_read") >= 1) & (
        ~F.coalesce(F.col("full_refresh"), F.lit(False))
        | (F.col("customers_read") >= min_customers))
    return (recs.facts.where("is_valid")
            .select("batch_id", "full_refresh", "customers_read", "products_read",
                    ok.alias("passed")))


def _ids(recs: BatchRecords, entity: str) -> DataFrame:
    return (recs.by_entity()[entity].select("batch_id", F.col(ENTITY_ID[entity]).alias("ref"))
            .where(F.col("ref").isNotNull()).distinct())


def outside_references(recs: BatchRecords) -> DataFrame:
    """``(batch_id, code, parent, ref)``: references a file does not satisfy
    itself (NULL references included, each record counted)."""
    parts = []
    for child, column, parent, code in REFERENCES:
        refs = recs.by_entity()[child].select("batch_id", F.col(column).alias("ref"))
        inside = _ids(recs, parent)
        parts.append(refs.join(inside, ["batch_id", "ref"], "left_anti")
                     .select("batch_id", F.lit(code).alias("code"),
                             F.lit(parent).alias("parent"), "ref"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stored_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """``(parent, ref)`` ids held by the stored raw tables."""
    return (tables["customer"].select(F.lit("customer").alias("parent"),
                                      F.col("customer_id").alias("ref"))
            .unionByName(tables["invoice"].select(F.lit("invoice").alias("parent"),
                                                  F.col("invoice_id").alias("ref")))
            .unionByName(tables["product"].select(F.lit("product").alias("parent"),
                                                  F.col("product_id").alias("ref"))))


def ingest_fk_gate(recs: BatchRecords, tables: dict[str, DataFrame]) -> DataFrame:
    """Per valid batch: references resolved neither in the file nor (for an
    incremental file) in the stored tables as given."""
    outside = outside_references(recs).join(
        recs.facts.select("batch_id", F.coalesce("full_refresh", F.lit(False)).alias("fr")),
        "batch_id")
    orphan = (outside.where("fr")
              .unionByName(outside.where(~F.col("fr"))
                           .join(stored_ids(tables), ["parent", "ref"], "left_anti")))
    counts = orphan.groupBy("batch_id").pivot("code", [r[3] for r in REFERENCES]).count()
    valid = recs.facts.where("is_valid").select("batch_id")
    out = valid.join(counts, "batch_id", "left").select(
        "batch_id",
        F.coalesce(F.col("orphan_customer"), F.lit(0)).cast("long").alias("orphan_invoices"),
        F.coalesce(F.col("orphan_invoice"), F.lit(0)).cast("long").alias("orphan_line_invoices"),
        F.coalesce(F.col("orphan_product"), F.lit(0)).cast("long").alias("orphan_line_products"))
    return out.withColumn("passed", (F.col("orphan_invoices") + F.col("orphan_line_invoices")
                                     + F.col("orphan_line_products")) == 0)


@dataclass
class BatchOutcomes:
    """Outcome of every batch and what the merge needs."""
    outcomes: DataFrame          # batch_id, seq, state, error_code, counts, ...
    records: BatchRecords


SENTINEL = -(1 << 62)


def decide_batches(recs: BatchRecords, tables: dict[str, DataFrame],
                   min_customers: int = DEFAULT_MIN_CUSTOMERS,
                   seq: Column | None = None, only_full_refresh: bool = False) -> BatchOutcomes:
    """Outcome of applying every file in ``seq`` order (default ``batch_id``).

    ``tables`` maps ``customer``, ``product``, ``invoice`` and ``line`` to the
    stored raw tables before the first file.
    """
    spark = recs.facts.sparkSession
    ensure_checkpoint_dir(spark)
    seq = seq if seq is not None else F.col("batch_id")
    facts = recs.facts.withColumn("seq", seq.cast("long"))
    if only_full_refresh:
        facts = facts.where(F.coalesce(F.col("full_refresh"), F.lit(False)))
    counts = constraint_counts(recs)
    local = (facts.join(counts, "batch_id", "left")
             .withColumn("fr", F.coalesce(F.col("full_refresh"), F.lit(False)))
             .withColumn("constraint", (F.col("repeated_key") > 0) | (F.col("required_null") > 0))
             .withColumn("too_few_customers", F.col("fr") & (F.col("customers_read") < min_customers))
             .withColumn("no_products", F.col("products_read") < 1)
             .withColumn("bad_amount", (F.col("negative_amount") > 0)
                         | (F.col("quantity_not_positive") > 0))
             .withColumn("pre_ok", F.col("is_valid") & ~F.col("constraint")
                         & ~F.col("too_few_customers") & ~F.col("no_products")))
    outside = (outside_references(recs).where(F.col("ref").isNotNull())
               .join(local.where("pre_ok").select("batch_id", "seq", "fr"), "batch_id"))
    has_outside = outside.select("batch_id").distinct().withColumn("__out", F.lit(True))
    local = local.join(has_outside, "batch_id", "left")
    fr_loaded = (F.col("pre_ok") & F.col("fr") & F.col("__out").isNull()
                 & ~F.col("bad_amount"))
    local = local.withColumn("fr_seq", F.when(fr_loaded, F.col("seq")))
    local = cut_lineage(running_max_before(local, "seq", "fr_seq", "base_seq"))

    # References of incremental files, checked first against their base:
    # the stored tables, or the last loaded full refresh before them.
    by_entity = recs.by_entity()
    base_rows = stored_ids(tables).withColumn("base", F.lit(SENTINEL))
    for parent in ["customer", "invoice", "product"]:
        fr_ids = (_ids(recs, parent).join(local.where(F.col("fr_seq").isNotNull())
                                          .select("batch_id", F.col("seq").alias("base")),
                                          "batch_id")
                  .select(F.lit(parent).alias("parent"), "ref", "base"))
        base_rows = base_rows.unionByName(fr_ids)
    pending = cut_lineage(outside.where(~F.col("fr"))
               .join(local.select("batch_id", "base_seq"), "batch_id")
               .withColumn("base", F.coalesce(F.col("base_seq"), F.lit(SENTINEL)))
               .join(base_rows, ["parent", "ref", "base"], "left_anti")
               .select("batch_id", "seq", "base", "code", "parent", "ref").distinct()
               )

    candidates = local.where(F.col("pre_ok") & ~F.col("fr") & ~F.col("bad_amount")) \
        .select("batch_id", "seq")
    providers = []
    for parent in ["customer", "invoice", "product"]:
        providers.append(_ids(recs, parent).select(F.lit(parent).alias("parent"), "batch_id", "ref"))
    provided = providers[0].unionByName(providers[1]).unionByName(providers[2])
    provided = provided.join(candidates, "batch_id").select(
        "parent", "ref", F.col("seq").alias("pseq"))
    provided = cut_lineage(provided)

    def provided_by(refs: DataFrame, standing: DataFrame) -> DataFrame:
        """``refs`` with ``provider``: the latest ``standing`` file before the
        referencing one, but after its base, that holds the id."""
        prov = (provided.join(refs.select("parent", "ref").distinct(), ["parent", "ref"], "left_semi")
                .join(standing.select(F.col("seq").alias("pseq")), "pseq", "left_semi")
                .select("parent", "ref", F.col("pseq").alias("seq"), F.col("pseq").alias("__provider")))
        asof = running_max_before(refs.unionByName(prov, allowMissingColumns=True), "seq", "__provider",
                                  "__latest", group_cols=["parent", "ref"])
        return asof.where(F.col("batch_id").isNotNull()).select(
            *refs.columns, F.when(F.col("__latest") > F.col("base"), F.col("__latest")).alias("provider"))

    # A file that lacks a reference fails, and what it provides is lost to
    # later files.  Each round looks up only references to files lost in the
    # round before.  A file is lost once, so older lookups stay valid.
    folder, number = new_workspace(spark, "lookups"), 0
    standing, moved = cut_lineage(candidates), pending
    while True:
        provided_by(moved, standing).write.parquet(f"{folder}/round={number}")
        lookups = spark.read.parquet(folder)
        failing = lookups.where((F.col("round") == number) & F.col("provider").isNull()).select("batch_id")
        lost = cut_lineage(standing.join(failing, "batch_id", "left_semi"))
        if lost.isEmpty():
            break
        standing = cut_lineage(standing.join(lost, "batch_id", "left_anti"))
        moved = lookups.join(lost.select(F.col("seq").alias("provider")), "provider", "left_semi").select(
            *pending.columns)
        number += 1

    inc_orphans = lookups.where(F.col("provider").isNull()).select("batch_id", "code")
    fr_orphans = outside.where(F.col("fr")).select("batch_id", "code")
    orphan_flags = (inc_orphans.unionByName(fr_orphans).distinct()
                    .groupBy("batch_id").pivot("code", [r[3] for r in REFERENCES]).count())
    decided = local.join(orphan_flags, "batch_id", "left")
    failure = None
    for code in FAIL_ORDER:
        cond = (F.col(code).isNotNull() if code.startswith("orphan")
                else F.coalesce(F.col(code), F.lit(False)))
        failure = (F.when(cond, F.lit(code)) if failure is None
                   else failure.when(cond, F.lit(code)))
    state = (F.when(~F.col("is_valid"), F.lit("invalid"))
             .when(F.col("error_code").isNotNull(), F.lit("failed"))
             .otherwise(F.lit("loaded")))
    decided = (decided.withColumn("error_code", F.when(F.col("is_valid"), failure))
               .withColumn("state", state))
    loaded_counts = [F.when(F.col("state") == "loaded", F.col(c)).alias(c)
                     for c in COUNT_COLUMNS]
    outcomes = decided.select("batch_id", "seq", "file_name", "received_at", "full_refresh",
                              "sha256", "payload_head", "state", "error_code", *loaded_counts)
    outcomes = cut_lineage(outcomes)
    remove_folder(spark, folder)
    return BatchOutcomes(outcomes, recs)


def apply_source_batches(outcomes: DataFrame) -> DataFrame:
    """One row per batch: state, error code and record counts when loaded."""
    return outcomes.select("batch_id", "state", "error_code", "customers_read",
                           "products_read", "invoices_read", "lines_read")


def ingest_run_log(outcomes: DataFrame) -> DataFrame:
    """One row per loaded file with its content hash and record counts."""
    return outcomes.where(F.col("state") == "loaded").select(
        "batch_id", "file_name", "sha256",
        "customers_read", "products_read", "invoices_read", "lines_read")


def ingest_error_log(outcomes: DataFrame) -> DataFrame:
    """One row per file that parsed but failed, with the head of its payload."""
    return outcomes.where(F.col("state") == "failed").select(
        "batch_id", "file_name", "error_code", "payload_head")


def merge_batches(decided: BatchOutcomes, tables: dict[str, DataFrame],
                  run_ts: Column | None = None) -> dict[str, DataFrame]:
    """The four raw tables after every loaded file, with a ``touched`` flag.

    Per id, the record of the latest loaded file wins, NULLs included; rows
    no file touched keep their stored values; only a loaded full refresh
    removes rows.  Matched rows get ``run_ts`` as update time, new rows a
    creation time and no update time.
    """
    run_ts = run_ts if run_ts is not None else F.current_timestamp().cast("timestamp_ntz")
    loaded = decided.outcomes.where(F.col("state") == "loaded").select(
        "batch_id", "seq", F.coalesce("full_refresh", F.lit(False)).alias("fr"))
    last_fr = loaded.where("fr").agg(F.max("seq")).first()[0]
    applied = (loaded if last_fr is None else loaded.where(F.col("seq") >= last_fr)).select(
        "batch_id", "seq")
    out = {}
    for entity, df in decided.records.by_entity().items():
        id_col = ENTITY_ID[entity]
        cols = RECORD_COLUMNS[entity]
        incoming = (df.join(applied, "batch_id")
                    .select(id_col, F.col("seq"), F.struct(*cols).alias("rec"),
                            F.lit(False).alias("from_stored"),
                            F.lit(None).cast("timestamp_ntz").alias("created_at"),
                            F.lit(None).cast("timestamp_ntz").alias("updated_at")))
        stored = tables[entity].where(F.lit(last_fr is None))
        # Only ids that some loaded file holds need merging; every other
        # stored row passes through an anti-join, which adaptive execution
        # turns into a broadcast when the touched ids are measured small.
        touched_ids = incoming.select(id_col).distinct()
        untouched = stored.join(touched_ids, id_col, "left_anti").select(
            id_col, *cols, "created_at", "updated_at", F.lit(False).alias("touched"))
        hit = (stored.join(touched_ids, id_col, "left_semi")
               .select(id_col, F.lit(SENTINEL).alias("seq"),
                       F.struct(*cols).alias("rec"), F.lit(True).alias("from_stored"),
                       "created_at", "updated_at"))
        per_id = hit.unionByName(incoming).groupBy(id_col).agg(
            F.max_by("rec", "seq").alias("rec"),
            F.count(F.lit(1)).alias("n"),
            F.bool_or("from_stored").alias("was_stored"),
            F.max("created_at").alias("old_created"),
            F.max("updated_at").alias("old_updated"))
        created = F.when(F.col("was_stored"), F.col("old_created")).otherwise(run_ts)
        updated = (F.when(F.col("n") > 1, run_ts)
                   .when(F.col("was_stored"), F.col("old_updated"))
                   .otherwise(F.lit(None).cast("timestamp_ntz")))
        merged = per_id.select(id_col, *[F.col(f"rec.{c}").alias(c) for c in cols],
                               created.alias("created_at"), updated.alias("updated_at"),
                               F.lit(True).alias("touched"))
        out[entity] = untouched.unionByName(merged)
    return out


def customer_versions(decided: BatchOutcomes, stored: DataFrame) -> DataFrame:
    """Every version of every raw customer, as stored first and then as sent.

    A customer has a version from its stored row, if any, and one from each
    loaded file that holds its id.  ``ended_by`` is the file that replaced the
    version or, being a full refresh, removed it; NULL for current versions.
    Files must have been decided in ``batch_id`` order.
    """
    columns = RECORD_COLUMNS["customer"]
    loaded = decided.outcomes.where(F.col("state") == "loaded").select(
        "batch_id", (-F.col("batch_id")).alias("back"),
        F.when(F.coalesce("full_refresh", F.lit(False)), -F.col("batch_id")).alias("refresh"))
    # Looking back from the last file, the latest one before a version ends it.
    timed = running_max_before(loaded, "back", "refresh", "next_refresh")
    sent = decided.records.customers.join(timed, "batch_id").select(
        "customer_id", "batch_id", "back", "next_refresh", *columns)
    first = stored.select("customer_id", F.lit(None).cast("long").alias("batch_id"),
                          F.lit(-SENTINEL).alias("back"),
                          loaded.agg(F.max("refresh")).scalar().alias("next_refresh"), *columns)
    versions = running_max_before(cut_lineage(first.unionByName(sent)), "back", "back", "next_sent",
                                  group_cols=["customer_id"])
    ranked = rank_in_groups(versions.withColumn("seq", -F.col("back")), ["customer_id"], "seq", "version")
    return ranked.select("customer_id", "version", "batch_id", *columns,
                         (-F.greatest("next_sent", "next_refresh")).alias("ended_by"))
