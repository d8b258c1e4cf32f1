"""Entity resolution: match keys, duplicate clusters, golden records, remaps.

Design for scale:

* Blocking is an equi-join on ``(kind, key)``: every member of a key group is
  linked to the group's smallest id (a star), so edges grow linearly even
  when a placeholder phone is shared by a third of all rows.
* Transitive closure runs as DataFrame rounds (``components``).
* Survivorship is one ``groupBy(cluster)`` with ``min_by`` per field; it is
  partially aggregated map-side, so a hot cluster never needs all its rows
  in one task.  Only ``member_ids`` (part of the result) grows with it.
* The crosswalk is derived by a join of cluster assignments and survivors,
  not by exploding member arrays, so a huge cluster is spread over tasks.
* Remapping joins only the ids that actually move (non-survivors), and lets
  adaptive execution broadcast that side when its measured size allows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerclean.operators.components import connected_components
from ledgerclean.operators.standardize import (
    CLEAN_CUSTOMERS_SQL, CLEAN_INVOICES_SQL, CLEAN_PRODUCTS_SQL,
)
from ledgerclean.operators.positions import rank_in_groups
from ledgerclean.session import cut_lineage, written

CUSTOMER_FIELDS = ["document", "first_name", "last_name", "email", "phone",
                   "address", "city", "birth_date", "signup_date", "status"]
PRODUCT_FIELDS = ["code", "name", "category", "price", "status"]
MIN_PHONE_KEY_LENGTH = 10


def match_keys(clean: DataFrame) -> DataFrame:
    """``(customer_id, kind, match_key)`` for document, email and long phones."""
    phone = F.when(F.length("phone") >= MIN_PHONE_KEY_LENGTH, F.col("phone"))
    keys = F.array(
        F.struct(F.lit("document").alias("kind"), F.col("document").alias("match_key")),
        F.struct(F.lit("email").alias("kind"), F.col("email").alias("match_key")),
        F.struct(F.lit("phone").alias("kind"), phone.alias("match_key")),
    )
    return (clean.select("customer_id", F.inline(keys))
            .where(F.col("match_key").isNotNull()))


def cluster_customers(clean: DataFrame) -> DataFrame:
    """``(customer_id, cluster_id)``: transitive groups of shared keys.

    ``cluster_id`` is the smallest customer id of the connected component.
    """
    keys = match_keys(clean)
    # Written before the join, so that adaptive execution can split a hot key.
    group_min = written(keys.groupBy("kind", "match_key").agg(
        F.min("customer_id").alias("dst"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1).drop("n"))
    # The first round reads the edges several times.
    edges = written(keys.join(group_min, ["kind", "match_key"])
                    .where(F.col("customer_id") != F.col("dst"))
                    .select(F.col("customer_id").alias("src"), "dst"))
    comps = connected_components(
        clean.select(F.col("customer_id").alias("id")), edges,
        vertex_col="id", component_col="cluster_id")
    return comps.select(F.col("id").alias("customer_id"), "cluster_id")


def cluster_size_profile(keys: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per cluster of two or more customers: its size and the shared
    key held by the most members.

    A cluster whose top key is held by far more members than a person has
    copies points at a placeholder value (a counter phone, a dummy email)
    that merges unrelated customers.  Every step is an aggregation, so a
    hot cluster is combined map-side.
    """
    sizes = (clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("member_count"))
             .where(F.col("member_count") >= 2))
    per_key = (keys.join(clusters, "customer_id")
               .groupBy("cluster_id", "kind", "match_key")
               .agg(F.count(F.lit(1)).alias("holders")))
    top = per_key.groupBy("cluster_id").agg(
        F.max(F.struct("holders", F.col("kind"), F.col("match_key"))).alias("top"))
    return (sizes.join(top, "cluster_id", "left")
            .select("cluster_id", F.col("member_count").cast("long"),
                    F.col("top.kind").alias("top_kind"),
                    F.col("top.match_key").alias("top_key"),
                    F.coalesce(F.col("top.holders"), F.lit(0)).cast("long")
                    .alias("top_key_holders")))


def cluster_products(clean: DataFrame) -> DataFrame:
    """``(product_id, cluster_id)``: products with equal upper-cased codes.

    A product without a code is its own cluster.
    """
    keyed = clean.select("product_id", F.upper("code").alias("__key"))
    firsts = (keyed.where(F.col("__key").isNotNull())
              .groupBy("__key").agg(F.min("product_id").alias("cluster_id")))
    coded = (keyed.where(F.col("__key").isNotNull()).join(firsts, "__key")
             .select("product_id", "cluster_id"))
    return coded.unionByName(keyed.where(F.col("__key").isNull())
                             .select("product_id", F.col("product_id").alias("cluster_id")))


def completeness(fields: list[str]) -> Column:
    """Number of non-NULL fields; a zero price counts as present."""
    total = F.lit(0)
    for name in fields:
        total = total + F.col(name).isNotNull().cast("int")
    return total


def rank_survivors(clean: DataFrame, clusters: DataFrame,
                   id_col: str = "customer_id",
                   fields: list[str] | None = None) -> DataFrame:
    """``(id, cluster_id, score, survivor_rank)``.

    Members are ordered by completeness score descending, then id; rank 1
    survives.  Ranks are computed skew-safely (``rank_in_groups``).
    """
    fields = fields or CUSTOMER_FIELDS
    scored = (clean.join(clusters, id_col)
              .select(id_col, "cluster_id", completeness(fields).alias("score")))
    return rank_in_groups(scored, ["cluster_id"], id_col, "survivor_rank",
                          tier_col="score")


def _golden(clean: DataFrame, clusters: DataFrame, id_col: str,
            fields: list[str]) -> DataFrame:
    """One row per cluster: best-ranked non-NULL value of each field.

    Most clusters hold one record, which is golden as it is; only the others
    are sorted and grouped.
    """
    shared = written(clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("__n"))
                     .where(F.col("__n") > 1))
    # Cluster ids are narrow: hashing them saves sorting whole records.
    placed = clean.join(clusters.join(shared, "cluster_id", "left").hint("shuffle_hash"), id_col)
    single = placed.where(F.col("__n").isNull()).select(
        F.col(id_col).alias("survivor_id"), *fields, F.array(id_col).alias("member_ids"), "cluster_id")
    scored = placed.where(F.col("__n").isNotNull()).withColumn(
        "__rank", F.struct((-completeness(fields)).alias("s"), F.col(id_col).alias("i")))
    picks = [F.min_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("__rank"))).alias(f)
             for f in fields]
    members = F.transform(F.array_sort(F.collect_list("__rank")), lambda r: r["i"])
    return (scored.groupBy("cluster_id")
            .agg(F.min("__rank")["i"].alias("survivor_id"), *picks,
                 members.alias("member_ids"))
            .select("survivor_id", *fields, "member_ids", "cluster_id")
            .unionByName(single))


def golden_customers(clean: DataFrame, clusters: DataFrame,
                     keep_cluster_id: bool = False) -> DataFrame:
    """One golden customer per cluster, fields filled in survivor order.

    Presence counts, not validity: a short phone on the survivor beats a
    full one below it, and status always comes from the survivor.
    """
    out = _golden(clean, clusters, "customer_id", CUSTOMER_FIELDS)
    return out if keep_cluster_id else out.drop("cluster_id")


def golden_products(clean: DataFrame, clusters: DataFrame,
                    keep_cluster_id: bool = False) -> DataFrame:
    """One golden product per cluster, fields filled in survivor order."""
    out = _golden(clean, clusters, "product_id", PRODUCT_FIELDS)
    return out if keep_cluster_id else out.drop("cluster_id")


def crosswalk(clusters: DataFrame, golden_with_cluster: DataFrame,
              id_col: str) -> DataFrame:
    """``(source_id, survivor_id)`` for every member, survivors included."""
    return (clusters.join(golden_with_cluster.select("cluster_id", "survivor_id"),
                          "cluster_id")
            .select(F.col(id_col).alias("source_id"), "survivor_id"))


def survivor_crosswalk(customer_xwalk: DataFrame, product_xwalk: DataFrame) -> DataFrame:
    """Both crosswalks in one table with an ``entity`` column."""
    return (customer_xwalk.select(F.lit("customer").alias("entity"), "source_id", "survivor_id")
            .unionByName(product_xwalk.select(F.lit("product").alias("entity"),
                                              "source_id", "survivor_id")))


def crosswalk_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids whose survivor differs between two ``survivor_crosswalk`` tables.

    The old survivor is NULL for an id that is new, the new one for an id
    that is gone.
    """
    sides = [table.select("entity", "source_id", F.col("survivor_id").alias(name))
             for table, name in [(old, "old_survivor_id"), (new, "new_survivor_id")]]
    return (sides[0].join(sides[1], ["entity", "source_id"], "full")
            .where(~F.col("old_survivor_id").eqNullSafe(F.col("new_survivor_id"))))


def moved_ids(xwalk: DataFrame) -> DataFrame:
    """The part of a crosswalk whose ids were absorbed by another record."""
    return xwalk.where(F.col("source_id") != F.col("survivor_id"))


def _remap(rows: DataFrame, fk: str, xwalk: DataFrame, original: str) -> DataFrame:
    moved = moved_ids(xwalk).select(F.col("source_id").alias("__fk"), "survivor_id")
    return (rows.join(moved, rows[fk] == moved["__fk"], "left")
            .withColumn(original, F.col(fk))
            .withColumn(fk, F.coalesce(F.col("survivor_id"), F.col(fk)))
            .drop("__fk", "survivor_id"))


def remap_invoice_customers(invoices: DataFrame, customer_xwalk: DataFrame) -> DataFrame:
    """Point invoices at surviving customers; unmapped ids are kept."""
    out = _remap(invoices, "customer_id", customer_xwalk, "original_customer_id")
    return out.select("invoice_id", "invoice_number", "customer_id",
                      "original_customer_id", "issue_date", "status",
                      "subtotal", "tax", "total")


def remap_line_products(lines: DataFrame, product_xwalk: DataFrame) -> DataFrame:
    """Point lines at surviving products; lines are never merged."""
    out = _remap(lines, "product_id", product_xwalk, "original_product_id")
    return out.select("line_id", "invoice_id", "product_id", "original_product_id",
                      "quantity", "unit_price", "discount", "line_total")


def missed_duplicates(golden: DataFrame) -> DataFrame:
    """Golden customers with the same name and birth date, for review.

    No matching key joined them, but they are probably one person.  Names are
    compared without case and accents.  ``group_id`` is the smallest survivor
    id of those alike and ``group_size`` their number.
    """
    @F.pandas_udf("string")
    def decomposed(names: pd.Series) -> pd.Series:
        return names.str.lower().str.normalize("NFD")

    def plain(name: str) -> Column:
        return F.regexp_replace(decomposed(name), r"\p{M}+", "")

    shown = ["first_name", "last_name", "birth_date"]
    named = golden.select("survivor_id", *shown).dropna(subset=shown).select(
        "*", plain("first_name").alias("__first"), plain("last_name").alias("__last"))
    alike = ["__first", "__last", "birth_date"]
    groups = cut_lineage(named.groupBy(*alike).agg(
        F.min("survivor_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1"))
    return named.join(groups, alike).select("survivor_id", "group_id", "group_size", *shown)


# Reference SQL (DuckDB, raw tables as views) of what the operators return.
# Clusters come from a recursive closure over the shared-key edges.

_CUSTOMER_CTES = f"""
clean AS ({CLEAN_CUSTOMERS_SQL}),
keys AS (
    SELECT customer_id, 'document' AS kind, document AS match_key FROM clean
    WHERE document IS NOT NULL
    UNION ALL SELECT customer_id, 'email', email FROM clean WHERE email IS NOT NULL
    UNION ALL SELECT customer_id, 'phone', phone FROM clean
    WHERE length(phone) >= {MIN_PHONE_KEY_LENGTH}),
firsts AS (SELECT kind, match_key, min(customer_id) AS first FROM keys GROUP BY ALL),
edges AS (SELECT k.customer_id AS a, f.first AS b FROM keys k JOIN firsts f USING (kind, match_key)
          WHERE k.customer_id <> f.first),
links AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reach(id, c) AS (SELECT customer_id, customer_id FROM clean
                 UNION SELECT l.b, r.c FROM reach r JOIN links l ON l.a = r.id),
clusters AS (SELECT id AS customer_id, min(c) AS cluster_id FROM reach GROUP BY id),
ranked AS (
    SELECT c.*, k.cluster_id,
           (c.document IS NOT NULL)::INT + (c.first_name IS NOT NULL)::INT
           + (c.last_name IS NOT NULL)::INT + (c.email IS NOT NULL)::INT
           + (c.phone IS NOT NULL)::INT + (c.address IS NOT NULL)::INT
           + (c.city IS NOT NULL)::INT + (c.birth_date IS NOT NULL)::INT
           + (c.signup_date IS NOT NULL)::INT + (c.status IS NOT NULL)::INT AS score
    FROM clean c JOIN clusters k USING (customer_id)),
ranks AS (SELECT *, (row_number() OVER (PARTITION BY cluster_id
                                        ORDER BY score DESC, customer_id))::INT AS survivor_rank
          FROM ranked),
golden AS (
    SELECT cluster_id, arg_min(customer_id, survivor_rank) AS survivor_id,
           {", ".join(f"arg_min({f}, survivor_rank) FILTER (WHERE {f} IS NOT NULL) AS {f}"
                      for f in CUSTOMER_FIELDS)},
           list(customer_id ORDER BY survivor_rank) AS member_ids
    FROM ranks GROUP BY cluster_id),
customer_xwalk AS (SELECT k.customer_id AS source_id, g.survivor_id
                   FROM clusters k JOIN golden g USING (cluster_id)),
clean_invoices AS ({CLEAN_INVOICES_SQL}),
remapped_invoices AS (
    SELECT i.invoice_id, i.invoice_number, coalesce(x.survivor_id, i.customer_id) AS customer_id,
           i.customer_id AS original_customer_id, i.issue_date, i.status, i.subtotal, i.tax,
           i.total
    FROM clean_invoices i LEFT JOIN customer_xwalk x ON x.source_id = i.customer_id)
"""

_PRODUCT_CTES = f"""
clean_products AS ({CLEAN_PRODUCTS_SQL}),
product_clusters AS (
    SELECT product_id,
           CASE WHEN code IS NULL THEN product_id
                ELSE min(product_id) OVER (PARTITION BY upper(code)) END AS cluster_id
    FROM clean_products),
product_ranks AS (
    SELECT p.*, c.cluster_id,
           row_number() OVER (PARTITION BY c.cluster_id ORDER BY
               (p.code IS NOT NULL)::INT + (p.name IS NOT NULL)::INT
               + (p.category IS NOT NULL)::INT + (p.price IS NOT NULL)::INT
               + (p.status IS NOT NULL)::INT DESC, p.product_id) AS survivor_rank
    FROM clean_products p JOIN product_clusters c USING (product_id)),
golden_products AS (
    SELECT cluster_id, arg_min(product_id, survivor_rank) AS survivor_id,
           {", ".join(f"arg_min({f}, survivor_rank) FILTER (WHERE {f} IS NOT NULL) AS {f}"
                      for f in PRODUCT_FIELDS)},
           list(product_id ORDER BY survivor_rank) AS member_ids
    FROM product_ranks GROUP BY cluster_id),
product_xwalk AS (SELECT c.product_id AS source_id, g.survivor_id
                  FROM product_clusters c JOIN golden_products g USING (cluster_id)),
remapped_lines AS (
    SELECT l.line_id, l.invoice_id, coalesce(x.survivor_id, l.product_id) AS product_id,
           l.product_id AS original_product_id, l.quantity, l.unit_price, l.discount,
           l.line_total
    FROM raw_invoice_lines l LEFT JOIN product_xwalk x ON x.source_id = l.product_id)
"""

CUSTOMER_CTES_SQL = _CUSTOMER_CTES
PRODUCT_CTES_SQL = _PRODUCT_CTES

MATCH_KEYS_SQL = f"WITH {_CUSTOMER_CTES} SELECT customer_id, kind, match_key FROM keys"
CLUSTER_CUSTOMERS_SQL = f"WITH RECURSIVE {_CUSTOMER_CTES} SELECT * FROM clusters"
RANK_SURVIVORS_SQL = (f"WITH RECURSIVE {_CUSTOMER_CTES} "
                      "SELECT customer_id, cluster_id, score, survivor_rank FROM ranks")
GOLDEN_CUSTOMERS_SQL = (f"WITH RECURSIVE {_CUSTOMER_CTES} SELECT survivor_id, "
                        f"{', '.join(CUSTOMER_FIELDS)}, member_ids FROM golden")
REMAP_INVOICE_CUSTOMERS_SQL = (f"WITH RECURSIVE {_CUSTOMER_CTES} "
                               "SELECT * FROM remapped_invoices")
CLUSTER_PRODUCTS_SQL = f"WITH {_PRODUCT_CTES} SELECT * FROM product_clusters"
GOLDEN_PRODUCTS_SQL = (f"WITH {_PRODUCT_CTES} SELECT survivor_id, "
                       f"{', '.join(PRODUCT_FIELDS)}, member_ids FROM golden_products")
REMAP_LINE_PRODUCTS_SQL = f"WITH {_PRODUCT_CTES} SELECT * FROM remapped_lines"
SURVIVOR_CROSSWALK_SQL = (f"WITH RECURSIVE {_CUSTOMER_CTES}, {_PRODUCT_CTES} "
                          "SELECT 'customer' AS entity, source_id, survivor_id FROM customer_xwalk "
                          "UNION ALL SELECT 'product', source_id, survivor_id FROM product_xwalk")
CLUSTER_SIZE_PROFILE_SQL = f"""
WITH RECURSIVE {_CUSTOMER_CTES},
sizes AS (SELECT cluster_id, count(*) AS member_count FROM clusters
          GROUP BY cluster_id HAVING count(*) >= 2),
per_key AS (SELECT c.cluster_id, k.kind, k.match_key, count(*) AS holders
            FROM keys k JOIN clusters c USING (customer_id) GROUP BY ALL),
top AS (SELECT cluster_id, max({{'holders': holders, 'kind': kind, 'match_key': match_key}}) AS t
        FROM per_key GROUP BY cluster_id)
SELECT s.cluster_id, s.member_count::BIGINT AS member_count, t.t.kind AS top_kind,
       t.t.match_key AS top_key, coalesce(t.t.holders, 0)::BIGINT AS top_key_holders
FROM sizes s LEFT JOIN top t USING (cluster_id)
"""
MISSED_DUPLICATES_SQL = f"""
SELECT survivor_id, min(survivor_id) OVER alike AS group_id, count(*) OVER alike AS group_size,
       first_name, last_name, birth_date
FROM ({GOLDEN_CUSTOMERS_SQL})
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND birth_date IS NOT NULL
WINDOW alike AS (PARTITION BY lower(strip_accents(first_name)), lower(strip_accents(last_name)),
                 birth_date)
QUALIFY group_size > 1
"""
REALIGN_STORED_MASTERS_SQL = f"""
WITH RECURSIVE {_CUSTOMER_CTES}, {_PRODUCT_CTES},
placed AS (
    SELECT 'customer' AS entity, customer_sk AS master_sk, source_customer_id AS old, survivor_id
    FROM master_customers LEFT JOIN customer_xwalk ON source_id = source_customer_id
    UNION ALL SELECT 'product', product_sk, source_product_id, survivor_id
    FROM master_products LEFT JOIN product_xwalk ON source_id = source_product_id)
SELECT entity, master_sk, old AS old_source_id, coalesce(survivor_id, old) AS new_source_id,
       CASE WHEN survivor_id IS NULL THEN master_sk
            ELSE first_value(master_sk) OVER (PARTITION BY entity, survivor_id
                                              ORDER BY old <> survivor_id, master_sk) END AS kept_sk
FROM placed
"""
