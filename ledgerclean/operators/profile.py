"""Profiling of raw customers: quality flags and duplicate review pairs.

These rules describe the *source* and deliberately differ from the
cleaning rules: trimming removes only U+0020 spaces, phones must be ASCII
digits, and documents must be exactly ten characters.

Candidate pairs come from an equi self-join on ``(kind, key)`` -- never a
join on an OR of conditions, which would plan a nested loop.  A key shared
by n customers yields n(n-1)/2 pairs by definition.  Its holders are dealt
into blocks, and each pair of blocks is joined on its own, so no task has to
make all pairs of a common key.  Where only the number of pairs is asked for,
it follows from the sizes of groups and no pair is made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerclean.functions import sqltext as S
from ledgerclean.functions import text as T
from ledgerclean.operators.checks import scalars
from ledgerclean.operators.positions import global_positions

EMAIL_SHAPE = "%_@_%._%"
MIN_PHONE_LENGTH = 10
DOCUMENT_LENGTH = 10

# Pair score weights and the similarity needed for the name bonus.
SCORE_DOCUMENT, SCORE_EMAIL, SCORE_PHONE, SCORE_NAME = 100, 50, 40, 20
NAME_BONUS_SIMILARITY = 3
PROBABLE_SCORE = 70
CLASS_EXACT = "DUPLICADO EXACTO"
CLASS_PROBABLE = "DUPLICADO PROBABLE"
CLASS_MANUAL = "REVISIÓN MANUAL"

KEY_KINDS = {"document": "doc_key", "email": "email_key", "phone": "phone_key"}  # columns of review_keys
PAIR_BLOCK = 1000  # holders of a key in a block: a block pair makes up to a million pairs


def _bad_email(email: Column) -> Column:
    t = F.trim(email)
    return (email.isNull() | (t == "") | email.contains(" ")
            | ~email.like(EMAIL_SHAPE))


def _bad_phone(phone: Column) -> Column:
    p = F.translate(phone, " -()+", "")
    return phone.isNull() | (F.length(p) < MIN_PHONE_LENGTH) | ~p.rlike(r"^[0-9]*\z")


def _bad_document(document: Column) -> Column:
    d = F.translate(F.trim(document), "- ", "")
    return document.isNull() | (F.length(d) != DOCUMENT_LENGTH)


def _bad_date(c: Column) -> Column:
    return c.isNull() | ~T.fits_date_layout(c)


FLAG_COLUMNS = ["bad_email", "bad_phone", "bad_document", "bad_birth_date",
                "bad_signup_date"]


def _flags() -> list[Column]:
    return [_bad_email(F.col("email")).alias("bad_email"),
            _bad_phone(F.col("phone")).alias("bad_phone"),
            _bad_document(F.col("document")).alias("bad_document"),
            _bad_date(F.col("birth_date")).alias("bad_birth_date"),
            _bad_date(F.col("signup_date")).alias("bad_signup_date")]


def raw_quality_flags(raw_customers: DataFrame) -> DataFrame:
    """Five source-side quality flags per raw customer."""
    return raw_customers.select("customer_id", *_flags())


def flagged_customers(raw_customers: DataFrame) -> DataFrame:
    """Customers with any flag, with their raw contacts, by id."""
    flags = raw_customers.select("customer_id", "document", "email", "phone", *_flags())
    any_flag = F.lit(False)
    for name in FLAG_COLUMNS:
        any_flag = any_flag | F.col(name)
    return (flags.where(any_flag)
            .select("customer_id", "document", "email", "phone", *FLAG_COLUMNS)
            .orderBy("customer_id"))


def review_keys(raw_customers: DataFrame) -> DataFrame:
    """Comparison keys of the review view: document, email, phone, name."""
    doc = F.translate(F.lower(F.trim("document")), " -.", "")
    email = F.replace(F.lower(F.trim("email")), F.lit(" "), F.lit(""))
    phone = F.translate(F.lower(F.trim("phone")), " -()+.", "")
    return raw_customers.select(
        "customer_id",
        F.nullif(doc, F.lit("")).alias("doc_key"),
        F.when((email != "") & email.like(EMAIL_SHAPE), email).alias("email_key"),
        F.when((F.length(phone) >= MIN_PHONE_LENGTH) & phone.rlike(r"^[0-9]+\z"),
               phone).alias("phone_key"),
        F.lower(F.trim(T.full_name("first_name", "last_name"))).alias("name_key"),
    )


def _held_keys(keys: DataFrame) -> DataFrame:
    """One row per customer and non-NULL document, email or phone key."""
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(key).alias("key"))
                      for kind, key in KEY_KINDS.items()])
    return keys.select("customer_id", F.inline(kinds)).where(F.col("key").isNotNull())


def duplicate_candidate_pairs(raw_customers: DataFrame, block_size: int = PAIR_BLOCK) -> DataFrame:
    """Pairs ``a < b`` sharing a review key of the same kind (not transitive).

    ``sound_a`` and ``sound_b`` are the Soundex codes of the names, made once
    for each customer and not for each pair.
    """
    names = raw_customers.select("customer_id", T.full_name("first_name", "last_name").alias("name")).distinct()
    held = _held_keys(review_keys(raw_customers)).distinct()
    shared = (held.groupBy("kind", "key").agg(F.count("*").alias("holders")).where("holders > 1")
              .select("kind", "key", F.ceil(F.col("holders") / block_size).alias("blocks")))
    # Holders carry all their shared keys.  So the two rows of a pair tell what
    # matches, and the pair is kept only where its first common key is joined.
    holders = held.join(shared, ["kind", "key"]).groupBy("customer_id").agg(
        F.collect_list(F.struct("kind", "key", "blocks")).alias("keys"),
        *[F.collect_list(F.when(F.col("kind") == kind, F.col("key"))).alias(kind) for kind in KEY_KINDS])
    dealt = (holders.join(names, "customer_id").withColumn("sound", T.soundex_code("name"))
             .select(F.struct("customer_id", "name", "sound", *KEY_KINDS).alias("who"), F.inline("keys"))
             .withColumn("block", F.pmod(F.xxhash64("who.customer_id"), "blocks")))

    def side(name: str, first: Column, last: Column, pair: list[str]) -> DataFrame:
        other = F.explode(F.sequence(first, last)).alias(pair[1])
        return dealt.select("kind", "key", F.col("block").alias(pair[0]), other, F.col("who").alias(name))

    # Every block meets itself and each later block once.
    one = side("one", F.col("block"), F.col("blocks") - 1, ["low", "high"])
    two = side("two", F.lit(0).cast("long"), F.col("block"), ["high", "low"])
    apart = (F.col("low") < F.col("high")) | (F.col("one.customer_id") < F.col("two.customer_id"))
    matches = {kind: F.arrays_overlap(f"one.{kind}", f"two.{kind}") for kind in KEY_KINDS}
    first_common = F.coalesce(*[
        F.when(match, F.struct(F.lit(kind), F.array_min(F.array_intersect(f"one.{kind}", f"two.{kind}"))))
        for kind, match in matches.items()])
    return (one.join(two, ["kind", "key", "low", "high"])
            .where(apart & (F.struct("kind", "key") == first_common))
            .select(F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b"),
                    *[match.alias(f"match_{kind}") for kind, match in matches.items()])
            .select(F.col("a.customer_id").alias("customer_id_a"), F.col("b.customer_id").alias("customer_id_b"),
                    F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"),
                    *[f"match_{kind}" for kind in KEY_KINDS],
                    F.col("a.sound").alias("sound_a"), F.col("b.sound").alias("sound_b")))


def likely_pair_count(raw_customers: DataFrame) -> DataFrame:
    """One row: how many candidate pairs are exact or probable duplicates.

    A pair is likely if it shares a document, or an email and also a phone or
    three positions of the names' Soundex codes.  Customers that agree in some
    keys form groups, and a group of n holds n(n-1)/2 pairs.  Adding and
    subtracting the groups of all combinations counts each likely pair once.
    """
    code = T.soundex_code("name_key")
    sounds = [f"sound_{place}" for place in range(1, 5)]
    keys = review_keys(raw_customers).select(
        "doc_key", "email_key", "phone_key",
        *[F.when(F.length(code) > 0, F.substring(code, place, 1)).alias(name)
          for place, name in enumerate(sounds, 1)])

    # Pairs that agree in three positions or more: all four are in every triple.
    similar = [([name for name in sounds if name != left_out], 1) for left_out in sounds] + [(sounds, -3)]
    both = [(["phone_key"], 1)] + similar + [(["phone_key", *names], -sign) for names, sign in similar]
    signs = {("doc_key",): 1}
    for names, sign in both:
        signs[("email_key", *names)] = sign
        signs[("doc_key", "email_key", *names)] = -sign
    columns = keys.columns
    counted = keys.groupingSets([[F.col(name) for name in names] for names in signs],
                                *[F.col(name) for name in columns]).agg(
        F.count("*").alias("n"), F.grouping_id().alias("left_out"))

    total = F.lit(0)
    for names, sign in signs.items():
        left_out = sum(1 << place for place, name in enumerate(reversed(columns)) if name not in names)
        filled = [F.col(name).isNotNull() for name in names]
        known = filled[0]
        for other in filled[1:]:
            known = known & other
        total = F.when((F.col("left_out") == left_out) & known, sign).otherwise(total)
    pairs = F.expr("n * (n - 1) div 2")
    return counted.agg(F.coalesce(F.sum(total * pairs), F.lit(0)).cast("long").alias("likely_duplicate_pairs"))


def name_similarity(pairs: DataFrame) -> DataFrame:
    """Add ``similarity``: Soundex positions (0-4) shared by the two names."""
    return pairs.withColumn(
        "similarity",
        T.soundex_agreement(F.col("sound_a"), F.col("sound_b")).cast("int"))


def score_duplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Score each pair from key matches and name similarity, and classify it."""
    scored = name_similarity(pairs)
    score = (F.when(F.col("match_document"), SCORE_DOCUMENT).otherwise(0)
             + F.when(F.col("match_email"), SCORE_EMAIL).otherwise(0)
             + F.when(F.col("match_phone"), SCORE_PHONE).otherwise(0)
             + F.when(F.col("similarity") >= NAME_BONUS_SIMILARITY, SCORE_NAME).otherwise(0))
    cls = (F.when(F.col("match_document"), F.lit(CLASS_EXACT))
           .when(F.col("score") >= PROBABLE_SCORE, F.lit(CLASS_PROBABLE))
           .otherwise(F.lit(CLASS_MANUAL)))
    return (scored.withColumn("score", score.cast("int")).withColumn("class", cls)
            .select("customer_id_a", "customer_id_b", "match_document", "match_email",
                    "match_phone", "similarity", "score", "class"))


def duplicate_review_queue(scored: DataFrame) -> DataFrame:
    """All scored pairs with a gapless 1-based position, best score first.

    ``global_positions`` returns its rows in order, so they are not sorted again.
    """
    ranked = global_positions(
        scored.select("customer_id_a", "customer_id_b", "score", "class"),
        [F.desc("score"), F.asc("customer_id_a"), F.asc("customer_id_b")], "position")
    return ranked.select(F.col("position").cast("long"), "customer_id_a",
                         "customer_id_b", "score", "class")


def quality_indicators(raw_customers: DataFrame, flagged: DataFrame, error_log: DataFrame) -> DataFrame:
    """One row of source quality indicators; pairs are counted without being made."""
    held = _held_keys(review_keys(raw_customers))
    shared = held.groupBy("kind", "key").agg(F.count("*").alias("holders")).where("holders > 1")
    parts = [
        raw_customers.agg(F.count(F.lit(1)).alias("customers")),
        flagged.agg(F.count(F.lit(1)).alias("flagged_customers")),
        likely_pair_count(raw_customers),
        held.join(shared, ["kind", "key"], "left_semi")
            .agg(F.count_distinct("customer_id").alias("customers_in_pairs")),
        error_log.agg(F.count(F.lit(1)).alias("ingest_errors")),
    ]
    return scalars(raw_customers.sparkSession, parts)


# Reference SQL (DuckDB, raw tables as views).

def _bad_date_sql(x: str) -> str:
    return f"({x} IS NULL OR NOT {S.fits_date_layout(x)})"


RAW_QUALITY_FLAGS_SQL = f"""
SELECT customer_id,
       (email IS NULL OR trim(email, ' ') = '' OR email LIKE '% %'
        OR NOT email LIKE '{EMAIL_SHAPE}') AS bad_email,
       (phone IS NULL OR length(translate(phone, ' -()+', '')) < {MIN_PHONE_LENGTH}
        OR NOT regexp_full_match(translate(phone, ' -()+', ''), '[0-9]*')) AS bad_phone,
       (document IS NULL
        OR length(translate(trim(document, ' '), '- ', '')) <> {DOCUMENT_LENGTH}) AS bad_document,
       {_bad_date_sql('birth_date')} AS bad_birth_date,
       {_bad_date_sql('signup_date')} AS bad_signup_date
FROM raw_customers
"""

FLAGGED_CUSTOMERS_SQL = f"""
SELECT f.customer_id, c.document, c.email, c.phone, bad_email, bad_phone, bad_document,
       bad_birth_date, bad_signup_date
FROM ({RAW_QUALITY_FLAGS_SQL}) f JOIN raw_customers c USING (customer_id)
WHERE bad_email OR bad_phone OR bad_document OR bad_birth_date OR bad_signup_date
ORDER BY f.customer_id
"""

REVIEW_KEYS_SQL = f"""
SELECT customer_id,
       NULLIF(translate(lower(trim(document, ' ')), ' -.', ''), '') AS doc_key,
       CASE WHEN replace(lower(trim(email, ' ')), ' ', '') <> ''
             AND replace(lower(trim(email, ' ')), ' ', '') LIKE '{EMAIL_SHAPE}'
            THEN replace(lower(trim(email, ' ')), ' ', '') END AS email_key,
       CASE WHEN length(translate(lower(trim(phone, ' ')), ' -()+.', '')) >= {MIN_PHONE_LENGTH}
             AND regexp_full_match(translate(lower(trim(phone, ' ')), ' -()+.', ''), '[0-9]+')
            THEN translate(lower(trim(phone, ' ')), ' -()+.', '') END AS phone_key,
       lower(trim({S.full_name('first_name', 'last_name')}, ' ')) AS name_key
FROM raw_customers
"""

DUPLICATE_CANDIDATE_PAIRS_SQL = f"""
WITH k AS ({REVIEW_KEYS_SQL}),
stacked AS (
    SELECT customer_id, 'document' AS kind, doc_key AS key FROM k WHERE doc_key IS NOT NULL
    UNION ALL SELECT customer_id, 'email', email_key FROM k WHERE email_key IS NOT NULL
    UNION ALL SELECT customer_id, 'phone', phone_key FROM k WHERE phone_key IS NOT NULL),
pairs AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
           bool_or(a.kind = 'document') AS match_document,
           bool_or(a.kind = 'email') AS match_email,
           bool_or(a.kind = 'phone') AS match_phone
    FROM stacked a JOIN stacked b ON a.kind = b.kind AND a.key = b.key
         AND a.customer_id < b.customer_id
    GROUP BY ALL)
SELECT p.customer_id_a, p.customer_id_b,
       {S.full_name('ca.first_name', 'ca.last_name')} AS name_a,
       {S.full_name('cb.first_name', 'cb.last_name')} AS name_b,
       match_document, match_email, match_phone
FROM pairs p JOIN raw_customers ca ON ca.customer_id = p.customer_id_a
     JOIN raw_customers cb ON cb.customer_id = p.customer_id_b
"""
