"""The standardization rules as DuckDB SQL expressions.

These mirror ``functions.text`` one for one, so each query can carry a
reference SQL statement of what it returns, runnable in DuckDB over the
same tables.  RE2 has no ``(?U)`` flag, so white space is spelled out as
the Unicode White_Space property plus U+001C..U+001F.
"""

from __future__ import annotations

# Unicode White_Space plus U+001C..U+001F, as the inside of an RE2 class.
WS = r"\t-\r\x{1c}-\x{20}\x{85}\p{Z}"


def strip_ws(x: str) -> str:
    return f"regexp_replace({x}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def is_blank(x: str) -> str:
    return f"({x} IS NULL OR {strip_ws(x)} = '')"


def clean_text(x: str) -> str:
    return f"NULLIF(trim(regexp_replace({x}, '[{WS}]+', ' ', 'g')), '')"


def digits_only(x: str) -> str:
    return f"NULLIF(regexp_replace({x}, '\\P{{Nd}}', '', 'g'), '')"


def digit_count(x: str) -> str:
    return f"length(regexp_replace({x}, '\\P{{Nd}}', '', 'g'))"


def repaired_email(x: str) -> str:
    return f"replace(lower({strip_ws(x)}), ' ', '')"


def email_ok(e: str) -> str:
    return (f"regexp_full_match({e}, '[^@{WS}]+@[^@{WS}]+\\.[^@{WS}]+')")


def clean_email(x: str) -> str:
    e = repaired_email(x)
    return f"CASE WHEN {email_ok(e)} THEN {e} END"


def normalize_name(x: str) -> str:
    t = f"lower({clean_text(x)})"
    particles = "('de', 'del', 'la', 'las', 'los', 'y')"
    word = (f"CASE WHEN i > 1 AND w IN {particles} THEN w "
            f"ELSE upper(w[1]) || w[2:] END")
    return (f"CASE WHEN {t} IS NULL THEN NULL ELSE array_to_string("
            f"list_transform(string_split({t}, ' '), lambda w, i: {word}), ' ') END")


def normalize_status(x: str) -> str:
    return (f"CASE WHEN upper({strip_ws(x)}) IN ('INACTIVO', 'I', '0', 'FALSE', 'NO') "
            f"THEN 'INACTIVO' ELSE 'ACTIVO' END")


def normalize_invoice_status(x: str) -> str:
    u = f"upper({clean_text(x)})"
    return (f"CASE WHEN {u} IN ('PAGADA', 'PENDIENTE', 'ANULADA', 'EMITIDA', 'VENCIDA') "
            f"THEN {u} ELSE 'EMITIDA' END")


def _date_tries(t: str) -> str:
    tries = [("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
             ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
             ("[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "%Y/%m/%d")]
    parts = [f"CASE WHEN regexp_full_match({t}, '{shape}') "
             f"THEN CAST(try_strptime({t}, '{fmt}') AS DATE) END" for shape, fmt in tries]
    return f"coalesce({', '.join(parts)})"


def parse_date(x: str) -> str:
    t = strip_ws(x)
    d = _date_tries(t)
    return (f"CASE WHEN lower({t}) IN ('', 'sin fecha', 'n/a', 'null') THEN NULL "
            f"WHEN year({d}) >= 1 THEN {d} END")


def fits_date_layout(x: str) -> str:
    t = f"trim({x}, ' ')"
    return f"coalesce(year({_date_tries(t)}) >= 1, false)"


def full_name(first: str, last: str) -> str:
    return f"(coalesce({first}, '') || ' ' || coalesce({last}, ''))"
