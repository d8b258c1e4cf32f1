"""JSON helpers for batch payloads.

Spark's JSON functions stop after the first value, so ``{"a":1} junk`` parses.
``json_root_kind`` therefore reads each text inside a larger document whose last
field must be reached.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A text is read whole, however deep its values or long its numbers.
UNLIMITED = dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1))
STRICT = UNLIMITED | {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_root_kind(text: Column) -> Column:
    """``object`` or ``array`` for a well-formed JSON document (RFC 8259).

    NULL for anything else: NULL, empty, truncated, trailing text, scalars.
    """
    def surrounded(before: str, after: str) -> Column:
        whole = F.concat(F.lit('{"v":' + before), text, F.lit(after + ',"end":1}'))
        return F.coalesce(F.from_json(whole, "end int", STRICT)["end"] == 1, F.lit(False))

    # Text that adds fields to the object breaks the array, and the other way round.
    complete = surrounded("", "") & surrounded("[", "]")
    first = F.regexp_extract(text, r"^[ \t\n\r]*([\[{])", 1)
    return F.when(complete & (first == "{"), "object").when(complete & (first == "["), "array")


def integer_from_text(text: Column) -> Column:
    """A JSON integer, or a string holding only an integer; else NULL."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))


def money_from_text(text: Column) -> Column:
    """A JSON number or numeric string as decimal(18,2), half away from zero."""
    return F.round(text.try_cast("decimal(38,18)"), 2).try_cast("decimal(18,2)")
