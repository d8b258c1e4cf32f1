"""Column -> Column standardization functions.

All of them are built from Spark's native expressions, so they stay inside
whole-stage code generation and never leave the JVM.

White space is Unicode-aware: ``WS`` is the Unicode White_Space property
plus the information separators U+001C..U+001F, which Spark's ``trim``
and plain ``\\s`` would miss.  The set is spelled out, so trimming is a
plain ``btrim`` and collapsing a simple character class.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: the Unicode White_Space code points plus the information
# separators U+001C..U+001F, as ranges (29 code points).
WS_RANGES = [(0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
             (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F),
             (0x3000, 0x3000)]
WS_CHARS = "".join(chr(c) for first, last in WS_RANGES for c in range(first, last + 1))
WS = "[" + "".join(f"\\x{{{first:x}}}-\\x{{{last:x}}}" for first, last in WS_RANGES) + "]"
# Runs to collapse: all but a single ordinary space.  Most characters are
# visible ASCII, which one look rules out.
WS_RUN = f"(?![!-~])(?: {WS}+|(?! ){WS}+)"
# A character outside printable ASCII and most letters, as all white space but the space is.
UNUSUAL = r"[^ -~\x{a1}-\x{167f}]"

# Lower-case name particles that stay lower case after the first word.
NAME_PARTICLES = ["de", "del", "la", "las", "los", "y"]

# Status words that mean inactive; everything else is active.
INACTIVE_WORDS = ["INACTIVO", "I", "0", "FALSE", "NO"]
ACTIVE, INACTIVE = "ACTIVO", "INACTIVO"

# Invoice statuses kept as they are; anything else becomes the default.
INVOICE_STATUSES = ["PAGADA", "PENDIENTE", "ANULADA", "EMITIDA", "VENCIDA"]
DEFAULT_INVOICE_STATUS = "EMITIDA"

# Accepted date layouts, tried in this order: (shape, Spark pattern).
DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
]

# Layouts other than year-month-day, and how to turn them into it.  Only one
# half matches; the groups of the other are empty.
OTHER_DATES = (r"^(?:([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})|([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}))$",
               "$3$4-$2$5-$1$6")
ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+$"
# The same for visible ASCII, which has no white space to look for.
ASCII_EMAIL = r"^[!-?A-~]+@[!-?A-~]+\.[!-?A-~]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space (``WS``) from both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def is_blank(c: Column | str) -> Column:
    """NULL, empty or only white space."""
    return _col(c).isNull() | (strip_ws(c) == "")


def clean_text(c: Column | str) -> Column:
    """Collapse each white-space run to one space, trim, empty -> NULL.

    Most texts have no run inside, which is seen faster than they are rewritten.
    """
    text = F.trim(_col(c))
    collapsed = F.when(text.contains("  ") | text.rlike(UNUSUAL),
                       F.trim(F.regexp_replace(text, WS_RUN, " "))).otherwise(text)
    return F.nullif(collapsed, F.lit(""))


def normalize_name(c: Column | str) -> Column:
    """Clean, lower-case, then capitalize each space-separated word.

    Particles (``de del la las los y``) stay lower case unless they are the
    first word.  Only a space starts a word, so ``ruiz-tagle`` gives
    ``Ruiz-tagle`` and ``o'brien`` gives ``O'brien``.  Accents are kept.

    ``initcap`` capitalizes only after a space, so the space before each
    non-initial particle is swapped for a marker first and restored after.
    """
    words = "|".join(NAME_PARTICLES)
    marked = F.regexp_replace(F.lower(clean_text(c)), f" ({words})(?= |$)", "\u0000$1")
    return F.replace(F.initcap(marked), F.lit("\u0000"), F.lit(" "))


def digits_only(c: Column | str) -> Column:
    """Keep the Unicode decimal digits as they are; none left -> NULL."""
    return F.nullif(F.regexp_replace(_col(c), r"\P{Nd}+", ""), F.lit(""))


def digit_count(c: Column | str) -> Column:
    """Number of Unicode decimal digits."""
    return F.length(F.regexp_replace(_col(c), r"\P{Nd}+", ""))


def repaired_email(c: Column | str) -> Column:
    """Trimmed, lower-cased email with ordinary spaces deleted."""
    return F.replace(F.lower(strip_ws(c)), F.lit(" "), F.lit(""))


def is_email(c: Column | str) -> Column:
    """The shape ``x@y.z`` without white space.

    White space is looked for on its own: a pattern that excludes it in each
    part takes ten times as long.
    """
    return _col(c).rlike(ASCII_EMAIL) | (_col(c).rlike(EMAIL_PATTERN) & ~_col(c).rlike(WS))


def clean_email(c: Column | str) -> Column:
    """Repaired email, or NULL unless it has the shape ``x@y.z``."""
    e = repaired_email(c)
    return F.when(is_email(e), e)


def normalize_status(c: Column | str) -> Column:
    """``INACTIVO`` for the inactive words, otherwise (NULL too) ``ACTIVO``."""
    u = F.upper(strip_ws(c))
    return F.when(u.isin(INACTIVE_WORDS), F.lit(INACTIVE)).otherwise(F.lit(ACTIVE))


def normalize_invoice_status(c: Column | str) -> Column:
    """Known invoice statuses upper-cased; anything else is the default."""
    u = F.upper(clean_text(c))
    return F.when(u.isin(INVOICE_STATUSES), u).otherwise(F.lit(DEFAULT_INVOICE_STATUS))


def parse_date(c: Column | str) -> Column:
    """First layout of ``DATE_LAYOUTS`` giving a real date, else NULL.

    The year must have exactly four digits and be at least 1; ``sin fecha``,
    ``n/a``, ``null`` and blanks give NULL.  Every layout is brought into the
    order of a cast, which is many times faster than parsing by a pattern.
    """
    text = F.regexp_replace(strip_ws(c), *OTHER_DATES)
    return F.regexp_substr(text, F.lit(ISO_DATE)).try_cast("date")


def fits_date_layout(c: Column | str) -> Column:
    """True when the text (U+0020-trimmed) is a real date in a known layout."""
    t = F.trim(_col(c))
    tries = [F.when(t.rlike(shape), F.try_to_date(t, fmt))
             for shape, fmt in DATE_LAYOUTS]
    parsed = F.coalesce(*tries)
    return F.coalesce(F.year(parsed) >= 1, F.lit(False))


def _letter_folding() -> tuple[str, str]:
    """Characters whose canonical decomposition is one letter a-z plus marks.

    Built by rule from the Unicode database, so ``translate`` can strip
    accents in the JVM.
    """
    src, dst = [], []
    for cp in range(0x80, 0x2000):
        ch = chr(cp)
        base = "".join(x for x in unicodedata.normalize("NFD", ch)
                       if not unicodedata.combining(x))
        if len(base) == 1 and "a" <= base <= "z":
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _letter_folding()


def fold_to_letters(c: Column | str) -> Column:
    """Lower-case, remove accents and keep only the letters a to z."""
    folded = F.translate(F.lower(_col(c)), _FOLD_FROM, _FOLD_TO)
    return F.regexp_replace(folded, "[^a-z]", "")


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name, with a NULL part taken as empty."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "),
                    F.coalesce(_col(last), F.lit("")))


def soundex_code(c: Column | str) -> Column:
    """Four-character American Soundex of the folded letters; '' if none."""
    return F.soundex(fold_to_letters(c))


def soundex_agreement(a: Column, b: Column) -> Column:
    """Positions (0 to 4) where two Soundex codes agree; empty scores 0."""
    same = [F.when(F.substring(a, i, 1) == F.substring(b, i, 1), 1).otherwise(0)
            for i in range(1, 5)]
    total = same[0] + same[1] + same[2] + same[3]
    return F.when((F.length(a) == 0) | (F.length(b) == 0), F.lit(0)).otherwise(total)


def decimal_text(c: Column | str) -> Column:
    """A decimal as plain text (``0.00``, ``112.50``)."""
    return _col(c).cast("string")
