"""Label-cleaning column expressions.

All of them are built-in string functions, so they run inside whole-stage
codegen. Only spaces count as padding, as in SQL ``trim``; inner runs of any
white space collapse to one space. ``\\p{L}``-style classes are used where
letters matter, because ``\\w`` matches no Cyrillic letter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Settlement-kind prefixes of locality names, written after the ё -> е rule,
# longest first so that "поселок городского типа" wins over "поселок".
SETTLEMENT_PREFIXES = (
    "поселок городского типа",
    "городской поселок",
    "коттеджный поселок",
    "поселок",
    "деревня",
    "село",
)

SETTLEMENT_PREFIX_PATTERN = "^(" + "|".join(SETTLEMENT_PREFIXES) + ") "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squish(c: Column | str) -> Column:
    """Trim spaces at both ends and collapse inner white space to one space."""
    return F.regexp_replace(F.trim(_col(c)), r"\s+", " ")


def norm_label(c: Column | str) -> Column:
    """Trimmed, space-collapsed, lower-cased label (NULL stays NULL)."""
    return F.lower(squish(c))


def norm_name(c: Column | str) -> Column:
    """Trimmed and lower-cased name without collapsing inner spaces."""
    return F.lower(F.trim(_col(c)))


def yo_to_ye(c: Column | str) -> Column:
    """Replace the letter ё by е, as Russian spelling commonly does."""
    return F.translate(_col(c), "ёЁ", "еЕ")


def locality_key(c: Column | str) -> Column:
    """Normalised locality: squished, lower case, ё -> е, settlement kind removed."""
    return F.regexp_replace(yo_to_ye(norm_label(c)), SETTLEMENT_PREFIX_PATTERN, "")


def contains_ci(c: Column | str, needle: str) -> Column:
    """Case-insensitive substring test; NULL input gives false."""
    return F.coalesce(F.lower(_col(c)).contains(needle.lower()), F.lit(False))


def missing_text(c: Column | str) -> Column:
    """True when a string is NULL or blank after trimming."""
    return _col(c).isNull() | (F.trim(_col(c)) == "")
