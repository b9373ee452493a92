"""Name keys and text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, plus the four ASCII separators that Python also treats as space.
SPACE = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` removes only U+0020)."""
    return F.regexp_replace(_col(c), f"^{SPACE}+|{SPACE}+$", "")


def collapse_space(c) -> Column:
    """Strip, then replace every inner run of white space with one space."""
    return F.regexp_replace(strip_space(c), f"{SPACE}+", " ")


def normalize_key(c) -> Column:
    """Zone-name key: stripped and upper-cased, inner spaces kept."""
    return F.upper(strip_space(c))


def collapsed_key(c) -> Column:
    """Zone-name key with inner white space collapsed as well."""
    return F.upper(collapse_space(c))


def name_key(c) -> Column:
    """Incident-name key: stripped, inner white space collapsed, lower-cased."""
    return F.lower(collapse_space(c))


def tokens(c) -> Column:
    """Maximal runs of Unicode letters or digits of the lower-cased text."""
    return F.filter(F.split(F.lower(_col(c)), r"[^\p{L}\p{N}]+"), lambda t: t != "")
