"""Text rules for location queries and city names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (spaces, tabs, line breaks, no-break spaces, ...).
_OUTER_WHITE_SPACE = r"(?U)^\s+|\s+$"


def strip_white_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept exactly."""
    return F.regexp_replace(col, _OUTER_WHITE_SPACE, "")


def blank_after_space_trim(col: Column) -> Column:
    """True when null or empty after removing leading and trailing U+0020 spaces only."""
    return F.coalesce(F.trim(col), F.lit("")) == ""


def city_key(col: Column) -> Column:
    """The join key of a city: lower case, nothing else folded (no trimming or normalisation)."""
    return F.lower(col)
