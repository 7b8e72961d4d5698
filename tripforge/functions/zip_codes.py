"""Normalizing postal zone codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable postal zone: ASCII digits, optionally followed by a dot and one or
# more zeros; group 1 is the digits before the dot. '\z' anchors at the very end,
# so a trailing newline does not match.
ZIP_PATTERN = r"^([0-9]+)(\.0+)?\z"


def normalize_zip(value: Column) -> Column:
    """Bare digit string of a postal zone, or NULL when the value is not one.

    The value is written as text first (integers in plain decimal, doubles in
    Spark's shortest form such as ``11247.0`` or ``1.2E7``), then plain spaces
    at both ends are removed. Leading zeros are kept, nothing is padded and no
    length is checked.
    """
    trimmed = F.trim(value.cast("string"))
    return F.nullif(F.regexp_extract(trimmed, ZIP_PATTERN, 1), F.lit(""))
