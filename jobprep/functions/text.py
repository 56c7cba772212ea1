"""Text column expressions: Unicode stripping, url segments, tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (Java regex; (?U) makes \s Unicode-aware).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode(c: Column) -> Column:
    """Python-style ``str.strip()``: remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def query_from_url(url: Column) -> Column:
    """The url segment after 'specialization/' up to '/', '?' or the end; null when absent or empty."""
    return F.nullif(F.regexp_extract(url, r"specialization/([^/?]*)", 1), F.lit(""))


def last_segment_after(c: Column, sep: str = "_") -> Column:
    """Everything after the last ``sep`` (the whole text when there is none)."""
    return F.substring_index(c, sep, -1)
