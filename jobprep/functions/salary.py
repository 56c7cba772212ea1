"""Salary column expressions.

Three midpoint rules are in use for a salary range ``(lo, hi)``:

* default: the mean of both bounds, else the one present; zero is a value;
* ``zero_is_missing``: the same after turning zero bounds into null;
* ``require_both``: null unless both bounds are present (tested before zeros are
  removed); then zeros are dropped and the remaining bounds averaged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def midpoint(lo, hi, zero_is_missing: bool = False, require_both: bool = False) -> Column:
    """Midpoint of a salary range as a double column."""
    lo_d = _col(lo).cast("double")
    hi_d = _col(hi).cast("double")
    lo_v, hi_v = lo_d, hi_d
    if zero_is_missing or require_both:
        lo_v = F.when(lo_d != 0, lo_d)
        hi_v = F.when(hi_d != 0, hi_d)
    mid = F.coalesce((lo_v + hi_v) / 2, lo_v, hi_v)
    if require_both:
        mid = F.when(lo_d.isNotNull() & hi_d.isNotNull(), mid)
    return mid


def struct_bounds(struct_col: str = "salary") -> tuple[Column, Column]:
    """The ``from`` and ``to`` fields of a salary struct (null when the struct is null)."""
    s = F.col(struct_col)
    return s.getField("from"), s.getField("to")


def default_midpoint(struct_col: str = "salary") -> Column:
    """Default midpoint of a salary struct: zero counts as a value."""
    lo, hi = struct_bounds(struct_col)
    return midpoint(lo, hi)


def nonzero_midpoint(struct_col: str = "salary") -> Column:
    """Midpoint of a salary struct with zero bounds treated as missing."""
    lo, hi = struct_bounds(struct_col)
    return midpoint(lo, hi, zero_is_missing=True)


def both_bounds_midpoint(struct_col: str = "salary") -> Column:
    """Midpoint that needs both bounds present, with zeros then treated as missing."""
    lo, hi = struct_bounds(struct_col)
    return midpoint(lo, hi, require_both=True)
