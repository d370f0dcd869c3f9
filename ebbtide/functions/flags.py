"""Threshold indicator expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def threshold_flag(c: str | Column, threshold: float) -> Column:
    """1 when the value is at least ``threshold``, else 0; NULL and NaN give 0."""
    x = (F.col(c) if isinstance(c, str) else c).cast("double")
    return F.when(~F.isnan(x) & (x >= F.lit(float(threshold))), F.lit(1)).otherwise(
        F.lit(0)).cast("int")
