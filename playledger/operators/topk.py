"""Top-k with a total order and a 1-based rank.

Global top-k sorts inside each partition and merges only k rows per partition
(``TakeOrderedAndProject``); the rank is then numbered over those k rows.
Per-group top-k ranks within each group and keeps rank <= k, which Spark plans
as a window group limit that also trims rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows by ``order`` (per ``by`` group), with ``rank``."""
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
