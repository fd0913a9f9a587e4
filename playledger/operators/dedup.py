"""Keyed de-duplication that keeps the first row in an explicit order.

``dropDuplicates`` keeps an arbitrary row; loads need the first arrival, so
rows are ranked inside each key with ``row_number``.  The filter on rank 1 is
planned as a window group limit, which also trims duplicates before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first by ``order`` (ascending columns unless given)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_arrival_rank", F.row_number().over(w)).where("_arrival_rank = 1").drop("_arrival_rank")
