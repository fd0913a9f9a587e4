"""A folder of append-only Parquet tables.

Plain Parquet has no MERGE, DELETE or keys, so every table here only grows:
event tables take rows whose key is absent (an anti join against the target),
and mutable state (cursors, settings, the artist dimension, the run ledger)
is a log folded to its latest row per key when read.  Event tables are
partitioned by the UTC month of the event, and every event key contains the
event time, so the anti join reads only the partitions a batch touches.
Months rather than days keep a batch that spans years of history (exports
reach back a decade) from writing thousands of tiny files.
Spark's file commit protocol makes each append all-or-nothing, so a failed
or retried job never leaves a half-written batch behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playledger.sinks import schemas


def in_partitions(column: str, values: list | None) -> Column:
    """Whether a row lies in one of these partitions; events without a time have a null one."""
    known = [value for value in values or [] if value is not None]
    found = F.col(column).isin(known) if known else F.lit(False)
    return found | F.col(column).isNull() if None in (values or []) else found


class Warehouse:
    """Named append-only tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._staged: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema(self, name: str) -> T.StructType:
        return schemas.table_schema(name)

    def read(self, name: str) -> DataFrame:
        """The table, or an empty frame of its schema when nothing was written."""
        schema = self.schema(name)
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                # The filter tells the planner that there are no rows, so it drops joins with them.
                return self.spark.createDataFrame([], schema).where(F.lit(False))
            raise

    def append(self, name: str, df: DataFrame) -> None:
        schema = self.schema(name)
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        parts = schemas.PARTITIONS.get(name)
        if parts:
            # Rows of a day or month meet in few files, but adaptive execution
            # splits a value that is too large for one writer task.
            out = out.hint("rebalance", *[F.col(p) for p in parts])
        writer = out.write.mode("append").option("compression", "zstd")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self.path(name))

    def partition_values(self, df: DataFrame, column: str) -> list:
        """Distinct values of a partition column in ``df`` (months: a bounded set)."""
        return [r[0] for r in df.select(column).distinct().collect()]

    def existing_keys(self, name: str, keys: Sequence[str], date_column: str | None, dates: list | None) -> DataFrame:
        """Keys already in the table, reading only the given date partitions."""
        table = self.read(name)
        if date_column is not None:
            table = table.where(in_partitions(date_column, dates))
        return table.select(*keys)

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` once to a fresh staging folder and read it back.

        Cuts the lineage (later actions re-read Parquet instead of re-running
        the parse) and survives executor loss, unlike a cached frame.
        """
        path = f"{self.root}/_staging/{label}-{uuid.uuid4().hex}"
        self._staged.append(path)
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    @contextmanager
    def staging(self) -> Iterator[None]:
        """Remove, at the end, the staging folders written inside this block."""
        before = len(self._staged)
        try:
            yield
        finally:
            for path in self._staged[before:]:
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            del self._staged[before:]

    def insert_absent(self, name: str, batch: DataFrame, keys: Sequence[str],
                      date_column: str | None = "event_month", stage: bool = True,
                      count: bool = True, announce: Callable[[list | None], None] | None = None) -> InsertResult:
        """Append the rows of ``batch`` whose key is not yet in the table.

        ``batch`` must hold one row per key.  It is staged first so that the
        date list, the anti join and the append see the same rows.  When the
        table is partitioned by ``date_column`` (a date every key
        determines), only the partitions the batch touches are read.  New
        rows are counted over the staged batch before the append, while the
        target still holds only the old rows.

        ``stage=False`` suits batches that are cheap to recompute and
        deterministic (e.g. copies of landed rows); ``count=False`` skips the
        count (``inserted`` is then -1).  Keys are compared null-safely.
        ``announce`` is told the partitions just before rows are appended.
        """
        staged = self.stage(batch, name) if stage else batch
        dates = self.partition_values(staged, date_column) if date_column else None
        existing = self.existing_keys(name, keys, date_column, dates)
        known = existing.toDF(*[f"known_{key}" for key in keys])
        fresh = staged.join(known, reduce(and_, [F.col(key).eqNullSafe(F.col(f"known_{key}")) for key in keys]), "left_anti")
        inserted = fresh.count() if count else -1
        if inserted:
            if announce:
                announce(dates)
            self.append(name, fresh)
        return InsertResult(inserted, dates, staged)

    def insert_first(self, name: str, rows: DataFrame, row_id: Sequence[str], keys: Sequence[str], order: Sequence[str],
                     announce: Callable[[list | None], None] | None = None) -> InsertResult:
        """Append, for each key not yet in the table, the first of its ``rows`` by ``order``.

        Only keys are shuffled and staged to choose the rows.  ``row_id`` names
        columns that tell all rows apart and stay the same when ``rows`` are
        computed again, as they are for the append.  The shorter list, of rows
        to keep or to leave out, then meets the whole rows; while it is small,
        these are not shuffled to meet it.
        """
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        ranked = self.stage(rows.select(*row_id, *keys, "event_month", *[c for c in order if c not in row_id]).withColumn("place", place)
                            .select(*row_id, *keys, "event_month", "place"), f"{name}-keys")
        first, later = ranked.where("place = 1"), ranked.where("place > 1").select(*row_id)
        dates = self.partition_values(first, "event_month")
        known = self.existing_keys(name, keys, "event_month", dates).toDF(*[f"known_{key}" for key in keys])
        same = reduce(and_, [F.col(key).eqNullSafe(F.col(f"known_{key}")) for key in keys])
        fresh = self.stage(first.join(known, same, "left_anti").select(*row_id), f"{name}-fresh")
        inserted = fresh.count()
        if inserted:
            if announce:
                announce(dates)
            if inserted * 2 < ranked.count():
                chosen = rows.join(fresh, list(row_id), "left_semi")
            else:
                left_out = later.unionByName(first.join(known, same, "left_semi").select(*row_id))
                chosen = rows.join(self.stage(left_out, f"{name}-left-out"), list(row_id), "left_anti")
            self.append(name, chosen)
        return InsertResult(inserted, dates, ranked)


@dataclass
class InsertResult:
    """Outcome of an insert: rows appended, dates touched, the staged batch or its keys."""

    inserted: int
    dates: list | None
    staged: DataFrame
