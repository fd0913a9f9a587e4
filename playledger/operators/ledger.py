"""The run ledger: one run per fetch, logged when it starts and when it ends.

A run's rows are appended to a log (``running`` first, then ``succeeded`` or
``failed``) and folded to the last row per run_id when read.  Run times are
those of the fetch the run loads (its first and last landed response), so a
replayed load records the same run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from playledger.operators.topk import top_k

RUN_COLUMNS = (
    "run_id", "pipeline_name", "listener_id", "fetch_id", "status", "extracted_count",
    "inserted_count", "error_message", "started_at", "finished_at",
)

RUNNING, SUCCEEDED, FAILED = "running", "succeeded", "failed"


def run_id(pipeline: str, key: Column) -> Column:
    return F.concat(F.lit(f"{pipeline}:"), key.cast("string"))


def run_rows(runs: DataFrame, status: Column, logged_at, seq: int) -> DataFrame:
    """Ledger rows for ``runs`` (run_id, pipeline_name, listener_id, fetch_id,
    extracted_count, inserted_count, error_message, started_at, finished_at)."""
    failed = status == F.lit(FAILED)
    return runs.select(
        "run_id", "pipeline_name", "listener_id", "fetch_id",
        status.alias("status"),
        F.when(~failed, F.col("extracted_count")).cast("long").alias("extracted_count"),
        F.when(~failed, F.col("inserted_count")).cast("long").alias("inserted_count"),
        F.when(failed, F.col("error_message")).alias("error_message"),
        "started_at", "finished_at",
        F.lit(logged_at).cast("timestamp").alias("logged_at"),
        F.lit(seq).alias("log_seq"),
    )


def started_rows(runs: DataFrame, logged_at) -> DataFrame:
    base = runs.select(
        "run_id", "pipeline_name", "listener_id", "fetch_id", "started_at",
        F.lit(None).cast("long").alias("extracted_count"),
        F.lit(None).cast("long").alias("inserted_count"),
        F.lit(None).cast("string").alias("error_message"),
        F.lit(None).cast("timestamp").alias("finished_at"),
    )
    return run_rows(base, F.lit(RUNNING), logged_at, 0)


def latest_runs(log: DataFrame) -> DataFrame:
    """Fold the ledger log to the last row per run_id."""
    w = Window.partitionBy("run_id").orderBy(F.col("logged_at").desc(), F.col("log_seq").desc())
    return log.withColumn("_n", F.row_number().over(w)).where("_n = 1").select(*RUN_COLUMNS)


def recent_runs(runs: DataFrame, k: int = 20) -> DataFrame:
    """The k runs with the latest start, ties to the greater run_id."""
    ranked = top_k(runs, [F.col("started_at").desc(), F.col("run_id").desc()], k)
    return ranked.select(
        "rank", "run_id", "pipeline_name", "status", "extracted_count", "inserted_count",
        "started_at", "finished_at", "error_message",
    )
