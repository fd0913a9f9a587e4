"""Streaming loads over landing folders of Parquet files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playledger.plans import loads
from playledger.sinks import schemas
from playledger.sinks.warehouse import Warehouse

PLAY_PAGES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("listener_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
])
SCROBBLE_PAGES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("listener_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
EXPORT_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("listener_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])
EXPORT_ARCHIVES_SCHEMA = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("listener_id", T.LongType()),
    T.StructField("archive_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
])


def landing_stream(spark: SparkSession, folder: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """A file-source stream of the Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


_STOP_MARK = "playledger-stop-after-batches"


class StopAfterBatches(RuntimeError):
    """Raised inside a micro-batch to stop the stream before it is handled."""


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                        name: str, max_batches: int | None = None) -> int:
    """Run ``handle`` on every available micro-batch, then stop.

    With ``max_batches`` the stream stops once that many micro-batches were
    handled: the next one raises before doing anything, so its offsets are
    never committed and a restart picks it up (as after a crash).  Returns
    the number of micro-batches handled in this run.
    """
    handled = []

    def each(batch: DataFrame, batch_id: int) -> None:
        if max_batches is not None and len(handled) >= max_batches:
            raise StopAfterBatches(_STOP_MARK)
        handle(batch, batch_id)
        handled.append(batch_id)

    query = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        if _STOP_MARK not in str(exc):
            raise
    return len(handled)


def stream_recent_plays(spark: SparkSession, landing: str, warehouse: Warehouse, checkpoint: str,
                        max_files_per_trigger: int | None = None, glob: str | None = None,
                        max_batches: int | None = None) -> int:
    """Load landed recent-play responses as they arrive (archive, raw, cursors, runs)."""
    stream = landing_stream(spark, landing, PLAY_PAGES_SCHEMA, max_files_per_trigger, glob)
    return run_until_caught_up(
        stream, lambda batch, _: loads.ingest_recent_plays(warehouse, batch), checkpoint, "recent_plays",
        max_batches,
    )


def stream_scrobbles(spark: SparkSession, landing: str, warehouse: Warehouse, checkpoint: str,
                     max_files_per_trigger: int | None = None, glob: str | None = None,
                     max_batches: int | None = None) -> int:
    """Load landed scrobble pages as they arrive; cursors wait for complete fetches."""
    stream = landing_stream(spark, landing, SCROBBLE_PAGES_SCHEMA, max_files_per_trigger, glob)
    return run_until_caught_up(
        stream, lambda batch, _: loads.ingest_scrobbles(warehouse, batch), checkpoint, "scrobbles", max_batches,
    )


def stream_export_files(spark: SparkSession, files_landing: str, archives_landing: str, warehouse: Warehouse,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        files_glob: str | None = None, archives_glob: str | None = None,
                        max_batches: int | None = None) -> int:
    """Import landed export files and archives as they arrive.

    Loose files and archives are two file streams with their own progress;
    each micro-batch is one import run with its rejects and per-file counts.
    """
    no_archives = spark.createDataFrame([], EXPORT_ARCHIVES_SCHEMA)
    no_files = spark.createDataFrame([], EXPORT_FILES_SCHEMA)
    handled = run_until_caught_up(
        landing_stream(spark, files_landing, EXPORT_FILES_SCHEMA, max_files_per_trigger, files_glob),
        lambda batch, i: loads.import_streaming_history(
            warehouse, batch, no_archives, run_label=f"{loads.EXPORT_PIPELINE}:files:{i}"),
        f"{checkpoint}/files", "export_files", max_batches,
    )
    handled += run_until_caught_up(
        landing_stream(spark, archives_landing, EXPORT_ARCHIVES_SCHEMA, max_files_per_trigger, archives_glob),
        lambda batch, i: loads.import_streaming_history(
            warehouse, no_files, batch, run_label=f"{loads.EXPORT_PIPELINE}:archives:{i}"),
        f"{checkpoint}/archives", "export_archives", max_batches,
    )
    return handled


def stream_listening_mart(spark: SparkSession, warehouse: Warehouse, checkpoint: str,
                          max_files_per_trigger: int | None = None, max_batches: int | None = None) -> int:
    """Flatten raw plays into the mart as the raw table grows, each play once."""
    schema = schemas.table_schema("raw_recently_played")
    stream = landing_stream(spark, warehouse.path("raw_recently_played"), schema, max_files_per_trigger)
    return run_until_caught_up(
        stream, lambda batch, _: loads.build_listening_mart(warehouse, raw=batch), checkpoint, "listening_mart",
        max_batches,
    )
