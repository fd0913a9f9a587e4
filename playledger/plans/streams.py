"""Streaming loads run over a folder of landed tables.

The landed table itself is the landing folder's content: each stream reads
it with the file source (one micro-batch per file), processes everything
available, and stops.  Results are the tables the streams leave behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.plans import loads
from playledger.plans.jobs import fresh_warehouse
from playledger.sources import landed
from playledger.streaming import streams


def landing_of(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str | None]:
    """(folder, file-name filter) to stream one landed table from.

    A table stored as a folder of files is streamed as that folder; a table
    stored as one file is streamed from its parent folder, filtered to it.
    """
    path = landed.landed_path(source_dir, name)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return source_dir, f"{name}.parquet"
    return path, None


def stream_recent_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "stream-plays")
    folder, glob = landing_of(spark, source_dir, landed.PLAY_PAGES)
    streams.stream_recent_plays(spark, folder, wh, wh.path("_checkpoints/recent_plays"), glob=glob)
    return loads.raw_plays_table(wh)


def stream_scrobbles(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "stream-scrobbles")
    folder, glob = landing_of(spark, source_dir, landed.SCROBBLE_PAGES)
    streams.stream_scrobbles(spark, folder, wh, wh.path("_checkpoints/scrobbles"), glob=glob)
    return loads.raw_scrobbles_table(wh)


def stream_export_files(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "stream-exports")
    files, files_glob = landing_of(spark, source_dir, landed.EXPORT_FILES)
    archives, archives_glob = landing_of(spark, source_dir, landed.EXPORT_ARCHIVES)
    streams.stream_export_files(spark, files, archives, wh, wh.path("_checkpoints/exports"),
                                files_glob=files_glob, archives_glob=archives_glob)
    return loads.export_history_table(wh)


def stream_listening_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "stream-mart")
    folder, glob = landing_of(spark, source_dir, landed.PLAY_PAGES)
    streams.stream_recent_plays(spark, folder, wh, wh.path("_checkpoints/recent_plays"), glob=glob)
    streams.stream_listening_mart(spark, wh, wh.path("_checkpoints/mart"))
    return loads.mart_table(wh).drop("event_month")
