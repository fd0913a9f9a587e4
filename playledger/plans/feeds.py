"""Feed queries: scans, normalisation and keys over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators import artists as artist_ops
from playledger.operators import cursors as cur
from playledger.operators import exports as export_ops
from playledger.operators import plays as play_ops
from playledger.operators import scrobbles as scrob_ops
from playledger.plans import loads
from playledger.plans.datasets import ListeningSources
from playledger.plans.jobs import fresh_warehouse
from playledger.sources import artists as artist_src
from playledger.sources import exports as export_src
from playledger.sources import plays as play_src
from playledger.sources import scrobbles as scrob_src


def scan_play_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return play_src.scan_play_pages(ListeningSources(spark, source_dir).play_pages)


def scan_scrobble_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return scrob_src.scan_scrobble_pages(ListeningSources(spark, source_dir).scrobble_pages)


def scan_export_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return export_src.scan_export_files(ListeningSources(spark, source_dir).export_files)


def scan_export_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    return export_src.scan_export_archives(ListeningSources(spark, source_dir).export_archives)


def scan_artist_info(spark: SparkSession, source_dir: str) -> DataFrame:
    return artist_src.scan_artist_info(ListeningSources(spark, source_dir).artist_lookups)


def _scrobble_items(spark: SparkSession, source_dir: str) -> DataFrame:
    pages = scrob_src.distinct_scrobble_pages(ListeningSources(spark, source_dir).scrobble_pages)
    return scrob_src.explode_scrobble_items(pages)


def normalize_scrobbles(spark: SparkSession, source_dir: str) -> DataFrame:
    return scrob_ops.normalize_scrobbles(_scrobble_items(spark, source_dir)).select(*scrob_ops.NORMALIZED_COLUMNS)


def key_scrobbles(spark: SparkSession, source_dir: str) -> DataFrame:
    normalized = scrob_ops.normalize_scrobbles(_scrobble_items(spark, source_dir))
    return scrob_ops.key_scrobbles(normalized).select(*scrob_ops.KEY_COLUMNS)


def export_elements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Object elements of all music files and archive members, with variants."""
    s = ListeningSources(spark, source_dir)
    docs = export_src.export_documents(s.export_files, s.export_archives)
    return export_src.explode_objects(docs, ["listener_id", "source_file", "uploaded_at"])


def normalize_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return export_ops.normalize_export(export_elements(spark, source_dir)).select(*export_ops.NORMALIZED_COLUMNS)


def key_export(spark: SparkSession, source_dir: str) -> DataFrame:
    normalized = export_ops.normalize_export(export_elements(spark, source_dir))
    return export_ops.key_export(normalized).select(*export_ops.KEY_COLUMNS)


def extract_artist_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    lookups = ListeningSources(spark, source_dir).artist_lookups
    return artist_ops.extract_artist_tags(lookups).select(*artist_ops.TAG_COLUMNS)


def mart_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine table after the mart is built from every landed play."""
    wh = fresh_warehouse(spark, "mart-rejects")
    loads.ingest_recent_plays(wh, ListeningSources(spark, source_dir).play_pages)
    loads.build_listening_mart(wh)
    return loads.mart_rejects_table(wh)


def pending_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return artist_ops.pending_artists(play_ops.credited_by_items(play_src.explode_play_items(s.play_pages)), s.artist_lookups)


def complete_fetches(spark: SparkSession, source_dir: str) -> DataFrame:
    return cur.complete_fetches(ListeningSources(spark, source_dir).scrobble_pages)


def advance_watermarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored cursors after loading every landed response: plays and complete scrobble fetches."""
    s = ListeningSources(spark, source_dir)
    wh = fresh_warehouse(spark, "cursors")
    loads.ingest_recent_plays(wh, s.play_pages)
    loads.ingest_scrobbles(wh, s.scrobble_pages)
    return loads.cursors_table(wh).select(*cur.CURSOR_COLUMNS)


def cursors_over(play_pages: DataFrame, scrobble_pages: DataFrame) -> DataFrame:
    plays = cur.play_cursors(play_src.explode_play_items(play_pages))
    items = scrob_src.explode_scrobble_items(scrobble_pages)
    scrobbles = cur.scrobble_cursors(items, cur.complete_fetches(scrobble_pages))
    return plays.unionByName(scrobbles).select(*cur.CURSOR_COLUMNS)


SPLIT_INSTANT = "2024-07-01 00:00:00Z"


def since_watermark(spark: SparkSession, source_dir: str, split_at: str = SPLIT_INSTANT) -> DataFrame:
    """Events landed at or after ``split_at`` that are newer than the cursors before it.

    Cursors come from responses fetched before ``split_at``; each stream
    subtracts its overlap (1 ms for plays, 1 s for scrobbles).  A listener
    without a cursor gets all its items.
    """
    s = ListeningSources(spark, source_dir)
    split = F.lit(split_at).cast("timestamp")
    plays_before = s.play_pages.where(F.col("fetched_at") < split)
    scrobbles_before = s.scrobble_pages.where(F.col("fetched_at") < split)
    bounds = cur.lower_bounds(cursors_over(plays_before, scrobbles_before))

    play_items = play_src.scan_play_pages(s.play_pages.where(F.col("fetched_at") >= split)).select(
        F.lit(cur.PLAYS_STREAM).alias("stream_name"), "listener_id", "fetch_id",
        F.lit(1).alias("page"), "position", F.col("played_at").alias("event_at"),
    )
    scrobble_items = cur.dated_scrobble_items(
        scrob_src.scan_scrobble_pages(s.scrobble_pages.where(F.col("fetched_at") >= split))
    ).select(
        F.lit(cur.SCROBBLES_STREAM).alias("stream_name"), "listener_id", "fetch_id", "page", "position", "event_at",
    )
    items = play_items.unionByName(scrobble_items)
    joined = items.join(bounds, ["listener_id", "stream_name"], "left")
    kept = joined.where(F.col("lower_bound").isNull() | (F.col("event_at") >= F.col("lower_bound")))
    return kept.select("stream_name", "listener_id", "fetch_id", "page", "position", "event_at", "lower_bound")
