"""Load jobs run end to end over a folder of landed tables.

Each function runs its job into a fresh warehouse under the session's shared
checkpoint folder and returns the resulting table as the job's users read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators import artists as artist_ops
from playledger.operators import ledger, matching
from playledger.operators import plays as play_ops
from playledger.operators import timezones
from playledger.plans import loads
from playledger.plans.datasets import ListeningSources
from playledger.session import new_work_dir
from playledger.sinks.warehouse import Warehouse


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, label))


def archive_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every distinct landed play response and scrobble page once."""
    s = ListeningSources(spark, source_dir)
    wh = fresh_warehouse(spark, "archive")
    now = loads.now_utc()
    loads.archive_responses(wh, loads.play_responses(s.play_pages), now)
    loads.archive_responses(wh, loads.scrobble_responses(s.scrobble_pages), now)
    return wh.read("response_archive").select(
        "source", "listener_id", "fetch_id", "page", "fetched_at", "fetch_date", "body",
    )


def rebuild_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive both feeds, then load new raw tables from the archive alone; returns the events of both."""
    s = ListeningSources(spark, source_dir)
    archive, rebuilt = fresh_warehouse(spark, "archive"), fresh_warehouse(spark, "rebuilt")
    now = loads.now_utc()
    loads.archive_responses(archive, loads.play_responses(s.play_pages), now)
    loads.archive_responses(archive, loads.scrobble_responses(s.scrobble_pages), now)
    loads.rebuild_raw_tables(archive, rebuilt, now)
    plays = rebuilt.read("raw_recently_played").select(
        F.lit("plays").alias("source"), "listener_id", F.col("played_at").alias("event_at"), F.lit(None).cast("string").alias("event_key"), "fetch_id", "payload")
    return plays.unionByName(rebuilt.read("raw_scrobbles").select(
        F.lit("scrobbles").alias("source"), "listener_id", F.col("scrobbled_at").alias("event_at"), "event_key", "fetch_id", "payload"))


def _plays_loaded(spark: SparkSession, source_dir: str, label: str) -> tuple[Warehouse, ListeningSources]:
    s = ListeningSources(spark, source_dir)
    wh = fresh_warehouse(spark, label)
    loads.ingest_recent_plays(wh, s.play_pages)
    return wh, s


def ingest_recent_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    wh, _ = _plays_loaded(spark, source_dir, "plays")
    return loads.raw_plays_table(wh)


def ingest_scrobbles(spark: SparkSession, source_dir: str) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    wh = fresh_warehouse(spark, "scrobbles")
    loads.ingest_scrobbles(wh, s.scrobble_pages)
    return loads.raw_scrobbles_table(wh)


def _both_feeds_loaded(spark: SparkSession, source_dir: str) -> Warehouse:
    s = ListeningSources(spark, source_dir)
    wh = fresh_warehouse(spark, "runs")
    loads.ingest_recent_plays(wh, s.play_pages)
    loads.ingest_scrobbles(wh, s.scrobble_pages)
    return wh


def audit_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run ledger after loading both feeds: one row per fetch."""
    return loads.runs_table(_both_feeds_loaded(spark, source_dir))


def recent_runs(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return ledger.recent_runs(loads.runs_table(_both_feeds_loaded(spark, source_dir)), k)


def _exports_imported(spark: SparkSession, source_dir: str) -> Warehouse:
    s = ListeningSources(spark, source_dir)
    wh = fresh_warehouse(spark, "exports")
    loads.import_streaming_history(wh, s.export_files, s.export_archives)
    return wh


def import_streaming_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.export_history_table(_exports_imported(spark, source_dir))


def export_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.export_rejects_table(_exports_imported(spark, source_dir))


def export_file_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.latest_file_counts(_exports_imported(spark, source_dir))


def audit_imports(spark: SparkSession, source_dir: str) -> DataFrame:
    """One ledger row per archive or unpacked export folder, failed ones with their message."""
    return loads.imports_table(_exports_imported(spark, source_dir))


def build_listening_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    wh, _ = _plays_loaded(spark, source_dir, "mart")
    loads.build_listening_mart(wh)
    return loads.mart_table(wh).drop("event_month")


def _enriched(spark: SparkSession, source_dir: str) -> Warehouse:
    wh, s = _plays_loaded(spark, source_dir, "artists")
    loads.enrich_artist_genres(wh, s.artist_lookups)
    return wh


def enrich_artist_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.artist_genres_table(_enriched(spark, source_dir))


def upsert_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = loads.artist_dimension_table(_enriched(spark, source_dir))
    return dim.select(*artist_ops.DIMENSION_COLUMNS[:4], F.size("tags").alias("tag_count"))


def upsert_timezones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated zone writes appended to the settings log, folded per listener."""
    s = ListeningSources(spark, source_dir)
    wh = fresh_warehouse(spark, "settings")
    loads.apply_timezone_settings(wh, s.listener_settings)
    listeners = s.play_pages.select("listener_id").unionByName(s.listener_settings.select("listener_id"))
    return timezones.listener_zones(listeners, wh.read("settings_log")).select(*timezones.ZONE_COLUMNS)


def artist_tag_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credited artists by tag status, with the mart plays that credit them."""
    wh = _enriched(spark, source_dir)
    raw = wh.read("raw_recently_played")
    credited = wh.read("artist_credits").select("artist_id").distinct()
    dim = loads.artist_dimension_table(wh)
    status = credited.join(dim.select("artist_id", "tags"), "artist_id", "left").select(
        "artist_id",
        F.when(F.col("tags").isNull(), F.lit("pending"))
        .when(F.size("tags") > 0, F.lit("tagged")).otherwise(F.lit("untagged")).alias("status"),
    )
    mart = play_ops.mart_plays(raw.select(*play_ops.RAW_PLAY_COLUMNS))
    play_status = (
        mart.select("listener_id", "played_at", F.explode(F.array_distinct("artist_ids")).alias("artist_id"))
        .join(status, "artist_id").select("listener_id", "played_at", "status").distinct()
        .groupBy("status").agg(F.count(F.lit(1)).alias("play_count"))
    )
    artists = status.groupBy("status").agg(F.count(F.lit(1)).alias("artist_count"))
    every = spark.createDataFrame([("tagged",), ("untagged",), ("pending",)], "status string")
    return every.join(artists, "status", "left").join(play_status, "status", "left").select(
        "status",
        F.coalesce("artist_count", F.lit(0)).cast("long").alias("artist_count"),
        F.coalesce("play_count", F.lit(0)).cast("long").alias("play_count"),
    )


def reconcile_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all three feeds, then merge them into one de-duplicated history."""
    s = ListeningSources(spark, source_dir)
    wh = fresh_warehouse(spark, "reconcile")
    loads.ingest_recent_plays(wh, s.play_pages)
    loads.build_listening_mart(wh)
    loads.ingest_scrobbles(wh, s.scrobble_pages)
    loads.import_streaming_history(wh, s.export_files, s.export_archives)
    events = matching.feed_events(
        wh.read("mart_listening_history"), wh.read("raw_scrobbles"), wh.read("raw_export_history"),
    )
    return matching.reconcile_feeds(events)
