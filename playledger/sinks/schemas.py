"""Schemas and partitioning of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T


def table_schema(name: str) -> T.StructType:
    """The table's schema (parsed with the active session)."""
    return T.StructType.fromDDL(TABLES[name])


TABLES = {
    "response_archive": (
        "source STRING, listener_id BIGINT, fetch_id BIGINT, page INT, fetched_at TIMESTAMP, "
        "file_name STRING, username STRING, body STRING, archived_at TIMESTAMP, fetch_date DATE"
    ),
    "raw_recently_played": (
        "listener_id BIGINT, played_at TIMESTAMP, track_id STRING, payload STRING, fetch_id BIGINT, "
        "file_name STRING, fetched_at TIMESTAMP, ingested_at TIMESTAMP, batch_id STRING, event_month DATE"
    ),
    "raw_scrobbles": (
        "listener_id BIGINT, event_key STRING, scrobbled_at TIMESTAMP, artist_name STRING, track_name STRING, "
        "album_name STRING, payload STRING, fetch_id BIGINT, page INT, position INT, fetched_at TIMESTAMP, "
        "ingested_at TIMESTAMP, event_month DATE"
    ),
    "raw_export_history": (
        "listener_id BIGINT, event_key STRING, ended_at TIMESTAMP, track_uri STRING, track_name STRING, "
        "artist_name STRING, album_name STRING, ms_played INT, source_file STRING, payload STRING, "
        "uploaded_at TIMESTAMP, position INT, run_id STRING, ingested_at TIMESTAMP, event_month DATE"
    ),
    "export_rejects": (
        "listener_id BIGINT, source_file STRING, position INT, reason STRING, position_key INT, "
        "run_id STRING, rejected_at TIMESTAMP"
    ),
    "scrobble_page_log": (
        "fetch_id BIGINT, page INT, listener_id BIGINT, is_error BOOLEAN, total_pages INT, error STRING, "
        "item_count BIGINT, newest_dated_at TIMESTAMP, first_event_month DATE, last_event_month DATE, "
        "fetched_at TIMESTAMP, logged_at TIMESTAMP"
    ),
    "export_file_counts": (
        "listener_id BIGINT, source_file STRING, extracted_count BIGINT, inserted_count BIGINT, run_id STRING, "
        "counted_at TIMESTAMP"
    ),
    "mart_listening_history": (
        "listener_id BIGINT, played_at TIMESTAMP, track_id STRING, track_name STRING, artist_names ARRAY<STRING>, "
        "artist_ids ARRAY<STRING>, album_id STRING, album_name STRING, album_release_date STRING, "
        "duration_ms INT, explicit BOOLEAN, popularity SMALLINT, spotify_url STRING, "
        "raw_ingested_at TIMESTAMP, transformed_at TIMESTAMP, event_month DATE"
    ),
    "mart_rejects": (
        "listener_id BIGINT, played_at TIMESTAMP, reason STRING, payload STRING, rejected_at TIMESTAMP, event_month DATE"
    ),
    "play_batches": (
        "batch_id STRING, event_months ARRAY<DATE>, logged_at TIMESTAMP"
    ),
    "batch_progress": (
        "consumer STRING, batch_id STRING, finished_at TIMESTAMP"
    ),
    "artist_credits": (
        "artist_id STRING, artist_name STRING, credited_at TIMESTAMP"
    ),
    "export_imports": (
        "run_id STRING, listener_id BIGINT, import_name STRING, archive_id BIGINT"
    ),
    "cursor_log": (
        "listener_id BIGINT, stream_name STRING, cursor_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "run_log": (
        "run_id STRING, pipeline_name STRING, listener_id BIGINT, fetch_id BIGINT, status STRING, "
        "extracted_count BIGINT, inserted_count BIGINT, error_message STRING, started_at TIMESTAMP, "
        "finished_at TIMESTAMP, logged_at TIMESTAMP, log_seq INT"
    ),
    "settings_log": (
        "listener_id BIGINT, setting_name STRING, setting_value STRING, updated_at TIMESTAMP, accepted_at TIMESTAMP"
    ),
    "artist_log": (
        "artist_id STRING, artist_name STRING, fetched_at TIMESTAMP, outcome STRING, tags ARRAY<STRING>, "
        "lookup_id BIGINT, applied_at TIMESTAMP"
    ),
}

PARTITIONS = {
    "response_archive": ("source", "fetch_date"),
    "raw_recently_played": ("event_month",),
    "raw_scrobbles": ("event_month",),
    "raw_export_history": ("event_month",),
    "mart_listening_history": ("event_month",),
    "mart_rejects": ("event_month",),
}
