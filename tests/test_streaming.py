"""Streams over a landing folder equal the batch load, across stops and restarts."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from handmade import item, play_pages
from playledger.plans import loads
from playledger.session import checkpoint_root
from playledger.sinks.warehouse import Warehouse
from playledger.streaming import streams


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_play_stream_matches_batch_and_keeps_late_plays(spark):
    root = f"{checkpoint_root(spark)}/stream-test-{uuid.uuid4().hex}"
    ann = [("a1", "Ann")]
    fetches = [
        (1, 5, "2024-01-01T10:00:00Z", [item("2024-01-01T09:50:00Z", "t1", "One", ann),
                                         item("2024-01-01T09:40:00Z", "t2", "Two", ann)]),
        (2, 5, "2024-01-01T11:00:00Z", [item("2024-01-01T10:50:00Z", "t3", "Three", ann),
                                         item("2024-01-01T09:50:00Z", "t9", "Clash", ann)]),
        (3, 5, "2024-01-01T12:00:00Z", {"error": {"status": 503, "message": "unavailable"}}),
        # A late play, older than the cursor after fetch 2, still counts.
        (4, 5, "2024-01-01T13:00:00Z", [item("2024-01-01T08:00:00Z", "t4", "Late", ann)]),
    ]
    landing = f"{root}/landing"
    for fetch in fetches:
        play_pages(spark, [fetch]).coalesce(1).write.mode("append").parquet(landing)
    streamed = Warehouse(spark, f"{root}/streamed")
    ckpt = f"{root}/ckpt"
    assert streams.stream_recent_plays(spark, landing, streamed, ckpt, max_files_per_trigger=1, max_batches=2) == 2
    assert streams.stream_recent_plays(spark, landing, streamed, ckpt, max_files_per_trigger=1) == 2
    assert streams.stream_recent_plays(spark, landing, streamed, ckpt, max_files_per_trigger=1) == 0

    batch = Warehouse(spark, f"{root}/batch")
    loads.ingest_recent_plays(batch, play_pages(spark, fetches))
    cols = ["listener_id", "played_at", "track_id", "fetch_id"]
    assert _rows(loads.raw_plays_table(streamed), cols) == _rows(loads.raw_plays_table(batch), cols)
    late = loads.raw_plays_table(streamed).where(F.col("track_id") == "t4").count()
    assert late == 1
    cursor = loads.cursors_table(streamed).first()
    assert str(cursor.cursor_at) == "2024-01-01 10:50:00"
    runs = {r.fetch_id: r.status for r in loads.runs_table(streamed).collect()}
    assert runs == {1: "succeeded", 2: "succeeded", 3: "failed", 4: "succeeded"}

    streams.stream_listening_mart(spark, streamed, f"{root}/mart-ckpt", max_files_per_trigger=1)
    streams.stream_listening_mart(spark, streamed, f"{root}/mart-ckpt", max_files_per_trigger=1)
    assert loads.mart_table(streamed).count() == 4


def test_landed_table_stream_equals_batch_load(spark, small_dir):
    from playledger.plans import jobs
    from playledger.plans import streams as stream_plans

    cols = ["listener_id", "played_at", "track_id", "fetch_id", "file_name"]
    streamed = stream_plans.stream_recent_plays(spark, small_dir)
    batch = jobs.ingest_recent_plays(spark, small_dir)
    assert _rows(streamed, cols) == _rows(batch, cols)
