"""Laws of the loads: reruns add nothing, batch splits do not matter, cursors
wait for complete fetches, and the mart plus its rejects are the raw plays."""

from __future__ import annotations

import json
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from handmade import ts
from playledger.plans import loads
from playledger.session import checkpoint_root
from playledger.sinks.warehouse import Warehouse
from playledger.sources.landed import read_landed


def _warehouse(spark):
    return Warehouse(spark, f"{checkpoint_root(spark)}/test-wh-{uuid.uuid4().hex}")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_play_load_is_idempotent_and_split_invariant(spark, small_dir):
    pages = read_landed(spark, small_dir, "play_pages")
    one = _warehouse(spark)
    first = loads.ingest_recent_plays(one, pages)
    again = loads.ingest_recent_plays(one, pages)
    assert first.inserted > 0 and again.inserted == 0

    split = pages.select(F.percentile_approx("fetched_at", 0.5)).first()[0]
    two = _warehouse(spark)
    loads.ingest_recent_plays(two, pages.where(F.col("fetched_at") < F.lit(split)))
    loads.ingest_recent_plays(two, pages.where(F.col("fetched_at") >= F.lit(split)))
    cols = ["listener_id", "played_at", "track_id", "fetch_id", "file_name"]
    assert _rows(loads.raw_plays_table(one), cols) == _rows(loads.raw_plays_table(two), cols)
    assert _rows(loads.cursors_table(one), ["listener_id", "stream_name", "cursor_at"]) == _rows(
        loads.cursors_table(two), ["listener_id", "stream_name", "cursor_at"])

    runs = loads.runs_table(one)
    assert runs.where("status = 'running'").count() == 0
    won = runs.where("status = 'succeeded'").agg(F.sum("inserted_count")).first()[0]
    failed_rows = loads.raw_plays_table(one).join(
        runs.where("status = 'failed'").select("fetch_id"), "fetch_id", "left_semi").count()
    assert won + failed_rows == loads.raw_plays_table(one).count()


def test_mart_and_rejects_partition_raw(spark, odd_dir):
    pages = read_landed(spark, odd_dir, "play_pages")
    wh = _warehouse(spark)
    loads.ingest_recent_plays(wh, pages)
    loads.build_listening_mart(wh)
    again = loads.build_listening_mart(wh)
    assert again.extracted == 0
    raw = loads.raw_plays_table(wh).select("listener_id", "played_at")
    mart = loads.mart_table(wh).select("listener_id", "played_at")
    rejects = loads.mart_rejects_table(wh).select("listener_id", "played_at")
    assert mart.join(rejects, ["listener_id", "played_at"]).count() == 0
    assert mart.count() + rejects.count() == raw.count()
    assert raw.distinct().count() == raw.count()


def _scrobble_pages(spark, pages):
    rows = [(f, p, 9, "user", ts(t), json.dumps(b)) for f, p, t, b in pages]
    return spark.createDataFrame(
        rows, "fetch_id bigint, page int, listener_id bigint, username string, fetched_at timestamp, body string")


def _page(items, total):
    return {"recenttracks": {"track": items, "@attr": {"totalPages": str(total)}}}


def _scrobble(uts, name):
    # A made-up scrobble for the test.
    return {"artist": {"#text": "Band"}, "name": name, "album": "", "date": {"uts": str(uts)}}


def test_scrobble_cursor_waits_for_complete_fetch(spark):
    first = _scrobble_pages(spark, [
        (1, 1, "2024-02-01T00:00:00Z", _page([_scrobble(1706745600, "a"), _scrobble(1706745500, "b")], 3)),
        (1, 2, "2024-02-01T00:00:01Z", {"error": 8, "message": "try later"}),
    ])
    wh = _warehouse(spark)
    loads.ingest_scrobbles(wh, first)
    assert loads.raw_scrobbles_table(wh).count() == 2
    assert loads.cursors_table(wh).count() == 0
    run = loads.runs_table(wh).first()
    assert run.status == "failed" and run.error_message

    complete = _scrobble_pages(spark, [
        (2, 1, "2024-02-02T00:00:00Z", _page([_scrobble(1706832000, "c")], 2)),
    ])
    loads.ingest_scrobbles(wh, complete)
    assert loads.cursors_table(wh).count() == 0
    rest = _scrobble_pages(spark, [
        (2, 2, "2024-02-02T00:00:02Z", _page(_scrobble(1706831000, "a"), 2)),
    ])
    loads.ingest_scrobbles(wh, rest)
    cursor = loads.cursors_table(wh).first()
    assert cursor.cursor_at == ts("2024-02-02T00:00:00Z").replace(tzinfo=None)
    runs = {r.run_id: r.status for r in loads.runs_table(wh).collect()}
    assert runs == {"scrobbles:1": "failed", "scrobbles:2": "succeeded"}
    assert loads.raw_scrobbles_table(wh).count() == 4


def test_scrobble_load_is_idempotent(spark, odd_dir):
    pages = read_landed(spark, odd_dir, "scrobble_pages")
    wh = _warehouse(spark)
    first = loads.ingest_scrobbles(wh, pages)
    again = loads.ingest_scrobbles(wh, pages)
    assert first.inserted > 0 and again.inserted == 0
    keys = loads.raw_scrobbles_table(wh).select("listener_id", "event_key")
    assert keys.distinct().count() == keys.count()


def test_first_rows_are_chosen_by_keys_alone(spark, tmp_path, monkeypatch):
    """Payloads are neither staged nor shuffled to find the first row per key; made-up rows."""
    wh = Warehouse(spark, str(tmp_path / "wh"))
    staged = []
    monkeypatch.setattr(wh, "stage", lambda df, label, stage=wh.stage: staged.append(df.columns) or stage(df, label))
    schema = "row_id long, position int, listener_id long, played_at timestamp, payload string, fetched_at timestamp, event_month date"

    def insert(*rows):
        at, month = datetime(2024, 5, 1, tzinfo=timezone.utc), date(2024, 5, 1)
        made = spark.createDataFrame([(i, p, who, at, text, at, month) for i, p, who, text in rows], schema)
        return wh.insert_first("raw_recently_played", made.selectExpr("*", *[
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in wh.schema("raw_recently_played") if f.name not in made.columns]),
            ["row_id", "position"], ["listener_id", "played_at"], ["fetched_at", "position"]).inserted

    stored = lambda: {(r.listener_id, r.payload) for r in wh.read("raw_recently_played").collect()}
    assert "Join" not in spark.range(3).join(wh.read("raw_recently_played"), F.col("id") == F.col("listener_id"), "left_anti")._jdf.queryExecution().optimizedPlan().toString()
    assert insert((0, 1, 1, "later"), (1, 0, 1, "first"), (2, 0, None, "nobody")) == 2
    assert insert((0, 0, 1, "known"), (1, 0, 2, "new"), (1, 1, None, "known"), (1, 2, 2, "later")) == 1
    assert insert((0, 0, 1, "known"), (1, 0, 3, "new"), (2, 0, 4, "new")) == 2
    assert insert((0, 0, 1, "known")) == 0
    assert stored() == {(1, "first"), (None, "nobody"), (2, "new"), (3, "new"), (4, "new")}
    assert staged and not any("payload" in columns for columns in staged)
