"""Recovering and repeating loads: replay from the archive, failing imports, and runs without news.  All rows are made up."""

from __future__ import annotations

import io
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from handmade import found, item, lookups, play_pages, ts
from playledger.plans import loads
from playledger.sources import exports
from playledger.sources.landed import read_landed
from test_loads import _rows, _scrobble_pages, _warehouse

FILE_SCHEMA = "file_id long, listener_id long, path string, uploaded_at timestamp, content string"
ARCHIVE_SCHEMA = "archive_id long, listener_id long, archive_name string, uploaded_at timestamp, data binary"


def test_raw_tables_are_rebuilt_from_the_archive(spark, odd_dir):
    live, rebuilt = _warehouse(spark), _warehouse(spark)
    loads.ingest_recent_plays(live, read_landed(spark, odd_dir, "play_pages"))
    loads.ingest_scrobbles(live, read_landed(spark, odd_dir, "scrobble_pages"))
    loads.rebuild_raw_tables(live, rebuilt)
    for table, columns in (("raw_recently_played", ["listener_id", "played_at", "fetch_id", "payload"]), ("raw_scrobbles", ["listener_id", "event_key", "fetch_id", "payload"])):
        rows = _rows(live.read(table), columns)
        assert rows and rows == _rows(rebuilt.read(table), columns)


def test_scrobble_without_a_time_is_loaded_once(spark):
    track = {"name": "Song", "artist": {"#text": "Band"}, "album": {"#text": ""}, "date": {"uts": "soon", "#text": "x"}}
    pages = _scrobble_pages(spark, [(1, 1, "2024-01-01T00:00:00Z", {"recenttracks": {"track": [track], "@attr": {"totalPages": "1"}}})])
    wh = _warehouse(spark)
    assert [loads.ingest_scrobbles(wh, pages).inserted for _ in range(2)] == [1, 0]
    assert loads.runs_table(wh).first().inserted_count == 1


def _event(at: str, track: str) -> dict:
    return {"ts": at, "master_metadata_track_name": track, "master_metadata_album_artist_name": "Band", "ms_played": 1000}


def _zip(members: dict[str, str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return out.getvalue()


def test_each_import_has_its_own_run(spark):
    when = ts("2024-05-01T00:00:00Z")
    one, two = _event("2024-01-01T00:00:00Z", "A"), _event("2024-01-02T00:00:00Z", "B")
    files = spark.createDataFrame([(1, 7, "my/endsong_0.json", when, json.dumps([one])), (2, 7, "other/notes.txt", when, "hello")], FILE_SCHEMA)
    archives = spark.createDataFrame([
        (1, 7, "good.zip", when, _zip({"x/endsong_1.json": json.dumps([one, two])})), (2, 7, "broken.zip", when, b"not a zip"),
        (3, 8, "empty.zip", when, _zip({"x/Userdata.json": "{}"})), (4, 7, "good.zip", when, _zip({"x/endsong_1.json": json.dumps([one, two])}))], ARCHIVE_SCHEMA)
    wh = _warehouse(spark)
    for _ in range(2):
        loads.import_streaming_history(wh, files, archives)
        runs = {(r.listener_id, r.import_name, r.archive_id): r for r in loads.imports_table(wh).collect()}
        assert {key: (r.status, r.extracted_count, r.inserted_count) for key, r in runs.items()} == {
            (7, "my", None): ("succeeded", 1, 0), (7, "other", None): ("failed", None, None), (7, "good.zip", 1): ("succeeded", 2, 2),
            (7, "broken.zip", 2): ("failed", None, None), (8, "empty.zip", 3): ("failed", None, None), (7, "good.zip", 4): ("succeeded", 2, 0)}
        assert "not a zip" in runs[7, "broken.zip", 2].error_message and runs[7, "my", None].error_message is None
    assert loads.latest_file_counts(wh).count() == 2


def test_an_unexpected_error_marks_imports_failed(spark, monkeypatch):
    files = spark.createDataFrame([(1, 7, "my/endsong_0.json", ts("2024-05-01T00:00:00Z"), "[]")], FILE_SCHEMA)
    wh = _warehouse(spark)
    monkeypatch.setattr(exports, "export_documents", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        loads.import_streaming_history(wh, files, spark.createDataFrame([], ARCHIVE_SCHEMA))
    run = loads.imports_table(wh).first()
    assert run.status == "failed" and "ZeroDivisionError" in run.error_message


def test_whole_text_must_be_json(spark):
    texts = {
        '[{"a":1}] [2]': "bad_json", '[{"a":1}]x]': "bad_json", '[1],[2]': "bad_json", "['a']": "bad_json", '["x]"': "bad_json", "": "bad_json",
        ' {"a":[1]} ': "not_array", '"text"': "not_array", "3": "not_array", "[]": None, '[{"a":1},{"b":2,"c":"x","b":3},"text",[4]]': None,
    }
    docs = spark.createDataFrame([(text,) for text in texts], "content string").withColumn("text", F.col("content"))
    parsed = exports.parse_documents(docs)
    assert {r.text: r.reject_reason for r in parsed.collect()} == texts
    objects = exports.explode_objects(parsed, ["text"]).select("position", F.try_variant_get("value", "$.b", "int").alias("b"), F.try_variant_get("value", "$.c", "string").alias("c"))
    assert sorted((tuple(r) for r in objects.collect()), key=lambda r: r[0]) == [(0, None, None), (1, 3, "x")]


def test_members_of_one_archive_are_dealt_over_tasks(spark):
    members = {f"x/endsong_{i}.json": json.dumps([_event("2024-01-01T00:00:00Z", f"T{i}")]) for i in range(40)}
    archives = spark.createDataFrame([(1, 7, "large.zip", ts("2024-05-01T00:00:00Z"), _zip(members))], ARCHIVE_SCHEMA)
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so small a table would be read by one task
    try:
        read = exports.archive_members(archives).select("member_path", "content", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert {r.member_path: r.content for r in read} == members and len({r.task for r in read}) > 1


def test_runs_without_new_plays_read_no_payload(spark, monkeypatch):
    ann, bo = ("a1", "Ann"), ("a2", "Bo")
    wh = _warehouse(spark)
    loads.ingest_recent_plays(wh, play_pages(spark, [(1, 5, "2024-01-03T07:00:00Z", [item("2024-01-01T10:00:00Z", "t1", "One", [ann])])]))
    answers = lookups(spark, [(1, "a1", "Ann", "2024-01-04T00:00:00Z", found("Ann", ["rock"])), (2, "a2", "Bo", "2024-01-04T00:00:00Z", {"error": 8, "message": "down"})])
    assert loads.build_listening_mart(wh).inserted == 1
    assert loads.enrich_artist_genres(wh, answers).pending == 0

    read = type(wh).read
    monkeypatch.setattr(type(wh), "read", lambda self, name: pytest.fail("reads raw plays") if name == "raw_recently_played" else read(self, name))
    assert loads.build_listening_mart(wh).extracted == 0
    refresh = lookups(spark, [(3, "a1", "Ann", "2024-02-04T00:00:00Z", found("Ann", ["jazz", "soul"]))])
    assert loads.enrich_artist_genres(wh, refresh).inserted == 1
    assert _rows(loads.artist_genres_table(wh), ["artist_id", "genre"]) == [("a1", "jazz"), ("a1", "soul")]
    monkeypatch.undo()

    loads.ingest_recent_plays(wh, play_pages(spark, [(2, 5, "2024-01-04T07:00:00Z", [item("2024-01-02T10:00:00Z", "t2", "Two", [ann, bo])])]))
    batches, _, rows = loads.unread_plays(wh, "mart")
    assert len(batches) == 1 and [r.track_id for r in rows.collect()] == ["t2"]
    assert loads.build_listening_mart(wh).inserted == 1 and loads.mart_table(wh).count() == 2
    assert loads.enrich_artist_genres(wh, answers).pending == 1
    assert _rows(loads.pending_artists_table(wh), ["artist_id", "artist_name"]) == [("a2", "Bo")]
