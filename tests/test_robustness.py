"""Zones, damaged archives and session settings that once broke whole jobs.  All rows are made up for the tests."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from playledger.operators import reports, timezones
from playledger.plans import loads
from playledger.sinks.warehouse import Warehouse
from playledger.sources import exports


def test_every_accepted_zone_name_converts(spark):
    names = timezones.zone_names_frame(spark)
    assert "localtime" not in timezones.iana_zone_names()
    plays = names.select(F.hash("zone_name").cast("long").alias("listener_id"), F.timestamp_seconds(F.lit(0)).alias("played_at"))
    zones = names.select(F.hash("zone_name").cast("long").alias("listener_id"), F.col("zone_name").alias("timezone_name"))
    rows = timezones.localize(plays, zones).collect()
    assert {r.timezone_name for r in rows} == set(timezones.iana_zone_names())
    assert all(r.played_at_local is not None for r in rows)


def _archive(members: dict[str, str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as file:
        for name, text in members.items():
            file.writestr(name, text)
    return out.getvalue()


def test_damaged_archives_are_set_aside_and_the_rest_is_read(spark):
    when = datetime(2024, 10, 27, 0, 30, tzinfo=timezone.utc)
    good = _archive({"x/endsong_0.json": '[{"ts": "2024-01-01T00:00:00Z"}]', "x/Video.json": "[1]"})
    damaged = bytearray(good)
    damaged[40] ^= 255  # deliberately corrupted for the test
    rows = [(1, 1, "good.zip", when, good), (1, 2, "member.zip", when, bytes(damaged)), (1, 3, "no.zip", when, b"not a zip")]
    archives = spark.createDataFrame(rows, "listener_id long, archive_id long, archive_name string, uploaded_at timestamp, data binary")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        found = exports.parse_documents(exports.music_members(archives)).select("archive_id", "reject_reason", F.unix_seconds("uploaded_at").alias("at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {(r.archive_id, r.reject_reason) for r in found} == {(1, None), (2, "bad_json"), (3, "bad_json")}
    assert {r.at for r in found} == {int(when.timestamp())}


def test_text_after_the_array_is_refused(spark):
    docs = spark.createDataFrame([('[{"a":1}] xyz',), (' [{"a":1}]\n',)], "content string")
    assert [r.reject_reason for r in exports.parse_documents(docs).collect()] == ["bad_json", None]


def test_idle_days_do_not_follow_the_session_zone(spark):
    plays = spark.createDataFrame([(1, "t", "Song", datetime(2024, 10, 2, 23, 30, tzinfo=timezone.utc))] * 2,
                                  "listener_id long, track_id string, track_name string, played_at timestamp")
    counts, zone = [], spark.conf.get("spark.sql.session.timeZone")
    for name in ("UTC", "Europe/Berlin"):
        spark.conf.set("spark.sql.session.timeZone", name)
        counts.append(reports.listen_again_candidates(plays, "2025-01-01T00:00:00Z", 2, 90).count())
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert counts[0] == counts[1]


def test_a_large_month_is_written_by_several_tasks(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    rows = spark.range(0, 20_000, 1, 8)
    made_up = {f.name: F.sha2(F.col("id").cast("string"), 256) if f.dataType.simpleString() == "string" else F.lit(None)
               for f in warehouse.schema("raw_recently_played")}
    made_up["event_month"] = F.lit("2024-01-01").cast("date")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        warehouse.append("raw_recently_played", rows.select(*[value.alias(name) for name, value in made_up.items()]))
    finally:
        spark.conf.set(size, before)
    assert len(list((tmp_path / "warehouse" / "raw_recently_played" / "event_month=2024-01-01").glob("*.parquet"))) > 1


def test_loads_leave_no_staging_folders(spark, tmp_path, small_dir):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    loads.ingest_recent_plays(warehouse, spark.read.parquet(f"{small_dir}/play_pages.parquet"))
    assert loads.raw_plays_table(warehouse).count() > 0
    assert not list((tmp_path / "warehouse" / "_staging").glob("*"))
