"""Small landed tables built in tests (all names and ids are made up)."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import SparkSession

PAGE_SCHEMA = "fetch_id bigint, listener_id bigint, fetched_at timestamp, file_name string, body string"
LOOKUP_SCHEMA = "lookup_id bigint, artist_id string, artist_name string, fetched_at timestamp, response string"
SETTING_SCHEMA = "listener_id bigint, setting_name string, setting_value string, updated_at timestamp"


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)


def item(played_at, track_id, name, artists, explicit=False, album=None):
    track = {
        "id": track_id, "name": name, "explicit": explicit, "duration_ms": 200000, "popularity": 50,
        "artists": [{"id": a, "name": n} for a, n in artists],
        "album": album or {"id": "alb1", "name": "Album", "release_date": "2020"},
        "external_urls": {"spotify": f"https://example.invalid/{track_id}"},
    }
    return {"played_at": played_at, "track": track}


def play_pages(spark: SparkSession, fetches):
    """``fetches``: list of (fetch_id, listener_id, fetched_at text, items or body dict)."""
    rows = []
    for fetch_id, listener_id, fetched_at, content in fetches:
        body = content if isinstance(content, dict) else {"items": content}
        rows.append((fetch_id, listener_id, ts(fetched_at), f"recent_{fetch_id}.json", json.dumps(body)))
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def lookups(spark: SparkSession, rows):
    """``rows``: (lookup_id, artist_id, name sent, fetched_at text, response dict)."""
    return spark.createDataFrame(
        [(i, a, n, ts(t), json.dumps(r)) for i, a, n, t, r in rows], LOOKUP_SCHEMA
    )


def found(name, tags):
    tag = [{"name": t, "url": "u"} for t in tags]
    return {"artist": {"name": name, "tags": {"tag": tag[0] if len(tag) == 1 else tag}}}


def settings(spark: SparkSession, rows):
    return spark.createDataFrame([(l, n, v, ts(t)) for l, n, v, t in rows], SETTING_SCHEMA)


def hand_worked_history(spark: SparkSession):
    """One listener in Asia/Novosibirsk (UTC+7) with nine landed plays.

    Row 9 shares row 4's instant and arrives later, so it loses.
    """
    ann, bo, cy = ("a1", "Ann"), ("a2", "Bo"), ("a3", "Cy")
    first = [
        item("2024-01-01T16:59:59.999Z", "t1", "Alpha", [ann], True),
        item("2024-01-01T17:00:00Z", "t1", "Alpha", [ann], True),
        item("2024-01-01T18:00:00Z", "t1", "Alpha", [ann], True),
        item("2024-01-02T03:00:00Z", "t2", "Beta", [ann, bo], False),
        item("2024-01-02T03:30:00Z", "t3", "Alpha", [ann], False),
        item("2024-01-02T17:30:00Z", None, "Local", [(None, "Ann")], None),
        item("2024-01-03T05:00:00Z", "t4", "Solo", [], False),
        item("2024-01-03T06:00:00Z", "t5", "Gamma", [cy], True),
    ]
    later = [item("2024-01-02T03:00:00Z", "t9", "Clash", [cy], False)]
    pages = play_pages(spark, [(1, 100, "2024-01-03T07:00:00Z", first), (2, 100, "2024-01-03T08:00:00Z", later)])
    looked = lookups(spark, [
        (11, "a1", "Ann", "2024-01-04T00:00:00Z", found("ann", ["rock", " indie "])),
        (12, "a2", "Bo", "2024-01-04T00:00:00Z", found("Bo", ["rock", "Pop"])),
        (13, "a3", "Cy", "2024-01-04T00:00:00Z", {"error": 6, "message": "not found"}),
    ])
    zones = settings(spark, [(100, "analytics_timezone", "Asia/Novosibirsk", "2023-12-01T00:00:00Z")])
    return pages, looked, zones
