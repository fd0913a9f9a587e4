"""Stripping, case folding and content keys against known vectors."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import functions as F

from playledger.functions.text import WHITESPACE, casefold, strip
from playledger.operators import exports as export_ops
from playledger.operators import scrobbles as scrob_ops
from playledger.sources.scrobbles import explode_scrobble_items


def test_strip_matches_python(spark):
    samples = ["  a ", "　b\t", "\xa0c ", "d", "", " \u0085e  ", "x y"]
    got = [r[0] for r in spark.createDataFrame([(s,) for s in samples], "s string").select(strip("s")).collect()]
    assert got == [s.strip() for s in samples]
    assert set(WHITESPACE) == {chr(c) for c in range(0x110000) if chr(c).isspace()}


def test_casefold_matches_python(spark):
    samples = ["Straße", "STRASSE", "ﬁne", "ΣΑΣ", "σας", "Ünïcode", None]
    got = [r[0] for r in spark.createDataFrame([(s,) for s in samples], "s string").select(casefold("s")).collect()]
    assert got == [s.casefold() if s is not None else None for s in samples]


def _scrobble_page(spark, username, items):
    body = json.dumps({"recenttracks": {"track": items, "@attr": {"totalPages": "1"}}})
    return spark.createDataFrame(
        [(1, 1, 7, username, body)], "fetch_id bigint, page int, listener_id bigint, username string, body string"
    ).withColumn("fetched_at", F.lit("2024-01-01 00:00:00Z").cast("timestamp"))


def test_scrobble_key_vector(spark):
    # Made-up scrobble for the test: folds to demo, 1704067200, strasse, song, '', ''.
    item = {"artist": {"#text": " Straße ", "mbid": ""}, "name": "SONG", "album": "", "mbid": " ",
            "date": {"uts": "1704067200", "#text": "01 Jan 2024"}}
    same = {"artist": "STRASSE", "name": "song　", "date": {"uts": "1704067200"}}
    other = {"artist": "STRASSE", "name": "another", "date": {"uts": "1704067200"}}
    now_playing = {"artist": "x", "name": "y", "@attr": {"nowplaying": "true"}}
    blank = {"artist": " ", "name": "y", "date": {"uts": "1704067201"}}
    pages = _scrobble_page(spark, "Demo", [item, same, other, now_playing, blank])
    keyed = scrob_ops.key_scrobbles(scrob_ops.normalize_scrobbles(explode_scrobble_items(pages)))
    keys = [r.event_key for r in keyed.orderBy("position").collect()]
    assert keys[0] == "d8101caddd724cc2e1ea4ca04399dc8958145b5c415231098b827a2601bb92b1"
    assert keys[1] == keys[0]
    assert keys[2] != keys[0]
    assert len(keys) == 3


def _export_elements(spark, elements):
    rows = [(7, "f.json", i, json.dumps(e)) for i, e in enumerate(elements)]
    df = spark.createDataFrame(rows, "listener_id bigint, source_file string, position int, element string")
    return df.withColumn("value", F.parse_json("element"))


def test_export_key_vectors(spark):
    base = {"spotify_track_uri": "spotify:track:x1", "master_metadata_track_name": "Song",
            "master_metadata_album_artist_name": "Ann", "ms_played": 1000}
    elements = [
        {**base, "ts": "2024-01-01T00:00:00Z"},
        {**base, "ts": "2024-01-01T03:00:00+03:00"},
        {**base, "ts": "2024-01-01T00:00:00.500000Z"},
        {**base, "ts": "2024-01-01T00:00:00Z", "spotify_track_uri": None, "ms_played": 0},
        {"ts": "2024-01-01T00:00:00Z", "trackName": "Song", "artistName": "ann", "spotify_track_uri": None,
         "ms_played": None, "msPlayed": 5},
    ]
    keyed = export_ops.key_export(export_ops.normalize_export(_export_elements(spark, elements)))
    got = {r.position: r for r in keyed.collect()}
    assert got[0].event_key == "66c54b39111b96e079c3cfebf1ed4d981e486b67c1d6473889222057991e0319"
    assert got[1].event_key == "91304128d34a634f7eb04aee6272cb911dffde3933742a109b381063db7e0f57"
    assert got[2].event_key == "abc25b6c3baea5b09e52cd24c530c18572afccd542c577cb473af918202b3ed5"
    assert got[3].event_key == "1db5a01d3f4669f84e178a92dd026d2da3cde72e1986b3818417429f2cd1987c"
    # A null ms_played wins over msPlayed because the key exists.
    assert got[4].ms_played is None
    assert got[4].event_key == got[3].event_key


def test_export_blank_and_zoneless(spark):
    elements = [
        {"ts": "2024-01-01T00:00:00Z", "master_metadata_track_name": " ", "master_metadata_album_artist_name": "A"},
        {"endTime": "2024-01-01 10:00", "trackName": "T", "artistName": "A", "msPlayed": 5},
        {"ts": "2024-01-01T00:00:00Z", "master_metadata_track_name": None, "episode_name": "podcast"},
    ]
    el = _export_elements(spark, elements)
    normalized = {r.position: r for r in export_ops.normalize_export(el).collect()}
    assert list(normalized) == [0]
    assert normalized[0].track_name == ""
    rejects = export_ops.zoneless_rejects(el).collect()
    assert [(r.position, r.reason) for r in rejects] == [(1, "time_without_zone")]


def test_hashlib_agrees_with_sha2(spark):
    text = "\x1f".join(["demo", "1704067200", "strasse", "song", "", ""])
    got = spark.createDataFrame([(text,)], "t string").select(F.sha2("t", 256)).first()[0]
    assert got == hashlib.sha256(text.encode()).hexdigest()


def test_equal_when_folded(spark):
    from playledger.functions.text import equal_when_folded

    pairs = [("Straße", "STRASSE"), ("ΣΑΣ", "σας"), ("a", "b"), (None, "x"), ("ﬁ", "FI")]
    df = spark.createDataFrame(pairs, "a string, b string").select(equal_when_folded("a", "b").alias("m"))
    assert [r.m for r in df.collect()] == [True, True, False, None, True]
