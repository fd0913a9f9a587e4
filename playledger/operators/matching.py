"""Events that several feeds report: one history, overlaps, first hearings, and scrobbles' tracks.

Songs are compared by stripped, case-folded names.  A play may credit several
artists; any of them may be the one that another feed names.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playledger.functions.text import casefold, casefold_each, strip

RECONCILE_WINDOW_SECONDS = 600
OVERLAP_WINDOW_SECONDS = 300
FEEDS = ("recent_plays", "export", "scrobbles")  # the strongest first


def feed_events(mart: DataFrame, scrobbles: DataFrame, exports: DataFrame) -> DataFrame:
    """The three feeds as (listener_id, played_at, track_name, artist_names, album_name, source)."""
    plays = mart.select("listener_id", "played_at", "track_name", "artist_names", "album_name", F.lit("recent_plays").alias("source"))
    scrobbled = scrobbles.select(
        "listener_id", F.col("scrobbled_at").alias("played_at"), "track_name", F.array("artist_name").alias("artist_names"), "album_name",
        F.lit("scrobbles").alias("source"))
    exported = exports.select(
        "listener_id", F.col("ended_at").alias("played_at"), "track_name", F.array("artist_name").alias("artist_names"), "album_name",
        F.lit("export").alias("source"))
    return plays.unionByName(scrobbled).unionByName(exported)


def match_in_order(times: list[int], feeds: list[int], artists: list[list], window: int) -> list[int]:
    """For each event, the event that stands for it: its own place, or that of a stronger feed's.

    Events come in time order.  Feed by feed, each event takes the earliest one
    within ``window`` that shares an artist and that its own feed has not taken
    yet, so two plays of a song stay two, however close they are.
    """
    owner = list(range(len(times)))
    names = [{name for name in some if name is not None} for some in artists]
    for feed in sorted(set(feeds))[1:]:
        taken, first = set(), 0
        for i in (i for i, f in enumerate(feeds) if f == feed):
            while times[first] < times[i] - window:
                first += 1
            for j in range(first, len(times)):
                if times[j] > times[i] + window:
                    break
                if feeds[j] < feed and owner[j] == j and j not in taken and (names[i] & names[j] or not names[i] | names[j]):
                    owner[i] = j
                    taken.add(j)
                    break
    return owner


def _matcher(window: int):
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def owners(times: pd.Series, feeds: pd.Series, artists: pd.Series) -> pd.Series:
        return pd.Series([match_in_order(list(t), list(f), list(a), window) for t, f, a in zip(times, feeds, artists)], dtype=object)

    return owners


def reconcile_feeds(events: DataFrame, window_seconds: int = RECONCILE_WINDOW_SECONDS) -> DataFrame:
    """One history per listener: a play that several feeds report counts once.

    A listener's reports of one song are cut wherever more than ``window_seconds``
    pass between two of them; within such a stretch the feeds are matched one to
    one in time order (``match_in_order``).  Recent plays stand for export rows,
    and both for scrobbles.  ``sources`` lists every feed that reported the kept
    row.  A stretch holds what one listener hears of one song without a pause.
    """
    known = events.where(F.col("played_at").isNotNull()).withColumns({
        "_song": F.coalesce(casefold(strip("track_name")), F.lit("")),
        "_at": F.unix_micros("played_at"),
        "_feed": F.array_position(F.array(*[F.lit(feed) for feed in FEEDS]), F.col("source")).cast("int"),
    })
    order = Window.partitionBy("listener_id", "_song").orderBy("_at")
    pause = F.col("_at") - F.lag("_at").over(order) > window_seconds * 1_000_000
    cut = known.withColumn("_pause", F.coalesce(pause, F.lit(False)).cast("int")).withColumn("_stretch", F.sum("_pause").over(order))
    event = F.struct("_at", "_feed", "played_at", "track_name", "artist_names", "album_name", "source")
    stretches = cut.groupBy("listener_id", "_song", "_stretch").agg(F.array_sort(F.collect_list(event)).alias("events"))
    folded = stretches.withColumn("names", casefold_names(F.col("events.artist_names")))
    owned = folded.withColumn("owner", _matcher(window_seconds * 1_000_000)("events._at", "events._feed", "names"))
    reports = owned.select("listener_id", F.posexplode("events").alias("place", "event"), "events.source", "owner")
    own = F.element_at("owner", F.col("place") + 1) == F.col("place")
    sources = F.filter("source", lambda _, i: F.element_at("owner", i + 1) == F.col("place"))
    return reports.where(own).select(
        "listener_id", "event.played_at", "event.track_name", F.get("event.artist_names", F.lit(0)).alias("artist_name"), "event.album_name",
        F.col("event.source").alias("primary_source"), F.array_sort(F.array_distinct(sources)).alias("sources"),
    )


@F.pandas_udf(T.ArrayType(T.ArrayType(T.StringType())))
def casefold_names(lists: pd.Series) -> pd.Series:
    """Strip and case-fold every name of lists of lists."""
    return lists.map(lambda events: [[n.strip().casefold() for n in names if n is not None] if names is not None else [] for names in events])


def play_overlap(exported: DataFrame, plays: DataFrame, scrobbles: DataFrame, window_seconds: int = OVERLAP_WINDOW_SECONDS) -> DataFrame:
    """Per listener, how many export events a play or a scrobble reports as well.

    ``exported`` has one row per event (listener_id, event_key, ended_at, track_name,
    artist_name).  Times may differ by ``window_seconds`` either way.  Events meet the
    reports of the same song in their own and the two neighbouring slices of time, so
    the join is on equal keys and a group is as small as a few minutes of one listener.
    """
    width = window_seconds * 1_000_000

    def song(at: str, track: F.Column, artist: F.Column) -> list[F.Column]:
        return ["listener_id", F.unix_micros(at).alias("at"), track.alias("track"), artist.alias("artist")]

    played = plays.select(*song("played_at", casefold(strip("track_name")), casefold_each("artist_names"))).withColumn(
        "artist", F.explode(F.array_distinct(F.transform("artist", strip)))).withColumn("is_play", F.lit(True))
    scrobbled = scrobbles.select(*song("scrobbled_at", casefold(strip("track_name")), casefold(strip("artist_name")))).withColumn("is_play", F.lit(False))
    reports = played.unionByName(scrobbled).select(
        F.col("listener_id").alias("r_listener"), F.col("track").alias("r_track"), F.col("artist").alias("r_artist"), F.col("at").alias("r_at"), "is_play",
        F.floor(F.col("at") / width).alias("r_slice"))
    events = exported.select("event_key", *song("ended_at", casefold(strip("track_name")), casefold(strip("artist_name"))))
    own = F.floor(F.col("at") / width)
    near = events.withColumn("slice", F.explode(F.array(own - 1, own, own + 1)))
    met = near.join(
        reports,
        (F.col("listener_id") == F.col("r_listener")) & (F.col("track") == F.col("r_track")) & (F.col("artist") == F.col("r_artist"))
        & (F.col("slice") == F.col("r_slice")) & (F.abs(F.col("at") - F.col("r_at")) <= width), "left")
    judged = met.groupBy("listener_id", "event_key").agg(F.max("is_play").alias("play"), F.max(~F.col("is_play")).alias("scrobble"))
    return judged.groupBy("listener_id").agg(
        F.count(F.lit(1)).alias("export_events"), F.count_if("play").alias("play_matches"), F.count_if("scrobble").alias("scrobble_matches"),
        F.count_if(F.col("play") | F.col("scrobble")).alias("any_matches"))


def artist_discoveries(plays: DataFrame, scrobbles: DataFrame, exports: DataFrame) -> DataFrame:
    """When each listener first heard each artist, by stripped, case-folded name, and from which feed.

    Names are folded once per listener and spelling, after the first aggregation.  At
    equal times the feed that comes first in the alphabet is named.
    """
    def heard(df: DataFrame, name: F.Column, at: str, source: str) -> DataFrame:
        return df.select("listener_id", name.alias("name"), F.struct(F.col(at).alias("at"), F.lit(source).alias("source")).alias("first")).where(F.col("first.at").isNotNull())

    events = (heard(plays, F.explode("artist_names"), "played_at", "plays")
              .unionByName(heard(scrobbles, F.col("artist_name"), "scrobbled_at", "scrobbles"))
              .unionByName(heard(exports, F.col("artist_name"), "ended_at", "exports")))
    spelled = events.groupBy("listener_id", "name").agg(F.min("first").alias("first")).withColumn("artist_key", casefold(strip("name")))
    return spelled.where(F.col("artist_key") != "").groupBy("listener_id", "artist_key").agg(F.min("first").alias("first")).select(
        "listener_id", "artist_key", F.col("first.at").alias("first_heard_at"), F.col("first.source").alias("source"))


def link_scrobbles(scrobbles: DataFrame, plays: DataFrame) -> DataFrame:
    """The catalogue track that each scrobble's names mean: ``track_id`` and ``candidate_count``.

    Candidates are tracks played under the scrobble's track name and artist.  One that was
    played from the scrobble's album goes before others, then the most played, then the
    least id.  Scrobbles are linked name by name, not one by one.
    """
    names = ["track", "artist", "album"]
    rows = scrobbles.select("listener_id", "event_key", *[casefold(strip(f"{name}_name")).alias(name) for name in names])
    known = plays.where(F.col("track_id").isNotNull()).groupBy("track_id", "track_name", "artist_names", "album_name").agg(F.count(F.lit(1)).alias("plays"))
    popular = known.groupBy("track_id").agg(F.sum("plays").alias("plays"))
    played = known.select("track_id", casefold(strip("track_name")).alias("track"), casefold(strip("album_name")).alias("played_album"),
                          F.explode(F.transform(casefold_each("artist_names"), strip)).alias("artist")).distinct()
    met = rows.select(*names).distinct().join(played, ["track", "artist"]).groupBy(*names, "track_id").agg(
        F.max(F.coalesce(F.col("album") == F.col("played_album"), F.lit(False))).alias("same_album"))
    best = met.join(popular, "track_id").groupBy(*names).agg(
        F.min(F.struct((~F.col("same_album")).alias("other_album"), (-F.col("plays")).alias("order"), "track_id")).alias("best"), F.count(F.lit(1)).alias("candidates"))
    best = best.toDF(*[f"of_{name}" for name in names], "best", "candidates")
    same = (F.col("track") == F.col("of_track")) & (F.col("artist") == F.col("of_artist")) & F.col("album").eqNullSafe(F.col("of_album"))
    return rows.join(best, same, "left").select("listener_id", "event_key", F.col("best.track_id").alias("track_id"), F.coalesce("candidates", F.lit(0)).cast("long").alias("candidate_count"))
