"""Listening reports over mart plays.

Inputs are mart plays (one row per listener and instant), localised plays
(see ``operators.timezones``) and artist tags (artist_id, genre).  Every
report is an aggregation with partial (map-side) combining; distinct counts
are exact.  ``by=("listener_id",)`` computes a report per listener instead of
over everyone.  Rankings use a total order: NULL names sort last, remaining
group keys break ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.timefmt import russian_label
from playledger.operators.plays import play_keys
from playledger.operators.topk import top_k
from playledger.sources.plays import explode_play_items, stored_items

NO_GENRES = "—"
PLAY_KEY = ("listener_id", "played_at")


def artists_text(col: str = "artist_names") -> F.Column:
    """Artist names joined by ', ' (NULL names skipped, '' for none)."""
    return F.array_join(F.col(col), ", ")


def explode_play_artists(plays: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per play and credited position, names paired with ids.

    Plays with no artists give no rows; a name credited twice gives two.
    """
    pairs = F.arrays_zip(F.col("artist_names").alias("name"), F.col("artist_ids").alias("id"))
    exploded = plays.select(*PLAY_KEY, *keep, F.posexplode(pairs).alias("artist_position", "a"))
    return exploded.select(
        *PLAY_KEY, *keep, "artist_position",
        F.col("a.id").alias("artist_id"), F.col("a.name").alias("artist_name"),
    )


def play_genres(plays: DataFrame, tags: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Distinct (play, genre) over the tags of each play's credited artist ids.

    Tags join by artist id, never by name.  The tag table is catalogue-sized
    and broadcast when small enough; artist ids are de-duplicated per play
    before the join.
    """
    ids = plays.select(*PLAY_KEY, *keep, F.explode(F.array_distinct("artist_ids")).alias("artist_id"))
    joined = ids.where(F.col("artist_id").isNotNull()).join(tags, "artist_id")
    return joined.select(*PLAY_KEY, *keep, "genre").distinct()


def play_genre_labels(plays: DataFrame, tags: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every play with its distinct genres sorted and joined by ', ', or '—'.

    The columns to ``keep`` travel through the same aggregation, so that the
    plays need not be computed again and joined to their labels.
    """
    kept = F.struct(*keep) if keep else F.lit(None)
    ids = plays.select(*PLAY_KEY, kept.alias("_kept"), F.explode_outer(F.array_distinct("artist_ids")).alias("artist_id"))
    joined = ids.join(tags, "artist_id", "left")
    labels = joined.groupBy(*PLAY_KEY).agg(F.first("_kept").alias("_kept"), F.array_sort(F.collect_set("genre")).alias("g"))
    return labels.select(
        *PLAY_KEY, *[F.col(f"_kept.{name}").alias(name) for name in keep],
        F.when(F.size("g") > 0, F.array_join("g", ", ")).otherwise(F.lit(NO_GENRES)).alias("genres"),
    )


def track_stats(plays: DataFrame) -> DataFrame:
    return plays.groupBy("track_id", "track_name", "artist_names").agg(
        F.count(F.lit(1)).alias("play_count"),
        F.min("played_at").alias("first_played_at"),
        F.max("played_at").alias("last_played_at"),
    )


def artist_stats(plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per credited artist name: rows, distinct tracks, first and last play."""
    rows = explode_play_artists(plays, keep=["track_id"])
    return rows.groupBy(*by, "artist_name").agg(
        F.count(F.lit(1)).alias("play_count"),
        F.count_distinct("track_id").alias("unique_tracks"),
        F.min("played_at").alias("first_played_at"),
        F.max("played_at").alias("last_played_at"),
    )


def _per_track_then_bucket(local: DataFrame, keys: Sequence[str], explicit: bool) -> DataFrame:
    """Exact distinct-track counts per bucket in two plain aggregations.

    Plays are first counted per (bucket, track_id), then the tracks are
    counted per bucket; unlike several ``count(DISTINCT …)`` in one
    aggregation, no row is expanded, and both steps combine map-side.
    """
    first = [F.count(F.lit(1)).alias("_plays")]
    if explicit:
        first.append(F.max(F.coalesce(F.col("explicit"), F.lit(False))).alias("_explicit"))
    per_track = local.groupBy(*keys, "track_id").agg(*first)
    second = [
        F.sum("_plays").alias("play_count"),
        F.count("track_id").alias("unique_tracks"),
    ]
    if explicit:
        second.append(F.count(F.when(F.col("_explicit"), F.col("track_id"))).alias("explicit_track_plays"))
    return per_track.groupBy(*keys).agg(*second)


def daily_stats(local: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Plays, distinct tracks and distinct explicit tracks per local day."""
    return _per_track_then_bucket(local, [*by, "played_date_local"], explicit=True)


def hourly_stats(local: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _per_track_then_bucket(local, [*by, "hour_local"], explicit=False)


def genre_stats(genres: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct plays per genre; ``genres`` is distinct (play, genre)."""
    return genres.groupBy(*by, "genre").agg(F.count(F.lit(1)).alias("play_count"))


def date_bounds(local: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Least and greatest local date (one row, NULLs when empty, without ``by``)."""
    return local.groupBy(*by).agg(
        F.min("played_date_local").alias("first_play_date"),
        F.max("played_date_local").alias("last_play_date"),
    )


def period_summary(local: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Plays crediting an artist: distinct plays, tracks and names, first and last.

    Plays with an empty artist list are left out of every column.
    """
    rows = explode_play_artists(local, keep=["track_id"])
    return rows.groupBy(*by).agg(
        F.count_distinct(*PLAY_KEY).alias("total_plays"),
        F.count_distinct("track_id").alias("unique_tracks"),
        F.count_distinct("artist_name").alias("unique_artists"),
        F.min("played_at").alias("first_play"),
        F.max("played_at").alias("last_play"),
    )


def period_counts(local: DataFrame, bucket: str) -> DataFrame:
    """Plays per local bucket column (a day or an hour), every play counted."""
    return local.groupBy(bucket).agg(F.count(F.lit(1)).alias("play_count"))


def trends(local: DataFrame, unit: str, by: Sequence[str] = ()) -> DataFrame:
    """Plays, distinct tracks and distinct credited names per local week or month.

    Weeks start on Monday; months on their first day.  A play gives one row for
    its track and one for each name; equal ones are merged before the shuffle,
    and a second aggregation counts them, all in one pass over the plays.
    """
    start = F.date_trunc(unit, F.col("played_date_local")).cast("date").alias(f"{unit}_start")
    named = F.transform(F.array_distinct("artist_names"), lambda name: F.struct(F.lit(False).alias("is_track"), name.alias("value")))
    track = F.array(F.struct(F.lit(True).alias("is_track"), F.col("track_id").alias("value")))
    things = local.select(*by, start, F.explode(F.concat(track, named)).alias("thing"))
    met = things.groupBy(*by, f"{unit}_start", "thing.is_track", "thing.value").agg(F.count(F.lit(1)).alias("plays"))
    return met.groupBy(*by, f"{unit}_start").agg(
        F.sum(F.when(F.col("is_track"), F.col("plays"))).alias("play_count"),
        F.count(F.when(F.col("is_track"), F.col("value"))).alias("unique_tracks"),
        F.count(F.when(~F.col("is_track"), F.col("value"))).alias("unique_artists"),
    )


def album_stats(local: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return local.groupBy(*by, "album_id", "album_name").agg(
        F.count(F.lit(1)).alias("play_count"),
        F.count_distinct("track_id").alias("unique_tracks"),
        F.min("played_at").alias("first_played_at"),
        F.max("played_at").alias("last_played_at"),
    )


def yearly_recap(events: DataFrame) -> DataFrame:
    """Per listener and local year of export history: totals, and the artist and track heard longest.

    ``events`` has listener_id, played_at, track_name, artist_name, ms_played and
    played_date_local.  Songs are summed first, artists from songs and years from
    artists, each level from the few rows of the one before; a winner is the least
    of (minus time, names).
    """
    year = F.year("played_date_local").alias("year")
    songs = events.groupBy("listener_id", year, "artist_name", "track_name").agg(
        F.count(F.lit(1)).alias("play_count"), F.sum(F.coalesce("ms_played", F.lit(0)).cast("long")).alias("ms"))
    artists = songs.groupBy("listener_id", "year", "artist_name").agg(
        F.sum("play_count").alias("play_count"), F.sum("ms").alias("ms"), F.count(F.lit(1)).alias("tracks"),
        F.min(F.struct((-F.col("ms")).alias("order"), "track_name", "artist_name")).alias("song"))
    return artists.groupBy("listener_id", "year").agg(
        F.sum("play_count").alias("play_count"), F.sum("ms").alias("ms_played"), F.sum("tracks").alias("unique_tracks"), F.count(F.lit(1)).alias("unique_artists"),
        F.min(F.struct((-F.col("ms")).alias("order"), "artist_name")).alias("artist"), F.min("song").alias("song"),
    ).select("listener_id", "year", "play_count", "ms_played", "unique_tracks", "unique_artists", F.col("artist.artist_name").alias("top_artist"),
             F.col("song.track_name").alias("top_track"), F.col("song.artist_name").alias("top_track_artist"))


def listening_sessions(plays: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each listener's stretches of plays with at most ``gap_minutes`` between one and the next.

    Plays are first cut into stretches within each UTC day, so that a heavy listener's
    plays are spread over many tasks; then neighbouring stretches that lie close enough
    are joined, of which there are far fewer.
    """
    gap = gap_minutes * 60_000_000
    days = Window.partitionBy("listener_id", "day").orderBy("at")
    parts = plays.select("listener_id", "track_id", "played_at", F.unix_micros("played_at").alias("at")).withColumn("day", F.floor(F.col("at") / 86_400_000_000))
    parts = parts.withColumn("pause", F.coalesce(F.col("at") - F.lag("at").over(days) > gap, F.lit(False)).cast("int")).withColumn("part", F.sum("pause").over(days))
    parts = parts.groupBy("listener_id", "day", "part").agg(
        F.min("played_at").alias("started_at"), F.max("played_at").alias("ended_at"), F.count(F.lit(1)).alias("play_count"), F.collect_set("track_id").alias("tracks"))
    order = Window.partitionBy("listener_id").orderBy("started_at")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(order)) > gap
    joined = parts.withColumn("pause", F.coalesce(pause, F.lit(False)).cast("int")).withColumn("session", F.sum("pause").over(order))
    return joined.groupBy("listener_id", "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("play_count").alias("play_count"),
        F.size(F.array_distinct(F.flatten(F.collect_list("tracks")))).cast("long").alias("unique_tracks")).drop("session")


def _track_order():
    return [
        F.col("play_count").desc(), F.col("track_name").asc_nulls_last(),
        F.col("artists").asc_nulls_last(), F.col("artist_names").asc_nulls_last(),
    ]


def top_tracks(local: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Most played (track_name, artist_names) groups, ignoring the track id."""
    groups = local.groupBy(*by, "track_name", "artist_names").agg(F.count(F.lit(1)).alias("play_count"))
    ranked = top_k(groups.withColumn("artists", artists_text()), _track_order(), k, by)
    return ranked.select(*by, "rank", "track_name", "artists", "play_count")


def top_artists(local: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    stats = artist_stats(local, by)
    order = [F.col("play_count").desc(), F.col("artist_name").asc_nulls_last()]
    return top_k(stats, order, k, by).select(*by, "rank", "artist_name", "play_count", "unique_tracks")


def top_genres(local: DataFrame, tags: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Genres with the most distinct plays (a play counts once per genre)."""
    counts = genre_stats(play_genres(local, tags), by)
    order = [F.col("play_count").desc(), F.col("genre").asc()]
    return top_k(counts, order, k, by).select(*by, "rank", "genre", "play_count")


def recent_plays(local: DataFrame, tags: DataFrame, k: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """Latest plays with local time, a Russian date label, artists, album, genres.

    The genre labels are computed only for the k plays kept.
    """
    order = [F.col("played_at").desc(), F.col("listener_id").asc()]
    latest = top_k(local, order, k, by).withColumn("artists", artists_text())
    return play_genre_labels(latest, tags, ["rank", "played_at_local", "track_name", "artists", "album_name"]).select(
        "listener_id", "rank", "played_at", "played_at_local", russian_label(F.col("played_at_local")).alias("label"),
        "track_name", "artists", "album_name", "genres",
    )


def all_time_top_tracks(stats: DataFrame, k: int = 20) -> DataFrame:
    ranked = top_k(
        stats.withColumn("artists", artists_text()),
        [F.col("play_count").desc(), F.col("track_name").asc_nulls_last(), F.col("track_id").asc_nulls_last(),
         F.col("artists").asc_nulls_last(), F.col("artist_names").asc_nulls_last()],
        k,
    )
    return ranked.select("rank", "track_id", "track_name", "artists", "play_count", "first_played_at", "last_played_at")


def all_time_top_artists(stats: DataFrame, k: int = 20) -> DataFrame:
    ranked = top_k(stats, [F.col("play_count").desc(), F.col("artist_name").asc_nulls_last()], k)
    return ranked.select("rank", "artist_name", "play_count", "unique_tracks", "first_played_at", "last_played_at")


def recent_raw_plays(pages: DataFrame, k: int = 20) -> DataFrame:
    """Latest raw plays with name and first artist read from the stored item.

    The plays are chosen by their keys alone; only the ``k`` responses that hold
    them are read again for the items.
    """
    keys = play_keys(explode_play_items(pages))
    latest = top_k(keys, [F.col("played_at").desc(), F.col("listener_id").asc()], k).select("rank", "listener_id", "played_at", "fetch_id", "position")
    items = stored_items(pages, latest).dropDuplicates(["rank"])
    return items.select(
        "rank", "listener_id", "played_at",
        F.get_json_object("item", "$.track.name").alias("track_name"),
        F.get_json_object("item", "$.track.artists[0].name").alias("artist_name"),
    )


def plays_crediting(local: DataFrame, artist: F.Column) -> DataFrame:
    """Plays whose artist_names contain ``artist`` exactly."""
    return local.where(F.array_contains("artist_names", artist))


def plays_tagged(local: DataFrame, tags: DataFrame, genre: F.Column) -> DataFrame:
    """Plays carrying ``genre`` among their artists' tags, each play once."""
    tagged = play_genres(local, tags).where(F.col("genre") == genre).select(*PLAY_KEY)
    return local.join(tagged, list(PLAY_KEY), "left_semi")


def listen_again_candidates(
    plays: DataFrame, as_of, min_plays: int, idle_days: int, k: int = 10,
) -> DataFrame:
    """Per listener, often-played tracks not heard for ``idle_days`` before ``as_of``.

    Counts plays per (listener, track_id) up to ``as_of``; a track qualifies
    with at least ``min_plays`` plays and a last play before ``as_of`` minus
    ``idle_days`` days.  Ranked by plays, then the earlier last play, then id;
    the name is the one on the latest play.
    """
    cutoff = F.lit(as_of).cast("timestamp")
    counted = (
        plays.where(F.col("track_id").isNotNull() & (F.col("played_at") <= cutoff))
        .groupBy("listener_id", "track_id")
        .agg(
            F.count(F.lit(1)).alias("play_count"),
            F.max("played_at").alias("last_played_at"),
            F.max_by("track_name", "played_at").alias("track_name"),
        )
    )
    idle = counted.where(
        (F.col("play_count") >= min_plays)
        # Days of 24 hours, whatever the session's zone and its clock changes.
        & (F.unix_micros("last_played_at") < F.unix_micros(cutoff) - F.lit(int(idle_days) * 86_400_000_000))
    )
    order = [F.col("play_count").desc(), F.col("last_played_at").asc(), F.col("track_id").asc()]
    return top_k(idle, order, k, ("listener_id",)).select(
        "listener_id", "rank", "track_id", "track_name", "play_count", "last_played_at",
    )
