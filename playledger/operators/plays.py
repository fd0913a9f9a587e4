"""Raw plays and the listening mart.

A play is identified by (listener_id, played_at).  The first item seen, by
fetch time, file name and position, wins; later items for the same instant are
discarded even when their track differs.  The mart flattens each raw play's
item into typed columns; items that cannot be typed are rejected with a reason
instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.jsonx import is_json_boolean, is_json_integer, is_json_null, vget
from playledger.operators.dedup import first_per_key

RAW_PLAY_COLUMNS = ("listener_id", "played_at", "track_id", "payload", "fetch_id", "file_name")

MART_COLUMNS = (
    "listener_id", "played_at", "track_id", "track_name", "artist_names", "artist_ids",
    "album_id", "album_name", "album_release_date", "duration_ms", "explicit",
    "popularity", "spotify_url",
)

REJECT_COLUMNS = ("listener_id", "played_at", "reason", "payload")


def first_plays(items: DataFrame) -> DataFrame:
    """One raw play per (listener_id, played_at): the first item to arrive.

    ``items`` are exploded play items (see ``sources.plays``).  Items without
    an instant cannot be keyed and are left out.
    """
    keyed = items.where(F.col("played_at").isNotNull())
    first = first_per_key(keyed, ["listener_id", "played_at"], ["fetched_at", "file_name", "position"])
    return first.select(
        "listener_id", "played_at", "track_id", F.col("item").alias("payload"), "fetch_id", "file_name",
    )


def play_keys(items: DataFrame) -> DataFrame:
    """The first item per (listener_id, played_at) by its keys alone, without its text."""
    keys = items.where(F.col("played_at").isNotNull()).select("listener_id", "played_at", "fetch_id", "fetched_at", "file_name", "position")
    return first_per_key(keys, ["listener_id", "played_at"], ["fetched_at", "file_name", "position"])


def _present_but(value, ok) -> F.Column:
    """True when the field is present, not JSON null and fails ``ok``."""
    return value.isNotNull() & ~is_json_null(value) & ~ok(value)


def flatten_plays(raw: DataFrame) -> DataFrame:
    """Type every raw play; ``reject_reason`` is NULL for plays the mart keeps.

    Reasons, first that applies: null_track, missing_name, bad_duration_ms,
    bad_popularity, bad_explicit.  Keeps every input column.
    """
    parsed = raw.withColumn("_track", vget(F.try_parse_json("payload"), "$.track"))
    t = F.col("_track")
    name = vget(t, "$.name")
    duration = vget(t, "$.duration_ms")
    popularity = vget(t, "$.popularity")
    explicit = vget(t, "$.explicit")
    reason = (
        F.when(t.isNull() | is_json_null(t), F.lit("null_track"))
        .when(name.isNull() | is_json_null(name), F.lit("missing_name"))
        .when(_present_but(duration, is_json_integer), F.lit("bad_duration_ms"))
        .when(_present_but(popularity, is_json_integer), F.lit("bad_popularity"))
        .when(_present_but(explicit, is_json_boolean), F.lit("bad_explicit"))
    )
    artists = F.coalesce(vget(t, "$.artists", "array<variant>"), F.array().cast("array<variant>"))
    return parsed.select(
        *[c for c in raw.columns if c != "track_id"],
        reason.alias("reject_reason"),
        vget(t, "$.id", "string").alias("track_id"),
        vget(t, "$.name", "string").alias("track_name"),
        F.transform(artists, lambda a: F.try_variant_get(a, "$.name", "string")).alias("artist_names"),
        F.transform(artists, lambda a: F.try_variant_get(a, "$.id", "string")).alias("artist_ids"),
        vget(t, "$.album.id", "string").alias("album_id"),
        vget(t, "$.album.name", "string").alias("album_name"),
        vget(t, "$.album.release_date", "string").alias("album_release_date"),
        vget(t, "$.duration_ms", "int").alias("duration_ms"),
        vget(t, "$.explicit", "boolean").alias("explicit"),
        vget(t, "$.popularity", "smallint").alias("popularity"),
        vget(t, "$.external_urls.spotify", "string").alias("spotify_url"),
    )


def mart_plays(raw: DataFrame) -> DataFrame:
    """The mart rows of ``raw``: typed plays that were not rejected."""
    return flatten_plays(raw).where(F.col("reject_reason").isNull()).select(*MART_COLUMNS)


def mart_rejects(raw: DataFrame) -> DataFrame:
    """Raw plays the mart refuses, with the first reason that applies."""
    return (
        flatten_plays(raw)
        .where(F.col("reject_reason").isNotNull())
        .select("listener_id", "played_at", F.col("reject_reason").alias("reason"), "payload")
    )


def _credits(payload: F.Column) -> F.Column:
    """``track.artists[]`` of an item as (artist_id, artist_name) structs."""
    artists = vget(vget(F.try_parse_json(payload), "$.track"), "$.artists", "array<variant>")
    return F.transform(artists, lambda a: F.struct(
        F.try_variant_get(a, "$.id", "string").alias("artist_id"), F.try_variant_get(a, "$.name", "string").alias("artist_name")))


def credited_artists(raw: DataFrame) -> DataFrame:
    """(artist_id, artist_name) credits of raw plays, every play included.

    Reads ``track.artists[]`` straight from the payload, so rejected plays
    count too.  Not de-duplicated.
    """
    return raw.select(F.inline(_credits(F.col("payload"))))


def credited_by_items(items: DataFrame) -> DataFrame:
    """The credits of raw plays straight from exploded items.

    Only credits go through the first-wins shuffle, not the items' texts.
    """
    keyed = items.where(F.col("played_at").isNotNull()).select(
        "listener_id", "played_at", "fetched_at", "file_name", "position", _credits(F.col("item")).alias("credits"))
    first = first_per_key(keyed, ["listener_id", "played_at"], ["fetched_at", "file_name", "position"])
    return first.select(F.inline("credits"))


def mart_from_items(items: DataFrame) -> DataFrame:
    """Mart plays straight from exploded items, without materialising raw plays.

    Each item is typed first and only the narrow mart columns go through the
    first-wins shuffle, instead of whole payload texts.  The result equals
    ``mart_plays(first_plays(items))``: the first item per key wins whether or
    not it is rejected, and rejected winners are then left out.
    """
    keyed = items.where(F.col("played_at").isNotNull()).withColumnRenamed("item", "payload")
    typed = flatten_plays(keyed)
    first = first_per_key(
        typed.select(*MART_COLUMNS, "reject_reason", "fetched_at", "file_name", "position"),
        ["listener_id", "played_at"], ["fetched_at", "file_name", "position"],
    )
    return first.where(F.col("reject_reason").isNull()).select(*MART_COLUMNS)
