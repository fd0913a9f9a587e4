"""Scrobble items: typed rows and content keys.

Scrobbles carry no id, so an item is identified by a content key over the
listener's user name, the epoch second and the folded texts; items that differ
only in case or outer white space share a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.jsonx import text_or_hash_text, vget
from playledger.functions.keys import content_key
from playledger.functions.text import strip

NORMALIZED_COLUMNS = (
    "listener_id", "username", "fetch_id", "page", "position",
    "scrobbled_at", "artist_name", "track_name", "album_name",
)
KEY_COLUMNS = ("listener_id", "fetch_id", "page", "position", "event_key")


def read_scrobble_items(items: DataFrame) -> DataFrame:
    """Add the item's stripped texts, ``uts`` text and ``kept`` flag.

    Artist and album are a string or ``{"#text": …}``; JSON null or missing
    texts count as empty.  An item is kept when ``date.uts`` is present and
    non-empty and both artist and name are non-empty after stripping.
    """
    v = F.try_parse_json("item")
    parsed = items.withColumn("_v", v)
    pv = F.col("_v")
    uts = vget(pv, "$.date.uts", "string")
    read = parsed.select(
        *items.columns,
        uts.alias("uts"),
        strip(F.coalesce(vget(pv, "$.name", "string"), F.lit(""))).alias("_name"),
        strip(F.coalesce(text_or_hash_text(vget(pv, "$.artist")), F.lit(""))).alias("_artist"),
        strip(F.coalesce(text_or_hash_text(vget(pv, "$.album")), F.lit(""))).alias("_album"),
        strip(F.coalesce(vget(pv, "$.mbid", "string"), F.lit(""))).alias("_mbid"),
    )
    kept = F.col("uts").isNotNull() & (F.col("uts") != "") & (F.col("_artist") != "") & (F.col("_name") != "")
    return read.withColumn("kept", kept)


def normalize_scrobbles(items: DataFrame) -> DataFrame:
    """Typed rows of the kept scrobble items (now-playing and blank items dropped)."""
    read = read_scrobble_items(items).where("kept")
    return read.select(
        *[c for c in items.columns if c != "item"],
        F.timestamp_seconds(F.col("uts").try_cast("bigint")).alias("scrobbled_at"),
        F.col("_artist").alias("artist_name"),
        F.col("_name").alias("track_name"),
        F.when(F.col("_album") != "", F.col("_album")).alias("album_name"),
        "item", "uts", "_mbid",
    )


def key_scrobbles(normalized: DataFrame) -> DataFrame:
    """Add ``event_key`` to normalised scrobbles.

    Parts: folded user name, uts as written, folded artist, folded name,
    folded album, stripped recording id.
    """
    key = content_key([
        (F.col("username"), True),
        (F.col("uts"), False),
        (F.col("artist_name"), True),
        (F.col("track_name"), True),
        (F.coalesce("album_name", F.lit("")), True),
        (F.col("_mbid"), False),
    ])
    return normalized.withColumn("event_key", key)
