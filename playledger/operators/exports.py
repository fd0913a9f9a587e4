"""Privacy-export events: unified fields, zone check and content keys.

Current exports name fields ``master_metadata_*`` and ``ts``; legacy exports
use ``trackName``, ``artistName``, ``endTime`` and ``msPlayed``.  Elements
without a track, artist or time (podcasts) are dropped.  A time must carry a
zone or offset; one without is quarantined rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.jsonx import vget
from playledger.functions.keys import content_key
from playledger.functions.text import blank_to_null, strip
from playledger.functions.timefmt import iso_seconds, local_wall_clock, parse_instant

NORMALIZED_COLUMNS = (
    "listener_id", "source_file", "position", "ended_at", "time_text",
    "track_uri", "track_name", "artist_name", "album_name", "ms_played",
)
KEY_COLUMNS = ("listener_id", "source_file", "position", "event_key")
REJECT_COLUMNS = ("listener_id", "source_file", "position", "reason")

# An ISO 8601 date-time ending in Z or a numeric offset.
_ZONED_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|z|[+-]\d{2}(:?\d{2})?)$"
_OFFSET = r"(Z|z|[+-]\d{2}(:?\d{2})?)$"


def _text(v: Column, field: str) -> Column:
    return vget(v, f"$.{field}", "string")


def _first_filled(v: Column, current: str, legacy: str) -> Column:
    """The current field, or the legacy one when it is missing, null or empty."""
    return F.coalesce(blank_to_null(_text(v, current)), blank_to_null(_text(v, legacy)))


def read_export_elements(elements: DataFrame) -> DataFrame:
    """Add unified fields, ``complete`` and ``zoned`` flags to object elements.

    ``elements`` has a ``value`` VARIANT column (see ``sources.exports``).
    Blankness is tested before stripping, so ' ' is kept and becomes ''.
    """
    v = F.col("value")
    time_text = _first_filled(v, "ts", "endTime")
    ms = F.when(vget(v, "$.ms_played").isNotNull(), vget(v, "$.ms_played", "int")).otherwise(
        vget(v, "$.msPlayed", "int")
    )
    album = blank_to_null(_text(v, "master_metadata_album_album_name"))
    read = elements.select(
        *elements.columns,
        time_text.alias("time_text"),
        _text(v, "spotify_track_uri").alias("track_uri"),
        strip(_first_filled(v, "master_metadata_track_name", "trackName")).alias("track_name"),
        strip(_first_filled(v, "master_metadata_album_artist_name", "artistName")).alias("artist_name"),
        strip(album).alias("album_name"),
        ms.alias("ms_played"),
    )
    complete = F.col("time_text").isNotNull() & F.col("track_name").isNotNull() & F.col("artist_name").isNotNull()
    zoned = F.col("time_text").rlike(_ZONED_TIME)
    ended_at = F.when(zoned, parse_instant(F.col("time_text")))
    return (
        read.withColumn("complete", complete)
        .withColumn("ended_at", ended_at)
        .withColumn("zoned", ended_at.isNotNull())
    )


def normalize_export(elements: DataFrame) -> DataFrame:
    """Typed events of the complete elements whose time carries a zone."""
    read = read_export_elements(elements)
    return read.where(F.col("complete") & F.col("zoned"))


def zoneless_rejects(elements: DataFrame) -> DataFrame:
    """Complete elements whose time has no zone or offset."""
    read = read_export_elements(elements)
    return read.where(F.col("complete") & ~F.col("zoned")).select(
        "listener_id", "source_file", "position", F.lit("time_without_zone").alias("reason"),
    )


def written_offset(time_text: Column) -> Column:
    """The offset as written, printed as ±HH:MM ('Z' prints +00:00)."""
    raw = F.regexp_extract(time_text, _OFFSET, 1)
    digits = F.regexp_replace(raw, ":", "")
    return (
        F.when(F.upper(raw) == "Z", F.lit("+00:00"))
        .when(F.length(digits) == 3, F.concat(digits, F.lit(":00")))
        .otherwise(F.concat(F.substring(digits, 1, 3), F.lit(":"), F.substring(digits, 4, 2)))
    )


def iso_in_written_offset(ended_at: Column, time_text: Column) -> Column:
    """YYYY-MM-DDTHH:MM:SS[.ffffff]±HH:MM of the instant in its written offset.

    The fraction is printed, with six digits, only when it is not zero.
    """
    offset = written_offset(time_text)
    wall = local_wall_clock(ended_at, offset)
    micros = F.pmod(F.unix_micros(ended_at), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(iso_seconds(wall), fraction, offset)


def key_export(normalized: DataFrame) -> DataFrame:
    """Add ``event_key``: written time, URI, folded track, folded artist, ms played.

    Album and file are not part of it, so one event in two files shares a key,
    while one instant written in two offsets gives two keys.
    """
    ms_text = F.when(F.col("ms_played").isNull() | (F.col("ms_played") == 0), F.lit("")).otherwise(
        F.col("ms_played").cast("string")
    )
    key = content_key([
        (iso_in_written_offset(F.col("ended_at"), F.col("time_text")), False),
        (F.coalesce("track_uri", F.lit("")), False),
        (F.col("track_name"), True),
        (F.col("artist_name"), True),
        (ms_text, False),
    ])
    return normalized.withColumn("event_key", key)
