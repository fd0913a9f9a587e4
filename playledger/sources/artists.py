"""Artist-info lookup responses: classify each as found, not found or failed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.text import equal_when_folded

# The service's "no such artist" error: a valid, empty answer.
NOT_FOUND_ERROR = 6

_RESPONSE = "struct<error: int, message: string, artist: struct<name: string, tags: struct<tag: string>>>"

SCAN_COLUMNS = (
    "lookup_id", "artist_id", "artist_name", "fetched_at",
    "outcome", "error_code", "returned_name", "name_matches",
)


def classify_lookups(lookups: DataFrame) -> DataFrame:
    """Add outcome, error code, returned name, name match and the raw tag field.

    ``name_matches`` compares the returned and requested names under Unicode
    full case folding without trimming; it is NULL unless the artist was found.
    """
    response = F.from_json("response", _RESPONSE)
    artist = response.getField("artist")
    error = response.getField("error")
    outcome = (
        F.when(artist.isNotNull(), F.lit("found"))
        .when(error == F.lit(NOT_FOUND_ERROR), F.lit("not_found"))
        .otherwise(F.lit("failed"))
    )
    returned = F.when(artist.isNotNull(), artist.getField("name"))
    classified = lookups.select(
        "lookup_id", "artist_id", "artist_name", "fetched_at",
        outcome.alias("outcome"),
        F.when(artist.isNull(), error).alias("error_code"),
        returned.alias("returned_name"),
        F.when(artist.isNotNull(), artist.getField("tags").getField("tag")).alias("tag_field"),
    )
    matches = F.when(
        F.col("outcome") == "found",
        F.coalesce(equal_when_folded(F.col("returned_name"), F.col("artist_name")), F.lit(False)),
    )
    return classified.withColumn("name_matches", matches)


def scan_artist_info(lookups: DataFrame) -> DataFrame:
    """One classified row per landed lookup."""
    return classify_lookups(lookups).select(*SCAN_COLUMNS)
