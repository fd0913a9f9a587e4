"""Artist enrichment: genre tags from landed artist-info lookups.

A lookup is usable when the service found the artist or answered "not found";
other errors are transient and leave the artist pending.  An artist's current
lookup is its usable lookup with the latest ``fetched_at`` (ties: greatest
requested name, then greatest lookup id), so applying lookups in any arrival
order gives the same dimension.  Tags are accepted only when the returned name
equals the requested one under case folding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.jsonx import object_or_array
from playledger.functions.text import casefold_each, strip
from playledger.operators.dedup import first_per_key
from playledger.sources.artists import classify_lookups

USABLE_OUTCOMES = ("found", "not_found")

TAG_COLUMNS = ("lookup_id", "artist_id", "artist_name", "tags")
DIMENSION_COLUMNS = ("artist_id", "artist_name", "fetched_at", "outcome", "tag_count")


def _tag_names(tag_field: F.Column) -> F.Column:
    """Names of ``tags.tag`` entries (array of objects or one object)."""
    entries = object_or_array(tag_field)
    return F.transform(entries, lambda e: F.from_json(e, "struct<name: string>").getField("name"))


def extract_artist_tags(lookups: DataFrame) -> DataFrame:
    """Per usable lookup: its cleaned, de-duplicated, sorted tag names.

    Names are stripped, blanks dropped and exact duplicates removed; case is
    kept.  Sorting is by case-folded name, then by the name itself, so case
    variants sit together in binary order.  Not-found and mismatched lookups
    give an empty array; failed lookups give no row.
    """
    classified = classify_lookups(lookups).where(F.col("outcome").isin(*USABLE_OUTCOMES))
    names = F.array_distinct(
        F.filter(F.transform(_tag_names(F.col("tag_field")), strip), lambda n: n.isNotNull() & (n != ""))
    )
    cleaned = classified.withColumn(
        "_names", F.when(F.col("name_matches"), F.coalesce(names, F.array().cast("array<string>")))
        .otherwise(F.array().cast("array<string>"))
    )
    ordered = F.transform(
        F.array_sort(F.zip_with(casefold_each(F.col("_names")), F.col("_names"),
                                lambda f, n: F.struct(f.alias("f"), n.alias("n")))),
        lambda s: s.getField("n"),
    )
    return cleaned.select(*TAG_COLUMNS[:3], "fetched_at", "outcome", ordered.alias("tags"))


def current_lookups(lookups: DataFrame) -> DataFrame:
    """Each artist's current usable lookup with its tags.

    Columns: lookup_id, artist_id, artist_name, fetched_at, outcome, tags.
    The lookup table grows with the artist catalogue, not with listening.
    """
    tagged = extract_artist_tags(lookups)
    return first_per_key(
        tagged, ["artist_id"],
        [F.col("fetched_at").desc(), F.col("artist_name").desc(), F.col("lookup_id").desc()],
    )


def artist_tags(lookups: DataFrame) -> DataFrame:
    """(artist_id, genre) for every looked-up artist's current tag set."""
    return current_lookups(lookups).select("artist_id", F.explode("tags").alias("genre"))


def artist_dimension(lookups: DataFrame) -> DataFrame:
    """Per looked-up artist: current name sent, fetch time, outcome, tag count."""
    return current_lookups(lookups).select(
        "artist_id", "artist_name", "fetched_at", "outcome", F.size("tags").alias("tag_count"),
    )


def credited_artist_ids(credits: DataFrame) -> DataFrame:
    """Distinct non-null artist ids among (artist_id, artist_name) credits."""
    return credits.where(F.col("artist_id").isNotNull()).select("artist_id").distinct()


def pending_artists(credits: DataFrame, lookups: DataFrame) -> DataFrame:
    """Credited (artist_id, artist_name) pairs whose id has no usable lookup."""
    usable = classify_lookups(lookups).where(F.col("outcome").isin(*USABLE_OUTCOMES)).select("artist_id")
    named = credits.where(F.col("artist_id").isNotNull()).select("artist_id", "artist_name").distinct()
    return named.join(usable, "artist_id", "left_anti")
