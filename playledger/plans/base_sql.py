"""Checking SQL (DuckDB dialect) for the datasets every report builds on.

These CTEs restate, independently of the Spark plans, how raw plays, mart
plays, listener zones and artist tags follow from the landed tables (views
named after the tables).  Report checks append a final SELECT to them.
Case folding is approximated with ``lower`` plus the folds that ``lower``
misses for the scripts in use (ß, ẞ, ﬁ, ﬂ, final sigma).
"""

from __future__ import annotations

from playledger.functions.text import WHITESPACE
from playledger.operators.timezones import iana_zone_names

WHITESPACE_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def fold_sql(expr: str) -> str:
    """DuckDB expression approximating Unicode case folding of ``expr``."""
    return (
        f"lower(replace(replace(replace(replace(replace({expr}, 'ẞ', 'ss'), 'ß', 'ss'), "
        f"'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ς', 'σ'))"
    )


def strip_sql(expr: str) -> str:
    return f"trim({expr}, {WHITESPACE_SQL})"


def zone_values_sql() -> str:
    return ", ".join(f"('{n}')" for n in iana_zone_names())


def _raw_plays() -> str:
    return """
play_arrays AS (
  SELECT listener_id, fetch_id, fetched_at, file_name,
         CASE WHEN json_type(body, '$.items') = 'ARRAY'
              THEN CAST(json_extract(body, '$.items') AS JSON[]) END AS arr
  FROM play_pages
),
play_items AS (
  SELECT listener_id, fetch_id, fetched_at, file_name, CAST(i - 1 AS INTEGER) AS position, arr[i] AS item
  FROM (SELECT *, unnest(generate_series(1, len(arr))) AS i FROM play_arrays WHERE len(arr) > 0)
),
play_keys AS (
  SELECT *, TRY_CAST(json_extract_string(item, '$.played_at') AS TIMESTAMPTZ) AS played_at,
         json_extract_string(item, '$.track.id') AS track_id
  FROM play_items
),
raw_plays AS (
  SELECT listener_id, played_at, track_id, item AS payload, fetch_id, file_name
  FROM play_keys
  WHERE played_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY listener_id, played_at ORDER BY fetched_at, file_name, position) = 1
)"""


def _mart() -> str:
    return """
typed_plays AS (
  SELECT r.*,
    CASE
      WHEN json_type(payload, '$.track') IS NULL OR json_type(payload, '$.track') = 'NULL' THEN 'null_track'
      WHEN json_type(payload, '$.track.name') IS NULL OR json_type(payload, '$.track.name') = 'NULL' THEN 'missing_name'
      WHEN json_type(payload, '$.track.duration_ms') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 'bad_duration_ms'
      WHEN json_type(payload, '$.track.popularity') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 'bad_popularity'
      WHEN json_type(payload, '$.track.explicit') NOT IN ('NULL', 'BOOLEAN') THEN 'bad_explicit'
    END AS reason,
    CASE WHEN json_type(payload, '$.track.artists') = 'ARRAY'
         THEN CAST(json_extract(payload, '$.track.artists') AS JSON[]) ELSE [] END AS artists
  FROM raw_plays r
),
mart AS (
  SELECT listener_id, played_at,
    json_extract_string(payload, '$.track.id') AS track_id,
    json_extract_string(payload, '$.track.name') AS track_name,
    list_transform(artists, lambda a: json_extract_string(a, '$.name')) AS artist_names,
    list_transform(artists, lambda a: json_extract_string(a, '$.id')) AS artist_ids,
    json_extract_string(payload, '$.track.album.id') AS album_id,
    json_extract_string(payload, '$.track.album.name') AS album_name,
    json_extract_string(payload, '$.track.album.release_date') AS album_release_date,
    TRY_CAST(json_extract(payload, '$.track.duration_ms') AS INTEGER) AS duration_ms,
    TRY_CAST(json_extract(payload, '$.track.explicit') AS BOOLEAN) AS explicit,
    TRY_CAST(json_extract(payload, '$.track.popularity') AS SMALLINT) AS popularity,
    json_extract_string(payload, '$.track.external_urls.spotify') AS spotify_url
  FROM typed_plays
  WHERE reason IS NULL
)"""


def _zones() -> str:
    return f"""
zone_names AS (SELECT * FROM (VALUES {zone_values_sql()}) AS z(zone_name)),
zones AS (
  SELECT listener_id, setting_value AS timezone_name, updated_at
  FROM listener_settings
  WHERE setting_name = 'analytics_timezone' AND setting_value IN (SELECT zone_name FROM zone_names)
  QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY updated_at DESC, setting_value DESC) = 1
),
localized AS (
  SELECT m.*, COALESCE(z.timezone_name, 'UTC') AS timezone_name,
         timezone(COALESCE(z.timezone_name, 'UTC'), m.played_at) AS played_at_local,
         CAST(timezone(COALESCE(z.timezone_name, 'UTC'), m.played_at) AS DATE) AS played_date_local,
         CAST(hour(timezone(COALESCE(z.timezone_name, 'UTC'), m.played_at)) AS SMALLINT) AS hour_local
  FROM mart m LEFT JOIN zones z USING (listener_id)
)"""


def _tags() -> str:
    name = strip_sql("json_extract_string(e, '$.name')")
    tag_names = (
        "list_transform(CASE json_type(tag_field) WHEN 'ARRAY' THEN CAST(tag_field AS JSON[]) "
        "WHEN 'OBJECT' THEN [tag_field] ELSE [] END, "
        f"lambda e: {name})"
    )
    return f"""
classified_lookups AS (
  SELECT lookup_id, artist_id, artist_name, fetched_at,
    CASE WHEN json_type(response, '$.artist') = 'OBJECT' THEN 'found'
         WHEN TRY_CAST(json_extract(response, '$.error') AS INTEGER) = 6 THEN 'not_found'
         ELSE 'failed' END AS outcome,
    CASE WHEN json_type(response, '$.artist') = 'OBJECT' THEN json_extract_string(response, '$.artist.name') END AS returned_name,
    json_extract(response, '$.artist.tags.tag') AS tag_field
  FROM artist_lookups
),
lookup_tags AS (
  SELECT *,
    CASE WHEN outcome = 'found' AND {fold_sql('returned_name')} = {fold_sql('artist_name')}
         THEN list_distinct(list_filter({tag_names}, lambda n: n IS NOT NULL AND n <> ''))
         ELSE [] END AS tags
  FROM classified_lookups
  WHERE outcome IN ('found', 'not_found')
),
current_lookups AS (
  SELECT * FROM lookup_tags
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, artist_name DESC, lookup_id DESC) = 1
),
artist_tags AS (
  SELECT artist_id, unnest(tags) AS genre FROM current_lookups
)"""


def with_clause(*parts: str) -> str:
    """A WITH clause holding the named base CTE groups, in dependency order."""
    known = {"raw": _raw_plays, "mart": _mart, "zones": _zones, "tags": _tags}
    return "WITH " + ",".join(known[p]() for p in parts) + "\n"


RAW_PLAYS_CTES = with_clause("raw")
MART_CTES = with_clause("raw", "mart")
LOCAL_CTES = with_clause("raw", "mart", "zones")
TAGGED_CTES = with_clause("raw", "mart", "zones", "tags")
