"""Checking SQL (DuckDB dialect) for the load jobs in ``plans.jobs``.

Each states the table a job leaves behind after loading all landed rows.
"""

from __future__ import annotations

from playledger.plans.base_sql import with_clause
from playledger.plans.feeds_sql import _PAGE_STATES, _SCROBBLE_ITEMS, KEY_SCROBBLES_SQL, _CREDITS

INGEST_RECENT_PLAYS_SQL = with_clause("raw") + """
SELECT listener_id, played_at, track_id, CAST(payload AS VARCHAR) AS payload, fetch_id, file_name FROM raw_plays"""

BUILD_LISTENING_MART_SQL = with_clause("raw", "mart") + """
SELECT * FROM mart"""

_CREDITED = with_clause("raw", "tags") + "," + _CREDITS + """,
credited AS (SELECT DISTINCT artist_id FROM credits WHERE artist_id IS NOT NULL)"""

ENRICH_ARTIST_GENRES_SQL = _CREDITED + """
SELECT t.artist_id, t.genre FROM artist_tags t WHERE t.artist_id IN (SELECT artist_id FROM credited)"""

UPSERT_ARTISTS_SQL = _CREDITED + """
SELECT artist_id, artist_name, fetched_at, outcome, CAST(len(tags) AS INTEGER) AS tag_count
FROM current_lookups WHERE artist_id IN (SELECT artist_id FROM credited)"""

UPSERT_TIMEZONES_SQL = with_clause("zones") + """,
listeners AS (SELECT listener_id FROM play_pages UNION SELECT listener_id FROM listener_settings)
SELECT l.listener_id, COALESCE(z.timezone_name, 'UTC') AS timezone_name, z.updated_at,
       z.timezone_name IS NULL AS is_default
FROM listeners l LEFT JOIN zones z USING (listener_id)"""

ARTIST_TAG_COVERAGE_SQL = with_clause("raw", "mart", "tags") + "," + _CREDITS + """,
credited AS (SELECT DISTINCT artist_id FROM credits WHERE artist_id IS NOT NULL),
status AS (
  SELECT c.artist_id,
    CASE WHEN l.artist_id IS NULL THEN 'pending' WHEN len(l.tags) > 0 THEN 'tagged' ELSE 'untagged' END AS status
  FROM credited c LEFT JOIN current_lookups l USING (artist_id)
),
play_status AS (
  SELECT DISTINCT p.listener_id, p.played_at, s.status
  FROM (SELECT listener_id, played_at, unnest(artist_ids) AS artist_id FROM mart) p JOIN status s USING (artist_id)
),
every(status) AS (VALUES ('tagged'), ('untagged'), ('pending'))
SELECT e.status,
  (SELECT count(*) FROM status s WHERE s.status = e.status) AS artist_count,
  (SELECT count(*) FROM play_status p WHERE p.status = e.status) AS play_count
FROM every e"""

ARCHIVE_RESPONSES_SQL = """
SELECT DISTINCT 'plays' AS source, listener_id, fetch_id, 1 AS page, fetched_at,
       CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, body
FROM play_pages
UNION ALL
SELECT DISTINCT 'scrobbles', listener_id, fetch_id, page, fetched_at, CAST(timezone('UTC', fetched_at) AS DATE), body
FROM scrobble_pages"""

_SCROBBLE_KEYED = KEY_SCROBBLES_SQL.replace(
    "SELECT listener_id, fetch_id, page, position,",
    "SELECT listener_id, fetch_id, page, position, fetched_at, uts, t_artist, t_name, t_album, item,",
)

INGEST_SCROBBLES_SQL = f"""WITH keyed AS ({_SCROBBLE_KEYED})
SELECT listener_id, event_key, to_timestamp(CAST(uts AS BIGINT)) AS scrobbled_at, t_artist AS artist_name,
       t_name AS track_name, NULLIF(t_album, '') AS album_name, CAST(item AS VARCHAR) AS payload
FROM keyed
QUALIFY row_number() OVER (PARTITION BY listener_id, event_key ORDER BY fetched_at, fetch_id, page, position) = 1"""

REBUILD_RAW_TABLES_SQL = f"""SELECT 'plays' AS source, listener_id, played_at AS event_at, NULL AS event_key, fetch_id, payload
FROM ({INGEST_RECENT_PLAYS_SQL})
UNION ALL
SELECT 'scrobbles', listener_id, scrobbled_at, event_key, fetch_id, payload
FROM ({INGEST_SCROBBLES_SQL.replace("SELECT listener_id, event_key, to_t", "SELECT listener_id, fetch_id, event_key, to_t")})"""

_RUNS = f"""{with_clause("raw")},
plays_distinct AS (SELECT * FROM play_pages QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY fetched_at) = 1),
play_runs AS (
  SELECT 'recent_plays:' || CAST(p.fetch_id AS VARCHAR) AS run_id, 'recent_plays' AS pipeline_name, p.listener_id,
         p.fetch_id,
         CASE WHEN json_extract(body, '$.error') IS NOT NULL THEN 'failed' ELSE 'succeeded' END AS status,
         CASE WHEN json_extract(body, '$.error') IS NULL
              THEN CAST(COALESCE(json_array_length(body, '$.items'), 0) AS BIGINT) END AS extracted_count,
         CASE WHEN json_extract(body, '$.error') IS NULL
              THEN (SELECT count(*) FROM raw_plays r WHERE r.fetch_id = p.fetch_id) END AS inserted_count,
         json_extract_string(body, '$.error') AS error_message,
         fetched_at AS started_at, fetched_at AS finished_at
  FROM plays_distinct p
),
{_SCROBBLE_ITEMS.strip()},
{_PAGE_STATES.format(src="scrobble_pages").strip()},
scrobble_keyed AS ({_SCROBBLE_KEYED}),
scrobble_raw AS (
  SELECT * FROM scrobble_keyed
  QUALIFY row_number() OVER (PARTITION BY listener_id, event_key ORDER BY fetched_at, fetch_id, page, position) = 1
),
page_errors AS (
  SELECT fetch_id, arg_max(COALESCE(json_extract_string(body, '$.message'), json_extract_string(body, '$.error')), page) AS page_error,
         bool_or(true) AS any_error
  FROM scrobble_distinct WHERE json_extract(body, '$.error') IS NOT NULL AND json_type(body, '$.error') <> 'NULL'
  GROUP BY fetch_id
),
page_items AS (
  SELECT fetch_id, sum(CASE WHEN json_extract(body, '$.error') IS NOT NULL AND json_type(body, '$.error') <> 'NULL' THEN 0
                            ELSE COALESCE(len(CASE json_type(body, '$.recenttracks.track')
                              WHEN 'ARRAY' THEN CAST(json_extract(body, '$.recenttracks.track') AS JSON[])
                              WHEN 'OBJECT' THEN [json_extract(body, '$.recenttracks.track')] END), 0) END) AS n,
         min(fetched_at) AS started_at, max(fetched_at) AS finished_at
  FROM scrobble_distinct GROUP BY fetch_id
),
scrobble_runs AS (
  SELECT 'scrobbles:' || CAST(f.fetch_id AS VARCHAR) AS run_id, 'scrobbles' AS pipeline_name, f.listener_id, f.fetch_id,
    CASE WHEN f.complete THEN 'succeeded' ELSE 'failed' END AS status,
    CASE WHEN f.complete THEN CAST(i.n AS BIGINT) END AS extracted_count,
    CASE WHEN f.complete THEN (SELECT count(*) FROM scrobble_raw r WHERE r.fetch_id = f.fetch_id) END AS inserted_count,
    CASE WHEN f.complete THEN NULL
         WHEN f.error_pages > 0 THEN 'error page: ' || COALESCE(e.page_error, 'error')
         ELSE 'incomplete fetch: ' || CAST(COALESCE(f.good_pages, 0) AS VARCHAR) || ' good pages of '
              || CAST(COALESCE(f.total_pages, 1) AS VARCHAR) END AS error_message,
    i.started_at, i.finished_at
  FROM fetch_done f JOIN page_items i USING (fetch_id) LEFT JOIN page_errors e USING (fetch_id)
),
runs AS (SELECT * FROM play_runs UNION ALL SELECT * FROM scrobble_runs)"""

AUDIT_RUNS_SQL = _RUNS + """
SELECT run_id, pipeline_name, listener_id, fetch_id, status, extracted_count, inserted_count, error_message,
       started_at, finished_at FROM runs"""

RECENT_RUNS_SQL = _RUNS + """
SELECT CAST(row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS INTEGER) AS rank, run_id, pipeline_name,
       status, extracted_count, inserted_count, started_at, finished_at, error_message
FROM runs QUALIFY rank <= 20"""
