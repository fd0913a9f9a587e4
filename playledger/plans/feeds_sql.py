"""Checking SQL (DuckDB dialect) for the feed queries in ``plans.feeds``.

Queries over export archives have none: DuckDB cannot open ZIP members, so
those are checked against a Python reading of the archives instead.
"""

from __future__ import annotations

from playledger.plans.base_sql import fold_sql, strip_sql, with_clause
from playledger.plans.feeds import SPLIT_INSTANT

_SCROBBLE_ITEMS = """
scrobble_distinct AS (
  SELECT * FROM scrobble_pages QUALIFY row_number() OVER (PARTITION BY fetch_id, page ORDER BY fetched_at) = 1
),
scrobble_status AS (
  SELECT listener_id, username, fetch_id, page, fetched_at,
    json_extract(body, '$.error') IS NOT NULL AND json_type(body, '$.error') <> 'NULL' AS is_error,
    COALESCE(TRY_CAST(json_extract_string(body, '$.recenttracks."@attr".totalPages') AS INTEGER), 1) AS total_pages,
    CASE json_type(body, '$.recenttracks.track')
      WHEN 'ARRAY' THEN CAST(json_extract(body, '$.recenttracks.track') AS JSON[])
      WHEN 'OBJECT' THEN [json_extract(body, '$.recenttracks.track')] END AS tracks
  FROM scrobble_distinct
),
scrobble_items AS (
  SELECT listener_id, username, fetch_id, page, fetched_at, CAST(i - 1 AS INTEGER) AS position,
         total_pages, tracks[i] AS item
  FROM (SELECT *, unnest(generate_series(1, len(tracks))) AS i FROM scrobble_status
        WHERE NOT is_error AND len(tracks) > 0)
)"""

_TEXT = """CASE json_type(item, '$.{f}') WHEN 'VARCHAR' THEN json_extract_string(item, '$.{f}')
      WHEN 'OBJECT' THEN json_extract_string(item, '$.{f}."#text"') END"""

_SCROBBLE_READ = f"""
scrobble_read AS (
  SELECT *, json_extract_string(item, '$.date.uts') AS uts,
    {strip_sql("COALESCE(json_extract_string(item, '$.name'), '')")} AS t_name,
    {strip_sql("COALESCE(" + _TEXT.format(f='artist') + ", '')")} AS t_artist,
    {strip_sql("COALESCE(" + _TEXT.format(f='album') + ", '')")} AS t_album,
    {strip_sql("COALESCE(json_extract_string(item, '$.mbid'), '')")} AS t_mbid
  FROM scrobble_items
),
scrobble_kept AS (
  SELECT * FROM scrobble_read WHERE uts IS NOT NULL AND uts <> '' AND t_artist <> '' AND t_name <> ''
)"""

SCAN_PLAY_PAGES_SQL = """WITH distinct_pages AS (
  SELECT * FROM play_pages QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY fetched_at) = 1
),
play_arrays AS (
  SELECT listener_id, fetch_id, fetched_at, file_name,
         CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN CAST(json_extract(body, '$.items') AS JSON[]) END AS arr
  FROM distinct_pages
)
SELECT listener_id, fetch_id, fetched_at, file_name, CAST(i - 1 AS INTEGER) AS position,
       TRY_CAST(json_extract_string(arr[i], '$.played_at') AS TIMESTAMPTZ) AS played_at,
       json_extract_string(arr[i], '$.track.id') AS track_id, CAST(arr[i] AS VARCHAR) AS item
FROM (SELECT *, unnest(generate_series(1, len(arr))) AS i FROM play_arrays WHERE len(arr) > 0)"""

SCAN_SCROBBLE_PAGES_SQL = "WITH " + _SCROBBLE_ITEMS + """
SELECT listener_id, username, fetch_id, page, fetched_at, position, total_pages, CAST(item AS VARCHAR) AS item
FROM scrobble_items"""

NORMALIZE_SCROBBLES_SQL = "WITH " + _SCROBBLE_ITEMS + "," + _SCROBBLE_READ + """
SELECT listener_id, username, fetch_id, page, position, to_timestamp(CAST(uts AS BIGINT)) AS scrobbled_at,
       t_artist AS artist_name, t_name AS track_name, NULLIF(t_album, '') AS album_name
FROM scrobble_kept"""

KEY_SCROBBLES_SQL = "WITH " + _SCROBBLE_ITEMS + "," + _SCROBBLE_READ + f"""
SELECT listener_id, fetch_id, page, position,
       sha256(concat_ws(chr(31), {fold_sql("COALESCE(username, '')")}, uts, {fold_sql('t_artist')},
                        {fold_sql('t_name')}, {fold_sql('t_album')}, t_mbid)) AS event_key
FROM scrobble_kept"""

SCAN_ARTIST_INFO_SQL = f"""
SELECT lookup_id, artist_id, artist_name, fetched_at,
  CASE WHEN json_type(response, '$.artist') = 'OBJECT' THEN 'found'
       WHEN TRY_CAST(json_extract(response, '$.error') AS INTEGER) = 6 THEN 'not_found' ELSE 'failed' END AS outcome,
  CASE WHEN json_type(response, '$.artist') = 'OBJECT' THEN NULL
       ELSE TRY_CAST(json_extract(response, '$.error') AS INTEGER) END AS error_code,
  CASE WHEN json_type(response, '$.artist') = 'OBJECT' THEN json_extract_string(response, '$.artist.name') END AS returned_name,
  CASE WHEN json_type(response, '$.artist') = 'OBJECT'
       THEN COALESCE({fold_sql("json_extract_string(response, '$.artist.name')")} = {fold_sql('artist_name')}, false) END AS name_matches
FROM artist_lookups"""

EXTRACT_ARTIST_TAGS_SQL = with_clause("tags") + f"""
SELECT lookup_id, artist_id, artist_name,
       list_transform(list_sort(list_transform(tags, lambda t: {{'f': {fold_sql('t')}, 'n': t}})), lambda s: s.n) AS tags
FROM lookup_tags"""

_PAGE_STATES = """
page_states AS (
  SELECT fetch_id, max(listener_id) AS listener_id,
    bool_or(json_extract(body, '$.error') IS NOT NULL AND json_type(body, '$.error') <> 'NULL') AS is_error,
    max(COALESCE(TRY_CAST(json_extract_string(body, '$.recenttracks."@attr".totalPages') AS INTEGER), 1)) AS stated,
    page
  FROM {src} GROUP BY fetch_id, page
),
completeness AS (
  SELECT fetch_id, max(listener_id) AS listener_id,
    CAST(count(DISTINCT CASE WHEN NOT is_error THEN page END) AS INTEGER) AS good_pages,
    CAST(count(DISTINCT CASE WHEN is_error THEN page END) AS INTEGER) AS error_pages,
    CASE WHEN count(CASE WHEN NOT is_error THEN page END) > 0
         THEN greatest(arg_max(stated, CASE WHEN NOT is_error THEN page END), 1) END AS total_pages,
    min(CASE WHEN NOT is_error THEN page END) AS first_good,
    max(CASE WHEN NOT is_error THEN page END) AS last_good
  FROM page_states GROUP BY fetch_id
),
fetch_done AS (
  SELECT *, COALESCE(error_pages = 0 AND good_pages = total_pages AND first_good = 1 AND last_good = total_pages, false) AS complete
  FROM completeness
)"""

COMPLETE_FETCHES_SQL = "WITH " + _PAGE_STATES.format(src="scrobble_pages") + """
SELECT fetch_id, listener_id, good_pages, error_pages, total_pages, complete FROM fetch_done"""

_CURSORS = """
play_item_times AS (
  SELECT p.listener_id, TRY_CAST(json_extract_string(e.item, '$.played_at') AS TIMESTAMPTZ) AS played_at
  FROM {plays} p, LATERAL (SELECT unnest(CAST(json_extract(p.body, '$.items') AS JSON[])) AS item) e
  WHERE json_type(p.body, '$.items') = 'ARRAY'
),
{scrob_pages_cte}
cursors AS (
  SELECT listener_id, 'recent_plays' AS stream_name, max(played_at) AS cursor_at FROM play_item_times
  WHERE played_at IS NOT NULL GROUP BY listener_id
  UNION ALL
  SELECT s.listener_id, 'scrobbles', max(to_timestamp(CAST(json_extract_string(s.item, '$.date.uts') AS BIGINT)))
  FROM scrobble_items s JOIN fetch_done f ON f.fetch_id = s.fetch_id AND f.complete
  WHERE json_extract_string(s.item, '$.date.uts') IS NOT NULL AND json_extract_string(s.item, '$.date.uts') <> ''
  GROUP BY s.listener_id
)"""

ADVANCE_WATERMARKS_SQL = "WITH " + _SCROBBLE_ITEMS + "," + _PAGE_STATES.format(src="scrobble_pages") + "," + \
    _CURSORS.format(plays="play_pages", scrob_pages_cte="") + """
SELECT listener_id, stream_name, cursor_at FROM cursors"""

_SPLIT = f"TIMESTAMPTZ '{SPLIT_INSTANT}'"

SINCE_WATERMARK_SQL = f"""WITH
scrobble_pages_before AS (SELECT * FROM scrobble_pages WHERE fetched_at < {_SPLIT}),
play_pages_before AS (SELECT * FROM play_pages WHERE fetched_at < {_SPLIT}),
""" + _SCROBBLE_ITEMS.replace("FROM scrobble_pages QUALIFY", "FROM scrobble_pages_before QUALIFY") + "," + \
    _PAGE_STATES.format(src="scrobble_pages_before") + "," + \
    _CURSORS.format(plays="play_pages_before", scrob_pages_cte="") + f""",
bounds AS (
  SELECT listener_id, stream_name,
    greatest(cursor_at - CASE WHEN stream_name = 'recent_plays' THEN INTERVAL 1 MILLISECOND ELSE INTERVAL 1 SECOND END,
             TIMESTAMPTZ '1970-01-01 00:00:00Z') AS lower_bound
  FROM cursors
),
late_plays AS (
  SELECT * FROM play_pages WHERE fetched_at >= {_SPLIT}
  QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY fetched_at) = 1
),
late_play_arrays AS (
  SELECT listener_id, fetch_id,
         CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN CAST(json_extract(body, '$.items') AS JSON[]) END AS arr
  FROM late_plays
),
late_scrobbles AS (
  SELECT * FROM scrobble_pages WHERE fetched_at >= {_SPLIT}
  QUALIFY row_number() OVER (PARTITION BY fetch_id, page ORDER BY fetched_at) = 1
),
late_scrobble_arrays AS (
  SELECT listener_id, fetch_id, page,
    CASE WHEN json_extract(body, '$.error') IS NOT NULL AND json_type(body, '$.error') <> 'NULL' THEN NULL
         ELSE CASE json_type(body, '$.recenttracks.track')
           WHEN 'ARRAY' THEN CAST(json_extract(body, '$.recenttracks.track') AS JSON[])
           WHEN 'OBJECT' THEN [json_extract(body, '$.recenttracks.track')] END END AS tracks
  FROM late_scrobbles
),
events AS (
  SELECT 'recent_plays' AS stream_name, listener_id, fetch_id, 1 AS page, CAST(i - 1 AS INTEGER) AS position,
         TRY_CAST(json_extract_string(arr[i], '$.played_at') AS TIMESTAMPTZ) AS event_at
  FROM (SELECT *, unnest(generate_series(1, len(arr))) AS i FROM late_play_arrays WHERE len(arr) > 0)
  UNION ALL
  SELECT 'scrobbles', listener_id, fetch_id, page, CAST(i - 1 AS INTEGER),
         to_timestamp(TRY_CAST(json_extract_string(tracks[i], '$.date.uts') AS BIGINT))
  FROM (SELECT *, unnest(generate_series(1, len(tracks))) AS i FROM late_scrobble_arrays WHERE len(tracks) > 0)
  WHERE TRY_CAST(json_extract_string(tracks[i], '$.date.uts') AS BIGINT) IS NOT NULL
)
SELECT e.stream_name, e.listener_id, e.fetch_id, e.page, e.position, e.event_at, b.lower_bound
FROM events e LEFT JOIN bounds b USING (listener_id, stream_name)
WHERE b.lower_bound IS NULL OR e.event_at >= b.lower_bound"""

MART_REJECTS_SQL = with_clause("raw", "mart") + """
SELECT listener_id, played_at, reason, payload FROM typed_plays WHERE reason IS NOT NULL"""

_CREDITS = """
credits AS (
  SELECT json_extract_string(a, '$.id') AS artist_id, json_extract_string(a, '$.name') AS artist_name
  FROM (SELECT unnest(CAST(json_extract(payload, '$.track.artists') AS JSON[])) AS a FROM raw_plays
        WHERE json_type(payload, '$.track.artists') = 'ARRAY')
)"""

PENDING_ARTISTS_SQL = with_clause("raw", "tags") + "," + _CREDITS + """
SELECT DISTINCT artist_id, artist_name FROM credits
WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM lookup_tags)"""
