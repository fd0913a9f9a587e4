"""Checking SQL (DuckDB dialect) for the report queries in ``plans.reports``.

Each constant states what one report returns over the landed tables, using the
shared CTEs of ``plans.base_sql`` and the same default period and k.
"""

from __future__ import annotations

from playledger.plans.base_sql import LOCAL_CTES, MART_CTES, RAW_PLAYS_CTES, TAGGED_CTES
from playledger.plans.reports import (
    LISTEN_AGAIN_AS_OF,
    LISTEN_AGAIN_IDLE_DAYS,
    LISTEN_AGAIN_MIN_PLAYS,
    PERIOD_END,
    PERIOD_START,
)

_IN_PERIOD = f"played_date_local BETWEEN DATE '{PERIOD_START}' AND DATE '{PERIOD_END}'"

_PERIOD = f"period AS (SELECT * FROM localized WHERE {_IN_PERIOD})"

_PLAY_GENRES = """play_genres AS (
  SELECT DISTINCT p.listener_id, p.played_at, t.genre
  FROM (SELECT listener_id, played_at, unnest(artist_ids) AS artist_id FROM {src}) p
  JOIN artist_tags t USING (artist_id)
)"""

_EXPLODED = """exploded AS (
  SELECT listener_id, played_at, track_id, CAST(pos - 1 AS INTEGER) AS artist_position,
         artist_names[pos] AS artist_name, artist_ids[pos] AS artist_id
  FROM (SELECT *, unnest(generate_series(1, len(artist_names))) AS pos FROM {src} WHERE len(artist_names) > 0)
)"""

_LABELS = """labels AS (
  SELECT p.listener_id, p.played_at,
         CASE WHEN count(g.genre) = 0 THEN '—'
              ELSE array_to_string(list_sort(list_distinct(list(g.genre))), ', ') END AS genres
  FROM {src} p
  LEFT JOIN (SELECT listener_id, played_at, unnest(artist_ids) AS artist_id FROM {src}) a USING (listener_id, played_at)
  LEFT JOIN artist_tags g ON g.artist_id = a.artist_id
  GROUP BY p.listener_id, p.played_at
)"""

_WEEKDAYS = "['понедельник','вторник','среда','четверг','пятница','суббота','воскресенье']"
_MONTHS = "['января','февраля','марта','апреля','мая','июня','июля','августа','сентября','октября','ноября','декабря']"
_LABEL = (
    f"{_WEEKDAYS}[isodow(played_at_local)] || ', ' || day(played_at_local) || ' ' || "
    f"{_MONTHS}[month(played_at_local)] || ' ' || year(played_at_local) || ' г., ' || "
    "strftime(played_at_local, '%H:%M')"
)

PERIOD_TOP_GENRES_SQL = TAGGED_CTES + f""", {_PERIOD}, {_PLAY_GENRES.format(src='period')}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, genre) AS INTEGER) AS rank, genre, count(*) AS play_count
FROM play_genres GROUP BY genre QUALIFY rank <= 10"""

PERIOD_TOP_TRACKS_SQL = LOCAL_CTES + f""", {_PERIOD}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, track_name NULLS LAST,
            array_to_string(artist_names, ', '), artist_names) AS INTEGER) AS rank,
       track_name, array_to_string(artist_names, ', ') AS artists, count(*) AS play_count
FROM period GROUP BY track_name, artist_names QUALIFY rank <= 10"""

PERIOD_TOP_ARTISTS_SQL = LOCAL_CTES + f""", {_PERIOD}, {_EXPLODED.format(src='period')}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, artist_name NULLS LAST) AS INTEGER) AS rank,
       artist_name, count(*) AS play_count, count(DISTINCT track_id) AS unique_tracks
FROM exploded GROUP BY artist_name QUALIFY rank <= 10"""

PERIOD_SUMMARY_SQL = LOCAL_CTES + f""", {_PERIOD}, {_EXPLODED.format(src='period')}
SELECT count(DISTINCT (listener_id, played_at)) AS total_plays, count(DISTINCT track_id) AS unique_tracks,
       count(DISTINCT artist_name) AS unique_artists, min(played_at) AS first_play, max(played_at) AS last_play
FROM exploded"""

PERIOD_DAILY_SQL = LOCAL_CTES + f""", {_PERIOD}
SELECT played_date_local, count(*) AS play_count FROM period GROUP BY played_date_local"""

PERIOD_HOURLY_SQL = LOCAL_CTES + f""", {_PERIOD}
SELECT hour_local, count(*) AS play_count FROM period GROUP BY hour_local"""

RECENT_PLAYS_SQL = TAGGED_CTES + f""", {_PERIOD},
latest AS (
  SELECT *, CAST(row_number() OVER (ORDER BY played_at DESC, listener_id) AS INTEGER) AS rank
  FROM period QUALIFY rank <= 20
), {_LABELS.format(src='latest')}
SELECT rank, listener_id, played_at, played_at_local, {_LABEL} AS label, track_name,
       array_to_string(artist_names, ', ') AS artists, album_name, genres
FROM latest JOIN labels USING (listener_id, played_at)"""

LISTENER_TOP_TRACKS_SQL = LOCAL_CTES + f""", {_PERIOD}
SELECT listener_id, CAST(row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, track_name NULLS LAST,
            array_to_string(artist_names, ', '), artist_names) AS INTEGER) AS rank,
       track_name, array_to_string(artist_names, ', ') AS artists, count(*) AS play_count
FROM period GROUP BY listener_id, track_name, artist_names QUALIFY rank <= 10"""

LISTENER_TOP_ARTISTS_SQL = LOCAL_CTES + f""", {_PERIOD}, {_EXPLODED.format(src='period')}
SELECT listener_id, CAST(row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, artist_name NULLS LAST) AS INTEGER) AS rank,
       artist_name, count(*) AS play_count, count(DISTINCT track_id) AS unique_tracks
FROM exploded GROUP BY listener_id, artist_name QUALIFY rank <= 10"""

LISTENER_TOP_GENRES_SQL = TAGGED_CTES + f""", {_PERIOD}, {_PLAY_GENRES.format(src='period')}
SELECT listener_id, CAST(row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, genre) AS INTEGER) AS rank,
       genre, count(*) AS play_count
FROM play_genres GROUP BY listener_id, genre QUALIFY rank <= 10"""

ARTIST_RECOMMENDATIONS_SQL = TAGGED_CTES + f""", {_PLAY_GENRES.format(src='mart')},
liked AS (SELECT listener_id, genre FROM play_genres GROUP BY listener_id, genre QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, genre) <= 10),
heard AS (SELECT DISTINCT listener_id, played_at, unnest(artist_ids) AS artist_id FROM mart),
popular AS (SELECT artist_id, count(*) AS play_count FROM heard WHERE artist_id IS NOT NULL GROUP BY artist_id)
SELECT l.listener_id, l.genre, CAST(row_number() OVER (PARTITION BY l.listener_id, l.genre ORDER BY play_count DESC, artist_id) AS INTEGER) AS rank,
       artist_id, c.artist_name, play_count
FROM liked l JOIN artist_tags t USING (genre) JOIN popular p USING (artist_id) JOIN current_lookups c USING (artist_id)
WHERE NOT EXISTS (SELECT 1 FROM heard h WHERE h.listener_id = l.listener_id AND h.artist_id = t.artist_id) QUALIFY rank <= 10"""

SIMILAR_ARTISTS_BY_TAGS_SQL = TAGGED_CTES + """,
credited AS (SELECT DISTINCT json_extract_string(a, '$.id') AS artist_id
             FROM (SELECT unnest(CAST(json_extract(payload, '$.track.artists') AS JSON[])) AS a FROM raw_plays WHERE json_type(payload, '$.track.artists') = 'ARRAY')),
tagged AS (SELECT artist_id, tags FROM current_lookups WHERE artist_id IN (SELECT artist_id FROM credited) AND len(tags) > 0),
pairs AS (SELECT a.artist_id, b.artist_id AS similar_artist_id, len(list_intersect(a.tags, b.tags)) AS shared, len(a.tags) + len(b.tags) AS sizes
          FROM tagged a JOIN tagged b ON a.artist_id <> b.artist_id AND list_has_any(a.tags, b.tags))
SELECT artist_id, CAST(row_number() OVER (PARTITION BY artist_id ORDER BY shared / (sizes - shared) DESC, similar_artist_id) AS INTEGER) AS rank,
       similar_artist_id, shared / (sizes - shared) AS similarity, CAST(shared AS INTEGER) AS shared_tags
FROM pairs QUALIFY rank <= 10"""

LISTENING_SESSIONS_SQL = MART_CTES + """,
cut AS (SELECT *, CAST(played_at - lag(played_at) OVER w > INTERVAL 30 MINUTE AS INTEGER) AS pause FROM mart WINDOW w AS (PARTITION BY listener_id ORDER BY played_at)),
numbered AS (SELECT *, sum(COALESCE(pause, 0)) OVER (PARTITION BY listener_id ORDER BY played_at) AS session FROM cut)
SELECT listener_id, min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS play_count, count(DISTINCT track_id) AS unique_tracks
FROM numbered GROUP BY listener_id, session"""

LISTENER_RECENT_PLAYS_SQL = TAGGED_CTES + f""", {_PERIOD},
latest AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY listener_id ORDER BY played_at DESC) AS INTEGER) AS rank
  FROM period QUALIFY rank <= 20
), {_LABELS.format(src='latest')}
SELECT listener_id, rank, played_at, played_at_local, {_LABEL} AS label, track_name,
       array_to_string(artist_names, ', ') AS artists, album_name, genres
FROM latest JOIN labels USING (listener_id, played_at)"""

LISTENER_PERIOD_SUMMARY_SQL = LOCAL_CTES + f""", {_PERIOD}, {_EXPLODED.format(src='period')}
SELECT listener_id, count(DISTINCT played_at) AS total_plays, count(DISTINCT track_id) AS unique_tracks,
       count(DISTINCT artist_name) AS unique_artists, min(played_at) AS first_play, max(played_at) AS last_play
FROM exploded GROUP BY listener_id"""

_TREND = """SELECT b.s AS {unit}_start, b.play_count, b.unique_tracks, COALESCE(a.n, 0) AS unique_artists
FROM (SELECT CAST(date_trunc('{unit}', played_date_local) AS DATE) AS s, count(*) AS play_count,
             count(DISTINCT track_id) AS unique_tracks
      FROM period GROUP BY 1) b
LEFT JOIN (SELECT s, count(DISTINCT n) AS n
           FROM (SELECT CAST(date_trunc('{unit}', played_date_local) AS DATE) AS s, unnest(artist_names) AS n FROM period)
           GROUP BY s) a USING (s)"""

WEEKLY_TRENDS_SQL = LOCAL_CTES + f""", {_PERIOD}
""" + _TREND.format(unit="week")

MONTHLY_TRENDS_SQL = LOCAL_CTES + f""", {_PERIOD}
""" + _TREND.format(unit="month")

ALBUM_STATS_SQL = LOCAL_CTES + f""", {_PERIOD}
SELECT album_id, album_name, count(*) AS play_count, count(DISTINCT track_id) AS unique_tracks,
       min(played_at) AS first_played_at, max(played_at) AS last_played_at
FROM period GROUP BY album_id, album_name"""

LISTENER_WEEKLY_TRENDS_SQL = LOCAL_CTES + f""", {_PERIOD},
weekly AS (SELECT *, CAST(date_trunc('week', played_date_local) AS DATE) AS week_start FROM period),
names AS (SELECT listener_id, week_start, count(DISTINCT n) AS unique_artists
          FROM (SELECT listener_id, week_start, unnest(artist_names) AS n FROM weekly) GROUP BY ALL),
counts AS (SELECT listener_id, week_start, count(*) AS play_count, count(DISTINCT track_id) AS unique_tracks FROM weekly GROUP BY ALL)
SELECT c.*, COALESCE(unique_artists, 0) AS unique_artists FROM counts c LEFT JOIN names USING (listener_id, week_start)"""

LISTENER_ALBUM_STATS_SQL = LOCAL_CTES + f""", {_PERIOD}
SELECT listener_id, album_id, album_name, count(*) AS play_count, count(DISTINCT track_id) AS unique_tracks,
       min(played_at) AS first_played_at, max(played_at) AS last_played_at
FROM period GROUP BY listener_id, album_id, album_name"""

FILTER_LOCAL_DATES_SQL = LOCAL_CTES + f""", {_PERIOD}
SELECT listener_id, played_at, played_date_local, track_id, track_name, artist_names FROM period"""

LOCALIZE_PLAYS_SQL = LOCAL_CTES + """
SELECT listener_id, played_at, timezone_name, played_at_local, played_date_local, hour_local FROM localized"""

EXPLODE_PLAY_ARTISTS_SQL = MART_CTES + f""", {_EXPLODED.format(src='mart')}
SELECT listener_id, played_at, artist_position, artist_id, artist_name FROM exploded"""

PLAY_GENRES_SQL = TAGGED_CTES + f""", {_PLAY_GENRES.format(src='mart')}
SELECT listener_id, played_at, genre FROM play_genres"""

PLAY_GENRE_LABELS_SQL = TAGGED_CTES + f""", {_LABELS.format(src='mart')}
SELECT listener_id, played_at, genres FROM labels"""

TRACK_STATS_SQL = MART_CTES + """
SELECT track_id, track_name, artist_names, count(*) AS play_count,
       min(played_at) AS first_played_at, max(played_at) AS last_played_at
FROM mart GROUP BY track_id, track_name, artist_names"""

ARTIST_STATS_SQL = MART_CTES + f""", {_EXPLODED.format(src='mart')}
SELECT artist_name, count(*) AS play_count, count(DISTINCT track_id) AS unique_tracks,
       min(played_at) AS first_played_at, max(played_at) AS last_played_at
FROM exploded GROUP BY artist_name"""

DAILY_STATS_SQL = LOCAL_CTES + """
SELECT played_date_local, count(*) AS play_count, count(DISTINCT track_id) AS unique_tracks,
       count(DISTINCT CASE WHEN explicit THEN track_id END) AS explicit_track_plays
FROM localized GROUP BY played_date_local"""

HOURLY_STATS_SQL = LOCAL_CTES + """
SELECT hour_local, count(*) AS play_count, count(DISTINCT track_id) AS unique_tracks
FROM localized GROUP BY hour_local"""

LISTENER_DAILY_STATS_SQL = LOCAL_CTES + """
SELECT listener_id, timezone_name, played_date_local, count(*) AS play_count,
       count(DISTINCT track_id) AS unique_tracks,
       count(DISTINCT CASE WHEN explicit THEN track_id END) AS explicit_track_plays
FROM localized GROUP BY listener_id, timezone_name, played_date_local"""

LISTENER_HOURLY_STATS_SQL = LOCAL_CTES + """
SELECT listener_id, timezone_name, hour_local, count(*) AS play_count, count(DISTINCT track_id) AS unique_tracks
FROM localized GROUP BY listener_id, timezone_name, hour_local"""

GENRE_STATS_SQL = TAGGED_CTES + f""", {_PLAY_GENRES.format(src='mart')}
SELECT genre, count(*) AS play_count FROM play_genres GROUP BY genre"""

DATE_BOUNDS_SQL = LOCAL_CTES + """
SELECT min(played_date_local) AS first_play_date, max(played_date_local) AS last_play_date FROM localized"""

LISTENER_DATE_BOUNDS_SQL = LOCAL_CTES + """
SELECT listener_id, min(played_date_local) AS first_play_date, max(played_date_local) AS last_play_date
FROM localized GROUP BY listener_id"""

ALL_TIME_TOP_TRACKS_SQL = MART_CTES + """,
stats AS (
  SELECT track_id, track_name, artist_names, count(*) AS play_count,
         min(played_at) AS first_played_at, max(played_at) AS last_played_at
  FROM mart GROUP BY track_id, track_name, artist_names
)
SELECT CAST(row_number() OVER (ORDER BY play_count DESC, track_name NULLS LAST, track_id NULLS LAST,
            array_to_string(artist_names, ', '), artist_names) AS INTEGER) AS rank,
       track_id, track_name, array_to_string(artist_names, ', ') AS artists, play_count,
       first_played_at, last_played_at
FROM stats QUALIFY rank <= 20"""

ALL_TIME_TOP_ARTISTS_SQL = MART_CTES + f""", {_EXPLODED.format(src='mart')},
stats AS (
  SELECT artist_name, count(*) AS play_count, count(DISTINCT track_id) AS unique_tracks,
         min(played_at) AS first_played_at, max(played_at) AS last_played_at
  FROM exploded GROUP BY artist_name
)
SELECT CAST(row_number() OVER (ORDER BY play_count DESC, artist_name NULLS LAST) AS INTEGER) AS rank,
       artist_name, play_count, unique_tracks, first_played_at, last_played_at
FROM stats QUALIFY rank <= 20"""

RECENT_RAW_PLAYS_SQL = RAW_PLAYS_CTES + """
SELECT CAST(row_number() OVER (ORDER BY played_at DESC, listener_id) AS INTEGER) AS rank, listener_id, played_at,
       json_extract_string(payload, '$.track.name') AS track_name,
       json_extract_string(payload, '$.track.artists[0].name') AS artist_name
FROM raw_plays QUALIFY rank <= 20"""

_TOP_TRACKS_OF = """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, track_name NULLS LAST,
            array_to_string(artist_names, ', '), artist_names) AS INTEGER) AS rank,
       track_name, array_to_string(artist_names, ', ') AS artists, count(*) AS play_count
FROM {src} GROUP BY track_name, artist_names QUALIFY rank <= 10"""

ARTIST_FILTERED_TOP_TRACKS_SQL = LOCAL_CTES + f""", {_PERIOD}, {_EXPLODED.format(src='period')},
top_artist AS (
  SELECT artist_name FROM exploded GROUP BY artist_name ORDER BY count(*) DESC, artist_name NULLS LAST LIMIT 1
),
chosen AS (SELECT * FROM period WHERE list_contains(artist_names, (SELECT artist_name FROM top_artist)))
""" + _TOP_TRACKS_OF.format(src="chosen")

GENRE_FILTERED_TOP_TRACKS_SQL = TAGGED_CTES + f""", {_PERIOD}, {_PLAY_GENRES.format(src='period')},
top_genre AS (SELECT genre FROM play_genres GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 1),
chosen AS (
  SELECT * FROM period p WHERE EXISTS (
    SELECT 1 FROM play_genres g WHERE g.listener_id = p.listener_id AND g.played_at = p.played_at
      AND g.genre = (SELECT genre FROM top_genre))
)
""" + _TOP_TRACKS_OF.format(src="chosen")

LISTEN_AGAIN_CANDIDATES_SQL = MART_CTES + """,
counted AS (
  SELECT listener_id, track_id, count(*) AS play_count, max(played_at) AS last_played_at,
         arg_max(track_name, played_at) AS track_name
  FROM mart WHERE track_id IS NOT NULL AND played_at <= TIMESTAMPTZ '{as_of}'
  GROUP BY listener_id, track_id
)
SELECT listener_id,
       CAST(row_number() OVER (PARTITION BY listener_id ORDER BY play_count DESC, last_played_at, track_id) AS INTEGER) AS rank,
       track_id, track_name, play_count, last_played_at
FROM counted
WHERE play_count >= {min_plays} AND last_played_at < TIMESTAMPTZ '{as_of}' - INTERVAL {idle} DAY
QUALIFY rank <= 10"""

LISTEN_AGAIN_CANDIDATES_SQL = LISTEN_AGAIN_CANDIDATES_SQL.format(
    as_of=LISTEN_AGAIN_AS_OF, min_plays=LISTEN_AGAIN_MIN_PLAYS, idle=LISTEN_AGAIN_IDLE_DAYS,
)
