"""Reference SQL (DuckDB dialect) for reports whose result SQL can state.

Each constant is an independent statement of what a job returns, run by the
tests in DuckDB over the same Parquet tables registered as views named after
the tables. ``reference_queries()`` maps job names to their statements.
"""

from __future__ import annotations

# Python's str.strip() white space, as DuckDB characters for trim().
_WS = "||".join(f"chr({c})" for c in
                [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203),
                 8232, 8233, 8239, 8287, 12288])


def _key(expr: str) -> str:
    """Normalised location key: trimmed of white space, lower-cased."""
    return f"lower(trim({expr}, {_WS}))"


# One row per stored post id: the copy with the most retweets (null lowest).
_CURRENT = """
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, created_at, author_id, text, lang, source, geo.place_id AS place_id,
           geo.coordinates.coordinates[1] AS lon, geo.coordinates.coordinates[2] AS lat,
           possibly_sensitive, retweet_count,
           row_number() OVER (PARTITION BY id ORDER BY retweet_count DESC NULLS LAST) AS rn
    FROM stored_tweets) WHERE rn = 1)"""

# Best hit per normalised query: lowest rank, then lowest hit id.
_BEST = f"""
best AS (
  SELECT key, hit_id, rank,
         list_filter(address, lambda e: e.key = 'state')[1].value AS state,
         list_filter(address, lambda e: e.key = 'country')[1].value AS country
  FROM (SELECT {_key('query')} AS key, hit_id, rank, address,
               row_number() OVER (PARTITION BY {_key('query')} ORDER BY rank, hit_id) AS rn
        FROM gazetteer) WHERE rn = 1),
resolution AS (
  SELECT key, hit_id,
         CASE WHEN state IS NOT NULL AND country IS NOT NULL THEN state END AS state,
         CASE WHEN state IS NOT NULL AND country IS NOT NULL THEN country END AS country
  FROM best)"""

_LOCATION_RECORDS = """
loc AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", decode(value) AS value
  FROM location_log)"""

_STATE_RECORDS = """
st AS (
  SELECT "partition", "offset",
         CASE WHEN json_type(j) = 'OBJECT' THEN
           CASE json_type(j, '$.state') WHEN 'VARCHAR' THEN json_extract_string(j, '$.state')
                WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.state')::VARCHAR END END AS state,
         CASE WHEN json_type(j) = 'OBJECT' THEN
           CASE json_type(j, '$.country') WHEN 'VARCHAR' THEN json_extract_string(j, '$.country')
                WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.country')::VARCHAR END END AS country
  FROM (SELECT "partition", "offset", try(json(decode(value))) AS j
        FROM (SELECT DISTINCT ON ("partition", "offset") * FROM state_log)))"""

# Latest changelog record per key, then the strict integer reading.
_LATEST_COUNTS = f"""
cl AS (SELECT DISTINCT ON ("partition", "offset") * FROM count_log),
per_part AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key, "partition" ORDER BY "offset" DESC) AS rn
                 FROM cl) WHERE rn = 1),
latest AS (
  SELECT decode(key) AS key, decode(value) AS value,
         CASE WHEN regexp_full_match(trim(decode(value), {_WS}), '[+-]?[0-9]+')
              THEN try_cast(trim(decode(value), {_WS}) AS BIGINT) END AS count
  FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, "partition" DESC) AS rn2
        FROM per_part) WHERE rn2 = 1),
map_table AS (
  SELECT l.key AS state, l.count, c.code AS id
  FROM latest l JOIN state_codes c ON c.state = l.key
  WHERE l.key IS NOT NULL AND l.count IS NOT NULL)"""

GRID_HEATMAP_SQL = f"""
WITH {_CURRENT}
SELECT CAST(floor(lon) AS INTEGER) AS cell_lon, CAST(floor(lat) AS INTEGER) AS cell_lat, count(*) AS posts
FROM current WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
GROUP BY 1, 2"""

TEXT_LENGTH_BY_LANG_SQL = f"""
WITH {_CURRENT}
SELECT lang, count(*) AS posts, min(length(text)) AS min_chars, max(length(text)) AS max_chars,
       avg(length(text)) AS avg_chars
FROM current WHERE text IS NOT NULL GROUP BY lang"""

SOURCE_CLIENT_COUNTS_SQL = f"""
WITH {_CURRENT}
SELECT source, count(*) AS posts, count(DISTINCT author_id) AS authors FROM current GROUP BY source"""

DAILY_LANG_COUNTS_SQL = f"""
WITH {_CURRENT}
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, lang, count(*) AS posts
FROM current WHERE created_at IS NOT NULL GROUP BY 1, 2"""

HASHTAG_COUNTS_SQL = f"""
WITH {_CURRENT},
tags AS (
  SELECT DISTINCT id, lower('#' || t) AS tag
  FROM current, unnest(regexp_extract_all(text, '(^|[^\\p{{L}}\\p{{N}}_])#([\\p{{L}}\\p{{N}}_]+)', 2)) AS u(t)
  WHERE text IS NOT NULL)
SELECT tag, count(*) AS posts FROM tags GROUP BY tag"""

SEARCH_TWEETS_SQL = f"""
WITH {_CURRENT}
SELECT id, author_id, text, lang, source, place_id FROM current
WHERE regexp_matches(text, '(?i)(^|[^\\p{{L}}\\p{{N}}_])#covid19($|[^\\p{{L}}\\p{{N}}_])')
ORDER BY CAST(id AS BIGINT) DESC LIMIT 10"""

LANG_REPORT_SQL = "SELECT lang, count(*) AS count FROM stored_tweets GROUP BY lang"

LINE_COUNT_SQL = """
SELECT sum(len(regexp_extract_all(text || chr(10), '\\r\\n|\\r|\\n')))::BIGINT AS count
FROM stored_tweets WHERE text IS NOT NULL"""

STORED_TWEETS_CURRENT_SQL = f"WITH {_CURRENT} SELECT id, retweet_count FROM current"

BEST_GEOCODE_HIT_SQL = f"""
WITH {_BEST}
SELECT key, hit_id, rank, state, country FROM best"""

ADDRESS_PARTS_SQL = """
SELECT hit_id,
  list_filter(address, lambda e: e.key = 'city')[1].value AS city,
  list_filter(address, lambda e: e.key = 'county')[1].value AS county,
  list_filter(address, lambda e: e.key = 'state')[1].value AS state,
  list_filter(address, lambda e: e.key = 'postcode')[1].value AS postcode,
  list_filter(address, lambda e: e.key = 'country')[1].value AS country,
  list_filter(address, lambda e: e.key = 'country_code')[1].value AS country_code
FROM gazetteer"""

GEOCODE_JOIN_SQL = f"""
WITH {_BEST}, {_LOCATION_RECORDS}
SELECT DISTINCT l.value AS location, r.hit_id, r.state, r.country
FROM loc l LEFT JOIN resolution r ON r.key = {_key('l.value')}"""

TOP_LOCATIONS_SQL = f"""
WITH {_LOCATION_RECORDS}
SELECT CAST(row_number() OVER (ORDER BY records DESC, location) AS INTEGER) AS rank, location, records
FROM (SELECT value AS location, count(*) AS records FROM loc GROUP BY value)
ORDER BY records DESC, location LIMIT 20"""

UNRESOLVED_LOCATIONS_SQL = f"""
WITH {_BEST}, {_LOCATION_RECORDS}
SELECT {_key('l.value')} AS key, count(*) AS records, count(DISTINCT l.value) AS variants,
       bool_or(r.hit_id IS NOT NULL) AS has_hit
FROM loc l LEFT JOIN resolution r ON r.key = {_key('l.value')}
WHERE r.state IS NULL GROUP BY 1"""

AGGREGATE_STATE_COUNTS_SQL = f"WITH {_STATE_RECORDS} SELECT state, count(*) AS count FROM st GROUP BY state"

COUNT_BY_COUNTRY_STATE_SQL = f"""
WITH {_STATE_RECORDS} SELECT country, state, count(*) AS count FROM st GROUP BY country, state"""

STATE_SHARE_SQL = f"""
WITH {_STATE_RECORDS}
SELECT country, state, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM st GROUP BY country, state"""

COUNTRY_STATE_ROLLUP_SQL = f"""
WITH {_STATE_RECORDS}
SELECT CASE grouping(country, state) WHEN 0 THEN 'state' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       country, state, count(*) AS count
FROM st GROUP BY ROLLUP (country, state)"""

STATE_CODE_LOOKUP_SQL = f"""
WITH {_STATE_RECORDS}
SELECT st."partition", st."offset", st.state, st.country, c.code AS id
FROM st LEFT JOIN state_codes c ON c.state = st.state"""

DECODE_COUNT_LOG_SQL = f"""
SELECT "partition", "offset", ts, decode(key) AS state,
       CASE WHEN regexp_full_match(trim(decode(value), {_WS}), '[+-]?[0-9]+')
            THEN try_cast(trim(decode(value), {_WS}) AS BIGINT) END AS count
FROM (SELECT DISTINCT ON ("partition", "offset") * FROM count_log)"""

LATEST_COUNTS_SQL = f"WITH {_LATEST_COUNTS} SELECT key, value, count FROM latest"

STATE_MAP_TABLE_SQL = f"WITH {_LATEST_COUNTS} SELECT state, count, id FROM map_table"

STATE_MAP_REGIONS_SQL = f"""
WITH {_LATEST_COUNTS}
SELECT r.region_id, r.name, m.count FROM map_regions r LEFT JOIN map_table m ON m.id = r.region_id"""

REGIONS_WITHOUT_DATA_SQL = f"""
WITH {_LATEST_COUNTS}
SELECT region_id, name, region_type FROM map_regions
WHERE region_id NOT IN (SELECT id FROM map_table)"""

REGION_CODE_AUDIT_SQL = """
SELECT coalesce(c.code, r.region_id) AS id, coalesce(c.state, r.name) AS name,
       c.code IS NOT NULL AS in_codes, r.region_id IS NOT NULL AS in_regions
FROM state_codes c FULL OUTER JOIN map_regions r ON c.code = r.region_id
WHERE c.code IS NULL OR r.region_id IS NULL"""

UNMAPPED_STATES_SQL = f"""
WITH {_LATEST_COUNTS}
SELECT l.key AS state, l.count, n.code AS near_code
FROM latest l LEFT JOIN state_codes n ON {_key('n.state')} = {_key('l.key')}
WHERE l.key IS NOT NULL AND l.count IS NOT NULL
  AND l.key NOT IN (SELECT state FROM state_codes)"""

COUNT_LOG_RESETS_SQL = f"""
WITH d AS (
  SELECT "partition", "offset", decode(key) AS state,
         CASE WHEN regexp_full_match(trim(decode(value), {_WS}), '[+-]?[0-9]+')
              THEN try_cast(trim(decode(value), {_WS}) AS BIGINT) END AS count
  FROM (SELECT DISTINCT ON ("partition", "offset") * FROM count_log)),
p AS (
  SELECT *, lag(count) OVER (PARTITION BY state, "partition" ORDER BY "offset") AS previous_count
  FROM d WHERE state IS NOT NULL AND count IS NOT NULL)
SELECT state, "partition", "offset", previous_count, count FROM p WHERE count < previous_count"""

LATEST_PROFILES_SQL = """
SELECT user_id, observed_at, username, name, location, description, followers_count, verified, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY observed_at DESC) AS rn FROM profiles)
WHERE rn = 1"""

TOPIC_OFFSETS_REPORT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS topic, "partition", count(*) AS records, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS missing,
       sum(n) - count(*) AS repeated_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT "partition", "offset", count(*) AS n, min(ts) AS ts FROM {t} GROUP BY 1, 2)
GROUP BY "partition\"""" for t in ("feed_log", "location_log", "state_log", "count_log"))


# White-space runs as Python's str.split() sees them, for RE2.
_WS_RUN = ("[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
           "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+")

RETWEET_GROUPS_SQL = f"""
WITH {_CURRENT},
b AS (
  SELECT lower(trim(regexp_replace(regexp_replace(text, '^(RT @[^ \\t\\n\\x0b\\x0c\\r]+: )+', ''),
                                   '{_WS_RUN}', ' ', 'g'), {_WS})) AS base,
         starts_with(text, 'RT @') AS rt
  FROM current WHERE text IS NOT NULL)
SELECT base, count(*) AS posts, sum(CASE WHEN rt THEN 1 ELSE 0 END)::BIGINT AS retweets
FROM b GROUP BY base HAVING count(*) >= 2"""

HASHTAG_COOCCURRENCE_SQL = f"""
WITH {_CURRENT},
tags AS (
  SELECT DISTINCT id, lower('#' || t) AS tag
  FROM current, unnest(regexp_extract_all(text, '(^|[^\\p{{L}}\\p{{N}}_])#([\\p{{L}}\\p{{N}}_]+)', 2)) AS u(t)
  WHERE text IS NOT NULL)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM tags a JOIN tags b ON a.id = b.id AND a.tag < b.tag
GROUP BY 1, 2"""

_HOMES = f"""
latest_p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY observed_at DESC) AS rn FROM profiles)
  WHERE rn = 1),
homes AS (
  SELECT p.user_id, p.location, r.state, r.country
  FROM latest_p p LEFT JOIN resolution r ON r.key = {_key('p.location')})"""

AUTHOR_HOME_STATE_SQL = f"""
WITH {_BEST}, {_HOMES}
SELECT user_id, location, state, country FROM homes"""

LANG_BY_STATE_SQL = f"""
WITH {_BEST}, {_HOMES}, {_CURRENT}
SELECT h.state, c.lang, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY h.state) AS share
FROM current c JOIN homes h ON h.user_id = c.author_id
WHERE h.state IS NOT NULL GROUP BY h.state, c.lang"""

PROFILE_LOCATION_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT user_id, observed_at, location FROM profiles),
f AS (
  SELECT *, CASE WHEN lag(observed_at) OVER w IS NULL
                   OR lag(location) OVER w IS DISTINCT FROM location THEN 1 ELSE 0 END AS start
  FROM s WINDOW w AS (PARTITION BY user_id ORDER BY observed_at)),
g AS (SELECT *, sum(start) OVER (PARTITION BY user_id ORDER BY observed_at) AS run FROM f),
i AS (SELECT user_id, run, min(observed_at) AS valid_from, count(*) AS snapshots, any_value(location) AS location
      FROM g GROUP BY user_id, run)
SELECT user_id, location, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to, snapshots
FROM i"""

POSTS_PER_PLACE_COUNTRY_SQL = f"""
WITH {_CURRENT}
SELECT p.country, count(*) AS posts, count(DISTINCT p.id) AS places
FROM current c LEFT JOIN places p ON p.id = c.place_id
WHERE c.place_id IS NOT NULL GROUP BY p.country"""

EXPAND_TWEETS_SQL = f"""
WITH {_CURRENT},
snaps AS (SELECT DISTINCT user_id, observed_at, username, name, location FROM profiles),
as_of AS (
  SELECT c.id, s.username, s.name, s.location
  FROM current c ASOF JOIN snaps s ON s.user_id = c.author_id AND s.observed_at <= c.created_at),
earliest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY observed_at) AS rn FROM snaps)
  WHERE rn = 1)
SELECT c.id, c.text, c.author_id,
       CASE WHEN a.id IS NOT NULL THEN a.username ELSE e.username END AS username,
       CASE WHEN a.id IS NOT NULL THEN a.name ELSE e.name END AS name,
       CASE WHEN a.id IS NOT NULL THEN a.location ELSE e.location END AS location,
       c.place_id, p.full_name AS place_full_name, p.country AS place_country, p.place_type
FROM current c LEFT JOIN as_of a ON a.id = c.id
LEFT JOIN earliest e ON e.user_id = c.author_id
LEFT JOIN places p ON p.id = c.place_id"""


PLACE_VS_PROFILE_COUNTRY_SQL = f"""
WITH {_BEST}, {_HOMES}, {_CURRENT}
SELECT p.country AS place_country, h.country AS home_country, count(*) AS posts,
       p.country = h.country AS agree
FROM current c JOIN places p ON p.id = c.place_id JOIN homes h ON h.user_id = c.author_id
WHERE p.country IS NOT NULL AND h.country IS NOT NULL
GROUP BY 1, 2"""

TOP_HASHTAGS_PER_STATE_SQL = f"""
WITH {_BEST}, {_HOMES}, {_CURRENT},
tags AS (
  SELECT DISTINCT c.id, h.state, lower('#' || t) AS tag
  FROM current c JOIN homes h ON h.user_id = c.author_id,
       unnest(regexp_extract_all(c.text, '(^|[^\\p{{L}}\\p{{N}}_])#([\\p{{L}}\\p{{N}}_]+)', 2)) AS u(t)
  WHERE c.text IS NOT NULL AND h.state IS NOT NULL),
counted AS (SELECT state, tag, count(*) AS posts FROM tags GROUP BY state, tag)
SELECT state, rank, tag, posts FROM (
  SELECT state, tag, posts, CAST(row_number() OVER (PARTITION BY state ORDER BY posts DESC, tag) AS INTEGER) AS rank
  FROM counted) WHERE rank <= 5"""

GAZETTEER_CONFLICTS_SQL = f"""
WITH per_query AS (
  SELECT query,
         list_filter(address, lambda e: e.key = 'state')[1].value AS state,
         list_filter(address, lambda e: e.key = 'country')[1].value AS country
  FROM (SELECT *, row_number() OVER (PARTITION BY query ORDER BY rank, hit_id) AS rn FROM gazetteer)
  WHERE rn = 1)
SELECT {_key('query')} AS key, count(DISTINCT query) AS spellings,
       count(DISTINCT coalesce(state, chr(0)) || chr(1) || coalesce(country, chr(0))) AS results
FROM per_query GROUP BY 1
HAVING count(DISTINCT query) >= 2
   AND count(DISTINCT coalesce(state, chr(0)) || chr(1) || coalesce(country, chr(0))) >= 2"""


def reference_queries() -> dict[str, str]:
    """Job name to reference SQL."""
    return {
        "grid_heatmap": GRID_HEATMAP_SQL,
        "text_length_by_lang": TEXT_LENGTH_BY_LANG_SQL,
        "source_client_counts": SOURCE_CLIENT_COUNTS_SQL,
        "daily_lang_counts": DAILY_LANG_COUNTS_SQL,
        "hashtag_counts": HASHTAG_COUNTS_SQL,
        "search_tweets": SEARCH_TWEETS_SQL,
        "lang_report": LANG_REPORT_SQL,
        "line_count": LINE_COUNT_SQL,
        "best_geocode_hit": BEST_GEOCODE_HIT_SQL,
        "address_parts": ADDRESS_PARTS_SQL,
        "geocode_join": GEOCODE_JOIN_SQL,
        "top_locations": TOP_LOCATIONS_SQL,
        "unresolved_locations": UNRESOLVED_LOCATIONS_SQL,
        "aggregate_state_counts": AGGREGATE_STATE_COUNTS_SQL,
        "count_by_country_state": COUNT_BY_COUNTRY_STATE_SQL,
        "latest_profiles": LATEST_PROFILES_SQL,
        "stored_tweets_current": STORED_TWEETS_CURRENT_SQL,
        "topic_offsets_report": TOPIC_OFFSETS_REPORT_SQL,
        "retweet_groups": RETWEET_GROUPS_SQL,
        "hashtag_cooccurrence": HASHTAG_COOCCURRENCE_SQL,
        "author_home_state": AUTHOR_HOME_STATE_SQL,
        "lang_by_state": LANG_BY_STATE_SQL,
        "profile_location_history": PROFILE_LOCATION_HISTORY_SQL,
        "posts_per_place_country": POSTS_PER_PLACE_COUNTRY_SQL,
        "expand_tweets": EXPAND_TWEETS_SQL,
        "place_vs_profile_country": PLACE_VS_PROFILE_COUNTRY_SQL,
        "top_hashtags_per_state": TOP_HASHTAGS_PER_STATE_SQL,
        "gazetteer_conflicts": GAZETTEER_CONFLICTS_SQL,
    }
