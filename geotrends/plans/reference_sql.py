"""DuckDB statements that state what the jobs return, used as test oracles.

Each constant is one query over the tables registered as views under their own names.
They restate the rules independently of Spark: whitespace is the same 29-character
class, and lowercasing maps ``İ`` and a word-final ``Σ`` as Python and Java do
(DuckDB's ``lower`` alone does not).
"""

from __future__ import annotations

# Python's str.split() whitespace as an RE2 character class.
_WS = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _lower(x: str) -> str:
    return (r"lower(regexp_replace(replace(" + x + r", 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'))")


def _clean(x: str) -> str:
    return (r"regexp_replace(regexp_replace(" + _lower(x) + ", '" + _WS + r"+', ' ', 'g'), '^ | $|[.,]', '', 'g')")


_FULL = "CASE WHEN r.truncated AND r.extended_tweet.full_text IS NOT NULL THEN r.extended_tweet.full_text ELSE r.text END"
_RING = "r.place.bounding_box.coordinates[1]"

# Raw statuses with full text, resolved location and the continental flag.
_STATUSES = f"""
s0 AS (
  SELECT r.*, r."user".id AS user_id, r."user".name AS user_name, {_FULL} AS full_text,
    CASE WHEN len(r.coordinates.coordinates) >= 2 THEN 'point'
         WHEN len({_RING}[1]) >= 2 AND len({_RING}[3]) >= 2 THEN 'place' ELSE 'none' END AS source,
    CASE WHEN len(r.coordinates.coordinates) >= 2 THEN r.coordinates.coordinates[1]
         WHEN len({_RING}[1]) >= 2 AND len({_RING}[3]) >= 2 THEN ({_RING}[1][1] + {_RING}[3][1]) / 2 END AS lon,
    CASE WHEN len(r.coordinates.coordinates) >= 2 THEN r.coordinates.coordinates[2]
         WHEN len({_RING}[1]) >= 2 AND len({_RING}[3]) >= 2 THEN ({_RING}[1][2] + {_RING}[3][2]) / 2 END AS lat
  FROM raw_statuses r),
s AS (
  SELECT *, coalesce(lon BETWEEN -126.9 AND -65.6 AND lat BETWEEN 25.6 AND 49.2, false) AS in_usa,
    coalesce(lang = 'en', false) AND NOT coalesce(retweeted, false) AS en_not_rt
  FROM s0)"""

_LOCAL = "s.en_not_rt AND s.in_usa"


def _nearest(lon: str, lat: str) -> str:
    return (f"(SELECT min({{'d': ({lon} - c.lon) * ({lon} - c.lon) + ({lat} - c.lat) * ({lat} - c.lat), "
            f"'c': c.cluster}}) FROM region_centres c).c")


def _contains_any(text: str, set_name: str, lowered: bool) -> str:
    term = "lower(w.term)" if lowered else "w.term"
    return (f"EXISTS (SELECT 1 FROM watch_terms w WHERE w.set_name = '{set_name}' "
            f"AND contains({_lower(text)}, {term}))")


# Archived post elements with the feature columns.
_FEATURES = f"""
e AS (SELECT a.archive_id, a.saved_at, unnest(a.tweets) AS t, generate_subscripts(a.tweets, 1) AS position
      FROM post_archive a),
f0 AS (SELECT archive_id, t.tweet_id, t.tweet_date, {_clean('t.tweet_text')} AS tweet_text, t.tweet_user_name,
              t.tweet_location, t.tweet_location[1] AS lon, t.tweet_location[2] AS lat FROM e),
f AS (SELECT tweet_id, tweet_date, tweet_text, tweet_user_name, tweet_location,
        CAST(len(list_filter(string_split(tweet_text, ' '), lambda x: starts_with(x, '#'))) AS INTEGER) AS hashtag_count,
        CAST(len(list_filter(string_split(tweet_text, ' '), lambda x: starts_with(x, 'help'))) AS INTEGER) AS keyword_count,
        lon, lat FROM f0)"""

_POSTS = _FEATURES + f""",
p AS (SELECT f.*, {_nearest('f.lon', 'f.lat')} AS cluster FROM f WHERE f.lon IS NOT NULL AND f.lat IS NOT NULL),
pw AS (SELECT cluster, w AS word FROM (SELECT cluster, unnest(string_split(tweet_text, ' ')) AS w FROM p)
       WHERE w <> '' AND w NOT IN (SELECT word FROM stop_words)),
wc AS (SELECT cluster, word, count(*) AS word_count FROM pw GROUP BY cluster, word),
tw AS (SELECT cluster, word, word_count AS max_count FROM wc
       WHERE word_count = (SELECT max(word_count) FROM wc m WHERE m.cluster = wc.cluster))"""

_HASHTAGS = f"regexp_extract_all({_clean('full_text')}, '(^| )(#[^ ]+)', 2)"
_MENTIONS = f"regexp_extract_all({_clean('full_text')}, '(^| )(@[^ ]+)', 2)"
_UTC = "(created_at AT TIME ZONE 'UTC')"

COUNT_ROWS = "SELECT count(*) AS row_count, count(DISTINCT id) AS distinct_ids FROM raw_statuses"

WORD_COUNT = f"""
WITH {_STATUSES[1:]}
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(full_text, '{_WS}+')) AS word FROM s) WHERE word <> ''
GROUP BY word"""

RESOLVE_LOCATIONS = f"WITH {_STATUSES[1:]} SELECT id, lon, lat, source, in_usa FROM s"

LOCATION_SOURCES = f"""WITH {_STATUSES[1:]}
SELECT source, in_usa, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM s GROUP BY source, in_usa"""

LANGUAGE_COUNTS = f"""WITH {_STATUSES[1:]}
SELECT lang, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
  count(*) FILTER (WHERE retweeted) AS retweeted, count(*) FILTER (WHERE truncated) AS truncated,
  count(*) FILTER (WHERE lon IS NOT NULL AND lat IS NOT NULL) AS located
FROM s GROUP BY lang"""

DAILY_ACTIVITY = f"""WITH {_STATUSES[1:]}
SELECT CAST({_UTC} AS DATE) AS day, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
  count(DISTINCT user_id) AS distinct_users,
  count(DISTINCT id) FILTER (WHERE lon IS NOT NULL AND lat IS NOT NULL) AS located,
  count(DISTINCT id) FILTER (WHERE {_LOCAL}) AS accepted
FROM s GROUP BY 1"""

BOX_COUNTS = f"""WITH {_STATUSES[1:]}
SELECT b.box_id, b.box_name, count(s.id) AS rows, count(DISTINCT s.id) AS distinct_ids,
  count(DISTINCT s.user_id) AS distinct_users
FROM geo_boxes b LEFT JOIN s ON s.lon BETWEEN b.west AND b.east AND s.lat BETWEEN b.south AND b.north
GROUP BY b.box_id, b.box_name"""

GRID_DENSITY = f"""WITH {_STATUSES[1:]}
SELECT CAST(floor(lon) AS INTEGER) AS cell_lon, CAST(floor(lat) AS INTEGER) AS cell_lat, count(*) AS rows,
  count(DISTINCT id) AS distinct_ids, count(DISTINCT user_id) AS distinct_users
FROM s WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY 1, 2"""

TEXT_LENGTH_STATS = f"""WITH {_STATUSES[1:]}
SELECT lang, count(length(full_text)) AS texts, CAST(min(length(full_text)) AS INTEGER) AS min_len,
  CAST(max(length(full_text)) AS INTEGER) AS max_len, avg(length(full_text)) AS mean_len
FROM s GROUP BY lang"""

PLACE_COUNTS = """
SELECT place.full_name AS place_name, place.country_code AS country_code, count(*) AS rows,
  count(DISTINCT id) AS distinct_ids, count(DISTINCT "user".id) AS distinct_users
FROM raw_statuses WHERE place IS NOT NULL AND place.full_name IS NOT NULL GROUP BY 1, 2"""

# Copies resolve to the latest creation time (nulls last), then to the greatest
# remaining values, as the job's struct maximum orders them (nulls lowest).
DEDUPE_STATUSES = f"""WITH {_STATUSES[1:]},
r AS (SELECT id, {_UTC} AS created_at, lang, user_id, full_text, count(*) OVER (PARTITION BY id) AS copies,
        row_number() OVER (PARTITION BY id ORDER BY created_at IS NOT NULL DESC, created_at DESC,
          lang DESC NULLS LAST, user_id DESC NULLS LAST, full_text DESC NULLS LAST) AS k FROM s)
SELECT id, created_at, lang, user_id, full_text, copies FROM r WHERE k = 1"""

DUPLICATE_DELIVERIES = """
SELECT id, count(*) AS copies, count(DISTINCT r) = 1 AS identical
FROM (SELECT id, raw_statuses AS r FROM raw_statuses) GROUP BY id HAVING count(*) >= 2"""

HOURLY_HASHTAG_COUNTS = f"""WITH {_STATUSES[1:]}
SELECT hour, hashtag, count(*) AS occurrences, count(DISTINCT id) AS statuses
FROM (SELECT date_trunc('hour', {_UTC}) AS hour, id, unnest({_HASHTAGS}) AS hashtag FROM s WHERE created_at IS NOT NULL)
GROUP BY hour, hashtag"""

HOURLY_TOP_HASHTAGS = f"""WITH {_STATUSES[1:]},
n AS (SELECT hour, hashtag, count(*) AS occurrences
      FROM (SELECT date_trunc('hour', {_UTC}) AS hour, unnest({_HASHTAGS}) AS hashtag FROM s WHERE created_at IS NOT NULL)
      GROUP BY hour, hashtag),
r AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY occurrences DESC, hashtag) AS rank FROM n)
SELECT hour, CAST(rank AS INTEGER) AS rank, hashtag, occurrences FROM r WHERE rank <= 10"""

HASHTAG_COOCCURRENCE = f"""WITH {_STATUSES[1:]},
rt AS (SELECT id, rn, unnest(list_distinct(tags)) AS tag
       FROM (SELECT id, row_number() OVER () AS rn, {_HASHTAGS} AS tags FROM s))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(DISTINCT a.id) AS statuses
FROM rt a JOIN rt b ON a.rn = b.rn AND a.tag < b.tag
GROUP BY 1, 2"""

MENTION_COUNTS = f"""WITH {_STATUSES[1:]}
SELECT mention, count(*) AS occurrences, count(DISTINCT id) AS statuses
FROM (SELECT id, unnest({_MENTIONS}) AS mention FROM s) GROUP BY mention"""

USER_ACTIVITY = f"""WITH {_STATUSES[1:]}
SELECT user_id, count(*) AS rows, count(DISTINCT id) AS statuses, {_UTC.replace('created_at', 'min(created_at)')} AS first_seen,
  {_UTC.replace('created_at', 'max(created_at)')} AS last_seen,
  coalesce(list_sort(list_distinct(list(lang) FILTER (WHERE lang IS NOT NULL))), []) AS langs,
  count(*) FILTER (WHERE lon IS NOT NULL AND lat IS NOT NULL) / count(*) AS located_share
FROM s WHERE user_id IS NOT NULL GROUP BY user_id"""

USER_NAME_CHANGES = """
SELECT user_id, count(*) AS name_count, list_sort(list(name)) AS names
FROM (SELECT DISTINCT "user".id AS user_id, "user".name AS name FROM raw_statuses
      WHERE "user".id IS NOT NULL AND "user".name IS NOT NULL)
GROUP BY user_id HAVING count(*) >= 2"""

TOP_USERS = f"""WITH {_STATUSES[1:]},
u AS (SELECT user_id, count(DISTINCT id) AS statuses FROM s WHERE {_LOCAL} AND user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY statuses DESC, user_id) AS INTEGER) AS rank, user_id, statuses
FROM u ORDER BY statuses DESC, user_id LIMIT 20"""

USER_HOME_REGION = f"""WITH {_STATUSES[1:]},
c AS (SELECT user_id, id, {_nearest('s.lon', 's.lat')} AS cluster FROM s WHERE {_LOCAL} AND user_id IS NOT NULL),
pc AS (SELECT user_id, cluster, count(DISTINCT id) AS n FROM c GROUP BY 1, 2),
best AS (SELECT user_id, cluster AS home_cluster, n AS home_statuses,
           row_number() OVER (PARTITION BY user_id ORDER BY n DESC, cluster) AS k FROM pc)
SELECT b.user_id, CAST(b.home_cluster AS INTEGER) AS home_cluster, b.home_statuses,
  (SELECT count(DISTINCT id) FROM c WHERE c.user_id = b.user_id) AS total_statuses
FROM best b WHERE k = 1"""

TOP_HASHTAGS_BY_CLUSTER = f"""WITH {_STATUSES[1:]},
c AS (SELECT {_nearest('s.lon', 's.lat')} AS cluster, unnest({_HASHTAGS}) AS hashtag FROM s WHERE {_LOCAL}),
n AS (SELECT cluster, hashtag, count(*) AS occurrences FROM c GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY occurrences DESC, hashtag) AS rank FROM n)
SELECT CAST(cluster AS INTEGER) AS cluster, CAST(rank AS INTEGER) AS rank, hashtag, occurrences FROM r WHERE rank <= 5"""

KEYWORD_DAILY_TREND = f"""WITH {_STATUSES[1:]},
terms AS (SELECT DISTINCT {_lower('term')} AS term FROM watch_terms WHERE set_name = 'relief')
SELECT CAST({_UTC} AS DATE) AS day, t.term, count(DISTINCT s.id) AS statuses
FROM s JOIN terms t ON contains({_lower('s.full_text')}, t.term)
WHERE {_LOCAL} AND s.created_at IS NOT NULL GROUP BY 1, 2"""

FILTER_TRACK_TERMS = f"""WITH {_STATUSES[1:]}
SELECT id, user_id, full_text, lon, lat FROM s
WHERE coalesce({_contains_any('s.full_text', 'relief', True)}, false)
   OR coalesce(lon BETWEEN (SELECT west FROM geo_boxes WHERE box_name = 'usa') AND (SELECT east FROM geo_boxes WHERE box_name = 'usa')
      AND lat BETWEEN (SELECT south FROM geo_boxes WHERE box_name = 'usa') AND (SELECT north FROM geo_boxes WHERE box_name = 'usa'), false)"""

INGEST_POSTS = f"""WITH {_STATUSES[1:]}
SELECT id AS tweet_id, strftime({_UTC}, '%Y-%m-%d %H:%M:%S') AS tweet_date, full_text AS tweet_text,
  user_name AS tweet_user_name, [lon, lat] AS tweet_location
FROM s WHERE {_LOCAL} AND full_text IS NOT NULL AND {_contains_any('s.full_text', 'default', False)}"""

PREVIEW_POSTS = f"""WITH i AS ({INGEST_POSTS})
SELECT CAST(row_number() OVER (ORDER BY tweet_id NULLS FIRST, tweet_date NULLS FIRST, tweet_text NULLS FIRST,
  tweet_user_name NULLS FIRST) AS INTEGER) AS position, tweet_id, tweet_date, tweet_text, tweet_user_name
FROM i ORDER BY tweet_id NULLS FIRST, tweet_date NULLS FIRST, tweet_text NULLS FIRST, tweet_user_name NULLS FIRST LIMIT 20"""

POST_FEATURES = f"WITH {_FEATURES[1:]} SELECT * FROM f"

FILTER_KEYWORD_HITS = f"WITH {_FEATURES[1:]} SELECT * FROM f WHERE keyword_count >= 1"

HASHTAG_STATS = f"""WITH {_FEATURES[1:]}
SELECT max(hashtag_count) AS max_hashtags, CAST(coalesce(sum(hashtag_count), 0) AS BIGINT) AS total_hashtags FROM f"""

KEYWORD_MAX = f"WITH {_FEATURES[1:]} SELECT max(keyword_count) AS max_keywords FROM f"

COUNT_TOKENS = f"""WITH {_FEATURES[1:]},
sw AS (SELECT coalesce(list(word), []) AS words FROM stop_words)
SELECT tweet_id, CAST(coalesce(len(list_filter(string_split(tweet_text, ' '),
  lambda x: x <> '' AND NOT list_contains(sw.words, x))), 0) AS INTEGER) AS token_count FROM f, sw"""

MERGE_ARCHIVE_POSTS = """
WITH e AS (SELECT a.archive_id, a.saved_at, unnest(a.tweets) AS t, generate_subscripts(a.tweets, 1) AS position
           FROM post_archive a),
r AS (SELECT *, row_number() OVER (PARTITION BY t.tweet_id ORDER BY saved_at DESC, archive_id DESC, position DESC) AS k
      FROM e WHERE t.tweet_id IS NOT NULL)
SELECT t.tweet_id, t.tweet_date, t.tweet_text, t.tweet_user_name, t.tweet_location, archive_id,
  (saved_at AT TIME ZONE 'UTC') AS saved_at
FROM r WHERE k = 1"""

ARCHIVE_DUPLICATE_POSTS = """
WITH e AS (SELECT a.archive_id, unnest(a.tweets) AS t FROM post_archive a)
SELECT t.tweet_id, count(*) AS occurrences, count(DISTINCT archive_id) AS envelopes,
  min(archive_id) AS first_archive_id, max(archive_id) AS last_archive_id, count(DISTINCT t) = 1 AS identical
FROM e WHERE t.tweet_id IS NOT NULL GROUP BY t.tweet_id HAVING count(*) >= 2"""

_DIST2 = ("(p.lon - c.lon) * (p.lon - c.lon) + (p.lat - c.lat) * (p.lat - c.lat)")

CLUSTER_SUMMARY = f"""WITH {_POSTS[1:]}
SELECT CAST(p.cluster AS INTEGER) AS cluster, count(*) AS posts, count(DISTINCT tweet_user_name) AS distinct_users,
  avg(p.lon) AS mean_lon, avg(p.lat) AS mean_lat, sqrt(max({_DIST2})) AS max_distance, sum({_DIST2}) AS sse
FROM p JOIN region_centres c ON c.cluster = p.cluster GROUP BY p.cluster"""

NEAREST_CENTRE_OUTLIERS = f"""WITH {_POSTS[1:]},
d AS (SELECT p.tweet_id, p.cluster, {_DIST2} AS d2 FROM p JOIN region_centres c ON c.cluster = p.cluster),
r AS (SELECT cluster, sqrt(avg(d2)) AS rms FROM d GROUP BY cluster)
SELECT d.tweet_id, CAST(d.cluster AS INTEGER) AS cluster, sqrt(d.d2) AS distance, r.rms
FROM d JOIN r USING (cluster) WHERE sqrt(d.d2) > 3 * r.rms"""

CLUSTER_WORD_COUNTS = f"""WITH {_POSTS[1:]}
SELECT CAST(cluster AS INTEGER) AS cluster, word, word_count,
  CAST(rank() OVER (PARTITION BY cluster ORDER BY word_count DESC) AS INTEGER) AS word_rank FROM wc"""

CLUSTER_LEGEND = f"""WITH {_POSTS[1:]},
pc AS (SELECT cluster, count(*) AS posts FROM p GROUP BY cluster),
tl AS (SELECT cluster, list_sort(list(word)) AS top_words, max(max_count) AS max_count FROM tw GROUP BY cluster)
SELECT CAST(pc.cluster AS INTEGER) AS cluster, coalesce(tl.top_words, []) AS top_words, tl.max_count, pc.posts
FROM pc LEFT JOIN tl USING (cluster)"""

REGIONAL_TOP_WORDS_SUPPLIED = f"""WITH {_POSTS[1:]}
SELECT p.tweet_id, p.tweet_date, p.tweet_text, p.tweet_user_name, p.lon, p.lat, p.hashtag_count, p.keyword_count,
  CAST(p.cluster AS INTEGER) AS cluster, tw.word, tw.max_count
FROM p JOIN tw USING (cluster)"""

REGIONAL_WORD_MAP = f"""WITH {_POSTS[1:]},
j AS (SELECT p.*, tw.word, tw.max_count FROM p JOIN tw USING (cluster))
SELECT lon, lat,
  tweet_text || '<br>Cluster:' || CAST(cluster AS VARCHAR) || '<br>Date:' || tweet_date || '<br>Top Cluster Word:'
    || word || '=' || CAST(max_count AS VARCHAR) AS label,
  CAST(cluster AS INTEGER) AS cluster, 0 AS cmin, CAST((SELECT max(cluster) FROM j) AS INTEGER) AS cmax
FROM j"""

REGIONAL_DAILY_TOP_WORDS = f"""WITH {_POSTS[1:]},
d AS (SELECT cluster, CAST(try_strptime(tweet_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, tweet_text FROM p
      WHERE regexp_full_match(tweet_date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')),
dw AS (SELECT cluster, day, w AS word FROM (SELECT cluster, day, unnest(string_split(tweet_text, ' ')) AS w FROM d
       WHERE day IS NOT NULL) WHERE w <> '' AND w NOT IN (SELECT word FROM stop_words)),
n AS (SELECT cluster, day, word, count(*) AS word_count FROM dw GROUP BY 1, 2, 3)
SELECT CAST(cluster AS INTEGER) AS cluster, day, word, word_count FROM n
WHERE word_count = (SELECT max(word_count) FROM n m WHERE m.cluster = n.cluster AND m.day = n.day)"""

CLUSTER_DISTINCTIVE_WORDS = f"""WITH {_POSTS[1:]},
sc AS (SELECT cluster, word, word_count,
         word_count * ln((SELECT count(DISTINCT cluster) FROM wc) / count(*) OVER (PARTITION BY word)) AS score FROM wc),
r AS (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY score DESC, word) AS rank FROM sc WHERE score > 0)
SELECT CAST(cluster AS INTEGER) AS cluster, CAST(rank AS INTEGER) AS rank, word, word_count, score FROM r WHERE rank <= 5"""

REGIONAL_TOP_WORDS_FUSED = f"""WITH {_POSTS[1:]},
doc AS (SELECT cluster, string_agg(tweet_text, ',' ORDER BY tweet_id) AS d FROM p WHERE tweet_text IS NOT NULL
        GROUP BY cluster),
dw AS (SELECT cluster, w AS word FROM (SELECT cluster, unnest(regexp_split_to_array({_lower('d')}, '{_WS}+')) AS w
       FROM doc) WHERE w <> '' AND w NOT IN (SELECT word FROM stop_words)),
n AS (SELECT cluster, word, count(*) AS word_count FROM dw GROUP BY 1, 2)
SELECT CAST(cluster AS INTEGER) AS cluster, word, word_count AS max_count FROM n
WHERE word_count = (SELECT max(word_count) FROM n m WHERE m.cluster = n.cluster)"""

VALIDATE_STATUSES = f"""WITH {_STATUSES[1:]},
t AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE created_at IS NULL) AS created_at_null,
  count(*) FILTER (WHERE lang IS NULL) AS lang_null,
  count(*) FILTER (WHERE lang <> lower(lang)) AS lang_not_lower,
  count(*) FILTER (WHERE text IS NULL) AS text_null,
  count(*) FILTER (WHERE length(text) > 140) AS text_over_140,
  count(*) FILTER (WHERE truncated AND extended_tweet.full_text IS NULL) AS truncated_without_extended,
  count(*) FILTER (WHERE lon IS NULL OR lat IS NULL) AS no_location,
  count(*) FILTER (WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT in_usa) AS outside_usa,
  count(*) FILTER (WHERE "user" IS NULL OR user_name IS NULL) AS user_name_null,
  count(*) - count(DISTINCT id) AS redelivered FROM s)
SELECT rule, failing, failing / total AS share FROM (
  UNPIVOT t ON created_at_null, lang_null, lang_not_lower, text_null, text_over_140, truncated_without_extended,
    no_location, outside_usa, user_name_null, redelivered INTO NAME rule VALUE failing)"""

USER_BURSTS = """
WITH d AS (SELECT DISTINCT "user".id AS user_id, id, created_at AT TIME ZONE 'UTC' AS ts FROM raw_statuses
           WHERE "user".id IS NOT NULL AND created_at IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 600000000 THEN 1 ELSE 0 END AS st
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
b AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY ts, st DESC ROWS UNBOUNDED PRECEDING) AS burst FROM g)
SELECT user_id, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS statuses FROM b GROUP BY user_id, burst"""

INFER_CLUSTER_UNLOCATED = f"""WITH {_POSTS[1:]},
rk AS (SELECT cluster, word, rank() OVER (PARTITION BY cluster ORDER BY word_count DESC) AS word_rank FROM wc),
lg AS (SELECT cluster, word FROM rk WHERE word_rank <= 10),
{_STATUSES[1:]},
cand AS (SELECT id, full_text, row_number() OVER () AS rid FROM s WHERE en_not_rt AND (lon IS NULL OR lat IS NULL)),
cw AS (SELECT DISTINCT rid, w AS word FROM (SELECT rid, unnest(string_split({_clean('full_text')}, ' ')) AS w FROM cand)
       WHERE w <> '' AND w NOT IN (SELECT word FROM stop_words)),
sc AS (SELECT cw.rid, lg.cluster, count(*) AS score FROM cw JOIN lg USING (word) GROUP BY 1, 2),
best AS (SELECT rid, cluster, score, row_number() OVER (PARTITION BY rid ORDER BY score DESC, cluster) AS k FROM sc)
SELECT cand.id, CAST(best.cluster AS INTEGER) AS cluster, CAST(coalesce(best.score, 0) AS INTEGER) AS score
FROM cand LEFT JOIN best ON best.rid = cand.rid AND best.k = 1"""

_LINE_TEXT = "CASE WHEN json_valid(value) THEN value->>'$.text' END"

TRENDING_TERMS = f"""
WITH t AS (SELECT unnest(regexp_split_to_array({_LINE_TEXT}, ' |\\r\\n|\\r|\\n')) AS term FROM status_lines
           WHERE {_LINE_TEXT} IS NOT NULL),
n AS (SELECT term, count(*) AS term_count FROM t GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY term_count DESC, term) AS INTEGER) AS rank, term, term_count
FROM n ORDER BY term_count DESC, term LIMIT 10"""

ALL = {
    "count_rows": COUNT_ROWS,
    "word_count": WORD_COUNT,
    "resolve_locations": RESOLVE_LOCATIONS,
    "location_sources": LOCATION_SOURCES,
    "language_counts": LANGUAGE_COUNTS,
    "daily_activity": DAILY_ACTIVITY,
    "box_counts": BOX_COUNTS,
    "grid_density": GRID_DENSITY,
    "text_length_stats": TEXT_LENGTH_STATS,
    "place_counts": PLACE_COUNTS,
    "duplicate_deliveries": DUPLICATE_DELIVERIES,
    "dedupe_statuses": DEDUPE_STATUSES,
    "hourly_hashtag_counts": HOURLY_HASHTAG_COUNTS,
    "hashtag_cooccurrence": HASHTAG_COOCCURRENCE,
    "hourly_top_hashtags": HOURLY_TOP_HASHTAGS,
    "mention_counts": MENTION_COUNTS,
    "user_activity": USER_ACTIVITY,
    "user_name_changes": USER_NAME_CHANGES,
    "top_users": TOP_USERS,
    "user_home_region": USER_HOME_REGION,
    "top_hashtags_by_cluster": TOP_HASHTAGS_BY_CLUSTER,
    "keyword_daily_trend": KEYWORD_DAILY_TREND,
    "filter_track_terms": FILTER_TRACK_TERMS,
    "ingest_posts": INGEST_POSTS,
    "ingest_posts_stream": INGEST_POSTS,
    "write_post_envelopes": INGEST_POSTS,
    "preview_posts": PREVIEW_POSTS,
    "post_features": POST_FEATURES,
    "filter_keyword_hits": FILTER_KEYWORD_HITS,
    "hashtag_stats": HASHTAG_STATS,
    "keyword_max": KEYWORD_MAX,
    "count_tokens": COUNT_TOKENS,
    "merge_archive_posts": MERGE_ARCHIVE_POSTS,
    "archive_duplicate_posts": ARCHIVE_DUPLICATE_POSTS,
    "cluster_summary": CLUSTER_SUMMARY,
    "nearest_centre_outliers": NEAREST_CENTRE_OUTLIERS,
    "cluster_word_counts": CLUSTER_WORD_COUNTS,
    "cluster_legend": CLUSTER_LEGEND,
    "regional_top_words_supplied": REGIONAL_TOP_WORDS_SUPPLIED,
    "regional_word_map": REGIONAL_WORD_MAP,
    "regional_daily_top_words": REGIONAL_DAILY_TOP_WORDS,
    "cluster_distinctive_words": CLUSTER_DISTINCTIVE_WORDS,
    "regional_top_words_fused": REGIONAL_TOP_WORDS_FUSED,
    "validate_statuses": VALIDATE_STATUSES,
    "user_bursts": USER_BURSTS,
    "infer_cluster_unlocated": INFER_CLUSTER_UNLOCATED,
    "trending_terms": TRENDING_TERMS,
}


def _typed(path: str, json_type: str, cast: str | None = None) -> str:
    value = f"value->>'{path}'"
    if cast:
        value = f"TRY_CAST({value} AS {cast})"
    # DuckDB names positive integers UBIGINT; a 64-bit signed value must still fit.
    kinds = "('BIGINT', 'UBIGINT')" if json_type == "BIGINT" else f"('{json_type}')"
    return f"CASE WHEN json_type(value, '{path}') IN {kinds} THEN {value} END"


# Status lines parsed by the rules: an object with an integer id, typed fields or null.
_PARSED = f"""
ok AS (SELECT line_id, arrived_at, value FROM status_lines
       WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.id') IN ('BIGINT', 'UBIGINT')
         AND TRY_CAST(value->>'$.id' AS BIGINT) IS NOT NULL),
ps0 AS (SELECT line_id, arrived_at, CAST(value->>'$.id' AS BIGINT) AS id, {_typed('$.created_at', 'VARCHAR')} AS ca,
          {_typed('$.lang', 'VARCHAR')} AS lang, {_typed('$.retweeted', 'BOOLEAN', 'BOOLEAN')} AS retweeted,
          {_typed('$.truncated', 'BOOLEAN', 'BOOLEAN')} AS truncated, {_typed('$.text', 'VARCHAR')} AS text,
          {_typed('$.extended_tweet.full_text', 'VARCHAR')} AS ext,
          {_typed('$.user.id', 'BIGINT', 'BIGINT')} AS user_id, {_typed('$.user.name', 'VARCHAR')} AS user_name
        FROM ok),
ps AS (SELECT line_id, arrived_at, id,
         CASE WHEN regexp_full_match(ca, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z')
              THEN try_strptime(ca, '%Y-%m-%dT%H:%M:%SZ') END AS created_at,
         lang, retweeted, truncated,
         CASE WHEN truncated AND ext IS NOT NULL THEN ext ELSE text END AS full_text, user_id, user_name
       FROM ps0)"""

PARSE_STATUS_LINES = f"""WITH {_PARSED[1:]}
SELECT line_id, id, created_at, lang, retweeted, truncated, full_text, user_id, user_name FROM ps"""

LATE_LINES = f"""WITH {_PARSED[1:]}
SELECT line_id, id, created_at, (arrived_at AT TIME ZONE 'UTC') AS arrived_at,
  CAST(floor((epoch_us(arrived_at AT TIME ZONE 'UTC') - epoch_us(created_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM ps WHERE created_at IS NOT NULL AND epoch_us(arrived_at AT TIME ZONE 'UTC') - epoch_us(created_at) > 3600000000"""

STREAM_LANGUAGE_COUNTS = f"WITH {_PARSED[1:]} SELECT lang, count(*) AS lines FROM ps GROUP BY lang"

STREAM_DEDUPE_STATUSES = f"""WITH {_PARSED[1:]},
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_id) AS k FROM ps)
SELECT line_id, id, created_at, full_text FROM r WHERE k = 1"""

STREAM_KEYWORD_ALERTS = f"""WITH {_PARSED[1:]},
terms AS (SELECT DISTINCT {_lower('term')} AS term FROM watch_terms WHERE set_name = 'relief'),
m AS (SELECT ps.line_id, ps.id, ps.created_at, list_sort(list(DISTINCT t.term)) AS matched_terms
      FROM ps JOIN terms t ON contains({_lower('ps.full_text')}, t.term)
      WHERE coalesce(ps.lang = 'en', false) AND NOT coalesce(ps.retweeted, false)
      GROUP BY ps.line_id, ps.id, ps.created_at)
SELECT * FROM m"""

STREAM_HASHTAG_WINDOWS = f"""WITH {_PARSED[1:]}
SELECT window_start, hashtag, count(*) AS occurrences
FROM (SELECT date_trunc('hour', created_at) AS window_start,
        unnest(regexp_extract_all({_clean('full_text')}, '(^| )(#[^ ]+)', 2)) AS hashtag
      FROM ps WHERE created_at IS NOT NULL)
GROUP BY 1, 2"""

STREAM_TRENDING_WINDOWS = f"""WITH {_PARSED[1:]},
n AS (SELECT date_trunc('hour', created_at) AS window_start, hashtag, count(*) AS occurrences
      FROM (SELECT created_at, unnest(regexp_extract_all({_clean('full_text')}, '(^| )(#[^ ]+)', 2)) AS hashtag
            FROM ps WHERE created_at IS NOT NULL)
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY occurrences DESC, hashtag) AS rank FROM n)
SELECT window_start, CAST(rank AS INTEGER) AS rank, hashtag, occurrences FROM r WHERE rank <= 10"""

ARCHIVE_LANGUAGE_STREAM = """
SELECT value FROM status_lines
WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.lang') = 'VARCHAR'
  AND value->>'$.lang' = 'en'"""

_LINE_TOKENS = f"""
lt AS (SELECT unnest(regexp_split_to_array({_LINE_TEXT}, ' |\\r\\n|\\r|\\n')) AS term FROM status_lines
       WHERE {_LINE_TEXT} IS NOT NULL),
counts AS (SELECT term, count(*) AS term_count FROM lt GROUP BY term)"""

# Every token of the line stream with its count over all lines (not a registered query
# on its own: it is what the running counts hold after the whole stream).
RUNNING_TERM_COUNTS = f"WITH {_LINE_TOKENS[1:]} SELECT term, term_count FROM counts"

TRENDING_HASHTAGS = f"""WITH {_LINE_TOKENS[1:]}
SELECT CAST(row_number() OVER (ORDER BY term_count DESC, term) AS INTEGER) AS rank, term, term_count
FROM counts WHERE contains(term, '#') ORDER BY term_count DESC, term LIMIT 10"""

STREAM_REGION_COUNTS = f"""WITH {_STATUSES[1:]}
SELECT CAST({_nearest('s.lon', 's.lat')} AS INTEGER) AS cluster, count(*) AS statuses FROM s WHERE {_LOCAL}
GROUP BY 1"""

# The job counts exactly, so its top ten equals the exact top ten.
APPROX_TOP_HASHTAGS = f"""WITH {_STATUSES[1:]},
n AS (SELECT hashtag, count(*) AS est_count FROM (SELECT unnest({_HASHTAGS}) AS hashtag FROM s) GROUP BY hashtag)
SELECT CAST(row_number() OVER (ORDER BY est_count DESC, hashtag) AS INTEGER) AS rank, hashtag, est_count
FROM n ORDER BY est_count DESC, hashtag LIMIT 10"""

ALL.update({
    "approx_top_hashtags": APPROX_TOP_HASHTAGS,
    "parse_status_lines": PARSE_STATUS_LINES,
    "stream_parse_status_lines": PARSE_STATUS_LINES,
    "late_lines": LATE_LINES,
    "stream_language_counts": STREAM_LANGUAGE_COUNTS,
    "stream_dedupe_statuses": STREAM_DEDUPE_STATUSES,
    "stream_keyword_alerts": STREAM_KEYWORD_ALERTS,
    "stream_hashtag_windows": STREAM_HASHTAG_WINDOWS,
    "stream_trending_windows": STREAM_TRENDING_WINDOWS,
    "archive_language_stream": ARCHIVE_LANGUAGE_STREAM,
    "trending_hashtags": TRENDING_HASHTAGS,
    "stream_region_counts": STREAM_REGION_COUNTS,
})

REGION_MOVES = f"""WITH {_STATUSES[1:]},
v AS (SELECT DISTINCT user_id, created_at, CAST({_nearest('s.lon', 's.lat')} AS INTEGER) AS cluster FROM s
      WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND NOT coalesce(retweeted, false) AND in_usa),
m AS (SELECT *, lag(cluster) OVER (PARTITION BY user_id ORDER BY created_at, cluster) AS from_cluster FROM v)
SELECT CAST({_UTC} AS DATE) AS day, from_cluster, cluster AS to_cluster, count(*) AS moves,
  count(DISTINCT user_id) AS users
FROM m WHERE from_cluster <> cluster GROUP BY ALL"""

REGIONAL_KEYWORD_SPIKES = f"""WITH {_STATUSES[1:]},
h AS (SELECT CAST({_nearest('s.lon', 's.lat')} AS INTEGER) AS cluster, date_trunc('hour', created_at) AS hour, id FROM s
      WHERE {_LOCAL} AND created_at IS NOT NULL AND {_contains_any('full_text', 'relief', True)}),
n AS (SELECT cluster, hour, count(DISTINCT id) AS statuses FROM h GROUP BY ALL),
p AS (SELECT n.*, CAST(coalesce((SELECT sum(b.statuses) FROM n b WHERE b.cluster = n.cluster AND b.hour < n.hour
        AND b.hour >= n.hour - INTERVAL 24 HOUR), 0) AS BIGINT) AS previous_day FROM n)
SELECT * FROM p WHERE statuses >= 3 AND 8 * statuses >= previous_day
  AND hour >= (SELECT min(hour) FROM n) + INTERVAL 24 HOUR"""

SUGGEST_WATCH_TERMS = f"""WITH {_STATUSES[1:]},
p AS (SELECT user_id, {_contains_any('full_text', 'relief', True)} AS hit, string_split({_clean('full_text')}, ' ') AS words
      FROM s WHERE en_not_rt AND user_id IS NOT NULL AND full_text IS NOT NULL),
n AS (SELECT count(DISTINCT user_id) FILTER (hit) AS ta, count(DISTINCT user_id) FILTER (NOT hit) AS tb FROM p),
w AS (SELECT word, count(DISTINCT user_id) FILTER (hit) AS a, count(DISTINCT user_id) FILTER (NOT hit) AS b
      FROM (SELECT user_id, hit, unnest(words) AS word FROM p)
      WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)
        AND NOT EXISTS (SELECT 1 FROM watch_terms t WHERE t.set_name = 'relief' AND contains(word, {_lower('t.term')}))
      GROUP BY word),
g AS (SELECT word, a AS hit_users, b AS other_users,
        2 * (a * ln(a / (ta * (a + b) / (ta + tb))) + CASE WHEN b > 0 THEN b * ln(b / (tb * (a + b) / (ta + tb))) ELSE 0 END) AS score
      FROM w, n WHERE a * tb > b * ta)
SELECT CAST(row_number() OVER (ORDER BY score DESC, word) AS INTEGER) AS rank, word, hit_users, other_users, score
FROM g ORDER BY rank LIMIT 50"""

LIVE_ALERT_POSITIONS = f"""WITH {_PARSED[1:]}, {_STATUSES[1:]},
a AS (SELECT line_id, id, user_id, created_at FROM ps WHERE lang = 'en' AND NOT coalesce(retweeted, false)
        AND created_at IS NOT NULL AND user_id IS NOT NULL AND {_contains_any('full_text', 'relief', True)}),
v AS (SELECT user_id, {_UTC} AS seen_at, lon, lat FROM s
      WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND NOT coalesce(retweeted, false) AND lon IS NOT NULL AND lat IS NOT NULL),
m AS (SELECT a.*, v.lon, v.lat, v.seen_at, row_number() OVER (PARTITION BY line_id ORDER BY v.seen_at DESC, v.lon, v.lat) AS k
      FROM a JOIN v ON a.user_id = v.user_id AND v.seen_at <= a.created_at AND v.seen_at >= a.created_at - INTERVAL 24 HOUR)
SELECT line_id, id, user_id, created_at, lon, lat, seen_at FROM m WHERE k = 1"""

# Every pair of posts is compared, and links are followed until no smaller number is found.
INCIDENT_HOT_SPOTS = f"""WITH RECURSIVE {_STATUSES[1:]},
p AS (SELECT row_number() OVER (ORDER BY id, user_id, posted, lon, lat) AS n, * FROM (
        SELECT DISTINCT id, user_id, {_UTC} AS posted, lon, lat FROM s
        WHERE {_LOCAL} AND created_at IS NOT NULL AND user_id IS NOT NULL AND {_contains_any('full_text', 'relief', True)})),
near AS (SELECT a.n AS a, b.n AS b, b.user_id FROM p AS a JOIN p AS b
         ON abs(epoch_us(a.posted) - epoch_us(b.posted)) <= 10800000000
         AND 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
             + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 25),
d AS (SELECT a AS n FROM near GROUP BY a HAVING count(DISTINCT user_id) >= 3),
links AS (SELECT a, b FROM near WHERE a IN (FROM d) AND b IN (FROM d)),
walk AS (SELECT n, n AS spot FROM d UNION SELECT links.b, walk.spot FROM walk JOIN links ON links.a = walk.n WHERE walk.spot < links.b),
g AS (SELECT n, min(spot) AS spot FROM walk GROUP BY n),
e AS (SELECT DISTINCT g.spot, near.b AS n FROM g JOIN near ON near.a = g.n),
c AS (SELECT spot, count(DISTINCT id) AS statuses, count(DISTINCT user_id) AS authors FROM e JOIN p USING (n) GROUP BY spot)
SELECT min(posted) AS started_at, max(posted) AS ended_at, avg(lon) AS lon, avg(lat) AS lat, any_value(statuses) AS statuses, any_value(authors) AS authors
FROM g JOIN p USING (n) JOIN c USING (spot) GROUP BY spot"""

ALL.update({"incident_hot_spots": INCIDENT_HOT_SPOTS, "region_moves": REGION_MOVES, "regional_keyword_spikes": REGIONAL_KEYWORD_SPIKES,
            "suggest_watch_terms": SUGGEST_WATCH_TERMS, "live_alert_positions": LIVE_ALERT_POSITIONS})
