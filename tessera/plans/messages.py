"""Batch jobs over the table of received message records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.messages import parse_inferred, parse_listens, quarantine, schema_profile
from tessera.plans.recommend import ALIASES_CLEAN_SQL, ARTISTS_CLEAN_SQL
from tessera.session import read_table


def messages_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Messages whose value is not a JSON object, with the reason."""
    return quarantine(read_table(spark, base, "messages"))


def listens_parse(spark: SparkSession, base: str) -> DataFrame:
    """Typed listen events, one per message."""
    return parse_listens(read_table(spark, base, "messages"))


def messages_schema_profile(spark: SparkSession, base: str) -> DataFrame:
    """Fields seen in message values per topic, with their kinds and first and last sighting."""
    return schema_profile(read_table(spark, base, "messages"))


def messages_parse_inferred(spark: SparkSession, base: str) -> DataFrame:
    """Message values of all topics turned into columns through a schema inferred from them."""
    return parse_inferred(read_table(spark, base, "messages"))


# Expected-result SQL (DuckDB dialect) for the tests.
_DISTINCT_SQL = "SELECT DISTINCT ON (topic, part_id, msg_offset) * FROM messages"
QUARANTINE_SQL = f"""
SELECT topic, part_id, msg_offset, sent_at, msg_value,
  CASE WHEN msg_value IS NULL THEN 'null' WHEN msg_value = '' THEN 'empty'
       WHEN NOT json_valid(msg_value) OR trim(msg_value) = '' THEN 'invalid_json' ELSE 'not_object' END AS reason
FROM ({_DISTINCT_SQL})
WHERE msg_value IS NULL OR msg_value = '' OR NOT json_valid(msg_value) OR trim(msg_value) = ''
   OR json_type(msg_value::JSON) <> 'OBJECT'
"""
_INT_SQL = """CASE WHEN json_type(json_extract(msg_value, '$.{f}')) IN ('UBIGINT', 'BIGINT')
  THEN TRY_CAST(json_extract(msg_value, '$.{f}') AS BIGINT)
  WHEN json_type(json_extract(msg_value, '$.{f}')) = 'VARCHAR'
   AND regexp_full_match(json_extract_string(msg_value, '$.{f}'), '[0-9]+')
  THEN TRY_CAST(json_extract_string(msg_value, '$.{f}') AS BIGINT) END"""
LISTENS_SQL = f"""
SELECT part_id, msg_offset, sent_at,
  {_INT_SQL.format(f='user')} AS user_id, {_INT_SQL.format(f='artist')} AS artist_id,
  {_INT_SQL.format(f='count')} AS play_count,
  CASE WHEN json_type(json_extract(msg_value, '$.at')) = 'VARCHAR'
    THEN try_strptime(json_extract_string(msg_value, '$.at'), '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_time,
  json_extract_string(msg_value, '$.client.app') AS app
FROM ({_DISTINCT_SQL})
WHERE topic = 'listens' AND msg_value IS NOT NULL AND msg_value <> '' AND trim(msg_value) <> ''
  AND json_valid(msg_value) AND json_type(msg_value::JSON) = 'OBJECT'
"""

PLAY_TOTALS_SQL = f"""
SELECT user_id, artist_id, sum(play_count)::BIGINT AS total, count(*)::BIGINT AS events, max(event_time) AS last_event
FROM ({LISTENS_SQL}) WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL
GROUP BY user_id, artist_id
"""
# Tables kept by the streaming jobs of tessera.streaming.catalogue.
CATALOGUE_SQL = f"""
WITH u AS (SELECT {_INT_SQL.format(f='artist')} AS artist_id, json_extract_string(msg_value, '$.name') AS name,
      try_strptime(json_extract_string(msg_value, '$.updated'), '%Y-%m-%dT%H:%M:%S.%gZ') AS updated_at,
      sent_at, part_id, msg_offset
    FROM ({_DISTINCT_SQL}) WHERE topic = 'artist-updates' AND json_valid(msg_value) AND trim(msg_value) <> ''
      AND json_type(msg_value::JSON) = 'OBJECT' AND json_type(json_extract(msg_value, '$.name')) = 'VARCHAR'),
l AS (SELECT DISTINCT ON (artist_id) * FROM u
      WHERE TRY_CAST(artist_id AS INTEGER) IS NOT NULL AND updated_at IS NOT NULL
      ORDER BY artist_id, updated_at DESC, sent_at DESC, part_id DESC, msg_offset DESC),
c AS (SELECT artist_id, min(name) AS name FROM ({ARTISTS_CLEAN_SQL}) GROUP BY artist_id)
SELECT coalesce(l.artist_id, c.artist_id) AS artist_id, CASE WHEN l.artist_id IS NULL THEN c.name ELSE l.name END AS name,
  l.updated_at FROM c FULL JOIN l ON l.artist_id = c.artist_id
"""
DAILY_CHART_SQL = f"""
WITH e AS (SELECT CAST(event_time AS DATE) AS day, coalesce(a.good_id, artist_id) AS artist_id, user_id, play_count
           FROM ({LISTENS_SQL}) LEFT JOIN ({ALIASES_CLEAN_SQL}) a ON a.bad_id = artist_id
           WHERE artist_id IS NOT NULL AND play_count IS NOT NULL AND event_time IS NOT NULL),
t AS (SELECT day, artist_id, sum(play_count)::BIGINT AS plays, count(DISTINCT user_id)::BIGINT AS listeners
      FROM e GROUP BY day, artist_id)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY plays DESC, artist_id)::INTEGER AS rank, artist_id, plays, listeners
FROM t QUALIFY rank <= 10
"""
SCHEMA_PROFILE_SQL = f"""
WITH o AS (SELECT topic, sent_at, msg_value::JSON AS j FROM ({_DISTINCT_SQL})
           WHERE msg_value IS NOT NULL AND trim(msg_value) <> '' AND json_valid(msg_value)
             AND json_type(msg_value::JSON) = 'OBJECT'),
f AS (SELECT topic, sent_at, unnest(json_keys(j)) AS field, j FROM o),
k AS (SELECT topic, sent_at, field,
        CASE json_type(j, '$."' || field || '"') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
          WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind
      FROM f)
SELECT topic, field, count(*)::BIGINT AS n_present, list_sort(list_distinct(list(kind))) AS kinds,
  min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM k GROUP BY topic, field
"""
