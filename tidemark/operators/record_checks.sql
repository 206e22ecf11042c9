-- Per-record rule columns over feed_events, as plain SQL: the ID used for
-- matching, the parsed UTC time, the first schema message, a missing
-- 'value' key and staleness against 2026-07-15 12:00 UTC minus 30 days.
WITH parts AS (
  SELECT *,
    coalesce(event_id, '') AS k,
    (event_id IS NULL OR regexp_full_match(event_id,
      '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) AS id_blank,
    (occurred_at IS NULL OR regexp_full_match(occurred_at,
      '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) AS ts_blank,
    coalesce(regexp_full_match(occurred_at,
      '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?'), false) AS ts_shape,
    regexp_extract(occurred_at, '^\d{4}-\d{2}-\d{2}[T ](\d{2}):(\d{2})', 1) AS hh,
    regexp_extract(occurred_at, '^\d{4}-\d{2}-\d{2}[T ](\d{2}):(\d{2})', 2) AS mi,
    regexp_extract(occurred_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:(\d{2})', 1) AS ss,
    regexp_extract(occurred_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\.(\d+)', 1) AS frac,
    regexp_extract(occurred_at, '[T ][0-9:.]+([+-]\d{2}:\d{2})$', 1) AS off,
    CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload::JSON) = 'OBJECT' ELSE false END AS is_obj
  FROM feed_events
), typed AS (
  SELECT *,
    CASE WHEN ts_shape
          AND try_strptime(substr(occurred_at, 1, 10), '%Y-%m-%d') IS NOT NULL
          AND substr(occurred_at, 1, 4) <> '0000'
          AND coalesce(nullif(hh, '')::INT, 0) <= 23 AND coalesce(nullif(mi, '')::INT, 0) <= 59
          AND coalesce(nullif(ss, '')::INT, 0) <= 59
          AND coalesce(nullif(substr(off, 2, 2), '')::INT, 0) <= 23 AND coalesce(nullif(substr(off, 5, 2), '')::INT, 0) <= 59
    THEN CAST(substr(occurred_at, 1, 10) AS DATE)::TIMESTAMP
         + to_hours(coalesce(nullif(hh, '')::BIGINT, 0))
         + to_minutes(coalesce(nullif(mi, '')::BIGINT, 0))
         + to_seconds(coalesce(nullif(ss, '')::BIGINT, 0))
         + to_microseconds(coalesce(nullif(rpad(substr(frac, 1, 6), 6, '0'), '000000')::BIGINT, 0))
         - (CASE WHEN substr(off, 1, 1) = '-' THEN -1 ELSE 1 END)
           * (to_hours(coalesce(nullif(substr(off, 2, 2), '')::BIGINT, 0))
              + to_minutes(coalesce(nullif(substr(off, 5, 2), '')::BIGINT, 0)))
    END AS ts
  FROM parts
)
SELECT *,
  CASE WHEN id_blank THEN 'event_id must be non-empty'
       WHEN ts_blank THEN 'occurred_at must be non-empty'
       WHEN ts IS NULL THEN 'occurred_at must be an ISO-8601 timestamp'
       WHEN NOT is_obj THEN 'payload must be an object' END AS schema_msg,
  NOT (is_obj AND list_contains(json_keys(CASE WHEN is_obj THEN payload END), 'value')) AS missing,
  coalesce(ts < TIMESTAMP '2026-07-15 12:00:00' - INTERVAL 30 DAY, false) AS stale
FROM typed
