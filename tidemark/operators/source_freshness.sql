-- Age of the newest bronze row against 2026-07-15 12:00 UTC, passing within 24 hours.
WITH n AS (SELECT max(ingested_at) AS newest_ingested_at FROM raw_events)
SELECT newest_ingested_at,
       CAST(floor(epoch_us(TIMESTAMPTZ '2026-07-15 12:00:00+00' - newest_ingested_at) / 1000000) AS BIGINT) AS age_seconds,
       coalesce(floor(epoch_us(TIMESTAMPTZ '2026-07-15 12:00:00+00' - newest_ingested_at) / 1000000) <= 86400, false) AS passed
FROM n
