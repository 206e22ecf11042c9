-- Pipelines whose newest checkpoint is more than 24 hours before 2026-07-15 12:00 UTC.
WITH newest AS (SELECT pipeline_name, max(updated_at) AS t FROM pipeline_checkpoints GROUP BY 1)
SELECT 'stale_checkpoint' AS event_type, pipeline_name, CAST(NULL AS VARCHAR) AS run_id,
       'No checkpoint update for ' || CAST(floor(epoch_us(TIMESTAMPTZ '2026-07-15 12:00:00+00' - t) / 3600000000) AS BIGINT)
         || ' hours' AS message
FROM newest WHERE TIMESTAMPTZ '2026-07-15 12:00:00+00' - t > INTERVAL 24 HOUR
