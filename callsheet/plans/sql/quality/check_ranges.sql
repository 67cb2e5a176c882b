-- uses: stage_workflows, repair_job_durations, dedupe_events
SELECT 'product_events' AS table_name, 'event_timestamp' AS column_name, event_id AS row_id,
       (epoch_us(event_timestamp) - epoch_us(TIMESTAMP '2026-09-01')) / 1e6 AS excess
FROM dedupe_events WHERE excess >= 0
UNION ALL SELECT 'ci_workflows', 'duration_seconds', workflow_id, -duration_seconds AS excess FROM stage_workflows
WHERE excess > 0
UNION ALL SELECT 'ci_jobs', 'duration_seconds', job_id, -duration_seconds AS excess FROM repair_job_durations
WHERE excess > 0
UNION ALL SELECT 'signal_weights', 'weight', behavior, -weight FROM signal_weights WHERE weight < 0
