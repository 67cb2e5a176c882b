-- uses: clean_events, dedupe_ci_runs, eligible_accounts
-- Every account and scoring behaviour, for each day from the first weekly run to the last.
WITH days AS (
    SELECT DATE '2026-08-31' - days_back::INT AS run_date FROM range(36) AS days(days_back)
), actions(organization_id, behavior, happened_at) AS (
    SELECT organization_id, event_name, event_timestamp FROM clean_events
    UNION ALL SELECT organization_id, 'pipelines_run', created_at FROM dedupe_ci_runs
), counts AS (
    SELECT organization_id, behavior, run_date, count(*) AS times, max(happened_at) AS last_seen_at
    FROM actions JOIN days ON happened_at::DATE BETWEEN run_date - 89 AND run_date
    GROUP BY ALL
)
SELECT organization_id, plan_type, n_users, run_date, behavior AS signal, source, family, weight,
       coalesce(times, 0) AS event_count, last_seen_at
FROM eligible_accounts CROSS JOIN days CROSS JOIN signal_weights
LEFT JOIN counts USING (organization_id, behavior, run_date)
WHERE source = 'event' AND in_org_score OR behavior = 'pipelines_run'
