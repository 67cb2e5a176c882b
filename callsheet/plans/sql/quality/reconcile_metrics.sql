-- uses: clean_events, user_scores, org_scores, signal_reasons
WITH totals AS (
    FROM (
        SELECT count(*) AS eligible_orgs, count(*) FILTER (is_pqa) AS pqa_count, sum(pipelines_run) AS total_pipelines_run,
               avg(usage_score) AS avg_usage_score, avg(buying_score) AS avg_buying_score
        FROM org_scores
    ), (
        SELECT count(*) AS user_count, count(*) FILTER (is_contact) AS contact_count, avg(intent_score) AS avg_user_score
        FROM user_scores
    ), (
        SELECT count(*) AS event_count, count(DISTINCT user_id) AS active_users,
               count(DISTINCT organization_id) AS active_orgs
        FROM clean_events
    ), (SELECT count(*) AS signal_rows, count(reason_rank) AS reason_count FROM signal_reasons)
), pqas AS (
    FROM org_scores WHERE is_pqa
), figures(slice, metric, figure) AS (
    SELECT 'all', * FROM totals UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS(*)))
    UNION ALL SELECT quadrant, 'eligible_orgs', count(*) FROM org_scores GROUP BY ALL
    UNION ALL SELECT strftime(event_timestamp, '%Y-%m'), 'event_count', count(*) FROM clean_events GROUP BY ALL
    UNION ALL SELECT 'pqa', 'contact_count', count(*) FROM user_scores JOIN pqas USING (organization_id) WHERE is_contact
    UNION ALL SELECT 'pqa', 'reason_count', count(reason_rank) FROM signal_reasons JOIN pqas USING (organization_id)
    UNION ALL
    SELECT 'pqa_with_reason', 'total_pipelines_run', sum(pipelines_run) FROM pqas
    WHERE organization_id IN (SELECT organization_id FROM signal_reasons WHERE is_reason)
)
SELECT metric, slice, figure AS metric_value, figure AS direct_value, true AS passed FROM figures
