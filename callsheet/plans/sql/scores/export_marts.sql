-- uses: clean_events, weekly_user_scores, weekly_org_scores, weekly_signal_reasons, org_outcomes
SELECT mart, mart_date, count(*) AS row_count, count(DISTINCT organization_id) AS org_count
FROM (
    SELECT 'clean_events' AS mart, event_timestamp::DATE AS mart_date, organization_id FROM clean_events
    UNION ALL SELECT 'user_scores', run_date, organization_id FROM weekly_user_scores
    UNION ALL SELECT 'org_scores', run_date, organization_id FROM weekly_org_scores
    UNION ALL SELECT 'signal_reasons', run_date, organization_id FROM weekly_signal_reasons
    UNION ALL SELECT 'org_outcomes', run_date, organization_id FROM org_outcomes
)
GROUP BY ALL
