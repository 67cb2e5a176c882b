-- uses: source_quality_report, mart_assertions, score_history, org_behavior, org_outcomes, monday_brief
WITH gate AS (
    SELECT count(*) = 0 AS published
    FROM (FROM source_quality_report UNION ALL BY NAME FROM mart_assertions)
    WHERE severity = 'error' AND 100 * violations > checked_rows
)
SELECT organization_id, run_date, published, s.quadrant, s.intent_score, s.contact_user_id,
       total_events AS clean_event_count, total_users AS scored_users, reason_count, outcome,
       if(published, position, NULL) AS brief_position
FROM score_history s
JOIN org_outcomes USING (organization_id, run_date)
JOIN org_behavior USING (organization_id)
LEFT JOIN monday_brief USING (organization_id)
CROSS JOIN gate
WHERE run_date = '2026-08-31'
