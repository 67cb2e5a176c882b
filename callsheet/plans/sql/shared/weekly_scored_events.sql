-- uses: clean_events, weekly_runs
SELECT event_id, user_id, organization_id, event_name, event_timestamp, run_date, family, weight, in_org_score, in_user_score
FROM clean_events
JOIN weekly_runs ON event_timestamp::DATE BETWEEN run_date - 89 AND run_date
JOIN signal_weights ON behavior = event_name AND source = 'event'
