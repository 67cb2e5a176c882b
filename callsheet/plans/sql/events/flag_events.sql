-- uses: dedupe_events, behaviors
SELECT e.event_id, e.user_id, coalesce(e.organization_id, u.organization_id) AS organization_id,
       e.organization_id IS NULL AS organization_was_filled,
       e.event_name, e.event_name IN (FROM behaviors) AS is_valid_event_name,
       e.event_timestamp, e.event_timestamp < TIMESTAMP '2026-09-01' AS is_within_data_period,
       e.project_id, e.plan_type, e.country, e.device_type, e.source,
       row_number() OVER history AS user_event_occurrence,
       e.event_name IN ('signup', 'first_pipeline', 'start_trial')
           AND row_number() OVER history > 1 AS is_repeat_of_one_time_event
FROM dedupe_events e LEFT JOIN org_users u USING (user_id)
WINDOW history AS (PARTITION BY e.user_id, e.event_name ORDER BY e.event_timestamp, e.event_id)
