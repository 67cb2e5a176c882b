-- uses: clean_events, headcounts
SELECT organization_id, n_users AS total_users, count(DISTINCT user_id) AS users_with_events,
       count(event_id) AS total_events, count(DISTINCT event_name) AS distinct_event_types,
       min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at,
       count(*) FILTER (event_name = 'signup') AS signup_count,
       count(*) FILTER (event_name = 'visit_pricing') AS visit_pricing_count,
       count(*) FILTER (event_name = 'view_docs') AS view_docs_count,
       count(*) FILTER (event_name = 'connect_repository') AS connect_repository_count,
       count(*) FILTER (event_name = 'create_project') AS create_project_count,
       count(*) FILTER (event_name = 'first_pipeline') AS first_pipeline_count,
       count(*) FILTER (event_name = 'run_workflow') AS run_workflow_count,
       count(*) FILTER (event_name = 'run_test') AS run_test_count,
       count(*) FILTER (event_name = 'successful_pipeline') AS successful_pipeline_count,
       count(*) FILTER (event_name = 'failed_pipeline') AS failed_pipeline_count,
       count(*) FILTER (event_name = 'invite_member') AS invite_member_count,
       count(*) FILTER (event_name = 'use_parallelism') AS use_parallelism_count,
       count(*) FILTER (event_name = 'start_trial') AS start_trial_count
FROM headcounts LEFT JOIN clean_events USING (organization_id)
GROUP BY ALL
