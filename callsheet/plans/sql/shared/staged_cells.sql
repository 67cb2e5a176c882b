-- uses: stage_organizations, stage_users, stage_projects, stage_workflows
-- uses: dedupe_events, dedupe_ci_runs, repair_job_durations, typed_outcome_log
WITH documents(table_name, row_id, document) AS (
    SELECT 'organizations', organization_id, to_json(t) FROM stage_organizations t
    UNION ALL SELECT 'org_users', user_id, to_json(t) FROM stage_users t
    UNION ALL SELECT 'product_events', event_id, to_json(t) FROM dedupe_events t
    UNION ALL SELECT 'ci_projects', project_id, to_json(t) FROM stage_projects t
    UNION ALL SELECT 'ci_pipelines', pipeline_id, to_json(t) FROM dedupe_ci_runs t
    UNION ALL SELECT 'ci_workflows', workflow_id, to_json(t) FROM stage_workflows t
    UNION ALL SELECT 'ci_jobs', job_id, to_json(t) FROM repair_job_durations t
    UNION ALL SELECT 'call_outcomes', outcome_id, to_json(t) FROM typed_outcome_log t
    UNION ALL SELECT 'signal_weights', behavior, to_json(t) FROM signal_weights t
)
SELECT table_name, row_id, column_name, document ->> column_name AS cell, column_name = json_keys(document)[1] AS is_key
FROM (SELECT *, unnest(json_keys(document)) AS column_name FROM documents)
