WITH keyed(table_name, key_columns, key_value, whole_row) AS (
    SELECT 'organizations', 'organization_id', organization_id, [*COLUMNS(*)] FROM organizations
    UNION ALL SELECT 'org_users', 'user_id', user_id, [*COLUMNS(*)] FROM org_users
    UNION ALL SELECT 'product_events', 'event_id', event_id, [*COLUMNS(*)] FROM product_events
    UNION ALL SELECT 'ci_projects', 'project_id', project_id, [*COLUMNS(*)] FROM ci_projects
    UNION ALL SELECT 'ci_pipelines', 'pipeline_id', pipeline_id, [*COLUMNS(*)] FROM ci_pipelines
    UNION ALL SELECT 'ci_workflows', 'workflow_id', workflow_id, [*COLUMNS(*)] FROM ci_workflows
    UNION ALL SELECT 'ci_jobs', 'job_id', job_id, [*COLUMNS(*)] FROM ci_jobs
    UNION ALL SELECT 'call_outcomes', 'outcome_id', outcome_id, [*COLUMNS(*)] FROM call_outcomes
    UNION ALL
    SELECT 'call_outcomes', 'organization_id,run_date', organization_id || '|' || run_date, [*COLUMNS(*)] FROM call_outcomes
)
SELECT table_name, key_columns, key_value, count(*) AS copies, count(DISTINCT whole_row) AS distinct_rows
FROM keyed WHERE key_value IS NOT NULL
GROUP BY ALL HAVING copies > 1
