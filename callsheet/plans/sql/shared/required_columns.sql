SELECT table_name, unnest(names) AS column_name FROM (VALUES
    ('organizations', ['plan_type', 'created_at']),
    ('org_users', ['organization_id', 'created_at']),
    ('ci_projects', ['organization_id']),
    ('ci_pipelines', ['project_id', 'organization_id', 'created_at', 'status']),
    ('ci_workflows', ['pipeline_id', 'project_id', 'organization_id', 'status', 'duration_seconds']),
    ('ci_jobs', ['workflow_id', 'project_id', 'organization_id', 'status', 'started_at', 'duration_seconds']),
    ('product_events', ['user_id', 'organization_id', 'event_name', 'event_timestamp']),
    ('call_outcomes', ['logged_at_utc', 'organization_id', 'run_date', 'outcome'])
) AS required(table_name, names)
