SELECT table_name, unnest(names) AS column_name FROM (VALUES
    ('org_users', ['organization_id']),
    ('ci_projects', ['organization_id']),
    ('ci_pipelines', ['project_id', 'organization_id']),
    ('ci_workflows', ['pipeline_id', 'project_id', 'organization_id']),
    ('ci_jobs', ['workflow_id', 'project_id', 'organization_id']),
    ('product_events', ['user_id', 'organization_id', 'project_id'])
) AS children(table_name, names)
