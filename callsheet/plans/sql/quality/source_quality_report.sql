-- uses: staged_cells, check_not_null, check_accepted_values, check_relationships, check_ranges
WITH rules(check_name, table_name, column_name) AS (
    SELECT 'not_null', * FROM required_columns
    UNION ALL SELECT 'accepted_values', table_name, column_name FROM accepted_lists
    UNION ALL SELECT 'relationships', * FROM foreign_keys
    UNION ALL VALUES
        ('range', 'product_events', 'event_timestamp'), ('range', 'ci_workflows', 'duration_seconds'),
        ('range', 'ci_jobs', 'duration_seconds'), ('range', 'signal_weights', 'weight'),
        ('unique', 'organizations', 'organization_id'), ('unique', 'org_users', 'user_id'),
        ('unique', 'product_events', 'event_id'), ('unique', 'ci_projects', 'project_id'),
        ('unique', 'ci_pipelines', 'pipeline_id'), ('unique', 'ci_workflows', 'workflow_id'),
        ('unique', 'ci_jobs', 'job_id'), ('unique', 'call_outcomes', 'outcome_id'),
        ('unique', 'signal_weights', 'behavior')
), findings(check_name, table_name, column_name, broken_rows) AS (
    SELECT 'not_null', table_name, column_name, 1 FROM check_not_null
    UNION ALL SELECT 'accepted_values', table_name, column_name, row_count FROM check_accepted_values
    UNION ALL SELECT 'relationships', table_name, column_name, 1 FROM check_relationships
    UNION ALL SELECT 'range', table_name, column_name, 1 FROM check_ranges
    UNION ALL
    SELECT 'unique', table_name, column_name, count(*) FROM staged_cells WHERE is_key
    GROUP BY table_name, column_name, cell HAVING count(*) > 1
)
SELECT check_name, table_name, column_name,
       if(concat_ws(' ', table_name, column_name, check_name) IN (
           'ci_pipelines project_id relationships', 'ci_workflows pipeline_id relationships',
           'ci_pipelines status accepted_values', 'product_events event_name accepted_values',
           'product_events organization_id not_null', 'product_events event_timestamp range'
       ), 'warn', 'error') AS severity,
       (SELECT count(*) FROM staged_cells c WHERE is_key AND c.table_name = rules.table_name) AS checked_rows,
       coalesce(broken, 0) AS violations, if(broken IS NULL, 'pass', severity) AS status
FROM rules
LEFT JOIN (SELECT * EXCLUDE (broken_rows), sum(broken_rows)::BIGINT AS broken FROM findings GROUP BY ALL)
    USING (check_name, table_name, column_name)
