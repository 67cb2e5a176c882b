-- uses: preferred_event_copies, preferred_run_copies
WITH typed_cells(table_name, first_time, second_time, number, flag) AS (
    SELECT 'organizations', created_at, NULL, NULL, is_active FROM organizations
    UNION ALL SELECT 'org_users', created_at, NULL, NULL, NULL FROM org_users
    UNION ALL SELECT 'product_events', event_timestamp, NULL, NULL, NULL FROM preferred_event_copies
    UNION ALL SELECT 'ci_projects', created_at, NULL, NULL, NULL FROM ci_projects
    UNION ALL SELECT 'ci_pipelines', created_at, updated_at, NULL, NULL FROM preferred_run_copies
    UNION ALL SELECT 'ci_workflows', created_at, NULL, duration_seconds, NULL FROM ci_workflows
    UNION ALL SELECT 'ci_jobs', started_at, stopped_at, duration_seconds, NULL FROM ci_jobs
), sizes(table_name, raw_rows) AS (
    SELECT 'organizations', count(*) FROM organizations
    UNION ALL SELECT 'org_users', count(*) FROM org_users
    UNION ALL SELECT 'product_events', count(*) FROM product_events
    UNION ALL SELECT 'ci_projects', count(*) FROM ci_projects
    UNION ALL SELECT 'ci_pipelines', count(*) FROM ci_pipelines
    UNION ALL SELECT 'ci_workflows', count(*) FROM ci_workflows
    UNION ALL SELECT 'ci_jobs', count(*) FROM ci_jobs
)
SELECT table_name, raw_rows, count(typed_cells.table_name) AS staged_rows,
       count(first_time) - count(instant(first_time)) + count(second_time) - count(instant(second_time))
           + count(number) - count(whole_number(number))
           + count(*) FILTER (lower(trim(flag, ' ')) NOT IN ('true', 'false')) AS unreadable_values,
       min(instant(first_time)) AS first_at, max(instant(first_time)) AS last_at
FROM sizes LEFT JOIN typed_cells USING (table_name)
GROUP BY ALL
