SELECT 'organizations' AS table_name, * FROM organizations UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'org_users', * FROM org_users UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'product_events', * FROM product_events UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'ci_projects', * FROM ci_projects UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'ci_pipelines', * FROM ci_pipelines UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'ci_workflows', * FROM ci_workflows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'ci_jobs', * FROM ci_jobs UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
