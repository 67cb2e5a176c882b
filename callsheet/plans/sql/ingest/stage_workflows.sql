SELECT * REPLACE (instant(created_at) AS created_at, whole_number(duration_seconds) AS duration_seconds)
FROM ci_workflows
