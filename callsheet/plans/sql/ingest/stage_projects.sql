SELECT * REPLACE (instant(created_at) AS created_at) FROM ci_projects
