-- uses: typed_outcome_log
SELECT organization_id, run_date, outcome_id, outcome, logged_at_utc, count(*) OVER pair AS n_times_logged
FROM typed_outcome_log
WHERE NOT is_test AND organization_id IS NOT NULL AND run_date IS NOT NULL
WINDOW pair AS (PARTITION BY organization_id, run_date)
QUALIFY row_number() OVER (pair ORDER BY logged_at_utc DESC, outcome_id DESC) = 1
