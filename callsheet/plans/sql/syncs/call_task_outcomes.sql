-- uses: org_outcomes, typed_outcome_log
WITH listed AS (
    SELECT *, is_pqa AND NOT lag(is_pqa, 1, false) OVER (PARTITION BY organization_id ORDER BY run_date) AS enters
    FROM org_outcomes
), covered AS (
    SELECT *, max(if(enters, run_date, NULL)) OVER (PARTITION BY organization_id ORDER BY run_date) AS since
    FROM listed WHERE is_pqa
), logged AS (
    SELECT organization_id, run_date, min(logged_at_utc) AS first_at FROM typed_outcome_log WHERE NOT is_test GROUP BY ALL
), tasks AS (
    SELECT organization_id, since, count(*) AS weeks_listed, count(*) FILTER (was_called) AS called_runs,
           coalesce(arg_max(outcome, run_date) FILTER (was_called), 'not_called') AS outcome,
           bool_or(meeting_booked) AS meeting_booked, min(first_at) FILTER (was_called) AS first_logged_at
    FROM covered LEFT JOIN logged USING (organization_id, run_date)
    GROUP BY organization_id, since
)
SELECT concat(organization_id, '|', since) AS task_key, organization_id, since AS run_date, since + 7 AS due_date,
       account_owner AS task_owner, weeks_listed, called_runs, outcome, meeting_booked, first_logged_at,
       if(called_runs > 0, if(first_logged_at::DATE > due_date, 'late', 'done'),
          if(due_date < '2026-08-31', 'overdue', 'open')) AS status
FROM tasks LEFT JOIN crm_accounts USING (organization_id)
