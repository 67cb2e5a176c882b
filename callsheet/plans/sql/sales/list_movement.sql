-- uses: org_outcomes
WITH this_week AS (FROM org_outcomes WHERE run_date = '2026-08-31'),
last_week AS (FROM org_outcomes WHERE run_date = '2026-08-24')
SELECT organization_id, this_week.run_date, last_week.run_date AS previous_run_date,
       if(this_week.is_pqa, 'entered', 'left') AS movement, last_week.outcome AS previous_outcome,
       (SELECT count(*) FROM last_week WHERE is_pqa) AS previous_pqas,
       (SELECT count(*) FROM last_week WHERE is_pqa AND was_called) AS previous_called,
       (SELECT count(*) FROM last_week WHERE is_pqa AND meeting_booked) AS previous_meetings
FROM this_week JOIN last_week USING (organization_id)
WHERE this_week.is_pqa <> last_week.is_pqa
