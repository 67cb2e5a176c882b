-- uses: org_outcomes
SELECT * FROM org_outcomes WHERE was_called AND run_date BETWEEN '2026-08-01' AND '2026-08-31'
