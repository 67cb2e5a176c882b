-- uses: weekly_org_scores
SELECT * FROM weekly_org_scores WHERE run_date = '2026-08-31'
