-- uses: weekly_user_scores
SELECT * FROM weekly_user_scores WHERE run_date = '2026-08-31'
