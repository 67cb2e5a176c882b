-- uses: weekly_scored_events
SELECT * FROM weekly_scored_events WHERE run_date = '2026-08-31'
