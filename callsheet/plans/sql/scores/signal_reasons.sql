-- uses: weekly_signal_reasons
SELECT * FROM weekly_signal_reasons WHERE run_date = '2026-08-31'
