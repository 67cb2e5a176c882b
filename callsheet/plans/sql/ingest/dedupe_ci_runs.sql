-- uses: preferred_run_copies
SELECT * REPLACE (instant(created_at) AS created_at, instant(updated_at) AS updated_at) FROM preferred_run_copies
