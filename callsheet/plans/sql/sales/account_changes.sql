-- uses: weekly_org_scores
SELECT *, lag(run_date) OVER history AS previous_run_date, lag(quadrant) OVER history AS previous_quadrant,
       lag(usage_beats_pct) OVER history AS previous_usage_beats_pct,
       lag(buying_beats_pct) OVER history AS previous_buying_beats_pct,
       quadrant <> lag(quadrant) OVER history AS quadrant_changed
FROM (
    SELECT organization_id, run_date, quadrant, round_even(100 * usage_pct_rank, 0)::INT AS usage_beats_pct,
           round_even(100 * buying_pct_rank, 0)::INT AS buying_beats_pct
    FROM weekly_org_scores
)
WINDOW history AS (PARTITION BY organization_id ORDER BY run_date)
