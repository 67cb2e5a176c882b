-- uses: org_outcomes
SELECT decile, count(*) AS scored, count(*) FILTER (was_called) AS called, count(*) FILTER (meeting_booked) AS meetings,
       meetings / nullif(called, 0) AS meeting_rate,
       sum(meetings) OVER (ORDER BY decile) / nullif(sum(meetings) OVER (), 0) AS meeting_capture
FROM (
    SELECT *, (1 + 10 * (rank() OVER (run ORDER BY intent_score DESC) - 1) // count(*) OVER run)::INT AS decile
    FROM org_outcomes
    WINDOW run AS (PARTITION BY run_date)
)
GROUP BY decile
