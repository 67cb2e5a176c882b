-- uses: daily_signal_counts, weight_scenarios
-- Account scores under the live weights for every day, and under all other scenarios for the last.
WITH points AS (
    SELECT *, event_count * if(signal = changed, new_weight, weight) AS points
    FROM daily_signal_counts CROSS JOIN weight_scenarios
    WHERE scenario = 'live' OR run_date = '2026-08-31'
), scores AS (
    SELECT scenario, changed, new_weight, organization_id, run_date, plan_type, n_users,
           max(event_count) FILTER (source = 'ci') AS pipelines_run,
           sum(if(source = 'event' AND family = 'usage', points, 0))::BIGINT AS event_usage_points,
           max(points) FILTER (source = 'ci') + coalesce(event_usage_points / nullif(n_users, 0), 0) AS usage_score,
           sum(if(source = 'event' AND family = 'buying', points, 0))::BIGINT AS buying_score
    FROM points
    GROUP BY 1, 2, 3, 4, 5, 6, 7
), ranks AS (
    SELECT *, usage_score + buying_score AS intent_score,
           percent_rank() OVER (PARTITION BY scenario, changed, run_date ORDER BY usage_score) AS usage_pct_rank,
           percent_rank() OVER (PARTITION BY scenario, changed, run_date ORDER BY buying_score) AS buying_pct_rank
    FROM scores
)
SELECT *,
       ['not_now', 'tyre_kicker', 'heavy_user', 'pqa'][1 + 2 * (usage_pct_rank >= 2 / 3)::INT + (buying_pct_rank >= 2 / 3)::INT]
           AS quadrant,
       quadrant = 'pqa' AS is_pqa
FROM ranks
