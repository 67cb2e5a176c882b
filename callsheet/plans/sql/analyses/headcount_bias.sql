-- uses: org_scores
WITH ranks AS (
    SELECT *, rank() OVER (ORDER BY n_users) AS by_users, rank() OVER (ORDER BY event_usage_points) AS by_points,
           rank() OVER (ORDER BY pipelines_run) AS by_runs, rank() OVER (ORDER BY usage_score) AS by_usage,
           rank() OVER (ORDER BY event_usage_points + pipelines_run) AS by_sum,
           rank() OVER (ORDER BY buying_score) AS by_buying
    FROM org_scores
), figures AS (
    SELECT count(*) AS orgs, sum(event_usage_points) / nullif(sum(event_usage_points + pipelines_run), 0) AS event_share,
           corr(by_users, by_points) AS users_vs_event_points, corr(by_users, by_runs) AS users_vs_pipelines,
           corr(by_users, by_sum) AS users_vs_undivided_usage, corr(by_users, by_usage) AS users_vs_usage_score,
           corr(by_users, by_buying) AS users_vs_buying_score, corr(by_runs, by_usage) AS pipelines_vs_usage_score
    FROM ranks
)
SELECT orgs, round(nullif(COLUMNS(* EXCLUDE (orgs)), 'NaN'), 2) FROM figures
