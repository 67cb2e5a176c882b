-- uses: org_scores
SELECT *, row_number() OVER (ORDER BY pqa_count DESC, plan_type) AS position, count(*) OVER () >= 100 AS truncated,
       DATE '2026-08-31' AS pinned_run_date
FROM (
    SELECT plan_type, count(*) AS pqa_count, sum(pipelines_run)::BIGINT AS total_pipelines_run,
           sum(n_users)::BIGINT AS user_count
    FROM org_scores WHERE is_pqa GROUP BY ALL
)
QUALIFY position <= 100
