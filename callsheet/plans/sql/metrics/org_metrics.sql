-- uses: weekly_org_scores
SELECT run_date, plan_type, count(*) AS eligible_orgs, count(*) FILTER (is_pqa) AS pqa_count,
       pqa_count / eligible_orgs AS pqa_share, sum(pipelines_run)::BIGINT AS total_pipelines_run,
       avg(usage_score) AS avg_usage_score, avg(buying_score) AS avg_buying_score
FROM weekly_org_scores
GROUP BY run_date, plan_type
