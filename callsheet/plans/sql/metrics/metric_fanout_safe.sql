-- uses: signal_reasons, org_scores
WITH per_account AS (
    SELECT organization_id, coalesce(r.family, 'all') AS family, count(*) AS reasons
    FROM signal_reasons r WHERE is_reason AND is_pqa
    GROUP BY organization_id, ROLLUP (r.family)
    UNION ALL SELECT NULL, 'all', 0
)
SELECT family, sum(reasons)::BIGINT AS reason_count, count(organization_id) AS eligible_orgs,
       sum(pipelines_run)::BIGINT AS total_pipelines_run, avg(usage_score) AS avg_usage_score
FROM per_account LEFT JOIN org_scores USING (organization_id)
GROUP BY ALL
