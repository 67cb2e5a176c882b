-- uses: org_scores, org_outcomes
SELECT CASE grouping(s.quadrant, s.plan_type) WHEN 0 THEN 'box_plan' WHEN 1 THEN 'box' ELSE 'total' END AS level,
       coalesce(s.quadrant, 'all') AS quadrant, coalesce(s.plan_type, 'all') AS plan_type, count(*) AS orgs,
       coalesce(sum(s.n_users), 0)::BIGINT AS users, coalesce(sum(pipelines_run), 0)::BIGINT AS pipelines,
       count(*) FILTER (s.is_pqa AND was_called) AS called_pqas, count(*) FILTER (meeting_booked) AS meetings_booked
FROM org_scores s JOIN org_outcomes USING (organization_id, run_date)
GROUP BY ROLLUP (s.quadrant, s.plan_type)
