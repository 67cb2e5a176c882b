-- uses: scenario_scores, org_scores, weight_scenarios
SELECT changed AS signal, scenario, new_weight, count(*) FILTER (s.is_pqa) AS pqa_count,
       count(*) FILTER (s.is_pqa AND NOT live.is_pqa) AS pqas_entered,
       count(*) FILTER (live.is_pqa AND NOT s.is_pqa) AS pqas_left,
       count(*) FILTER (s.quadrant <> live.quadrant) AS orgs_moved
FROM weight_scenarios
LEFT JOIN scenario_scores s USING (scenario, changed, new_weight)
LEFT JOIN org_scores live USING (organization_id)
WHERE scenario IN ('off', 'double')
GROUP BY ALL
