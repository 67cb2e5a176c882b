-- uses: scenario_scores, org_scores, signal_lift, monthly_review
SELECT live.quadrant AS old_quadrant, s.quadrant AS new_quadrant, count(*) AS orgs, changed AS signal,
       weight AS old_weight, new_weight, rate_with, rate_without
FROM scenario_scores s
JOIN org_scores live USING (organization_id)
JOIN signal_weights ON behavior = changed AND weight <> new_weight
LEFT JOIN signal_lift lift ON lift.signal = changed
WHERE scenario = 'proposal' AND (SELECT enough_evidence FROM monthly_review)
GROUP BY ALL
