-- uses: scenario_scores, weekly_user_scores, weekly_runs
SELECT s.* EXCLUDE (scenario, changed, new_weight), u.user_id AS contact_user_id, 'v0' AS score_version
FROM scenario_scores s
JOIN weekly_runs USING (run_date)
LEFT JOIN (FROM weekly_user_scores WHERE is_contact) u USING (organization_id, run_date)
WHERE scenario = 'live'
