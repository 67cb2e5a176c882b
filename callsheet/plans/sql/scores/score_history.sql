-- uses: weekly_org_scores, weekly_signal_reasons
SELECT s.* EXCLUDE (event_usage_points, score_version), count(reason_rank) AS reason_count
FROM weekly_org_scores s LEFT JOIN weekly_signal_reasons USING (organization_id, run_date)
GROUP BY ALL
