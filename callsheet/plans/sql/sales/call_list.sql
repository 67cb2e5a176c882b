-- uses: org_scores, signal_reasons, account_changes, scored_runs
WITH reasons AS (
    SELECT organization_id, list(signal ORDER BY reason_rank) AS signals, list(reason_text ORDER BY reason_rank) AS texts
    FROM signal_reasons WHERE is_reason GROUP BY ALL
)
SELECT organization_id, run_date, row_number() OVER (ORDER BY intent_score DESC, organization_id) AS position, plan_type,
       n_users, contact_user_id, intent_score, usage_beats_pct, buying_beats_pct, coalesce(signals, []) AS reason_signals,
       coalesce(texts, []) AS reason_texts, eligible_orgs, pqa_count
FROM org_scores
JOIN account_changes USING (organization_id, run_date)
JOIN scored_runs USING (run_date)
LEFT JOIN reasons USING (organization_id)
WHERE is_pqa
