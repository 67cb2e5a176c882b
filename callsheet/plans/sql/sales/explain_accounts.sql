-- uses: org_scores, user_scores, signal_reasons, account_changes
WITH people AS (
    SELECT organization_id, list(struct_pack(user_id, rank_in_org, intent_score) ORDER BY rank_in_org) AS users
    FROM user_scores WHERE rank_in_org <= 3 GROUP BY ALL
), receipts AS (
    SELECT organization_id, list(
        {signal: signal, event_count: event_count, points: round_even(points * 10000, 0) / 10000,
         beats_pct: round_even(100 * pct_rank, 0)::INT, is_reason: is_reason, last_seen: last_seen_at::DATE}
        ORDER BY standout_rank
    ) AS signals
    FROM signal_reasons GROUP BY ALL
)
SELECT organization_id, DATE '2026-08-31' AS run_date, s.quadrant IS NOT NULL AS scored, s.quadrant, previous_quadrant,
       plan_type, n_users, pipelines_run, round_even(s.usage_score * 100, 0) / 100 AS usage_score, buying_score,
       usage_beats_pct, buying_beats_pct, contact_user_id, if(scored, coalesce(users, []), NULL) AS top_users, signals
FROM (SELECT organization_id FROM organizations UNION SELECT organization_id FROM crm_accounts)
LEFT JOIN org_scores s USING (organization_id)
LEFT JOIN account_changes USING (organization_id, run_date)
LEFT JOIN people USING (organization_id)
LEFT JOIN receipts USING (organization_id)
