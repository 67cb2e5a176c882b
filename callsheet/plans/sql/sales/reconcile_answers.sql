-- uses: call_list, explain_accounts, account_changes, signal_reasons
SELECT organization_id, run_date, len(reason_signals) AS reason_count,
       list_sort(reason_signals) = list_sort([s.signal FOR s IN signals IF s.is_reason]) AS reasons_match,
       list_sum([s.points FOR s IN signals]) AS explained_points, usage_score + buying_score AS explained_score,
       abs(explained_points - explained_score) < 0.02 AS points_match,
       count(*) OVER () = pqa_count
           AND sum(len(reason_signals)) OVER () = (SELECT count(*) FROM signal_reasons WHERE is_pqa AND is_reason)
           AS totals_match,
       l.contact_user_id IS NOT NULL AND reason_count > 0 AS ready_to_call,
       c.previous_quadrant || ' -> ' || c.quadrant AS quadrant_change,
       previous_usage_beats_pct || ' -> ' || c.usage_beats_pct AS usage_change,
       previous_buying_beats_pct || ' -> ' || c.buying_beats_pct AS buying_change,
       'v0, unvalidated' AS score_label
FROM call_list l
JOIN explain_accounts USING (organization_id, run_date)
JOIN account_changes c USING (organization_id, run_date)
