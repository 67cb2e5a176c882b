-- uses: scenario_scores
SELECT organization_id, count(*) FILTER (is_pqa) AS pqa_days, min(run_date) FILTER (is_pqa) AS first_pqa_day,
       max(run_date) FILTER (is_pqa) AS last_pqa_day,
       length(list_max(string_split(string_agg(if(is_pqa, 'x', ' '), '' ORDER BY run_date), ' '))) AS longest_streak,
       min(intent_score) AS min_intent_score, max(intent_score) AS max_intent_score
FROM scenario_scores
WHERE scenario = 'live' AND run_date >= '2026-08-01'
GROUP BY ALL
