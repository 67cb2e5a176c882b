-- uses: weekly_org_scores, weekly_scored_events, org_outcomes
WITH people AS (
    SELECT organization_id, run_date, count(DISTINCT user_id) AS people
    FROM weekly_scored_events WHERE family = 'buying' AND in_org_score GROUP BY ALL
), measures AS (
    SELECT run_date, s.n_users, usage_pct_rank, s.is_pqa, was_called, meeting_booked,
           unnest(['raw', 'per_user', 'people']) AS definition,
           unnest([buying_score, coalesce(buying_score / nullif(s.n_users, 0), 0), coalesce(people, 0)]) AS measure
    FROM weekly_org_scores s
    JOIN org_outcomes USING (organization_id, run_date)
    LEFT JOIN people USING (organization_id, run_date)
), ranked AS (
    SELECT *, rank() OVER (trial ORDER BY measure) AS by_measure, rank() OVER (trial ORDER BY n_users) AS by_users,
           usage_pct_rank >= 2 / 3 AND percent_rank() OVER (trial ORDER BY measure) >= 2 / 3 AS listed
    FROM measures WINDOW trial AS (PARTITION BY run_date, definition)
), pairs AS (
    SELECT run_date, definition, avg((1 + sign(won.measure - lost.measure)) / 2) AS auc
    FROM measures won JOIN measures lost USING (run_date, definition)
    WHERE won.meeting_booked AND lost.was_called AND NOT lost.meeting_booked
    GROUP BY ALL
)
SELECT run_date, definition, count(*) FILTER (listed) AS pqa_count, count(*) FILTER (listed AND is_pqa) AS shared_pqas,
       count(*) FILTER (listed AND was_called) AS called_pqas, count(*) FILTER (listed AND meeting_booked) AS meetings,
       meetings / nullif(called_pqas, 0) AS meeting_rate, any_value(auc) AS auc,
       nullif(corr(by_measure, by_users), 'NaN') AS users_corr
FROM ranked LEFT JOIN pairs USING (run_date, definition)
GROUP BY run_date, definition
