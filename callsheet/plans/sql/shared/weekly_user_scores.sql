-- uses: weekly_scored_events, weekly_runs
WITH points AS (
    SELECT u.user_id, u.organization_id, r.run_date,
           coalesce(sum(weight) FILTER (family = 'usage'), 0)::BIGINT AS usage_score,
           coalesce(sum(weight) FILTER (family = 'buying'), 0)::BIGINT AS buying_score,
           usage_score + buying_score AS intent_score, max(event_timestamp) AS last_event_at
    FROM org_users u CROSS JOIN weekly_runs r
    LEFT JOIN (FROM weekly_scored_events WHERE in_user_score) e ON e.user_id = u.user_id AND e.run_date = r.run_date
    GROUP BY 1, 2, 3
)
SELECT *, row_number() OVER team AS rank_in_org, row_number() OVER team = 1 AND intent_score > 0 AS is_contact,
       'v0' AS score_version
FROM points
WINDOW team AS (PARTITION BY organization_id, run_date ORDER BY intent_score DESC, last_event_at DESC, user_id)
