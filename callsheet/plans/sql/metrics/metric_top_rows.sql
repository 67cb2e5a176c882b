-- uses: clean_events
SELECT organization_id, row_number() OVER (ORDER BY count(*) DESC, organization_id) AS position, count(*) AS event_count,
       count(DISTINCT user_id) AS active_users, count(*) OVER () >= 100 AS truncated
FROM clean_events
WHERE organization_id IS NOT NULL
GROUP BY organization_id
HAVING active_users >= 3
QUALIFY position <= 100
