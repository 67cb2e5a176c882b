-- uses: behaviors, flag_events, clean_events
SELECT event_name, count(c.event_id) AS event_count,
       count(DISTINCT u.user_id) FILTER (c.event_id IS NOT NULL) AS user_count,
       user_count / (SELECT nullif(count(*), 0) FROM org_users) AS user_share,
       count(DISTINCT u.user_id) FILTER (is_repeat_of_one_time_event) AS repeat_users
FROM behaviors
LEFT JOIN flag_events f USING (event_name)
LEFT JOIN (SELECT event_id FROM clean_events) c ON c.event_id = f.event_id
LEFT JOIN org_users u ON u.user_id = f.user_id
GROUP BY event_name
