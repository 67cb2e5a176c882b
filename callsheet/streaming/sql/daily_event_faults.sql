-- uses: behaviors
SELECT coalesce(instant(event_timestamp)::DATE::VARCHAR, 'unknown') AS event_day, count(*) AS row_count,
       count(*) - count(e.organization_id) AS missing_org, count(*) - count(u.user_id) AS bad_user,
       count(*) - count(b.event_name) AS bad_name,
       count(*) FILTER (instant(event_timestamp) >= '2026-09-01') AS after_cutoff
FROM product_events e LEFT JOIN org_users u USING (user_id) LEFT JOIN behaviors b USING (event_name)
GROUP BY ALL
