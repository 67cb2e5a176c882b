SELECT organization_id, happened_at::DATE AS signal_date,
       count(DISTINCT event_id) FILTER (event_name = 'visit_pricing') AS pricing_visits,
       count(DISTINCT user_id) FILTER (event_name = 'start_trial') AS trial_users,
       count(DISTINCT user_id) AS people, min(happened_at) AS first_at, max(happened_at) AS last_at
FROM (
    SELECT coalesce(e.organization_id, u.organization_id) AS organization_id, event_id, user_id, event_name,
           instant(event_timestamp) AS happened_at
    FROM product_events e LEFT JOIN org_users u USING (user_id)
)
WHERE event_name IN ('visit_pricing', 'start_trial') AND organization_id IS NOT NULL AND happened_at IS NOT NULL
GROUP BY ALL
