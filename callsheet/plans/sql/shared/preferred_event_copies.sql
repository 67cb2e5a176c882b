SELECT * FROM product_events
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY project_id IS NULL, user_id, organization_id, event_name, event_timestamp, project_id, plan_type,
             country, device_type, source
) = 1
