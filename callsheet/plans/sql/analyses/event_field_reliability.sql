-- uses: dedupe_events
WITH fields AS (SELECT unnest(['organization_id', 'country', 'device_type', 'source', 'plan_type']) AS field),
pairs AS (
    SELECT event_id, unnest(['organization_id', 'country', 'device_type', 'source', 'plan_type']) AS field,
           unnest([e.organization_id, e.country, e.device_type, e.source, e.plan_type]) AS stated,
           unnest([u.organization_id, u.country, u.device_type, u.source, o.plan_type]) AS recorded
    FROM dedupe_events e
    LEFT JOIN org_users u USING (user_id)
    LEFT JOIN organizations o ON o.organization_id = e.organization_id
)
SELECT field, count(event_id) AS event_count, count(event_id) - count(stated) AS null_count,
       count(stated = recorded) AS compared, count(*) FILTER (stated <> recorded) AS mismatches,
       (compared - mismatches) / nullif(compared, 0) AS match_share
FROM fields LEFT JOIN pairs USING (field)
GROUP BY field
