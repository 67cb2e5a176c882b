-- uses: clean_events
WITH tested AS (
    SELECT user_id, organization_id,
           event_name IN ('visit_pricing', 'start_trial') AS "equals",
           organization_id IS DISTINCT FROM 'org_0000001' AS "notEquals", event_name ILIKE '%PIPE%' AS "contains",
           user_event_occurrence > 10 AS "gt", user_event_occurrence >= 10 AS "gte",
           user_event_occurrence < 10 AS "lt", user_event_occurrence <= 10 AS "lte",
           user_id IS NOT NULL AS "set", user_id IS NULL AS "notSet",
           event_timestamp::DATE BETWEEN '2026-06-03' AND '2026-08-24' AS "inDateRange",
           event_timestamp::DATE < '2026-06-03' AS "beforeDate", event_timestamp::DATE > '2026-06-03' AS "afterDate",
           "equals" AND "notEquals" AND "inDateRange" AS "combined"
    FROM clean_events
    UNION ALL BY NAME SELECT NULL AS user_id
)
SELECT request, count(*) FILTER (passes) AS event_count, count(DISTINCT user_id) FILTER (passes) AS active_users,
       count(DISTINCT organization_id) FILTER (passes) AS active_orgs
FROM tested UNPIVOT INCLUDE NULLS (passes FOR request IN (COLUMNS(* EXCLUDE (user_id, organization_id))))
GROUP BY ALL
