-- uses: stage_organizations, headcounts, scored_events
WITH grid AS (
    SELECT behavior, w.family, w.weight, o.organization_id, (lower(plan_type) = 'free') IS TRUE AS free, n_users,
           count(event_id) AS events
    FROM stage_organizations o JOIN headcounts USING (organization_id) CROSS JOIN signal_weights w
    LEFT JOIN scored_events e ON e.organization_id = o.organization_id AND event_name = behavior
    WHERE is_active AND source = 'event'
    GROUP BY ALL
)
SELECT behavior, family, weight,
       round(1000 * count(*) FILTER (NOT free AND events > 0) / count(*) FILTER (NOT free)) / 10 AS pct_paid_orgs,
       round(1000 * count(*) FILTER (free AND events > 0) / count(*) FILTER (free)) / 10 AS pct_free_orgs,
       round(1000 * sum(events) FILTER (NOT free) / nullif(sum(n_users) FILTER (NOT free), 0)) / 10 AS per_100_users_paid,
       round(1000 * sum(events) FILTER (free) / nullif(sum(n_users) FILTER (free), 0)) / 10 AS per_100_users_free
FROM grid
GROUP BY ALL HAVING count(DISTINCT free) = 2
