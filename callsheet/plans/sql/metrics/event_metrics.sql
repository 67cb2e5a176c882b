-- uses: clean_events
SELECT granularity, date_trunc(granularity, event_timestamp)::DATE AS period_start, count(*) AS event_count,
       count(DISTINCT user_id) AS active_users, count(DISTINCT organization_id) AS active_orgs
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS granularity FROM clean_events)
GROUP BY ALL
