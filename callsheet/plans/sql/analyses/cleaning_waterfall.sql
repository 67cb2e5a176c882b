-- uses: flag_events, clean_events
WITH steps(step_no, rule, rows_left) AS (
    SELECT 0, 'raw', count(*) FROM product_events
    UNION ALL SELECT 1, 'duplicates', count(*) FROM flag_events
    UNION ALL SELECT 2, 'fill_organization', count(*) FROM flag_events
    UNION ALL SELECT 3, 'event_name', count(*) FROM flag_events WHERE is_valid_event_name
    UNION ALL SELECT 4, 'data_period', count(*) FROM flag_events WHERE is_valid_event_name AND is_within_data_period
    UNION ALL SELECT 5, 'one_time_repeats', count(*) FROM clean_events
)
SELECT step_no, rule,
       if(step_no = 2, (SELECT count(*) FROM flag_events WHERE organization_was_filled),
          coalesce(lag(rows_left) OVER (ORDER BY step_no) - rows_left, 0)) AS rows_affected,
       rows_left
FROM steps
