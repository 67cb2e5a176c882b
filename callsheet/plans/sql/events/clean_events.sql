-- uses: flag_events
SELECT event_id, user_id, organization_id, organization_was_filled, event_name, event_timestamp, user_event_occurrence
FROM flag_events
WHERE is_valid_event_name AND is_within_data_period AND NOT is_repeat_of_one_time_event
