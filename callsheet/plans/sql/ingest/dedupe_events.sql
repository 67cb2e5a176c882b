-- uses: preferred_event_copies
SELECT * REPLACE (instant(event_timestamp) AS event_timestamp) FROM preferred_event_copies
