WITH trimmed AS (SELECT regexp_replace(nullif(COLUMNS(*), ''), '^\p{Zs}+|\p{Zs}+$', '', 'g') FROM call_outcomes)
SELECT outcome_id, instant(logged_at_utc) AS logged_at_utc, organization_id,
       CASE WHEN regexp_full_match(run_date, '\d{4}-\d\d-\d\d') THEN try_cast(run_date AS DATE) END AS run_date,
       lower(outcome) AS outcome, nullif(note, '') AS note, coalesce(lower(is_test) = 'true', false) AS is_test,
       logged_by
FROM trimmed
