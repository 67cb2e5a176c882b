-- uses: weekly_org_scores, typed_outcome_log
WITH requests AS (
    SELECT outcome_id, regexp_replace(raw.organization_id, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS organization_id,
           raw.outcome, raw.note, typed.is_test
    FROM call_outcomes raw JOIN typed_outcome_log typed USING (outcome_id)
), decided AS (
    SELECT *, CASE
        WHEN (outcome IN ('meeting_booked', 'not_now', 'wrong_person', 'already_talking', 'no_reply')) IS NOT TRUE
            THEN 'bad_outcome'
        WHEN length(note) > 300 THEN 'note_too_long'
        WHEN regexp_full_match(organization_id, 'org_\d{4,}') IS NOT TRUE THEN 'bad_org_id'
        WHEN run_date IS NULL THEN 'not_scored'
    END AS refusal
    FROM requests
    LEFT JOIN (SELECT organization_id, max(run_date) AS run_date FROM weekly_org_scores GROUP BY ALL) USING (organization_id)
)
SELECT outcome_id AS request_id, d.organization_id, d.refusal, ok.outcome, ok.run_date,
       nullif(trim(regexp_replace(ok.note, '[\s\pZ]+', ' ', 'g')), '') AS note, ok.is_test
FROM decided d LEFT JOIN (FROM decided WHERE refusal IS NULL) ok USING (outcome_id)
