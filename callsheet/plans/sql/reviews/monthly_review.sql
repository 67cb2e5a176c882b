-- uses: outcome_metrics
SELECT DATE '2026-08-01' AS since_date, DATE '2026-08-31' AS until_date, *,
       round_even(1000 * meetings_booked / nullif(called_orgs, 0), 0) / 1000 AS meeting_rate,
       called_orgs >= 30 AS enough_evidence
FROM (
    SELECT coalesce(sum(COLUMNS(* EXCLUDE (run_date, quadrant, meeting_rate))), 0)::BIGINT
    FROM outcome_metrics WHERE run_date >= '2026-08-01'
)
