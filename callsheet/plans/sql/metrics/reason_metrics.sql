-- uses: signal_reasons, org_scores
SELECT signal, quadrant, family, run_date AS pinned_run_date, count(*) AS signal_rows, count(reason_rank) AS reason_count
FROM signal_reasons JOIN org_scores USING (organization_id, run_date)
GROUP BY ALL
