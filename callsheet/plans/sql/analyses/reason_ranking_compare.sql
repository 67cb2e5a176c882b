-- uses: signal_reasons
SELECT p.organization_id, top_n, p.signal AS by_points, round(p.points * 10) / 10 AS points, s.signal AS by_standout,
       round(100 * s.pct_rank)::INT AS standout_pct
FROM (SELECT *, row_number() OVER (PARTITION BY organization_id ORDER BY points DESC, signal) AS top_n FROM signal_reasons) p
JOIN signal_reasons s ON s.organization_id = p.organization_id AND s.standout_rank = top_n
WHERE p.is_pqa AND top_n <= 3
