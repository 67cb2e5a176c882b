-- uses: daily_signal_counts, weekly_org_scores
WITH points AS (
    SELECT c.*, s.is_pqa,
           if(source = 'event' AND family = 'usage', coalesce(event_count * weight / nullif(c.n_users, 0), 0),
              event_count * weight) AS points
    FROM daily_signal_counts c JOIN weekly_org_scores s USING (organization_id, run_date)
    WHERE weight > 0 OR source = 'ci'
), ranks AS (
    SELECT *, percent_rank() OVER (PARTITION BY run_date, signal ORDER BY points) AS pct_rank FROM points
), places AS (
    SELECT *, row_number() OVER (PARTITION BY organization_id, run_date ORDER BY pct_rank DESC, points DESC, signal) AS place
    FROM ranks
)
SELECT organization_id, run_date, signal, family, weight, n_users, event_count, points, pct_rank, place AS standout_rank,
       points > 0 AND pct_rank >= 2 / 3 AND place <= 3 AS is_reason, if(is_reason, place, NULL) AS reason_rank,
       if(is_reason, printf(
           '%s: %d in 90 days%s, above %.0f%% of eligible orgs', signal, event_count,
           if(family = 'usage' AND source = 'event' AND n_users > 0,
              printf(' (%.1f per user)', round(event_count / n_users * 10) / 10), ''),
           round(100 * pct_rank)
       ), NULL) AS reason_text,
       last_seen_at, is_pqa
FROM places
