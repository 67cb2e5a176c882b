-- uses: signal_reasons
SELECT organization_id, run_date, signal, family, weight, n_users, event_count, points, last_seen_at FROM signal_reasons
