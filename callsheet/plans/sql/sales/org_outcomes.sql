-- uses: weekly_org_scores, standing_outcomes
SELECT concat(organization_id, '|', run_date) AS org_run_key, organization_id, run_date, plan_type, n_users, quadrant,
       is_pqa, intent_score, contact_user_id, coalesce(o.outcome, 'not_called') AS outcome,
       o.outcome IS NOT NULL AS was_called, (o.outcome <> 'no_reply') IS TRUE AS was_reached,
       (o.outcome = 'meeting_booked') IS TRUE AS meeting_booked, logged_at_utc AS outcome_logged_at_utc,
       coalesce(o.n_times_logged, 0) AS n_times_logged
FROM weekly_org_scores LEFT JOIN standing_outcomes o USING (organization_id, run_date)
