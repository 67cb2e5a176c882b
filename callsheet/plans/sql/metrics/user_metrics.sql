-- uses: user_scores, org_scores
SELECT coalesce(o.quadrant, 'unscored') AS quadrant, u.run_date AS pinned_run_date, count(*) AS user_count,
       count(*) FILTER (is_contact) AS contact_count, avg(u.intent_score) AS avg_user_score
FROM user_scores u LEFT JOIN org_scores o USING (organization_id)
GROUP BY ALL
