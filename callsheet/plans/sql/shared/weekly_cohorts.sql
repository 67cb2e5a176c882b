-- uses: weekly_user_properties
SELECT revenue_box_as_of AS run_date, user_id, organization_id, CASE revenue_box
           WHEN 'pqa' THEN if(is_pqa_contact, 'pqa_contacts', 'pqa_teams')
           WHEN 'heavy_user' THEN if(plan_type = 'free', 'heavy_free', 'heavy_paid')
           WHEN 'tyre_kicker' THEN 'tyre_kickers'
           ELSE 'not_now'
       END AS cohort,
       cohort NOT IN ('pqa_contacts', 'not_now') AS nudged
FROM weekly_user_properties
