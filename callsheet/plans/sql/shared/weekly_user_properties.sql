-- uses: weekly_org_scores
SELECT user_id, organization_id, quadrant AS revenue_box, is_pqa AS org_is_pqa,
       if(is_pqa, user_id = contact_user_id, false) AS is_pqa_contact, plan_type, run_date AS revenue_box_as_of
FROM org_users JOIN weekly_org_scores USING (organization_id)
