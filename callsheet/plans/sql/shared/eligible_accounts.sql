-- uses: stage_organizations, headcounts
SELECT organization_id, plan_type, n_users
FROM stage_organizations JOIN headcounts USING (organization_id)
WHERE is_active AND lower(plan_type) <> 'enterprise'
