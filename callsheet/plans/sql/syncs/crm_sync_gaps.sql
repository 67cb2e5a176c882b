-- uses: org_scores
WITH expected AS (SELECT organization_id FROM org_scores WHERE is_pqa), shown AS (FROM crm_accounts WHERE is_pqa)
SELECT organization_id, 'missing from sync' AS problem FROM expected ANTI JOIN shown USING (organization_id)
UNION ALL SELECT organization_id, 'not a PQA in the scores' FROM shown ANTI JOIN expected USING (organization_id)
UNION ALL
SELECT organization_id, if(contact_user_id IS NULL, 'no contact', 'no reason')
FROM shown JOIN expected USING (organization_id)
WHERE contact_user_id IS NULL OR reason_1 IS NULL
