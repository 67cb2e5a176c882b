-- uses: crm_account_fields
SELECT *, 'kept' AS sync_action FROM crm_accounts ANTI JOIN crm_account_fields USING (organization_id)
UNION ALL BY NAME
SELECT f.*, account_name, account_owner, 'updated' AS sync_action
FROM crm_account_fields f JOIN crm_accounts USING (organization_id)
UNION ALL BY NAME
SELECT *, 'inserted' AS sync_action FROM crm_account_fields ANTI JOIN crm_accounts USING (organization_id) WHERE is_pqa
