-- uses: call_list, monday_brief, account_changes
SELECT concat(organization_id, '|', l.run_date) AS task_key, organization_id, l.run_date,
       concat_ws(' ', 'PQA: call', l.contact_user_id) AS subject, l.run_date + 7 AS due_date,
       array_to_string(list_append(reason_texts, opener), chr(10)) AS body, account_owner AS task_owner
FROM call_list l
JOIN account_changes USING (organization_id, run_date)
JOIN monday_brief USING (organization_id)
LEFT JOIN crm_accounts USING (organization_id)
WHERE previous_quadrant <> 'pqa'
