SELECT organization_id, count(user_id) AS n_users FROM organizations LEFT JOIN org_users USING (organization_id) GROUP BY ALL
