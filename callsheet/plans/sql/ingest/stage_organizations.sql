SELECT organization_id, organization_name, country, plan_type, instant(created_at) AS created_at,
       CASE lower(trim(is_active, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active
FROM organizations
