SELECT * FROM ci_pipelines
QUALIFY row_number() OVER (
    PARTITION BY pipeline_id ORDER BY created_at, project_id, organization_id, updated_at, status, branch, trigger_type
) = 1
