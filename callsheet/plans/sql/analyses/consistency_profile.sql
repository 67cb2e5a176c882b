-- uses: stage_organizations, stage_users, stage_projects, stage_workflows
-- uses: flag_events, clean_events, dedupe_ci_runs, repair_job_durations
WITH verdicts(rule, broken) AS (
    SELECT 'event_before_user', list(event_timestamp < created_at) FROM flag_events JOIN stage_users USING (user_id)
    UNION ALL
    SELECT 'user_before_org', list(c.created_at < p.created_at)
    FROM stage_users c JOIN stage_organizations p USING (organization_id)
    UNION ALL
    SELECT 'pipeline_before_project', list(c.created_at < p.created_at)
    FROM dedupe_ci_runs c JOIN stage_projects p USING (project_id)
    UNION ALL
    SELECT 'workflow_before_pipeline', list(c.created_at < p.created_at)
    FROM stage_workflows c JOIN dedupe_ci_runs p USING (pipeline_id)
    UNION ALL
    SELECT 'job_before_workflow', list(started_at < created_at)
    FROM repair_job_durations JOIN stage_workflows USING (workflow_id)
    UNION ALL
    SELECT 'event_project_other_org', list(c.organization_id <> p.organization_id)
    FROM flag_events c JOIN stage_projects p USING (project_id)
    UNION ALL
    SELECT 'workflow_other_project', list(c.project_id <> p.project_id)
    FROM stage_workflows c JOIN dedupe_ci_runs p USING (pipeline_id)
    UNION ALL SELECT 'running_job_stopped', list(stopped_at IS NOT NULL) FROM repair_job_durations WHERE status = 'running'
    UNION ALL
    SELECT 'first_pipeline_before_signup', list(c.event_timestamp < p.event_timestamp)
    FROM clean_events c JOIN clean_events p USING (user_id)
    WHERE c.event_name = 'first_pipeline' AND p.event_name = 'signup'
)
SELECT rule, coalesce(list_count(broken), 0) AS checked, coalesce(list_sum(broken), 0)::BIGINT AS contradictions
FROM verdicts
