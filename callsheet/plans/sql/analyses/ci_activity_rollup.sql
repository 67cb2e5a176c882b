-- uses: dedupe_ci_runs, repair_job_durations
WITH recent_runs AS (
    FROM dedupe_ci_runs SEMI JOIN ci_projects USING (project_id) WHERE created_at::DATE BETWEEN '2026-06-03' AND '2026-08-31'
)
SELECT o.organization_id, count(DISTINCT r.pipeline_id) AS runs, count(DISTINCT r.project_id) AS active_projects,
       count(DISTINCT r.pipeline_id) FILTER (r.status = 'success')
           / nullif(count(DISTINCT r.pipeline_id) FILTER (r.status IN ('success', 'failed')), 0) AS success_rate,
       count(DISTINCT w.workflow_id) AS workflows, count(job_id) AS jobs,
       sum(greatest(j.duration_seconds, 0))::BIGINT AS job_seconds
FROM organizations o
LEFT JOIN recent_runs r USING (organization_id)
LEFT JOIN ci_workflows w USING (pipeline_id)
LEFT JOIN repair_job_durations j USING (workflow_id)
GROUP BY ALL
