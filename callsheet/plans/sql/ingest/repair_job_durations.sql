SELECT *, round_even((epoch_us(stopped_at) - epoch_us(started_at)) / 1e6, 0)::BIGINT AS duration_seconds
FROM (
    SELECT job_id, workflow_id, project_id, organization_id, job_name, instant(started_at) AS started_at,
           instant(stopped_at) AS stopped_at, status, whole_number(duration_seconds) AS duration_seconds_recorded
    FROM ci_jobs
)
