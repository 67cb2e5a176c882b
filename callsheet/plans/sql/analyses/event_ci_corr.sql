-- uses: org_behavior, dedupe_ci_runs
WITH records(organization_id, measure) AS (
    SELECT organization_id, 'total_events' FROM org_users
    UNION ALL SELECT organization_id, unnest(['create_project_count', 'connect_repository_count']) FROM ci_projects
    UNION ALL SELECT organization_id, 'first_pipeline_count' FROM dedupe_ci_runs
    UNION ALL SELECT organization_id, 'successful_pipeline_count' FROM dedupe_ci_runs WHERE status = 'success'
    UNION ALL SELECT organization_id, 'failed_pipeline_count' FROM dedupe_ci_runs WHERE status = 'failed'
    UNION ALL SELECT organization_id, 'run_workflow_count' FROM ci_workflows
    UNION ALL SELECT organization_id, 'run_test_count' FROM ci_jobs WHERE job_name IN ('unit-tests', 'integration-tests')
), sides AS (
    SELECT organization_id, measure, events, count(records.measure) AS found
    FROM org_behavior UNPIVOT (events FOR measure IN (
        total_events, create_project_count, connect_repository_count, first_pipeline_count, successful_pipeline_count,
        failed_pipeline_count, run_workflow_count, run_test_count
    ))
    LEFT JOIN records USING (organization_id, measure)
    GROUP BY ALL
), ranks AS (
    SELECT *, rank() OVER (PARTITION BY measure ORDER BY events) AS x, rank() OVER (PARTITION BY measure ORDER BY found) AS y
    FROM sides
)
SELECT measure, sum(events)::BIGINT AS event_total, sum(found)::BIGINT AS record_total,
       round(nullif(corr(x, y), 'NaN'), 2) AS rank_corr
FROM ranks GROUP BY ALL
