-- uses: behaviors
SELECT unnest(table_names) AS table_name, column_name, accepted FROM (VALUES
    (['organizations', 'org_users'], 'country', ['AM', 'AU', 'BR', 'CA', 'DE', 'FR', 'GB', 'IN', 'IR', 'NL', 'SE', 'US']),
    (['organizations'], 'plan_type', ['free', 'performance', 'scale', 'enterprise']),
    (['org_users'], 'device_type', ['mobile', 'laptop', 'desktop']),
    (['org_users'], 'source', ['referral', 'google', 'direct', 'github', 'docs', 'organic']),
    (['ci_projects'], 'repo_provider', ['github', 'bitbucket', 'gitlab']),
    (['ci_projects'], 'default_branch', ['main', 'master', 'develop']),
    (['ci_pipelines'], 'status', ['success', 'failed', 'canceled', 'on_hold']),
    (['ci_pipelines'], 'branch', ['main', 'feature/api', 'release', 'develop', 'feature/auth']),
    (['ci_pipelines'], 'trigger_type', ['webhook', 'scheduled', 'manual', 'api', 'push']),
    (['ci_workflows'], 'workflow_name', ['lint', 'test', 'integration-tests', 'deploy', 'build-and-test']),
    (['ci_workflows', 'ci_jobs'], 'status', ['success', 'failed', 'canceled', 'running']),
    (['ci_jobs'], 'job_name', [
        'lint', 'install-dependencies', 'security-scan', 'unit-tests', 'checkout', 'integration-tests', 'deploy', 'build'
    ]),
    (['call_outcomes'], 'outcome', ['meeting_booked', 'not_now', 'wrong_person', 'already_talking', 'no_reply'])
) AS lists(table_names, column_name, accepted)
UNION ALL SELECT 'product_events', 'event_name', list(event_name) FROM behaviors
