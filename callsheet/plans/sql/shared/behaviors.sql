SELECT unnest([
    'signup', 'visit_pricing', 'view_docs', 'connect_repository', 'create_project', 'first_pipeline', 'run_workflow',
    'run_test', 'successful_pipeline', 'failed_pipeline', 'invite_member', 'use_parallelism', 'start_trial'
]) AS event_name
