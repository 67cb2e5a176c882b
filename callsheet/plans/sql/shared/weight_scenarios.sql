-- The live weights, each signal switched off or doubled, and the proposal for view_docs.
WITH signals AS (FROM signal_weights WHERE source = 'event' AND in_org_score AND weight > 0 OR behavior = 'pipelines_run')
SELECT 'live' AS scenario, NULL AS changed, NULL::INT AS new_weight
UNION ALL SELECT 'off', behavior, 0 FROM signals
UNION ALL SELECT 'double', behavior, 2 * weight FROM signals
UNION ALL SELECT 'proposal', 'view_docs', 3
