-- uses: account_changes, eligible_accounts, org_scores
WITH RECURSIVE boxes AS (
    SELECT DISTINCT plan_type, unnest(['pqa', 'heavy_user', 'tyre_kicker', 'not_now']) AS quadrant FROM eligible_accounts
), moves AS (
    SELECT plan_type, previous_quadrant AS origin, quadrant AS target, count(*) AS moved
    FROM account_changes JOIN eligible_accounts USING (organization_id) GROUP BY ALL
), chances AS (
    SELECT plan_type, origin, target,
           coalesce(coalesce(moved, 0) / sum(moved) OVER (PARTITION BY plan_type, origin), (origin = target)::INT) AS chance
    FROM boxes a(plan_type, origin) JOIN boxes b(plan_type, target) USING (plan_type)
    LEFT JOIN moves USING (plan_type, origin, target)
), forecast(plan_type, weeks_ahead, quadrant, expected_orgs) AS (
    SELECT plan_type, 0, quadrant, count(organization_id)::DOUBLE
    FROM boxes LEFT JOIN org_scores USING (plan_type, quadrant) GROUP BY ALL
    UNION ALL
    SELECT plan_type, weeks_ahead + 1, target, sum(expected_orgs * chance)
    FROM forecast JOIN chances USING (plan_type) WHERE origin = quadrant AND weeks_ahead < 13 GROUP BY ALL
)
SELECT * FROM forecast
