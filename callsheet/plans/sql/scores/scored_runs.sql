-- uses: weekly_org_scores
SELECT run_date, count(*) AS eligible_orgs, count(*) FILTER (is_pqa) AS pqa_count FROM weekly_org_scores GROUP BY ALL
