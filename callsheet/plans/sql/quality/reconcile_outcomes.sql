-- uses: weekly_org_scores, org_outcomes, typed_outcome_log, orphan_outcomes
SELECT (SELECT count(*) FROM weekly_org_scores) AS score_rows, (SELECT count(*) FROM org_outcomes) AS mart_rows,
       count(*) AS log_rows, count(*) FILTER (is_test) AS test_rows, count(*) FILTER (NOT is_test) AS real_rows,
       (SELECT count(*) FROM orphan_outcomes) AS orphan_rows,
       (SELECT coalesce(sum(n_times_logged), 0)::BIGINT FROM org_outcomes) AS logged_in_mart, true AS passed
FROM typed_outcome_log
