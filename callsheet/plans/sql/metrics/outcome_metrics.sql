-- uses: org_outcomes
SELECT run_date, quadrant, count(*) AS scored_orgs, count(*) FILTER (is_pqa) AS pqa_orgs,
       count(*) FILTER (was_called) AS called_orgs, count(*) FILTER (was_called AND is_pqa) AS called_pqas,
       count(*) FILTER (was_reached) AS reached_orgs, count(*) FILTER (meeting_booked) AS meetings_booked,
       meetings_booked / nullif(called_orgs, 0) AS meeting_rate
FROM org_outcomes
GROUP BY run_date, quadrant
