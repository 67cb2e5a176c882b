-- uses: calls_of_the_month
SELECT breakdown, group_name, count(*) AS called, count(*) FILTER (meeting_booked) AS meetings,
       round_even(1000 * meetings / called, 0) / 1000 AS meeting_rate
FROM (SELECT meeting_booked, if(is_pqa, 'pqa', 'not_pqa') AS pqa, quadrant AS box, outcome FROM calls_of_the_month)
UNPIVOT (group_name FOR breakdown IN (pqa, box, outcome))
GROUP BY breakdown, group_name
