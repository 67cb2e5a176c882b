-- uses: call_list, standing_outcomes
SELECT organization_id, position,
       printf('%d. %s (%s, %d users), ask for %s', position, organization_id, plan_type, n_users,
              coalesce(contact_user_id, 'None')) AS heading,
       if(reason_texts = [], 'In the top third on both usage and buying.', array_to_string(reason_texts, chr(10))) AS why,
       if('start_trial' IN reason_signals, 'You started a trial with us. What did you want to find out?', [
           'What are you hoping to get done with your CI/CD setup this quarter?',
           'What would make this quarter a success for your engineering team?',
           'What is your team focused on shipping next?'
       ][1 + (row_number() OVER (PARTITION BY 'start_trial' IN reason_signals ORDER BY position) - 1) % 3]) AS opener,
       outcome AS logged_outcome, concat(pqa_count, ' accounts to call from the 2026-08-31 list, best first.') AS summary
FROM call_list LEFT JOIN standing_outcomes USING (organization_id, run_date)
