-- uses: weekly_user_properties
SELECT * FROM weekly_user_properties WHERE revenue_box_as_of = '2026-08-31'
