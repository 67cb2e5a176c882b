SELECT DATE '2026-08-31' - 7 * weeks_back::INT AS run_date FROM range(6) AS weeks(weeks_back)
