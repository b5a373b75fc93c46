SELECT date, coalesce(first_action_payers, 0) AS first_action_payers
FROM active_date LEFT JOIN first_action_day USING (date)
