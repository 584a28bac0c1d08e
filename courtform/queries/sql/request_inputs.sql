-- The value that each request gives to each input of its model.
WITH cases AS (FROM request_cases)
SELECT case_id AS matchup_id, input_no, input_name, input_value, is_bound FROM ({{bound_values}})
