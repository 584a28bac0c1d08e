-- The inputs of each stored model.
SELECT * EXCLUDE (intercept, name) FROM model_terms
