-- What a user can choose from.
SELECT 'team' AS choice_kind, unnest([home_team_name, visitor_team_name]) AS choice_value
FROM current_games
UNION SELECT 'season', season::VARCHAR FROM typed_games
UNION SELECT 'team_doc', team_doc_id FROM team_docs
UNION SELECT 'model', model_name FROM spread_models
