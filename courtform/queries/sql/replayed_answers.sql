-- Each request, answered from the teams' last feature rows before its day.
WITH forms AS (
    SELECT DISTINCT ON (id, game_date) replace(team, '/', '\') AS id, game_date,
        to_json(model_game) AS form
    FROM model_game
    ORDER BY game_key DESC, is_home_team DESC
), cases AS (
    SELECT matchups.*, matchup_id AS case_id, 'away' AS averages_from, h.form AS home,
        a.form AS away, h.game_date AS home_form_date, a.game_date AS away_form_date
    FROM matchups
    ASOF LEFT JOIN forms h ON h.id = home_team AND h.game_date < requested_at::DATE
    ASOF LEFT JOIN forms a ON a.id = away_team AND a.game_date < requested_at::DATE
)
SELECT matchup_id, home_form_date, away_form_date, status, predicted_spread FROM ({{scored_cases}})
