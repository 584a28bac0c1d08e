-- How the training set frozen on 2021-01-18 differs from one rebuilt from all loads.
WITH both_sets AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY is_frozen, season, team ORDER BY game_date, game_key, is_home_team
        ) AS season_game_number,
        incoming_rest_days - incoming_rest_days_opponent AS rest_days_difference
    FROM (
        SELECT *, true AS is_frozen FROM earlier_model_game
        UNION ALL BY NAME SELECT *, false AS is_frozen FROM model_game
    )
    QUALIFY season_game_number > 1 AND is_home_team = 1 AND game_date < '2021-01-11'
), paired AS (
    SELECT game_key, arg_min(game_date, is_frozen) AS game_date,
        any_value(to_json(both_sets)) FILTER (is_frozen) AS frozen,
        any_value(to_json(both_sets)) FILTER (NOT is_frozen) AS rebuilt
    FROM both_sets GROUP BY game_key
), compared AS (
    SELECT *, list_sort(list_filter(json_keys(rebuilt), lambda name:
        name != 'is_frozen' AND (frozen ->> name) IS DISTINCT FROM (rebuilt ->> name)
        AND NOT coalesce(json_type(rebuilt, name) = 'DOUBLE' AND abs(
            try_cast(frozen ->> name AS DOUBLE) - try_cast(rebuilt ->> name AS DOUBLE)
        ) <= 1e-9, false)
    )) AS differing
    FROM paired
)
SELECT game_key, game_date,
    CASE WHEN frozen IS NULL THEN 'added' WHEN rebuilt IS NULL THEN 'removed'
        WHEN len(differing) > 0 THEN 'changed' ELSE 'unchanged' END AS change_kind,
    CASE WHEN change_kind = 'changed' THEN array_to_string(differing, ',') END AS changed_columns,
    change_kind IN ('added', 'removed') OR regexp_matches(
        coalesce(changed_columns, ''),
        '(^|,)(spread|rest_days_difference|incoming_is_win_streak|incoming_wma_)'
    ) AS affects_model
FROM compared
