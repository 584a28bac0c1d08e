-- Current games with readable numbers, the home spread and the season.
SELECT *,
    home_pts - visitor_pts AS home_spread,
    year(game_date)::INT + (month(game_date) >= if(year(game_date) = 2020, 11, 7))::INT AS season
FROM (
    SELECT
        COLUMNS('^game_|_name$|_abbr$|_url$|^overtimes$|^load_datetime$'),
        TRY_CAST(regexp_extract(COLUMNS('_pts$|_score$'), '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT),
        TRY_CAST(regexp_extract(COLUMNS('_ff_'), '^ *([+-]?[0-9]*\.?[0-9]*) *$', 1) AS DOUBLE),
        TRY_CAST(regexp_extract(replace(attendance, ',', ''), '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT)
            AS attendance
    FROM current_games
)
