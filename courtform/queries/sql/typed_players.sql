-- Current player lines with readable numbers and the seconds played.
SELECT *, seconds_played IS NOT NULL AND plus_minus IS NOT NULL AS has_played
FROM (
    SELECT
        COLUMNS('^player|^game_'), h_or_a, team_abbrev, stat_period, reason, mp, starter_flag,
        load_datetime,
        TRY_CAST(regexp_extract(
            COLUMNS('^(fg3?a?|fta?|[odt]rb|ast|stl|blk|tov|pf|pts|plus_minus)$'),
            '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT),
        TRY_CAST(regexp_extract(COLUMNS('_pct$'), '^ *([+-]?[0-9]*\.?[0-9]*) *$', 1) AS DOUBLE),
        CASE WHEN regexp_matches(trim(mp, ' '), '^[0-9]{1,6}:[0-9]{1,6}(:|$)')
            THEN 60 * split_part(mp, ':', 1)::INT + split_part(mp, ':', 2)::INT
        END AS seconds_played
    FROM current_players
)
