-- Each side with its own and its opponent's lineup figures.
SELECT side.*,
    own.starter_minutes_played_proportion,
    own.bench_plus_minus::DOUBLE AS bench_plus_minus,
    other.starter_minutes_played_proportion AS opponent_starter_minutes_played_proportion,
    other.bench_plus_minus::DOUBLE AS opponent_bench_plus_minus
FROM team_perspective side
JOIN lineup_stats own
    ON own.game_key = side.game_key AND own.h_or_a = if(is_home_team = 1, 'h', 'a')
JOIN lineup_stats other
    ON other.game_key = side.game_key AND other.h_or_a = if(is_home_team = 1, 'a', 'h')
