-- The games published on 2021-03-10.
SELECT DISTINCT ON (game_key) game_key, game_date::VARCHAR AS game_date,
    dayname(listing.game_date) AS game_day, game_start_time,
    visitor_team_name, away_abbr, home_team_name, home_abbr
FROM listed_games listing
WHERE ends_with(page_path, '_2021_games-march.html') AND game_key IS NOT NULL
    AND listing.game_date BETWEEN '2021-03-10' AND '2021-03-24'
ORDER BY page_path DESC, row_no DESC
