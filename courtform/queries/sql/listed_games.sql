-- Every dated row of the current schedule pages.
SELECT *, away_abbr || strftime(game_date, '%Y%m%d') || home_abbr
    || coalesce(replace(game_start_time, ':', ''), '') AS game_key
FROM (
    SELECT page_path, body_row AS row_no,
        try_strptime(th['date_game'].text[6:], '%b %d, %Y')::DATE AS game_date,
        td['game_start_time'].text AS game_start_time,
        td['visitor_team_name'].text AS visitor_team_name,
        string_split(td['visitor_team_name'].sort_key, '.')[1] AS away_abbr,
        td['visitor_pts'].text AS visitor_pts,
        td['home_team_name'].text AS home_team_name,
        string_split(td['home_team_name'].sort_key, '.')[1] AS home_abbr,
        td['home_pts'].text AS home_pts,
        td['box_score_text'].link AS box_score_url,
        td['attendance'].text AS attendance,
        td['overtimes'].text AS overtimes
    FROM named_cells
    WHERE kind = 'schedule' AND table_id = 'schedule' AND body_row IS NOT NULL
)
WHERE game_date IS NOT NULL
