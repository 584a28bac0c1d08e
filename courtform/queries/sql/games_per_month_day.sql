-- Training games per day of the calendar year.
SELECT strftime(game_date, '%m-%d') AS month_day, month(game_date)::INT AS month_no,
    count(*) AS game_count
FROM training_set
GROUP BY ALL
