SELECT league, season, count(*) AS games, avg(abs(ats_diff)) AS mean_abs_error
FROM team_game_lines
WHERE home_game = 1 AND spread IS NOT NULL
GROUP BY ALL
