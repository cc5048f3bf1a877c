SELECT side, league, season, count(*) AS games, avg(win) AS win_rate,
       count(team_covered) AS decided, avg(team_covered) AS cover_rate
FROM sided_lines
GROUP BY side, league, ROLLUP (season)
