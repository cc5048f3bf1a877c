SELECT league, season, season_type, game_date, count(*) AS team_rows,
       count(DISTINCT game_id) AS games, count(DISTINCT team_id) AS teams
FROM kept_basic
GROUP BY ALL
