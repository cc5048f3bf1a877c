WITH markets AS (
    SELECT * FROM spreads_clean
    JOIN moneylines_clean USING (league, season, gm_date, home_team, away_team)
)
SELECT g.league, game_id, team, g.season, game_date, home_game, win, point_diff,
       if(home_game = 1, home_ml, away_ml) AS ml,
       if(home_game = 1, home_spread, 0 - home_spread) AS spread,
       point_diff + spread AS ats_diff,
       CASE WHEN ats_diff > 0 THEN 1 WHEN ats_diff < 0 THEN 0 END AS team_covered
FROM team_game_log g
LEFT JOIN markets m ON m.league = g.league AND m.season = g.season AND m.gm_date = g.game_date
                   AND m.home_team = if(home_game = 1, team, opponent)
                   AND m.away_team = if(home_game = 1, opponent, team)
