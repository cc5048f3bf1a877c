SELECT h.league, h.game_id, h.season, h.game_date, h.team AS home_team, a.team AS away_team,
       h.team_score AS home_score, a.team_score AS away_score,
       h.team_score - a.team_score AS margin, h.team_score + a.team_score AS total_points,
       (h.team_score > a.team_score)::INT AS home_win
FROM team_game_log h
JOIN team_game_log a USING (league, game_id)
WHERE h.home_game = 1 AND a.home_game = 0
