SELECT g.league, g.team, g.game_no AS games, game_id AS last_game_id, game_date AS last_game_date,
       list(amount ORDER BY feature) AS features
FROM (SELECT * FROM form_games QUALIFY game_no = max(game_no) OVER (PARTITION BY league, team)) g
JOIN form_states s ON s.league = g.league AND s.team = g.team AND s.game_no = g.game_no + 1
GROUP BY ALL
