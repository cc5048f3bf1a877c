SELECT 'home' AS side, * FROM team_game_lines WHERE home_game = 1 AND spread IS NOT NULL
UNION ALL
SELECT 'favourite', * FROM team_game_lines WHERE spread < 0
