SELECT l.*, p.game_no
FROM team_game_lines l JOIN paced_statistics p USING (league, game_id, team)
WHERE p.name = 'pts'
