SELECT * FROM team_advanced_boxscores
QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY league, game_id, team_id)
