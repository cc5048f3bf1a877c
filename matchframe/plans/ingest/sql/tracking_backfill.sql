SELECT row_level, league, game_id, entity_id, team_id, ingest_seq, player_name, player_comment,
       mins, spd, dist, tchs, passes
FROM (SELECT 'team' AS row_level, team_id AS entity_id, * FROM team_tracking_boxscores
      UNION ALL BY NAME
      SELECT 'player' AS row_level, player_id AS entity_id, * FROM player_tracking_boxscores)
QUALIFY row_number() OVER (
    PARTITION BY row_level, league, game_id, entity_id ORDER BY ingest_seq) = 1
