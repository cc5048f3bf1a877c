WITH details AS (
    SELECT * FROM boxscore_fetches
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY table_name, league, game_id, team_id)
)
SELECT table_name, league, game_id, if(count(valid) = 0, 'absent', 'invalid') AS reason
FROM (SELECT *, unnest(['advanced', 'scoring', 'tracking']) AS table_name FROM kept_basic)
LEFT JOIN details USING (table_name, league, game_id, team_id)
GROUP BY table_name, league, game_id
HAVING bool_or(valid) IS NOT TRUE
