WITH versions AS (
    SELECT table_name, league, game_id, team_id,
           max(ingest_seq) FILTER (landed_at < '2024-02-01') AS stored_seq,
           max(ingest_seq) FILTER (landed_at >= '2024-02-01') AS offered_seq,
           arg_max(valid, ingest_seq) FILTER (landed_at < '2024-02-01') AS stored_valid
    FROM boxscore_fetches
    GROUP BY ALL
), gaps AS (
    SELECT table_name, league, game_id, bool_or(stored_valid) IS NOT TRUE AS gap
    FROM (SELECT *, unnest(['advanced', 'scoring', 'tracking']) AS table_name FROM kept_basic)
    LEFT JOIN versions USING (table_name, league, game_id, team_id)
    GROUP BY ALL
), taken AS (
    SELECT *, if(table_name = 'basic' OR gap, offered_seq, NULL) AS taken_seq
    FROM versions LEFT JOIN gaps USING (table_name, league, game_id)
)
SELECT table_name, league, game_id, team_id, coalesce(taken_seq, stored_seq) AS ingest_seq,
       CASE WHEN taken_seq IS NULL THEN 'kept' WHEN stored_seq IS NULL THEN 'inserted'
            ELSE 'replaced' END AS row_action
FROM taken
WHERE coalesce(taken_seq, stored_seq) IS NOT NULL
