-- One row per kept row and column of the four box-score tables.
WITH texts AS (
    SELECT 'basic' AS table_name, to_json(t) AS cells FROM kept_basic t
    UNION ALL SELECT 'advanced', to_json(t) FROM kept_advanced t
    UNION ALL SELECT 'scoring', to_json(t) FROM kept_scoring t
    UNION ALL SELECT 'tracking', to_json(t) FROM kept_tracking t
), unfolded AS (
    SELECT table_name, cells ->> 'league' AS league, cells ->> 'game_id' AS game_id,
           cells ->> 'team_id' AS team_id, unnest(json_keys(cells)) AS column_name,
           unnest(json_extract(cells, '$.*')) AS cell
    FROM texts
)
SELECT *, coalesce(cell::VARCHAR IN ('null', 'NaN'), true) AS missing
FROM unfolded
WHERE column_name NOT IN ('ingest_seq', 'landed_at', 'league', 'game_id', 'team_id')
