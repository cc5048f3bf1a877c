-- Every fetched row of the four tables, and whether it is more than a placeholder.
SELECT 'basic' AS table_name, league, game_id, team_id, ingest_seq, landed_at, true AS valid
FROM team_basic_boxscores
UNION ALL
SELECT 'advanced', league, game_id, team_id, ingest_seq, landed_at,
       coalesce(NOT isnan(e_tm_tov_pct), false)
FROM team_advanced_boxscores
UNION ALL
SELECT 'scoring', league, game_id, team_id, ingest_seq, landed_at,
       coalesce(NOT isnan(pct_uast_fgm), false)
FROM team_scoring_boxscores
UNION ALL
SELECT 'tracking', league, game_id, team_id, ingest_seq, landed_at,
       coalesce(NOT isnan(dist) AND dist <> 0, false)
FROM team_tracking_boxscores
