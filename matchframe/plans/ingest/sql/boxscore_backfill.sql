SELECT 'basic' AS table_name, league, game_id, team_id, ingest_seq, team_abbreviation,
       season, game_date, pts
FROM kept_basic
UNION ALL BY NAME
SELECT 'advanced' AS table_name, league, game_id, team_id, ingest_seq, team_abbreviation, pace
FROM kept_advanced
UNION ALL BY NAME
SELECT 'scoring' AS table_name, league, game_id, team_id, ingest_seq, team_abbreviation,
       pct_pts_paint
FROM kept_scoring
