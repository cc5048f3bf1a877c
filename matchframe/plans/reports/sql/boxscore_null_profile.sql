SELECT table_name, season, column_name, count(*) AS row_count, count(*) FILTER (missing) null_count
FROM boxscore_cells LEFT JOIN kept_basic USING (league, game_id, team_id)
GROUP BY table_name, season, column_name
