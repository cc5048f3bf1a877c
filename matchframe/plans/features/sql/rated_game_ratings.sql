WITH replayed_games AS (
    SELECT *, 69 AS home_edge, 'winner' AS gap_rule
    FROM game_results SEMI JOIN rated_sides USING (league, game_id)
), starting_ratings AS (SELECT * FROM no_ratings)
SELECT * FROM ({elo_replay})
