WITH replayed_games AS (SELECT *, 69 AS home_edge, 'winner' AS gap_rule FROM game_results),
     starting_ratings AS (SELECT * FROM no_ratings)
SELECT league, game_id, home_rating_before, away_rating_before, home_rating_after,
       away_rating_after, home_win_prob, margin_pred
FROM ({elo_replay})
