WITH replayed_games AS (
    SELECT *, 69 AS home_edge, 'winner' AS gap_rule FROM game_results WHERE season > '2020-21'
), starting_ratings AS (SELECT league, team, 0.75 * elo + 0.25 * 1505 AS elo FROM elo_snapshot)
SELECT league, game_id, home_rating_before, away_rating_before, home_rating_after,
       away_rating_after, home_win_prob, margin_pred
FROM ({elo_replay})
