WITH replayed_games AS (
    SELECT *, unnest([69, 69, 100, 100]) AS home_edge,
           unnest(['winner', 'away', 'winner', 'away']) AS gap_rule
    FROM game_results
), starting_ratings AS (SELECT * FROM no_ratings)
SELECT home_edge, gap_rule, league, season, count(*) AS games,
       avg(((home_win_prob > 0.5) = (home_win = 1))::INT) AS accuracy,
       avg(home_win_prob) AS mean_home_prob, avg(abs(margin - margin_pred)) AS margin_mae
FROM ({elo_replay})
GROUP BY ALL
