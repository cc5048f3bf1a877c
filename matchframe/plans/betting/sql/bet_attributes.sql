SELECT league, model_name, game_id, edge, bet_home, ats_won,
       CASE WHEN home_spread < 0 THEN 1 WHEN home_spread > 0 THEN 0 END AS home_favored,
       (bet_home = 1 AND home_spread < 0 OR bet_home = 0 AND home_spread > 0)::INT AS bet_favorite,
       (home_score_pred > away_score_pred)::INT AS home_pred_winner,
       (sign(home_spread) <> sign(home_score_pred - away_score_pred))::INT AS agrees_with_market,
       CASE sign(home_score - away_score + home_spread) WHEN 1 THEN 1 WHEN -1 THEN 0 END
           AS home_covered,
       (home_covered = home_favored)::INT AS favorite_covered,
       least(floor(abs(edge)), 4)::INT AS edge_band,
       CASE WHEN abs(home_spread) < 3 THEN '0to3' WHEN abs(home_spread) < 6 THEN '3to5.5'
            WHEN abs(home_spread) < 9 THEN '6to8.5' ELSE '9+' END AS spread_band
FROM graded_bets
WHERE game_id IS NOT NULL AND edge IS NOT NULL
