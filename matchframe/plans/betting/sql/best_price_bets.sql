WITH spread_bets AS (
    SELECT league, model_name, game_id, season, game_date, bet_home,
           if(bet_home = 1, s.home_spread, s.away_spread) AS extreme_line,
           if(bet_home = 1, home_best, away_best) AS best_line,
           (home_score::DOUBLE - away_score) * if(bet_home = 1, 1, -1) AS margin
    FROM graded_bets JOIN (SELECT *, gm_date AS game_date FROM spreads_clean) s
        USING (league, season, game_date, home_team, away_team)
), moneyline_bets AS (
    SELECT league, model_name, game_id, season, game_date, pick_home AS bet_home,
           if(pick_home = 1, home_ml, away_ml) AS extreme_line,
           if(pick_home = 1, home_best, away_best) AS best_line, ml_won
    FROM graded_bets JOIN (SELECT *, gm_date AS game_date FROM moneylines_clean)
        USING (league, season, game_date, home_team, away_team)
), settled AS (
    SELECT 'spread' AS market, * EXCLUDE (margin),
           [-3, 0, 3 / 1.1::DOUBLE][2 + sign(margin + extreme_line)] AS extreme_profit,
           [-3, 0, 3 / 1.1::DOUBLE][2 + sign(margin + best_line)] AS best_profit
    FROM spread_bets
    UNION ALL
    SELECT 'moneyline', * EXCLUDE (ml_won), if(ml_won = 1, 10 * (extreme_line - 1), -10),
           if(ml_won = 1, 10 * (best_line - 1), -10)
    FROM moneyline_bets
)
SELECT *, sum(best_profit - extreme_profit) OVER (
    PARTITION BY market, league, model_name, season ORDER BY game_date, game_id) AS running_gain
FROM settled WHERE bet_home IS NOT NULL AND best_line IS NOT NULL
