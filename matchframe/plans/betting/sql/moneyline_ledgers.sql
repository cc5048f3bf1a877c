WITH sides AS (
    SELECT league, model_name, game_id, season, game_date, ml_won, home_moneyline, away_moneyline,
           unnest(['winners', 'value']) AS strategy,
           unnest([CASE WHEN p > 0.5 THEN 1 WHEN p < 0.5 THEN 0 END,
                   CASE WHEN p > 0.5 AND p > 1 / home_moneyline THEN 1
                        WHEN p < 0.5 AND p < 1 / home_moneyline THEN 0 END]) AS bet_home
    FROM (SELECT *, home_win_prob AS p FROM graded_bets)
    WHERE game_id IS NOT NULL AND home_moneyline > 0 AND away_moneyline > 0
), bets AS (
    SELECT *, if(bet_home = 1, home_moneyline, away_moneyline) AS odds,
           if(ml_won = 1, 10 * (odds - 1), -10) AS gain
    FROM sides
    WHERE bet_home IS NOT NULL
)
SELECT strategy, league, model_name, game_id, bet_home, odds, season,
       row_number() OVER so_far AS bet_no, ml_won AS bet_won, 10::DOUBLE AS stake,
       sum(gain) OVER so_far - gain AS balance_before, sum(gain) OVER so_far AS balance_after
FROM bets
WINDOW so_far AS (PARTITION BY strategy, league, model_name, season ORDER BY game_date, game_id)
