SELECT strategy, league, model_name, season, count(*) AS bets, avg(bet_won) AS hit_rate,
       min(balance_after) AS min_balance, max(balance_after) AS max_balance,
       arg_max(balance_after, bet_no) AS final_balance,
       final_balance - if(strategy IN ('winners', 'value'), 0, 100) AS profit,
       sum(stake) AS risked, profit / risked AS roi
FROM (SELECT 'flat' AS strategy, * FROM flat_stake_ledger
      UNION ALL BY NAME SELECT 'compounding' AS strategy, * FROM compounding_ledger
      UNION ALL BY NAME SELECT * FROM tiered_ledgers
      UNION ALL BY NAME SELECT * FROM moneyline_ledgers)
GROUP BY strategy, league, model_name, season
