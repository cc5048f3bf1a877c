SELECT league, model_name, game_id, season, bet_no, bet_won, 0.03 * closing / factor AS stake,
       closing / factor AS balance_before, closing AS balance_after
FROM (SELECT *,
             1 + 0.03 * CASE bet_won WHEN 1 THEN 1 / 1.1::DOUBLE WHEN 0 THEN -1 ELSE 0 END factor,
             100 * product(factor) OVER (PARTITION BY league, model_name, season ORDER BY bet_no)
                 AS closing
      FROM flat_stake_ledger)
