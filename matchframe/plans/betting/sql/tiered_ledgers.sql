WITH tiers AS (
    SELECT *, abs(prob_avg - 0.5) AS c, if(bet_won = 1, 1 / 1.1::DOUBLE, -1) AS yield,
           CASE WHEN c > 0.05 THEN 4 WHEN c > 0.04 THEN 3 WHEN c > 0.01 THEN 2 ELSE 1 END AS units,
           CASE WHEN c > 0.04 THEN 0.05 WHEN c > 0.03 THEN 0.04 WHEN c > 0.02 THEN 0.03
                WHEN c > 0.01 THEN 0.02 ELSE 0.01 END AS part
    FROM cover_bets
), openings AS (
    SELECT *, row_number() OVER earlier AS bet_no,
           100 + coalesce(sum(units * yield) OVER earlier, 0) AS by_units,
           100 * coalesce(product(1 + part * yield) OVER earlier, 1) AS by_shares
    FROM tiers
    WINDOW earlier AS (PARTITION BY league, model_name, season ORDER BY game_date, game_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT strategy, league, model_name, game_id, season, bet_no, bet_won, stake, balance_before,
       balance_before + stake * yield AS balance_after
FROM (SELECT *, unnest(['units', 'shares']) AS strategy, unnest([units, part * by_shares]) AS stake,
             unnest([by_units, by_shares]) AS balance_before
      FROM openings)
