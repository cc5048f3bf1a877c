SELECT league, model_name, game_id, season, row_number() OVER so_far AS bet_no, ats_won AS bet_won,
       3::DOUBLE AS stake, 100 + sum(gain) OVER so_far - gain AS balance_before,
       100 + sum(gain) OVER so_far AS balance_after, avg(ats_won) OVER so_far AS running_hit_rate
FROM (SELECT *, CASE ats_won WHEN 1 THEN 3 / 1.1::DOUBLE WHEN 0 THEN -3 ELSE 0 END AS gain
      FROM graded_bets WHERE game_id IS NOT NULL AND bet_home IS NOT NULL)
WINDOW so_far AS (PARTITION BY league, model_name, season ORDER BY game_date, game_id)
