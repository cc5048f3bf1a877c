SELECT * FROM (
    SELECT * FROM threshold_sweep WHERE hit_rate > 0.5238
    UNION ALL
    SELECT league, model_name, 0, 0.5, count(*), sum(bet_won)::BIGINT, avg(bet_won),
           sum(if(bet_won = 1, 100, -110))::BIGINT
    FROM cover_bets GROUP BY league, model_name
)
QUALIFY row_number() OVER (
    PARTITION BY league, model_name ORDER BY step_no = 0, profit DESC, bets DESC, step_no) = 1
