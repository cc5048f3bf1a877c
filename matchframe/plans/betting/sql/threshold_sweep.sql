WITH judged AS (
    SELECT *, prob_avg < 0.5 - step_no / 1000 OR prob_avg > 0.5 + step_no / 1000 AS kept
    FROM (SELECT *, unnest(range(1, 500))::INT AS step_no FROM cover_bets)
)
SELECT league, model_name, step_no, 0.5 + step_no / 1000 AS threshold, count(*) FILTER (kept) bets,
       count(*) FILTER (kept AND bet_won = 1) AS wins, wins / nullif(bets, 0) AS hit_rate,
       100 * wins - 110 * (bets - wins) AS profit
FROM judged
GROUP BY league, model_name, step_no
