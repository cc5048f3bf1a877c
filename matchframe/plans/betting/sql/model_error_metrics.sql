WITH errors AS (
    SELECT model_name, season, target, avg(abs(predicted - actual)) AS mae,
           sqrt(avg(pow(predicted - actual, 2))) AS rmse,
           1 - sum(pow(predicted - actual, 2)) / nullif(var_pop(actual) * count(*), 0) AS r2
    FROM (SELECT *, unnest(['home', 'away', 'margin']) AS target,
                 unnest([home_score, away_score, home_score - away_score]) AS actual,
                 unnest([home_score_pred, away_score_pred, home_score_pred - away_score_pred])
                     AS predicted
          FROM graded_bets WHERE home_score + home_score_pred + away_score_pred IS NOT NULL)
    GROUP BY ALL
), picks AS (
    SELECT model_name, season, count(home_score_pred + away_score_pred) AS scored,
           avg(((home_score_pred > away_score_pred) = (home_score > away_score))::INT)
               AS winner_agreement,
           count(ml_won) AS picked, avg(ml_won) AS accuracy
    FROM graded_bets
    WHERE game_id IS NOT NULL AND model_name IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM picks
LEFT JOIN (PIVOT errors ON target IN ('home', 'away', 'margin')
           USING max(mae) AS mae, max(rmse) AS rmse, max(r2) AS r2) USING (model_name, season)
