WITH prices AS (
    SELECT *,
           if(list_max(home_numbers) > 0, 1, -1) * list_max([abs(q) FOR q IN home_numbers]) AS home,
           if(list_max(away_numbers) > 0, 1, -1) * list_max([abs(q) FOR q IN away_numbers]) AS away
    FROM kept_odds
    WHERE market = 'moneyline'
)
SELECT league, gm_date, home_team, away_team, season,
       if(home > 0, (100 + home) / 100, 1 + 100 / -home) AS home_ml,
       if(away > 0, (100 + away) / 100, 1 + 100 / -away) AS away_ml,
       list_max([if(q > 0, (100 + q) / 100, 1 + 100 / -q) FOR q IN home_numbers]) AS home_best,
       list_max([if(q > 0, (100 + q) / 100, 1 + 100 / -q) FOR q IN away_numbers]) AS away_best,
       1 / home_ml AS implied_home_prob,
       len(home_numbers)::INT AS home_books, len(away_numbers)::INT AS away_books
FROM prices
