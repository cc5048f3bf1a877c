SELECT league, gm_date, home_team, away_team, season,
       if(list_max(home_numbers) < 0, -1, 1) * list_max([abs(q) FOR q IN home_numbers]) home_spread,
       if(list_max(away_numbers) < 0, -1, 1) * list_max([abs(q) FOR q IN away_numbers]) away_spread,
       list_max(home_numbers) AS home_best, list_max(away_numbers) AS away_best,
       len(home_numbers)::INT AS home_books, len(away_numbers)::INT AS away_books
FROM kept_odds
WHERE market = 'spread'
