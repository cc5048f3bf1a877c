SELECT market, league, season, count(*) AS row_count,
       count(DISTINCT (gm_date, away_team, home_team)) AS games,
       count(*) FILTER (away_quotes IS NULL OR home_quotes IS NULL) AS null_rows,
       count(*) FILTER (away_quotes = '[]' OR home_quotes = '[]') AS placeholder_rows,
       count(*) FILTER (len(away_numbers) = 0 OR len(home_numbers) = 0) AS unquoted_rows,
       count(*) FILTER (unknown_name) AS unknown_name_rows
FROM odds_texts
GROUP BY market, league, season
