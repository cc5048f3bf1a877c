SELECT market, league, game_date, count(*) AS missing_games
FROM (SELECT *, unnest(['spread', 'moneyline']) AS market FROM game_results)
LEFT JOIN (SELECT *, gm_date AS game_date FROM kept_odds)
    USING (market, league, game_date, home_team, away_team)
WHERE away_quotes IS NULL
GROUP BY ALL
