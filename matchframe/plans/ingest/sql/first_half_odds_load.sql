SELECT market, league, gm_date, away_team, home_team, away_quotes, home_quotes,
       away_scoreboard, home_scoreboard
FROM played_pages
WHERE bet_period = '1H' AND market IN ('spread', 'moneyline')
QUALIFY ingest_seq = max(ingest_seq) OVER (
    PARTITION BY market, league, gm_date, away_team, home_team)
