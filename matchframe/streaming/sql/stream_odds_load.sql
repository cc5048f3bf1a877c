SELECT market, league, gm_date, away_team, home_team, ingest_seq, season, away_quotes, home_quotes
FROM played_pages
WHERE bet_period = 'full' AND market IN ('spread', 'moneyline')
QUALIFY ingest_seq = min(ingest_seq) OVER (
    PARTITION BY market, league, gm_date, away_team, home_team)
