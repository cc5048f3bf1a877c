SELECT * REPLACE (away_code AS away_team, home_code AS home_team) FROM odds_texts
QUALIFY ingest_seq = max(ingest_seq) OVER (
    PARTITION BY market, league, gm_date, away_code, home_code)
