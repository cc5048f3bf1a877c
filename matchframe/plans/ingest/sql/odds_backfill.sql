SELECT market, league, gm_date, away_team, home_team, season, away_opening, home_opening,
       away_quotes, home_quotes, origin
FROM (SELECT *, 'stored' AS origin FROM odds_texts
      UNION ALL BY NAME
      SELECT *, away_opener AS away_opening, home_opener AS home_opening, 'landed' AS origin
      FROM played_pages WHERE bet_period = 'full' AND market IN ('spread', 'moneyline'))
QUALIFY row_number() OVER (
    PARTITION BY market, league, gm_date, away_team, home_team ORDER BY origin DESC, ingest_seq) = 1
