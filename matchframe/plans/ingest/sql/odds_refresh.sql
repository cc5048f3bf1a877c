WITH pages AS (
    SELECT p.*, coalesce(a.team_code, away_team) AS away_code,
           coalesce(h.team_code, home_team) AS home_code
    FROM played_pages p
    JOIN missing_odds_dates d ON d.market = p.market AND d.league = p.league AND game_date = gm_date
    LEFT JOIN team_aliases a ON a.league = p.league AND a.alias_text = p.away_team
    LEFT JOIN team_aliases h ON h.league = p.league AND h.alias_text = p.home_team
    WHERE bet_period = 'full'
)
SELECT market, league, gm_date, away_code AS away_team, home_code AS home_team, p.season,
       p.away_quotes, p.home_quotes, if(k.ingest_seq IS NULL, 'inserted', 'replaced') AS row_action
FROM pages p
LEFT JOIN kept_odds k USING (market, league, gm_date, away_code, home_code)
QUALIFY p.ingest_seq = max(p.ingest_seq) OVER (
    PARTITION BY market, league, gm_date, away_code, home_code)
