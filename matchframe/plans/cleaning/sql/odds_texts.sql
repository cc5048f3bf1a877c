-- Every stored row of both markets, with team codes and each side's quotes as numbers.
WITH texts AS (
    SELECT 'spread' AS market, ingest_seq, league, season, gm_date, away_team, home_team,
           away_opening_spread AS away_opening, home_opening_spread AS home_opening,
           away_spread AS away_quotes, home_spread AS home_quotes
    FROM spreads
    UNION ALL
    SELECT 'moneyline', ingest_seq, league, season, gm_date, away_team, home_team,
           away_opening_ml, home_opening_ml, away_ml, home_ml
    FROM moneylines
), tokens AS (
    SELECT *, [[if(market = 'moneyline', trim(token, ' '), regexp_replace(
                   replace(replace(left(trim(token, ' '), -4), '½', '.5'), 'PK', '0'), '-$', ''))
                FOR token IN string_split(coalesce(side, ''), ',')]
               FOR side IN [away_quotes, home_quotes]] AS sides
    FROM texts
), numbers AS (
    SELECT * REPLACE ([[try_cast(token AS DOUBLE) FOR token IN side
                        IF regexp_full_match(token, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                           AND (market = 'spread' OR try_cast(token AS DOUBLE) <> 0)]
                       FOR side IN sides] AS sides)
    FROM tokens
)
SELECT n.* EXCLUDE (sides), sides[1] AS away_numbers, sides[2] AS home_numbers,
       coalesce(a.team_code, away_team) AS away_code, coalesce(h.team_code, home_team) AS home_code,
       a.team_code IS NULL OR h.team_code IS NULL AS unknown_name
FROM numbers n
LEFT JOIN team_aliases a ON a.league = n.league AND a.alias_text = n.away_team
LEFT JOIN team_aliases h ON h.league = n.league AND h.alias_text = n.home_team
