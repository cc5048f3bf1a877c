WITH lines AS (
    SELECT league, gm_date, away_team, home_team,
           if(regexp_full_match(season, '[0-9]{4}'),
              printf('%s-%02d', season, (try_cast(season AS INT) + 1) % 100), season) AS season,
           substr(away_opener, 3) AS opening_line,
           [left(cell, -4) FOR cell IN quotes IF length(cell) > 4][1] AS closing_line
    FROM played_pages
    WHERE bet_period = 'full' AND market = 'total'
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY league, gm_date, away_team, home_team)
), numbers AS (
    SELECT *, [if(regexp_full_match(t, '[0-9]+[.]?[0-9]*|[.][0-9]+'), try_cast(t AS DOUBLE), NULL)
               FOR t IN [replace(opening_line, '½', '.5'), replace(closing_line, '½', '.5')]] AS n
    FROM lines
)
SELECT * EXCLUDE (n), n[1] AS opening_total, n[2] AS closing_total FROM numbers
