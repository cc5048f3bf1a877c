WITH polls AS (
    SELECT f.league, game_date, ingest_seq, coalesce(h.team_code, home_team) AS home_team,
           coalesce(a.team_code, away_team) AS away_team,
           [e FOR e IN book_lines IF e.book = 'larkspur'][1] AS entry
    FROM slate_feed f
    LEFT JOIN team_aliases a ON a.league = f.league AND a.alias_text = f.away_team
    LEFT JOIN team_aliases h ON h.league = f.league AND h.alias_text = f.home_team
), texts AS (
    SELECT *, [replace(trim(t, ' '), '−', '-') FOR t IN
               [entry.home_spread, entry.away_spread, entry.ou, entry.home_ml, entry.away_ml]] AS t
    FROM polls
    QUALIFY row_number() OVER (
        PARTITION BY league, game_date, home_team, away_team ORDER BY ingest_seq DESC) = 1
), numbers AS (
    SELECT *, [CASE WHEN i <= 2 AND lower(t[i]) = 'pk' THEN 0
                    WHEN regexp_full_match(t[i], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                    THEN try_cast(t[i] AS DOUBLE) END FOR i IN range(1, 6)] AS n
    FROM texts
)
SELECT league, game_date, home_team, away_team, n[1] AS home_spread, n[2] AS away_spread, n[3] ou,
       if(n[4] > 0, (100 + n[4]) / 100, 1 + 100 / -n[4]) AS home_moneyline,
       if(n[5] > 0, (100 + n[5]) / 100, 1 + 100 / -n[5]) AS away_moneyline
FROM numbers
WHERE list_count(n) = 5 AND n[4] <> 0 AND n[5] <> 0
