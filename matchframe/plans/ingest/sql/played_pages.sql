-- Odds pages of games that were not postponed, with the cells dealt out to the two sides.
WITH cells AS (
    SELECT DISTINCT *, string_split(scoreboard_text, chr(10)) AS scores,
           string_split(if(bet_period = '1H', regexp_replace(cell_text, '[\[\]]', '', 'g'),
                           cell_text), chr(10)) AS quotes
    FROM odds_cells
    WHERE lower(trim(event_status, ' ')) IS DISTINCT FROM 'postponed'
), dealt AS (
    SELECT *, [[if(texts IS NULL, NULL, coalesce(list_aggregate(
                   [texts[i] FOR i IN range(side, len(texts) + 1, 2)], 'string_agg', ','), ''))
                FOR side IN [1, 2]] FOR texts IN [quotes, scores]] AS sides
    FROM cells
)
SELECT *, sides[1][1] AS away_quotes, sides[1][2] AS home_quotes,
       sides[2][1] AS away_scoreboard, sides[2][2] AS home_scoreboard
FROM dealt
