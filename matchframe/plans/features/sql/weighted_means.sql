-- Adds to `history` the weighted mean of each series' earlier amounts. Growing weights stand in
-- for falling ones, which holds for series of up to some 1,500 games.
SELECT *, sum(amount * pow(decay, -game_no)) OVER earlier
          / sum(amount * 0 + pow(decay, -game_no)) OVER earlier AS smoothed,
       count(amount) OVER earlier AS seen
FROM history
WINDOW earlier AS (PARTITION BY series ORDER BY game_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
