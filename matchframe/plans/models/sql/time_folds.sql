-- The row of nulls belongs to neither side; it keeps the folds there when there are no games.
WITH games AS (
    SELECT season, game_date, row_number() OVER (ORDER BY game_date, league, game_id) AS place,
           count(*) OVER () AS n
    FROM matchup_features_wide
    WHERE season < '2021-22'
), folds AS (
    SELECT *, printf('%d-%d', 2015 + fold_no, 16 + fold_no) AS held_out,
           n - (6 - fold_no) * (n // 6) AS cut
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold_no
          FROM (SELECT * FROM games UNION ALL SELECT NULL, NULL, NULL, NULL))
), sides AS (
    SELECT fold_no, game_date, unnest(['season', 'block']) AS scheme,
           unnest([season < held_out, place <= cut]) AS trains,
           unnest([season = held_out, place - cut BETWEEN 1 AND n // 6]) AS validates
    FROM folds
)
SELECT scheme, fold_no, count(*) FILTER (trains) AS train_rows,
       count(*) FILTER (validates) AS valid_rows, max(game_date) FILTER (trains) AS train_end,
       min(game_date) FILTER (validates) AS valid_start, max(game_date) FILTER (validates) valid_end
FROM sides
GROUP BY scheme, fold_no
