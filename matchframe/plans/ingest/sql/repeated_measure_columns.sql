WITH measures AS (
    SELECT stat_name, count(stat_value) AS filled,
           list((league, team_id, game_date, stat_value) ORDER BY league, team_id, game_date)
               FILTER (stat_value IS NOT NULL) AS cells
    FROM daily_measures_merge
    GROUP BY stat_name
)
SELECT stat_name, filled, nullif(min(stat_name) OVER (PARTITION BY cells), stat_name) duplicate_of
FROM measures
