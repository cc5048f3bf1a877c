WITH latest AS (
    SELECT *, list_position(['Advanced', 'Misc', 'Four Factors', 'Scoring', 'Opponent', 'Defense'],
                            measure_type) AS group_no
    FROM daily_team_measures
    WHERE group_no > 0
    QUALIFY row_number() OVER (
        PARTITION BY league, team_id, game_date, measure_type ORDER BY ingest_seq DESC) = 1
), entries AS (
    SELECT *, unnest(stat_list) AS entry, generate_subscripts(stat_list, 1) AS place
    FROM (SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY league, team_id, game_date) = 6)
)
SELECT league, team_id, game_date, entry.stat_name AS stat_name,
       if(isnan(entry.stat_value), NULL, entry.stat_value) AS stat_value, measure_type
FROM entries
WHERE NOT contains(entry.stat_name, 'RANK')
QUALIFY row_number() OVER (
    PARTITION BY league, team_id, game_date, entry.stat_name ORDER BY group_no, place) = 1
