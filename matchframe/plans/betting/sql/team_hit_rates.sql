SELECT league, model_name, team, count(*) FILTER (at_home) AS home_bets,
       count(*) FILTER (at_home AND ats_won = 1) AS home_wins,
       count(*) FILTER (NOT at_home) AS away_bets,
       count(*) FILTER (NOT at_home AND ats_won = 1) AS away_wins,
       sum(ats_won) / count(*) AS hit_rate,
       (rank() OVER (PARTITION BY league, model_name ORDER BY hit_rate DESC))::INT AS rank_no
FROM (SELECT *, unnest([home_team, away_team]) AS team, unnest([true, false]) AS at_home
      FROM graded_bets WHERE ats_won IS NOT NULL)
GROUP BY league, model_name, team
