SELECT side, spread, count(*) AS games, sum(team_covered)::BIGINT AS covers,
       avg(team_covered) AS cover_rate
FROM sided_lines
WHERE team_covered IS NOT NULL
GROUP BY ALL
