SELECT *, to_json([game_date::VARCHAR, home_team, away_team])::VARCHAR AS fixture,
       printf('%d-%02d', year(game_date - INTERVAL 7 MONTH),
              (year(game_date - INTERVAL 7 MONTH) + 1) % 100) AS season
FROM slate_clean
