-- NULLs in required columns and values longer than the declared length.
SELECT 'db_country' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS n_null, count(*) FILTER (WHERE length(CAST(name AS VARCHAR)) > 45) AS n_too_long FROM db_country
UNION ALL
SELECT 'db_country' AS table_name, 'population' AS column_name, count(*) FILTER (WHERE population IS NULL) AS n_null, 0 AS n_too_long FROM db_country
UNION ALL
SELECT 'db_country' AS table_name, 'region' AS column_name, count(*) FILTER (WHERE region IS NULL) AS n_null, count(*) FILTER (WHERE length(CAST(region AS VARCHAR)) > 45) AS n_too_long FROM db_country
UNION ALL
SELECT 'db_tournament' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS n_null, count(*) FILTER (WHERE length(CAST(name AS VARCHAR)) > 100) AS n_too_long FROM db_tournament
UNION ALL
SELECT 'db_tournament' AS table_name, 'surface' AS column_name, 0 AS n_null, count(*) FILTER (WHERE length(CAST(surface AS VARCHAR)) > 20) AS n_too_long FROM db_tournament
UNION ALL
SELECT 'db_tournament' AS table_name, 'level' AS column_name, 0 AS n_null, count(*) FILTER (WHERE length(CAST(level AS VARCHAR)) > 10) AS n_too_long FROM db_tournament
UNION ALL
SELECT 'db_tournament' AS table_name, 'city' AS column_name, 0 AS n_null, count(*) FILTER (WHERE length(CAST(city AS VARCHAR)) > 50) AS n_too_long FROM db_tournament
UNION ALL
SELECT 'db_player' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS n_null, count(*) FILTER (WHERE length(CAST(name AS VARCHAR)) > 100) AS n_too_long FROM db_player
UNION ALL
SELECT 'db_player' AS table_name, 'hand' AS column_name, 0 AS n_null, count(*) FILTER (WHERE length(CAST(hand AS VARCHAR)) > 5) AS n_too_long FROM db_player
UNION ALL
SELECT 'db_match' AS table_name, 'score' AS column_name, 0 AS n_null, count(*) FILTER (WHERE length(CAST(score AS VARCHAR)) > 100) AS n_too_long FROM db_match
UNION ALL
SELECT 'db_match' AS table_name, 'round' AS column_name, 0 AS n_null, count(*) FILTER (WHERE length(CAST(round AS VARCHAR)) > 20) AS n_too_long FROM db_match
UNION ALL
SELECT 'db_player_match_stats' AS table_name, 'is_winner' AS column_name, count(*) FILTER (WHERE is_winner IS NULL) AS n_null, 0 AS n_too_long FROM db_player_match_stats
UNION ALL
SELECT 'db_player_match_stats' AS table_name, 'seed' AS column_name, 0 AS n_null, count(*) FILTER (WHERE length(CAST(seed AS VARCHAR)) > 10) AS n_too_long FROM db_player_match_stats
UNION ALL
SELECT 'db_player_match_stats' AS table_name, 'entry' AS column_name, 0 AS n_null, count(*) FILTER (WHERE length(CAST(entry AS VARCHAR)) > 10) AS n_too_long FROM db_player_match_stats
