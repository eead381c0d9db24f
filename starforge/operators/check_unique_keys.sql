-- Keys held by more than one row (or tournament-edition combination).
SELECT 'db_country' AS table_name, 'id' AS key_column, count(*) AS n_duplicate_keys, CAST(coalesce(sum(k), 0) AS BIGINT) AS n_rows_affected FROM (SELECT count(*) AS k FROM db_country WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'db_country' AS table_name, 'name' AS key_column, count(*) AS n_duplicate_keys, CAST(coalesce(sum(k), 0) AS BIGINT) AS n_rows_affected FROM (SELECT count(*) AS k FROM db_country WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)
UNION ALL
SELECT 'db_tournament' AS table_name, 'id' AS key_column, count(*) AS n_duplicate_keys, CAST(coalesce(sum(k), 0) AS BIGINT) AS n_rows_affected FROM (SELECT count(*) AS k FROM db_tournament WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'db_player' AS table_name, 'id' AS key_column, count(*) AS n_duplicate_keys, CAST(coalesce(sum(k), 0) AS BIGINT) AS n_rows_affected FROM (SELECT count(*) AS k FROM db_player WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'db_match' AS table_name, 'id' AS key_column, count(*) AS n_duplicate_keys, CAST(coalesce(sum(k), 0) AS BIGINT) AS n_rows_affected FROM (SELECT count(*) AS k FROM db_match WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'db_player_match_stats' AS table_name, 'id' AS key_column, count(*) AS n_duplicate_keys, CAST(coalesce(sum(k), 0) AS BIGINT) AS n_rows_affected FROM (SELECT count(*) AS k FROM db_player_match_stats WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'raw_matches' AS table_name, 'tourney_id' AS key_column, count(*) AS n_duplicate_keys, CAST(coalesce(sum(k), 0) AS BIGINT) AS n_rows_affected FROM (SELECT count(*) AS k FROM (SELECT DISTINCT tourney_id, tourney_name, surface, draw_size, tourney_level, tourney_date FROM raw_matches) WHERE tourney_id IS NOT NULL GROUP BY tourney_id HAVING count(*) > 1)
