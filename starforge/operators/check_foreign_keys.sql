-- Child rows whose non-null key has no parent, and child rows with a NULL key.
SELECT 'db_tournament' AS child_table, 'country_fk' AS child_column, 'db_country' AS parent_table, count(*) FILTER (WHERE country_fk IS NOT NULL AND country_fk NOT IN (SELECT id FROM db_country WHERE id IS NOT NULL)) AS n_orphans, count(*) FILTER (WHERE country_fk IS NULL) AS n_null FROM db_tournament
UNION ALL
SELECT 'db_player' AS child_table, 'country_fk' AS child_column, 'db_country' AS parent_table, count(*) FILTER (WHERE country_fk IS NOT NULL AND country_fk NOT IN (SELECT id FROM db_country WHERE id IS NOT NULL)) AS n_orphans, count(*) FILTER (WHERE country_fk IS NULL) AS n_null FROM db_player
UNION ALL
SELECT 'db_match' AS child_table, 'tournament_fk' AS child_column, 'db_tournament' AS parent_table, count(*) FILTER (WHERE tournament_fk IS NOT NULL AND tournament_fk NOT IN (SELECT id FROM db_tournament WHERE id IS NOT NULL)) AS n_orphans, count(*) FILTER (WHERE tournament_fk IS NULL) AS n_null FROM db_match
UNION ALL
SELECT 'db_match' AS child_table, 'winner_fk' AS child_column, 'db_player' AS parent_table, count(*) FILTER (WHERE winner_fk IS NOT NULL AND winner_fk NOT IN (SELECT id FROM db_player WHERE id IS NOT NULL)) AS n_orphans, count(*) FILTER (WHERE winner_fk IS NULL) AS n_null FROM db_match
UNION ALL
SELECT 'db_match' AS child_table, 'loser_fk' AS child_column, 'db_player' AS parent_table, count(*) FILTER (WHERE loser_fk IS NOT NULL AND loser_fk NOT IN (SELECT id FROM db_player WHERE id IS NOT NULL)) AS n_orphans, count(*) FILTER (WHERE loser_fk IS NULL) AS n_null FROM db_match
UNION ALL
SELECT 'db_player_match_stats' AS child_table, 'match_fk' AS child_column, 'db_match' AS parent_table, count(*) FILTER (WHERE match_fk IS NOT NULL AND match_fk NOT IN (SELECT id FROM db_match WHERE id IS NOT NULL)) AS n_orphans, count(*) FILTER (WHERE match_fk IS NULL) AS n_null FROM db_player_match_stats
UNION ALL
SELECT 'db_player_match_stats' AS child_table, 'player_fk' AS child_column, 'db_player' AS parent_table, count(*) FILTER (WHERE player_fk IS NOT NULL AND player_fk NOT IN (SELECT id FROM db_player WHERE id IS NOT NULL)) AS n_orphans, count(*) FILTER (WHERE player_fk IS NULL) AS n_null FROM db_player_match_stats
