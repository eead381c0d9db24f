-- Per raw column: position, type, rows, missing and distinct values.
WITH s AS (
    SELECT 1 AS position, 'tourney_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("tourney_id" IS NOT NULL)) AS n_null, count(DISTINCT "tourney_id") FILTER (WHERE "tourney_id" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 2 AS position, 'tourney_name' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("tourney_name" IS NOT NULL)) AS n_null, count(DISTINCT "tourney_name") FILTER (WHERE "tourney_name" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 3 AS position, 'surface' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("surface" IS NOT NULL)) AS n_null, count(DISTINCT "surface") FILTER (WHERE "surface" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 4 AS position, 'draw_size' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("draw_size" IS NOT NULL)) AS n_null, count(DISTINCT "draw_size") FILTER (WHERE "draw_size" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 5 AS position, 'tourney_level' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("tourney_level" IS NOT NULL)) AS n_null, count(DISTINCT "tourney_level") FILTER (WHERE "tourney_level" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 6 AS position, 'tourney_date' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("tourney_date" IS NOT NULL)) AS n_null, count(DISTINCT "tourney_date") FILTER (WHERE "tourney_date" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 7 AS position, 'match_num' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("match_num" IS NOT NULL)) AS n_null, count(DISTINCT "match_num") FILTER (WHERE "match_num" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 8 AS position, 'winner_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("winner_id" IS NOT NULL)) AS n_null, count(DISTINCT "winner_id") FILTER (WHERE "winner_id" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 9 AS position, 'winner_seed' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("winner_seed" IS NOT NULL)) AS n_null, count(DISTINCT "winner_seed") FILTER (WHERE "winner_seed" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 10 AS position, 'winner_entry' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("winner_entry" IS NOT NULL)) AS n_null, count(DISTINCT "winner_entry") FILTER (WHERE "winner_entry" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 11 AS position, 'winner_name' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("winner_name" IS NOT NULL)) AS n_null, count(DISTINCT "winner_name") FILTER (WHERE "winner_name" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 12 AS position, 'winner_hand' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("winner_hand" IS NOT NULL)) AS n_null, count(DISTINCT "winner_hand") FILTER (WHERE "winner_hand" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 13 AS position, 'winner_ht' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("winner_ht" IS NOT NULL AND NOT isnan("winner_ht"))) AS n_null, count(DISTINCT "winner_ht") FILTER (WHERE "winner_ht" IS NOT NULL AND NOT isnan("winner_ht")) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 14 AS position, 'winner_ioc' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("winner_ioc" IS NOT NULL)) AS n_null, count(DISTINCT "winner_ioc") FILTER (WHERE "winner_ioc" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 15 AS position, 'winner_age' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("winner_age" IS NOT NULL AND NOT isnan("winner_age"))) AS n_null, count(DISTINCT "winner_age") FILTER (WHERE "winner_age" IS NOT NULL AND NOT isnan("winner_age")) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 16 AS position, 'loser_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("loser_id" IS NOT NULL)) AS n_null, count(DISTINCT "loser_id") FILTER (WHERE "loser_id" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 17 AS position, 'loser_seed' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("loser_seed" IS NOT NULL)) AS n_null, count(DISTINCT "loser_seed") FILTER (WHERE "loser_seed" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 18 AS position, 'loser_entry' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("loser_entry" IS NOT NULL)) AS n_null, count(DISTINCT "loser_entry") FILTER (WHERE "loser_entry" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 19 AS position, 'loser_name' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("loser_name" IS NOT NULL)) AS n_null, count(DISTINCT "loser_name") FILTER (WHERE "loser_name" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 20 AS position, 'loser_hand' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("loser_hand" IS NOT NULL)) AS n_null, count(DISTINCT "loser_hand") FILTER (WHERE "loser_hand" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 21 AS position, 'loser_ht' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("loser_ht" IS NOT NULL AND NOT isnan("loser_ht"))) AS n_null, count(DISTINCT "loser_ht") FILTER (WHERE "loser_ht" IS NOT NULL AND NOT isnan("loser_ht")) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 22 AS position, 'loser_ioc' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("loser_ioc" IS NOT NULL)) AS n_null, count(DISTINCT "loser_ioc") FILTER (WHERE "loser_ioc" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 23 AS position, 'loser_age' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("loser_age" IS NOT NULL AND NOT isnan("loser_age"))) AS n_null, count(DISTINCT "loser_age") FILTER (WHERE "loser_age" IS NOT NULL AND NOT isnan("loser_age")) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 24 AS position, 'score' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("score" IS NOT NULL)) AS n_null, count(DISTINCT "score") FILTER (WHERE "score" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 25 AS position, 'best_of' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("best_of" IS NOT NULL)) AS n_null, count(DISTINCT "best_of") FILTER (WHERE "best_of" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 26 AS position, 'round' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("round" IS NOT NULL)) AS n_null, count(DISTINCT "round") FILTER (WHERE "round" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 27 AS position, 'minutes' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("minutes" IS NOT NULL)) AS n_null, count(DISTINCT "minutes") FILTER (WHERE "minutes" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 28 AS position, 'w_ace' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("w_ace" IS NOT NULL)) AS n_null, count(DISTINCT "w_ace") FILTER (WHERE "w_ace" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 29 AS position, 'w_df' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("w_df" IS NOT NULL)) AS n_null, count(DISTINCT "w_df") FILTER (WHERE "w_df" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 30 AS position, 'w_svpt' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("w_svpt" IS NOT NULL)) AS n_null, count(DISTINCT "w_svpt") FILTER (WHERE "w_svpt" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 31 AS position, 'w_1stIn' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("w_1stIn" IS NOT NULL)) AS n_null, count(DISTINCT "w_1stIn") FILTER (WHERE "w_1stIn" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 32 AS position, 'w_1stWon' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("w_1stWon" IS NOT NULL)) AS n_null, count(DISTINCT "w_1stWon") FILTER (WHERE "w_1stWon" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 33 AS position, 'w_2ndWon' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("w_2ndWon" IS NOT NULL)) AS n_null, count(DISTINCT "w_2ndWon") FILTER (WHERE "w_2ndWon" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 34 AS position, 'w_SvGms' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("w_SvGms" IS NOT NULL)) AS n_null, count(DISTINCT "w_SvGms") FILTER (WHERE "w_SvGms" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 35 AS position, 'w_bpSaved' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("w_bpSaved" IS NOT NULL)) AS n_null, count(DISTINCT "w_bpSaved") FILTER (WHERE "w_bpSaved" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 36 AS position, 'w_bpFaced' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("w_bpFaced" IS NOT NULL)) AS n_null, count(DISTINCT "w_bpFaced") FILTER (WHERE "w_bpFaced" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 37 AS position, 'l_ace' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("l_ace" IS NOT NULL)) AS n_null, count(DISTINCT "l_ace") FILTER (WHERE "l_ace" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 38 AS position, 'l_df' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("l_df" IS NOT NULL)) AS n_null, count(DISTINCT "l_df") FILTER (WHERE "l_df" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 39 AS position, 'l_svpt' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("l_svpt" IS NOT NULL)) AS n_null, count(DISTINCT "l_svpt") FILTER (WHERE "l_svpt" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 40 AS position, 'l_1stIn' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("l_1stIn" IS NOT NULL)) AS n_null, count(DISTINCT "l_1stIn") FILTER (WHERE "l_1stIn" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 41 AS position, 'l_1stWon' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("l_1stWon" IS NOT NULL)) AS n_null, count(DISTINCT "l_1stWon") FILTER (WHERE "l_1stWon" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 42 AS position, 'l_2ndWon' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("l_2ndWon" IS NOT NULL)) AS n_null, count(DISTINCT "l_2ndWon") FILTER (WHERE "l_2ndWon" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 43 AS position, 'l_SvGms' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("l_SvGms" IS NOT NULL)) AS n_null, count(DISTINCT "l_SvGms") FILTER (WHERE "l_SvGms" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 44 AS position, 'l_bpSaved' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("l_bpSaved" IS NOT NULL)) AS n_null, count(DISTINCT "l_bpSaved") FILTER (WHERE "l_bpSaved" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 45 AS position, 'l_bpFaced' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("l_bpFaced" IS NOT NULL)) AS n_null, count(DISTINCT "l_bpFaced") FILTER (WHERE "l_bpFaced" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 46 AS position, 'winner_rank' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("winner_rank" IS NOT NULL)) AS n_null, count(DISTINCT "winner_rank") FILTER (WHERE "winner_rank" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 47 AS position, 'winner_rank_points' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("winner_rank_points" IS NOT NULL)) AS n_null, count(DISTINCT "winner_rank_points") FILTER (WHERE "winner_rank_points" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 48 AS position, 'loser_rank' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("loser_rank" IS NOT NULL)) AS n_null, count(DISTINCT "loser_rank") FILTER (WHERE "loser_rank" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
    SELECT 49 AS position, 'loser_rank_points' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT ("loser_rank_points" IS NOT NULL)) AS n_null, count(DISTINCT "loser_rank_points") FILTER (WHERE "loser_rank_points" IS NOT NULL) AS n_distinct FROM raw_matches
), t AS (
SELECT * FROM (VALUES
    (1, 'tourney_id', 'string'),
    (2, 'tourney_name', 'string'),
    (3, 'surface', 'string'),
    (4, 'draw_size', 'int'),
    (5, 'tourney_level', 'string'),
    (6, 'tourney_date', 'int'),
    (7, 'match_num', 'int'),
    (8, 'winner_id', 'bigint'),
    (9, 'winner_seed', 'int'),
    (10, 'winner_entry', 'string'),
    (11, 'winner_name', 'string'),
    (12, 'winner_hand', 'string'),
    (13, 'winner_ht', 'double'),
    (14, 'winner_ioc', 'string'),
    (15, 'winner_age', 'double'),
    (16, 'loser_id', 'bigint'),
    (17, 'loser_seed', 'int'),
    (18, 'loser_entry', 'string'),
    (19, 'loser_name', 'string'),
    (20, 'loser_hand', 'string'),
    (21, 'loser_ht', 'double'),
    (22, 'loser_ioc', 'string'),
    (23, 'loser_age', 'double'),
    (24, 'score', 'string'),
    (25, 'best_of', 'int'),
    (26, 'round', 'string'),
    (27, 'minutes', 'int'),
    (28, 'w_ace', 'int'),
    (29, 'w_df', 'int'),
    (30, 'w_svpt', 'int'),
    (31, 'w_1stIn', 'int'),
    (32, 'w_1stWon', 'int'),
    (33, 'w_2ndWon', 'int'),
    (34, 'w_SvGms', 'int'),
    (35, 'w_bpSaved', 'int'),
    (36, 'w_bpFaced', 'int'),
    (37, 'l_ace', 'int'),
    (38, 'l_df', 'int'),
    (39, 'l_svpt', 'int'),
    (40, 'l_1stIn', 'int'),
    (41, 'l_1stWon', 'int'),
    (42, 'l_2ndWon', 'int'),
    (43, 'l_SvGms', 'int'),
    (44, 'l_bpSaved', 'int'),
    (45, 'l_bpFaced', 'int'),
    (46, 'winner_rank', 'int'),
    (47, 'winner_rank_points', 'int'),
    (48, 'loser_rank', 'int'),
    (49, 'loser_rank_points', 'int')
) AS t(position, column_name, type)

)
SELECT s.position, s.column_name, t.type, s.n_rows, s.n_null, s.n_distinct FROM s JOIN t USING (column_name) ORDER BY s.position
