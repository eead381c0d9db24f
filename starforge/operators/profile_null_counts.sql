-- Missing values per raw column (NULL, or NaN in a double column).
SELECT 'tourney_id' AS column_name, count(*) FILTER (WHERE NOT ("tourney_id" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'tourney_name' AS column_name, count(*) FILTER (WHERE NOT ("tourney_name" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'surface' AS column_name, count(*) FILTER (WHERE NOT ("surface" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'draw_size' AS column_name, count(*) FILTER (WHERE NOT ("draw_size" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'tourney_level' AS column_name, count(*) FILTER (WHERE NOT ("tourney_level" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'tourney_date' AS column_name, count(*) FILTER (WHERE NOT ("tourney_date" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'match_num' AS column_name, count(*) FILTER (WHERE NOT ("match_num" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'winner_id' AS column_name, count(*) FILTER (WHERE NOT ("winner_id" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'winner_seed' AS column_name, count(*) FILTER (WHERE NOT ("winner_seed" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'winner_entry' AS column_name, count(*) FILTER (WHERE NOT ("winner_entry" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'winner_name' AS column_name, count(*) FILTER (WHERE NOT ("winner_name" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'winner_hand' AS column_name, count(*) FILTER (WHERE NOT ("winner_hand" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'winner_ht' AS column_name, count(*) FILTER (WHERE NOT ("winner_ht" IS NOT NULL AND NOT isnan("winner_ht"))) AS n_null FROM raw_matches
UNION ALL
SELECT 'winner_ioc' AS column_name, count(*) FILTER (WHERE NOT ("winner_ioc" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'winner_age' AS column_name, count(*) FILTER (WHERE NOT ("winner_age" IS NOT NULL AND NOT isnan("winner_age"))) AS n_null FROM raw_matches
UNION ALL
SELECT 'loser_id' AS column_name, count(*) FILTER (WHERE NOT ("loser_id" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'loser_seed' AS column_name, count(*) FILTER (WHERE NOT ("loser_seed" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'loser_entry' AS column_name, count(*) FILTER (WHERE NOT ("loser_entry" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'loser_name' AS column_name, count(*) FILTER (WHERE NOT ("loser_name" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'loser_hand' AS column_name, count(*) FILTER (WHERE NOT ("loser_hand" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'loser_ht' AS column_name, count(*) FILTER (WHERE NOT ("loser_ht" IS NOT NULL AND NOT isnan("loser_ht"))) AS n_null FROM raw_matches
UNION ALL
SELECT 'loser_ioc' AS column_name, count(*) FILTER (WHERE NOT ("loser_ioc" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'loser_age' AS column_name, count(*) FILTER (WHERE NOT ("loser_age" IS NOT NULL AND NOT isnan("loser_age"))) AS n_null FROM raw_matches
UNION ALL
SELECT 'score' AS column_name, count(*) FILTER (WHERE NOT ("score" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'best_of' AS column_name, count(*) FILTER (WHERE NOT ("best_of" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'round' AS column_name, count(*) FILTER (WHERE NOT ("round" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'minutes' AS column_name, count(*) FILTER (WHERE NOT ("minutes" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'w_ace' AS column_name, count(*) FILTER (WHERE NOT ("w_ace" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'w_df' AS column_name, count(*) FILTER (WHERE NOT ("w_df" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'w_svpt' AS column_name, count(*) FILTER (WHERE NOT ("w_svpt" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'w_1stIn' AS column_name, count(*) FILTER (WHERE NOT ("w_1stIn" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'w_1stWon' AS column_name, count(*) FILTER (WHERE NOT ("w_1stWon" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'w_2ndWon' AS column_name, count(*) FILTER (WHERE NOT ("w_2ndWon" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'w_SvGms' AS column_name, count(*) FILTER (WHERE NOT ("w_SvGms" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'w_bpSaved' AS column_name, count(*) FILTER (WHERE NOT ("w_bpSaved" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'w_bpFaced' AS column_name, count(*) FILTER (WHERE NOT ("w_bpFaced" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'l_ace' AS column_name, count(*) FILTER (WHERE NOT ("l_ace" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'l_df' AS column_name, count(*) FILTER (WHERE NOT ("l_df" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'l_svpt' AS column_name, count(*) FILTER (WHERE NOT ("l_svpt" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'l_1stIn' AS column_name, count(*) FILTER (WHERE NOT ("l_1stIn" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'l_1stWon' AS column_name, count(*) FILTER (WHERE NOT ("l_1stWon" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'l_2ndWon' AS column_name, count(*) FILTER (WHERE NOT ("l_2ndWon" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'l_SvGms' AS column_name, count(*) FILTER (WHERE NOT ("l_SvGms" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'l_bpSaved' AS column_name, count(*) FILTER (WHERE NOT ("l_bpSaved" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'l_bpFaced' AS column_name, count(*) FILTER (WHERE NOT ("l_bpFaced" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'winner_rank' AS column_name, count(*) FILTER (WHERE NOT ("winner_rank" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'winner_rank_points' AS column_name, count(*) FILTER (WHERE NOT ("winner_rank_points" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'loser_rank' AS column_name, count(*) FILTER (WHERE NOT ("loser_rank" IS NOT NULL)) AS n_null FROM raw_matches
UNION ALL
SELECT 'loser_rank_points' AS column_name, count(*) FILTER (WHERE NOT ("loser_rank_points" IS NOT NULL)) AS n_null FROM raw_matches
