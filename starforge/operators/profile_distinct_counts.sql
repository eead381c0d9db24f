-- Exact distinct present values per raw column.
SELECT 'tourney_id' AS column_name, count(DISTINCT "tourney_id") FILTER (WHERE "tourney_id" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'tourney_name' AS column_name, count(DISTINCT "tourney_name") FILTER (WHERE "tourney_name" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'surface' AS column_name, count(DISTINCT "surface") FILTER (WHERE "surface" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'draw_size' AS column_name, count(DISTINCT "draw_size") FILTER (WHERE "draw_size" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'tourney_level' AS column_name, count(DISTINCT "tourney_level") FILTER (WHERE "tourney_level" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'tourney_date' AS column_name, count(DISTINCT "tourney_date") FILTER (WHERE "tourney_date" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'match_num' AS column_name, count(DISTINCT "match_num") FILTER (WHERE "match_num" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'winner_id' AS column_name, count(DISTINCT "winner_id") FILTER (WHERE "winner_id" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'winner_seed' AS column_name, count(DISTINCT "winner_seed") FILTER (WHERE "winner_seed" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'winner_entry' AS column_name, count(DISTINCT "winner_entry") FILTER (WHERE "winner_entry" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'winner_name' AS column_name, count(DISTINCT "winner_name") FILTER (WHERE "winner_name" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'winner_hand' AS column_name, count(DISTINCT "winner_hand") FILTER (WHERE "winner_hand" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'winner_ht' AS column_name, count(DISTINCT "winner_ht") FILTER (WHERE "winner_ht" IS NOT NULL AND NOT isnan("winner_ht")) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'winner_ioc' AS column_name, count(DISTINCT "winner_ioc") FILTER (WHERE "winner_ioc" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'winner_age' AS column_name, count(DISTINCT "winner_age") FILTER (WHERE "winner_age" IS NOT NULL AND NOT isnan("winner_age")) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'loser_id' AS column_name, count(DISTINCT "loser_id") FILTER (WHERE "loser_id" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'loser_seed' AS column_name, count(DISTINCT "loser_seed") FILTER (WHERE "loser_seed" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'loser_entry' AS column_name, count(DISTINCT "loser_entry") FILTER (WHERE "loser_entry" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'loser_name' AS column_name, count(DISTINCT "loser_name") FILTER (WHERE "loser_name" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'loser_hand' AS column_name, count(DISTINCT "loser_hand") FILTER (WHERE "loser_hand" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'loser_ht' AS column_name, count(DISTINCT "loser_ht") FILTER (WHERE "loser_ht" IS NOT NULL AND NOT isnan("loser_ht")) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'loser_ioc' AS column_name, count(DISTINCT "loser_ioc") FILTER (WHERE "loser_ioc" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'loser_age' AS column_name, count(DISTINCT "loser_age") FILTER (WHERE "loser_age" IS NOT NULL AND NOT isnan("loser_age")) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'score' AS column_name, count(DISTINCT "score") FILTER (WHERE "score" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'best_of' AS column_name, count(DISTINCT "best_of") FILTER (WHERE "best_of" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'round' AS column_name, count(DISTINCT "round") FILTER (WHERE "round" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'minutes' AS column_name, count(DISTINCT "minutes") FILTER (WHERE "minutes" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'w_ace' AS column_name, count(DISTINCT "w_ace") FILTER (WHERE "w_ace" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'w_df' AS column_name, count(DISTINCT "w_df") FILTER (WHERE "w_df" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'w_svpt' AS column_name, count(DISTINCT "w_svpt") FILTER (WHERE "w_svpt" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'w_1stIn' AS column_name, count(DISTINCT "w_1stIn") FILTER (WHERE "w_1stIn" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'w_1stWon' AS column_name, count(DISTINCT "w_1stWon") FILTER (WHERE "w_1stWon" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'w_2ndWon' AS column_name, count(DISTINCT "w_2ndWon") FILTER (WHERE "w_2ndWon" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'w_SvGms' AS column_name, count(DISTINCT "w_SvGms") FILTER (WHERE "w_SvGms" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'w_bpSaved' AS column_name, count(DISTINCT "w_bpSaved") FILTER (WHERE "w_bpSaved" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'w_bpFaced' AS column_name, count(DISTINCT "w_bpFaced") FILTER (WHERE "w_bpFaced" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'l_ace' AS column_name, count(DISTINCT "l_ace") FILTER (WHERE "l_ace" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'l_df' AS column_name, count(DISTINCT "l_df") FILTER (WHERE "l_df" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'l_svpt' AS column_name, count(DISTINCT "l_svpt") FILTER (WHERE "l_svpt" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'l_1stIn' AS column_name, count(DISTINCT "l_1stIn") FILTER (WHERE "l_1stIn" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'l_1stWon' AS column_name, count(DISTINCT "l_1stWon") FILTER (WHERE "l_1stWon" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'l_2ndWon' AS column_name, count(DISTINCT "l_2ndWon") FILTER (WHERE "l_2ndWon" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'l_SvGms' AS column_name, count(DISTINCT "l_SvGms") FILTER (WHERE "l_SvGms" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'l_bpSaved' AS column_name, count(DISTINCT "l_bpSaved") FILTER (WHERE "l_bpSaved" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'l_bpFaced' AS column_name, count(DISTINCT "l_bpFaced") FILTER (WHERE "l_bpFaced" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'winner_rank' AS column_name, count(DISTINCT "winner_rank") FILTER (WHERE "winner_rank" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'winner_rank_points' AS column_name, count(DISTINCT "winner_rank_points") FILTER (WHERE "winner_rank_points" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'loser_rank' AS column_name, count(DISTINCT "loser_rank") FILTER (WHERE "loser_rank" IS NOT NULL) AS n_distinct FROM raw_matches
UNION ALL
SELECT 'loser_rank_points' AS column_name, count(DISTINCT "loser_rank_points") FILTER (WHERE "loser_rank_points" IS NOT NULL) AS n_distinct FROM raw_matches
