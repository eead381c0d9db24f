-- Raw rows without the ages, keeping only rows with no missing value.
SELECT "tourney_id", "tourney_name", "surface", "draw_size", "tourney_level", "tourney_date", "match_num", "winner_id", "winner_seed", "winner_entry", "winner_name", "winner_hand", "winner_ht", "winner_ioc", "loser_id", "loser_seed", "loser_entry", "loser_name", "loser_hand", "loser_ht", "loser_ioc", "score", "best_of", "round", "minutes", "w_ace", "w_df", "w_svpt", "w_1stIn", "w_1stWon", "w_2ndWon", "w_SvGms", "w_bpSaved", "w_bpFaced", "l_ace", "l_df", "l_svpt", "l_1stIn", "l_1stWon", "l_2ndWon", "l_SvGms", "l_bpSaved", "l_bpFaced", "winner_rank", "winner_rank_points", "loser_rank", "loser_rank_points"
FROM raw_matches
WHERE "tourney_id" IS NOT NULL AND "tourney_name" IS NOT NULL AND "surface" IS NOT NULL AND "draw_size" IS NOT NULL AND "tourney_level" IS NOT NULL AND "tourney_date" IS NOT NULL AND "match_num" IS NOT NULL AND "winner_id" IS NOT NULL AND "winner_seed" IS NOT NULL AND "winner_entry" IS NOT NULL AND "winner_name" IS NOT NULL AND "winner_hand" IS NOT NULL AND "winner_ht" IS NOT NULL AND NOT isnan("winner_ht") AND "winner_ioc" IS NOT NULL AND "loser_id" IS NOT NULL AND "loser_seed" IS NOT NULL AND "loser_entry" IS NOT NULL AND "loser_name" IS NOT NULL AND "loser_hand" IS NOT NULL AND "loser_ht" IS NOT NULL AND NOT isnan("loser_ht") AND "loser_ioc" IS NOT NULL AND "score" IS NOT NULL AND "best_of" IS NOT NULL AND "round" IS NOT NULL AND "minutes" IS NOT NULL AND "w_ace" IS NOT NULL AND "w_df" IS NOT NULL AND "w_svpt" IS NOT NULL AND "w_1stIn" IS NOT NULL AND "w_1stWon" IS NOT NULL AND "w_2ndWon" IS NOT NULL AND "w_SvGms" IS NOT NULL AND "w_bpSaved" IS NOT NULL AND "w_bpFaced" IS NOT NULL AND "l_ace" IS NOT NULL AND "l_df" IS NOT NULL AND "l_svpt" IS NOT NULL AND "l_1stIn" IS NOT NULL AND "l_1stWon" IS NOT NULL AND "l_2ndWon" IS NOT NULL AND "l_SvGms" IS NOT NULL AND "l_bpSaved" IS NOT NULL AND "l_bpFaced" IS NOT NULL AND "winner_rank" IS NOT NULL AND "winner_rank_points" IS NOT NULL AND "loser_rank" IS NOT NULL AND "loser_rank_points" IS NOT NULL
