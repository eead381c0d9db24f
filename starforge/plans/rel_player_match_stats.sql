-- A winner row (id 2m-1) and a loser row (id 2m) per numbered batch match m.
WITH numbered AS (
        SELECT *, CAST(row_number() OVER (ORDER BY "tourney_id", "match_num", "winner_id", "loser_id", "tourney_country", "tourney_city", "tourney_name", "surface", "draw_size", "tourney_level", "tourney_date", "winner_country", "winner_seed", "winner_entry", "winner_name", "winner_hand", "winner_ht", "loser_country", "loser_seed", "loser_entry", "loser_name", "loser_hand", "loser_ht", "score", "best_of", "round", "minutes", "w_ace", "w_df", "w_svpt", "w_1stIn", "w_1stWon", "w_2ndWon", "w_SvGms", "w_bpSaved", "w_bpFaced", "l_ace", "l_df", "l_svpt", "l_1stIn", "l_1stWon", "l_2ndWon", "l_SvGms", "l_bpSaved", "l_bpFaced", "winner_rank", "winner_rank_points", "loser_rank", "loser_rank_points") AS BIGINT) AS match_id FROM match_batch
    )
SELECT 2 * match_id - 1 AS id, match_id AS match_fk, winner_id AS player_fk, 1 AS is_winner, CASE WHEN isfinite(try_cast(trim(CAST(winner_seed AS VARCHAR)) AS DOUBLE)) AND try_cast(trim(CAST(winner_seed AS VARCHAR)) AS DOUBLE) = trunc(try_cast(trim(CAST(winner_seed AS VARCHAR)) AS DOUBLE)) THEN CAST(CAST(try_cast(trim(CAST(winner_seed AS VARCHAR)) AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE trim(CAST(winner_seed AS VARCHAR)) END AS seed, winner_entry AS entry, CAST(trunc(winner_rank) AS INTEGER) AS rank, CAST(trunc(winner_rank_points) AS INTEGER) AS rank_points, CAST(trunc(w_ace) AS INTEGER) AS ace, CAST(trunc(w_df) AS INTEGER) AS double_fault, CAST(trunc(w_svpt) AS INTEGER) AS service_points, CAST(trunc(w_1stIn) AS INTEGER) AS first_in, CAST(trunc(w_1stWon) AS INTEGER) AS first_won, CAST(trunc(w_2ndWon) AS INTEGER) AS second_won, CAST(trunc(w_SvGms) AS INTEGER) AS service_games, CAST(trunc(w_bpSaved) AS INTEGER) AS break_points_saved, CAST(trunc(w_bpFaced) AS INTEGER) AS break_points_faced
FROM numbered
UNION ALL
SELECT 2 * match_id AS id, match_id AS match_fk, loser_id AS player_fk, 0 AS is_winner, CASE WHEN isfinite(try_cast(trim(CAST(loser_seed AS VARCHAR)) AS DOUBLE)) AND try_cast(trim(CAST(loser_seed AS VARCHAR)) AS DOUBLE) = trunc(try_cast(trim(CAST(loser_seed AS VARCHAR)) AS DOUBLE)) THEN CAST(CAST(try_cast(trim(CAST(loser_seed AS VARCHAR)) AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE trim(CAST(loser_seed AS VARCHAR)) END AS seed, loser_entry AS entry, CAST(trunc(loser_rank) AS INTEGER) AS rank, CAST(trunc(loser_rank_points) AS INTEGER) AS rank_points, CAST(trunc(l_ace) AS INTEGER) AS ace, CAST(trunc(l_df) AS INTEGER) AS double_fault, CAST(trunc(l_svpt) AS INTEGER) AS service_points, CAST(trunc(l_1stIn) AS INTEGER) AS first_in, CAST(trunc(l_1stWon) AS INTEGER) AS first_won, CAST(trunc(l_2ndWon) AS INTEGER) AS second_won, CAST(trunc(l_SvGms) AS INTEGER) AS service_games, CAST(trunc(l_bpSaved) AS INTEGER) AS break_points_saved, CAST(trunc(l_bpFaced) AS INTEGER) AS break_points_faced
FROM numbered
