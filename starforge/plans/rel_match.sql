-- One row per batch row, numbered 1..n in match order.
WITH numbered AS (
        SELECT *, CAST(row_number() OVER (ORDER BY "tourney_id", "match_num", "winner_id", "loser_id", "tourney_country", "tourney_city", "tourney_name", "surface", "draw_size", "tourney_level", "tourney_date", "winner_country", "winner_seed", "winner_entry", "winner_name", "winner_hand", "winner_ht", "loser_country", "loser_seed", "loser_entry", "loser_name", "loser_hand", "loser_ht", "score", "best_of", "round", "minutes", "w_ace", "w_df", "w_svpt", "w_1stIn", "w_1stWon", "w_2ndWon", "w_SvGms", "w_bpSaved", "w_bpFaced", "l_ace", "l_df", "l_svpt", "l_1stIn", "l_1stWon", "l_2ndWon", "l_SvGms", "l_bpSaved", "l_bpFaced", "winner_rank", "winner_rank_points", "loser_rank", "loser_rank_points") AS BIGINT) AS match_id FROM match_batch
    )
SELECT match_id AS id, tourney_id AS tournament_fk, match_num, score, best_of, round,
       CAST(trunc(minutes) AS INTEGER) AS minutes, winner_id AS winner_fk, loser_id AS loser_fk
FROM numbered
