-- A winner row and a loser row per batch row, side columns renamed.
SELECT tourney_id, match_num, 'winner' AS role, winner_id AS player_id, loser_id AS opponent_id, 1 AS is_winner,
       winner_name AS name, winner_hand AS hand, winner_ht AS ht, winner_country AS country, winner_seed AS seed,
       winner_entry AS entry, winner_rank AS rank, winner_rank_points AS rank_points,
       w_ace AS ace, w_df AS double_fault, w_svpt AS service_points, w_1stIn AS first_in, w_1stWon AS first_won,
       w_2ndWon AS second_won, w_SvGms AS service_games, w_bpSaved AS break_points_saved, w_bpFaced AS break_points_faced
FROM match_batch
UNION ALL
SELECT tourney_id, match_num, 'loser', loser_id, winner_id, 0, loser_name, loser_hand, loser_ht, loser_country,
       loser_seed, loser_entry, loser_rank, loser_rank_points, l_ace, l_df, l_svpt, l_1stIn, l_1stWon, l_2ndWon,
       l_SvGms, l_bpSaved, l_bpFaced
FROM match_batch
