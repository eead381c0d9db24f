-- Player dimension: one row per player id, the database row first, else the
-- first batch appearance (winners before losers, each in match order).
WITH candidates AS (
    SELECT p.id AS player_id, array_to_string(list_transform(string_split(lower(trim(p.name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS name, trim(p.hand) AS hand, p.height,
           array_to_string(list_transform(string_split(lower(trim(c.name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS country_name, array_to_string(list_transform(string_split(lower(trim(c.region)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS region, 0 AS src, 0 AS role, NULL AS b_tourney_id, NULL AS b_match_num, NULL AS b_winner_id, NULL AS b_loser_id, NULL AS b_tourney_country, NULL AS b_tourney_city, NULL AS b_tourney_name, NULL AS b_surface, NULL AS b_draw_size, NULL AS b_tourney_level, NULL AS b_tourney_date, NULL AS b_winner_country, NULL AS b_winner_seed, NULL AS b_winner_entry, NULL AS b_winner_name, NULL AS b_winner_hand, NULL AS b_winner_ht, NULL AS b_loser_country, NULL AS b_loser_seed, NULL AS b_loser_entry, NULL AS b_loser_name, NULL AS b_loser_hand, NULL AS b_loser_ht, NULL AS b_score, NULL AS b_best_of, NULL AS b_round, NULL AS b_minutes, NULL AS b_w_ace, NULL AS b_w_df, NULL AS b_w_svpt, NULL AS b_w_1stIn, NULL AS b_w_1stWon, NULL AS b_w_2ndWon, NULL AS b_w_SvGms, NULL AS b_w_bpSaved, NULL AS b_w_bpFaced, NULL AS b_l_ace, NULL AS b_l_df, NULL AS b_l_svpt, NULL AS b_l_1stIn, NULL AS b_l_1stWon, NULL AS b_l_2ndWon, NULL AS b_l_SvGms, NULL AS b_l_bpSaved, NULL AS b_l_bpFaced, NULL AS b_winner_rank, NULL AS b_winner_rank_points, NULL AS b_loser_rank, NULL AS b_loser_rank_points
    FROM db_player p LEFT JOIN db_country c ON p.country_fk = c.id
    UNION ALL
    SELECT winner_id, array_to_string(list_transform(string_split(lower(trim(winner_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' '), trim(winner_hand), CAST(trunc(winner_ht) AS INTEGER),
           array_to_string(list_transform(string_split(lower(trim(winner_country)), ' '), lambda w: upper(w[1]) || w[2:]), ' '), NULL, 1, 0, tourney_id AS b_tourney_id, match_num AS b_match_num, winner_id AS b_winner_id, loser_id AS b_loser_id, tourney_country AS b_tourney_country, tourney_city AS b_tourney_city, tourney_name AS b_tourney_name, surface AS b_surface, draw_size AS b_draw_size, tourney_level AS b_tourney_level, tourney_date AS b_tourney_date, winner_country AS b_winner_country, winner_seed AS b_winner_seed, winner_entry AS b_winner_entry, winner_name AS b_winner_name, winner_hand AS b_winner_hand, winner_ht AS b_winner_ht, loser_country AS b_loser_country, loser_seed AS b_loser_seed, loser_entry AS b_loser_entry, loser_name AS b_loser_name, loser_hand AS b_loser_hand, loser_ht AS b_loser_ht, score AS b_score, best_of AS b_best_of, round AS b_round, minutes AS b_minutes, w_ace AS b_w_ace, w_df AS b_w_df, w_svpt AS b_w_svpt, w_1stIn AS b_w_1stIn, w_1stWon AS b_w_1stWon, w_2ndWon AS b_w_2ndWon, w_SvGms AS b_w_SvGms, w_bpSaved AS b_w_bpSaved, w_bpFaced AS b_w_bpFaced, l_ace AS b_l_ace, l_df AS b_l_df, l_svpt AS b_l_svpt, l_1stIn AS b_l_1stIn, l_1stWon AS b_l_1stWon, l_2ndWon AS b_l_2ndWon, l_SvGms AS b_l_SvGms, l_bpSaved AS b_l_bpSaved, l_bpFaced AS b_l_bpFaced, winner_rank AS b_winner_rank, winner_rank_points AS b_winner_rank_points, loser_rank AS b_loser_rank, loser_rank_points AS b_loser_rank_points
    FROM match_batch
    UNION ALL
    SELECT loser_id, array_to_string(list_transform(string_split(lower(trim(loser_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' '), trim(loser_hand), CAST(trunc(loser_ht) AS INTEGER),
           array_to_string(list_transform(string_split(lower(trim(loser_country)), ' '), lambda w: upper(w[1]) || w[2:]), ' '), NULL, 1, 1, tourney_id AS b_tourney_id, match_num AS b_match_num, winner_id AS b_winner_id, loser_id AS b_loser_id, tourney_country AS b_tourney_country, tourney_city AS b_tourney_city, tourney_name AS b_tourney_name, surface AS b_surface, draw_size AS b_draw_size, tourney_level AS b_tourney_level, tourney_date AS b_tourney_date, winner_country AS b_winner_country, winner_seed AS b_winner_seed, winner_entry AS b_winner_entry, winner_name AS b_winner_name, winner_hand AS b_winner_hand, winner_ht AS b_winner_ht, loser_country AS b_loser_country, loser_seed AS b_loser_seed, loser_entry AS b_loser_entry, loser_name AS b_loser_name, loser_hand AS b_loser_hand, loser_ht AS b_loser_ht, score AS b_score, best_of AS b_best_of, round AS b_round, minutes AS b_minutes, w_ace AS b_w_ace, w_df AS b_w_df, w_svpt AS b_w_svpt, w_1stIn AS b_w_1stIn, w_1stWon AS b_w_1stWon, w_2ndWon AS b_w_2ndWon, w_SvGms AS b_w_SvGms, w_bpSaved AS b_w_bpSaved, w_bpFaced AS b_w_bpFaced, l_ace AS b_l_ace, l_df AS b_l_df, l_svpt AS b_l_svpt, l_1stIn AS b_l_1stIn, l_1stWon AS b_l_1stWon, l_2ndWon AS b_l_2ndWon, l_SvGms AS b_l_SvGms, l_bpSaved AS b_l_bpSaved, l_bpFaced AS b_l_bpFaced, winner_rank AS b_winner_rank, winner_rank_points AS b_winner_rank_points, loser_rank AS b_loser_rank, loser_rank_points AS b_loser_rank_points
    FROM match_batch
), picked AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY src, role, b_tourney_id, b_match_num, b_winner_id, b_loser_id, b_tourney_country, b_tourney_city, b_tourney_name, b_surface, b_draw_size, b_tourney_level, b_tourney_date, b_winner_country, b_winner_seed, b_winner_entry, b_winner_name, b_winner_hand, b_winner_ht, b_loser_country, b_loser_seed, b_loser_entry, b_loser_name, b_loser_hand, b_loser_ht, b_score, b_best_of, b_round, b_minutes, b_w_ace, b_w_df, b_w_svpt, b_w_1stIn, b_w_1stWon, b_w_2ndWon, b_w_SvGms, b_w_bpSaved, b_w_bpFaced, b_l_ace, b_l_df, b_l_svpt, b_l_1stIn, b_l_1stWon, b_l_2ndWon, b_l_SvGms, b_l_bpSaved, b_l_bpFaced, b_winner_rank, b_winner_rank_points, b_loser_rank, b_loser_rank_points) AS rn
    FROM candidates WHERE player_id IS NOT NULL AND name IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY player_id, name) AS BIGINT) AS player_tk,
       player_id, name, hand, height, country_name, region
FROM picked WHERE rn = 1
