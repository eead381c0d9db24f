-- Raw columns in stored order with their types.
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
