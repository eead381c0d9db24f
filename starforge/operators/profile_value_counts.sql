-- Frequency of every present value per raw column, as text.
SELECT column_name, value, n FROM (
    SELECT 1 AS position, 'tourney_id' AS column_name, CAST("tourney_id" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "tourney_id" IS NOT NULL GROUP BY "tourney_id"
UNION ALL
    SELECT 2 AS position, 'tourney_name' AS column_name, CAST("tourney_name" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "tourney_name" IS NOT NULL GROUP BY "tourney_name"
UNION ALL
    SELECT 3 AS position, 'surface' AS column_name, CAST("surface" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "surface" IS NOT NULL GROUP BY "surface"
UNION ALL
    SELECT 4 AS position, 'draw_size' AS column_name, CAST("draw_size" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "draw_size" IS NOT NULL GROUP BY "draw_size"
UNION ALL
    SELECT 5 AS position, 'tourney_level' AS column_name, CAST("tourney_level" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "tourney_level" IS NOT NULL GROUP BY "tourney_level"
UNION ALL
    SELECT 6 AS position, 'tourney_date' AS column_name, CAST("tourney_date" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "tourney_date" IS NOT NULL GROUP BY "tourney_date"
UNION ALL
    SELECT 7 AS position, 'match_num' AS column_name, CAST("match_num" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "match_num" IS NOT NULL GROUP BY "match_num"
UNION ALL
    SELECT 8 AS position, 'winner_id' AS column_name, CAST("winner_id" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "winner_id" IS NOT NULL GROUP BY "winner_id"
UNION ALL
    SELECT 9 AS position, 'winner_seed' AS column_name, CAST("winner_seed" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "winner_seed" IS NOT NULL GROUP BY "winner_seed"
UNION ALL
    SELECT 10 AS position, 'winner_entry' AS column_name, CAST("winner_entry" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "winner_entry" IS NOT NULL GROUP BY "winner_entry"
UNION ALL
    SELECT 11 AS position, 'winner_name' AS column_name, CAST("winner_name" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "winner_name" IS NOT NULL GROUP BY "winner_name"
UNION ALL
    SELECT 12 AS position, 'winner_hand' AS column_name, CAST("winner_hand" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "winner_hand" IS NOT NULL GROUP BY "winner_hand"
UNION ALL
    SELECT 13 AS position, 'winner_ht' AS column_name, CAST("winner_ht" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "winner_ht" IS NOT NULL AND NOT isnan("winner_ht") GROUP BY "winner_ht"
UNION ALL
    SELECT 14 AS position, 'winner_ioc' AS column_name, CAST("winner_ioc" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "winner_ioc" IS NOT NULL GROUP BY "winner_ioc"
UNION ALL
    SELECT 15 AS position, 'winner_age' AS column_name, CAST("winner_age" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "winner_age" IS NOT NULL AND NOT isnan("winner_age") GROUP BY "winner_age"
UNION ALL
    SELECT 16 AS position, 'loser_id' AS column_name, CAST("loser_id" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "loser_id" IS NOT NULL GROUP BY "loser_id"
UNION ALL
    SELECT 17 AS position, 'loser_seed' AS column_name, CAST("loser_seed" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "loser_seed" IS NOT NULL GROUP BY "loser_seed"
UNION ALL
    SELECT 18 AS position, 'loser_entry' AS column_name, CAST("loser_entry" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "loser_entry" IS NOT NULL GROUP BY "loser_entry"
UNION ALL
    SELECT 19 AS position, 'loser_name' AS column_name, CAST("loser_name" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "loser_name" IS NOT NULL GROUP BY "loser_name"
UNION ALL
    SELECT 20 AS position, 'loser_hand' AS column_name, CAST("loser_hand" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "loser_hand" IS NOT NULL GROUP BY "loser_hand"
UNION ALL
    SELECT 21 AS position, 'loser_ht' AS column_name, CAST("loser_ht" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "loser_ht" IS NOT NULL AND NOT isnan("loser_ht") GROUP BY "loser_ht"
UNION ALL
    SELECT 22 AS position, 'loser_ioc' AS column_name, CAST("loser_ioc" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "loser_ioc" IS NOT NULL GROUP BY "loser_ioc"
UNION ALL
    SELECT 23 AS position, 'loser_age' AS column_name, CAST("loser_age" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "loser_age" IS NOT NULL AND NOT isnan("loser_age") GROUP BY "loser_age"
UNION ALL
    SELECT 24 AS position, 'score' AS column_name, CAST("score" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "score" IS NOT NULL GROUP BY "score"
UNION ALL
    SELECT 25 AS position, 'best_of' AS column_name, CAST("best_of" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "best_of" IS NOT NULL GROUP BY "best_of"
UNION ALL
    SELECT 26 AS position, 'round' AS column_name, CAST("round" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "round" IS NOT NULL GROUP BY "round"
UNION ALL
    SELECT 27 AS position, 'minutes' AS column_name, CAST("minutes" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "minutes" IS NOT NULL GROUP BY "minutes"
UNION ALL
    SELECT 28 AS position, 'w_ace' AS column_name, CAST("w_ace" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "w_ace" IS NOT NULL GROUP BY "w_ace"
UNION ALL
    SELECT 29 AS position, 'w_df' AS column_name, CAST("w_df" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "w_df" IS NOT NULL GROUP BY "w_df"
UNION ALL
    SELECT 30 AS position, 'w_svpt' AS column_name, CAST("w_svpt" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "w_svpt" IS NOT NULL GROUP BY "w_svpt"
UNION ALL
    SELECT 31 AS position, 'w_1stIn' AS column_name, CAST("w_1stIn" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "w_1stIn" IS NOT NULL GROUP BY "w_1stIn"
UNION ALL
    SELECT 32 AS position, 'w_1stWon' AS column_name, CAST("w_1stWon" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "w_1stWon" IS NOT NULL GROUP BY "w_1stWon"
UNION ALL
    SELECT 33 AS position, 'w_2ndWon' AS column_name, CAST("w_2ndWon" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "w_2ndWon" IS NOT NULL GROUP BY "w_2ndWon"
UNION ALL
    SELECT 34 AS position, 'w_SvGms' AS column_name, CAST("w_SvGms" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "w_SvGms" IS NOT NULL GROUP BY "w_SvGms"
UNION ALL
    SELECT 35 AS position, 'w_bpSaved' AS column_name, CAST("w_bpSaved" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "w_bpSaved" IS NOT NULL GROUP BY "w_bpSaved"
UNION ALL
    SELECT 36 AS position, 'w_bpFaced' AS column_name, CAST("w_bpFaced" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "w_bpFaced" IS NOT NULL GROUP BY "w_bpFaced"
UNION ALL
    SELECT 37 AS position, 'l_ace' AS column_name, CAST("l_ace" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "l_ace" IS NOT NULL GROUP BY "l_ace"
UNION ALL
    SELECT 38 AS position, 'l_df' AS column_name, CAST("l_df" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "l_df" IS NOT NULL GROUP BY "l_df"
UNION ALL
    SELECT 39 AS position, 'l_svpt' AS column_name, CAST("l_svpt" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "l_svpt" IS NOT NULL GROUP BY "l_svpt"
UNION ALL
    SELECT 40 AS position, 'l_1stIn' AS column_name, CAST("l_1stIn" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "l_1stIn" IS NOT NULL GROUP BY "l_1stIn"
UNION ALL
    SELECT 41 AS position, 'l_1stWon' AS column_name, CAST("l_1stWon" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "l_1stWon" IS NOT NULL GROUP BY "l_1stWon"
UNION ALL
    SELECT 42 AS position, 'l_2ndWon' AS column_name, CAST("l_2ndWon" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "l_2ndWon" IS NOT NULL GROUP BY "l_2ndWon"
UNION ALL
    SELECT 43 AS position, 'l_SvGms' AS column_name, CAST("l_SvGms" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "l_SvGms" IS NOT NULL GROUP BY "l_SvGms"
UNION ALL
    SELECT 44 AS position, 'l_bpSaved' AS column_name, CAST("l_bpSaved" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "l_bpSaved" IS NOT NULL GROUP BY "l_bpSaved"
UNION ALL
    SELECT 45 AS position, 'l_bpFaced' AS column_name, CAST("l_bpFaced" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "l_bpFaced" IS NOT NULL GROUP BY "l_bpFaced"
UNION ALL
    SELECT 46 AS position, 'winner_rank' AS column_name, CAST("winner_rank" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "winner_rank" IS NOT NULL GROUP BY "winner_rank"
UNION ALL
    SELECT 47 AS position, 'winner_rank_points' AS column_name, CAST("winner_rank_points" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "winner_rank_points" IS NOT NULL GROUP BY "winner_rank_points"
UNION ALL
    SELECT 48 AS position, 'loser_rank' AS column_name, CAST("loser_rank" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "loser_rank" IS NOT NULL GROUP BY "loser_rank"
UNION ALL
    SELECT 49 AS position, 'loser_rank_points' AS column_name, CAST("loser_rank_points" AS VARCHAR) AS value, count(*) AS n FROM raw_matches WHERE "loser_rank_points" IS NOT NULL GROUP BY "loser_rank_points"
)
ORDER BY position, n DESC, value
