-- Raw match rows that cleaning drops or cannot read, with the reason and the
-- cleaned columns that have no value.
WITH kept AS (
    SELECT * FROM raw_matches WHERE tourney_level IS DISTINCT FROM 'D'
), cleaned AS (
    SELECT k.tourney_id AS raw_id, k.tourney_date AS raw_date,
           CASE WHEN regexp_full_match(replace(k.tourney_id, '-', ''), '[0-9]+')
                THEN TRY_CAST(replace(k.tourney_id, '-', '') AS BIGINT) END AS tourney_id,
           v.tourney_country, v.tourney_city, k.tourney_name, k.surface, k.draw_size, k.tourney_level,
           CASE WHEN k.tourney_date BETWEEN 10000000 AND 99999999
                THEN CAST(try_strptime(CAST(k.tourney_date AS VARCHAR), '%Y%m%d') AS DATE) END AS tourney_date, k.match_num,
           k.winner_id, wc.country AS winner_country, coalesce(k.winner_seed, 0) AS winner_seed,
           coalesce(k.winner_entry, 'Main Draw') AS winner_entry, k.winner_name, k.winner_hand,
           CASE WHEN k.winner_ht IS NULL OR isnan(k.winner_ht) THEN (SELECT median(CASE WHEN NOT isnan(winner_ht) THEN winner_ht END) FROM kept) ELSE k.winner_ht END AS winner_ht,
           k.loser_id, lc.country AS loser_country, coalesce(k.loser_seed, 0) AS loser_seed,
           coalesce(k.loser_entry, 'Main Draw') AS loser_entry, k.loser_name, k.loser_hand,
           CASE WHEN k.loser_ht IS NULL OR isnan(k.loser_ht) THEN (SELECT median(CASE WHEN NOT isnan(loser_ht) THEN loser_ht END) FROM kept) ELSE k.loser_ht END AS loser_ht,
           k.score, k.best_of, k.round, k.minutes,
           k.w_ace, k.w_df, k.w_svpt, k.w_1stIn, k.w_1stWon, k.w_2ndWon, k.w_SvGms, k.w_bpSaved, k.w_bpFaced,
           k.l_ace, k.l_df, k.l_svpt, k.l_1stIn, k.l_1stWon, k.l_2ndWon, k.l_SvGms, k.l_bpSaved, k.l_bpFaced,
           coalesce(k.winner_rank, 0) AS winner_rank, coalesce(k.winner_rank_points, 0) AS winner_rank_points,
           coalesce(k.loser_rank, 0) AS loser_rank, coalesce(k.loser_rank_points, 0) AS loser_rank_points
    FROM kept k
    LEFT JOIN venue_lookup v ON v.tourney_name = k.tourney_name
    LEFT JOIN ioc_countries wc ON wc.ioc = k.winner_ioc
    LEFT JOIN ioc_countries lc ON lc.ioc = k.loser_ioc
), judged AS (
    SELECT *, list_filter([
               CASE WHEN tourney_id IS NULL THEN 'tourney_id' END, CASE WHEN tourney_country IS NULL THEN 'tourney_country' END,
               CASE WHEN tourney_city IS NULL THEN 'tourney_city' END, CASE WHEN tourney_name IS NULL THEN 'tourney_name' END,
               CASE WHEN surface IS NULL THEN 'surface' END, CASE WHEN draw_size IS NULL THEN 'draw_size' END,
               CASE WHEN tourney_level IS NULL THEN 'tourney_level' END, CASE WHEN tourney_date IS NULL THEN 'tourney_date' END,
               CASE WHEN match_num IS NULL THEN 'match_num' END, CASE WHEN winner_id IS NULL THEN 'winner_id' END,
               CASE WHEN winner_country IS NULL THEN 'winner_country' END, CASE WHEN winner_seed IS NULL THEN 'winner_seed' END,
               CASE WHEN winner_entry IS NULL THEN 'winner_entry' END, CASE WHEN winner_name IS NULL THEN 'winner_name' END,
               CASE WHEN winner_hand IS NULL THEN 'winner_hand' END, CASE WHEN winner_ht IS NULL THEN 'winner_ht' END,
               CASE WHEN loser_id IS NULL THEN 'loser_id' END, CASE WHEN loser_country IS NULL THEN 'loser_country' END,
               CASE WHEN loser_seed IS NULL THEN 'loser_seed' END, CASE WHEN loser_entry IS NULL THEN 'loser_entry' END,
               CASE WHEN loser_name IS NULL THEN 'loser_name' END, CASE WHEN loser_hand IS NULL THEN 'loser_hand' END,
               CASE WHEN loser_ht IS NULL THEN 'loser_ht' END, CASE WHEN score IS NULL THEN 'score' END,
               CASE WHEN best_of IS NULL THEN 'best_of' END, CASE WHEN round IS NULL THEN 'round' END,
               CASE WHEN minutes IS NULL THEN 'minutes' END, CASE WHEN w_ace IS NULL THEN 'w_ace' END,
               CASE WHEN w_df IS NULL THEN 'w_df' END, CASE WHEN w_svpt IS NULL THEN 'w_svpt' END,
               CASE WHEN w_1stIn IS NULL THEN 'w_1stIn' END, CASE WHEN w_1stWon IS NULL THEN 'w_1stWon' END,
               CASE WHEN w_2ndWon IS NULL THEN 'w_2ndWon' END, CASE WHEN w_SvGms IS NULL THEN 'w_SvGms' END,
               CASE WHEN w_bpSaved IS NULL THEN 'w_bpSaved' END, CASE WHEN w_bpFaced IS NULL THEN 'w_bpFaced' END,
               CASE WHEN l_ace IS NULL THEN 'l_ace' END, CASE WHEN l_df IS NULL THEN 'l_df' END,
               CASE WHEN l_svpt IS NULL THEN 'l_svpt' END, CASE WHEN l_1stIn IS NULL THEN 'l_1stIn' END,
               CASE WHEN l_1stWon IS NULL THEN 'l_1stWon' END, CASE WHEN l_2ndWon IS NULL THEN 'l_2ndWon' END,
               CASE WHEN l_SvGms IS NULL THEN 'l_SvGms' END, CASE WHEN l_bpSaved IS NULL THEN 'l_bpSaved' END,
               CASE WHEN l_bpFaced IS NULL THEN 'l_bpFaced' END, CASE WHEN winner_rank IS NULL THEN 'winner_rank' END,
               CASE WHEN winner_rank_points IS NULL THEN 'winner_rank_points' END, CASE WHEN loser_rank IS NULL THEN 'loser_rank' END,
               CASE WHEN loser_rank_points IS NULL THEN 'loser_rank_points' END
           ], lambda c: c IS NOT NULL) AS fault_columns
    FROM cleaned
)
SELECT tourney_id, tourney_date, match_num, winner_id, loser_id, 'team cup' AS reason, CAST([] AS VARCHAR[]) AS fault_columns
FROM raw_matches WHERE tourney_level = 'D'
UNION ALL
SELECT raw_id, raw_date, match_num, winner_id, loser_id,
       CASE WHEN tourney_id IS NULL OR (tourney_date IS NULL AND raw_date IS NOT NULL) THEN 'unreadable' ELSE 'incomplete' END,
       fault_columns
FROM judged WHERE len(fault_columns) > 0
