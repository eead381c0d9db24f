-- Rows repeating an earlier identical row, in the raw file and in its cleaned rows.
WITH clean AS (
    WITH kept AS (
        SELECT * FROM raw_matches WHERE tourney_level IS DISTINCT FROM 'D'
    ), cleaned AS (
        SELECT CAST(replace(k.tourney_id, '-', '') AS BIGINT) AS tourney_id,
               v.tourney_country, v.tourney_city, k.tourney_name, k.surface, k.draw_size, k.tourney_level,
               CAST(strptime(CAST(k.tourney_date AS VARCHAR), '%Y%m%d') AS DATE) AS tourney_date, k.match_num,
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
    )
    SELECT * FROM cleaned WHERE COLUMNS(*) IS NOT NULL
)
SELECT 'raw' AS stage, (SELECT count(*) FROM raw_matches) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_matches)) AS n_duplicates
UNION ALL
SELECT 'clean', (SELECT count(*) FROM clean) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean))
