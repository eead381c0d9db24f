-- One row per player from the first appearance: winners in match order, then losers.
WITH country AS (
    WITH numbered AS (
        SELECT *, CAST(row_number() OVER (ORDER BY "tourney_id", "match_num", "winner_id", "loser_id", "tourney_country", "tourney_city", "tourney_name", "surface", "draw_size", "tourney_level", "tourney_date", "winner_country", "winner_seed", "winner_entry", "winner_name", "winner_hand", "winner_ht", "loser_country", "loser_seed", "loser_entry", "loser_name", "loser_hand", "loser_ht", "score", "best_of", "round", "minutes", "w_ace", "w_df", "w_svpt", "w_1stIn", "w_1stWon", "w_2ndWon", "w_SvGms", "w_bpSaved", "w_bpFaced", "l_ace", "l_df", "l_svpt", "l_1stIn", "l_1stWon", "l_2ndWon", "l_SvGms", "l_bpSaved", "l_bpFaced", "winner_rank", "winner_rank_points", "loser_rank", "loser_rank_points") AS BIGINT) AS match_id FROM match_batch
    ), stacked AS (
        SELECT tourney_country AS name, 0 AS col, match_id FROM numbered
        UNION ALL SELECT winner_country, 1, match_id FROM numbered
        UNION ALL SELECT loser_country, 2, match_id FROM numbered
    ), firsts AS (
        SELECT name, min(col * 1000000000000 + match_id) AS pos FROM stacked WHERE name IS NOT NULL GROUP BY name
    )
    SELECT CAST(row_number() OVER (ORDER BY pos) AS BIGINT) AS id, f.name,
           CAST(coalesce(cs.population, 0) AS BIGINT) AS population, coalesce(cs.region, 'Unknown') AS region
    FROM firsts f LEFT JOIN country_stats cs ON cs.name = trim(f.name)
), numbered AS (
        SELECT *, CAST(row_number() OVER (ORDER BY "tourney_id", "match_num", "winner_id", "loser_id", "tourney_country", "tourney_city", "tourney_name", "surface", "draw_size", "tourney_level", "tourney_date", "winner_country", "winner_seed", "winner_entry", "winner_name", "winner_hand", "winner_ht", "loser_country", "loser_seed", "loser_entry", "loser_name", "loser_hand", "loser_ht", "score", "best_of", "round", "minutes", "w_ace", "w_df", "w_svpt", "w_1stIn", "w_1stWon", "w_2ndWon", "w_SvGms", "w_bpSaved", "w_bpFaced", "l_ace", "l_df", "l_svpt", "l_1stIn", "l_1stWon", "l_2ndWon", "l_SvGms", "l_bpSaved", "l_bpFaced", "winner_rank", "winner_rank_points", "loser_rank", "loser_rank_points") AS BIGINT) AS match_id FROM match_batch
    ), candidates AS (
    SELECT winner_id AS id, winner_name AS name, winner_hand AS hand, CAST(trunc(winner_ht) AS INTEGER) AS height,
           winner_country AS country, 0 AS role, match_id FROM numbered
    UNION ALL
    SELECT loser_id, loser_name, loser_hand, CAST(trunc(loser_ht) AS INTEGER), loser_country, 1, match_id FROM numbered
), firsts AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY role, match_id) AS rn FROM candidates WHERE id IS NOT NULL
)
SELECT f.id, f.name, f.hand, f.height, c.id AS country_fk
FROM firsts f LEFT JOIN country c ON c.name = f.country
WHERE f.rn = 1
