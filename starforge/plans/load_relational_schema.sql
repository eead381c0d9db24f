-- Row counts of the five relational tables.
SELECT 'country' AS table_name, count(*) AS rows FROM (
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
)
UNION ALL SELECT 'tournament', count(*) FROM (SELECT DISTINCT tourney_id, tourney_name, surface, draw_size, tourney_level, tourney_date, tourney_city, tourney_country FROM match_batch)
UNION ALL SELECT 'player', count(DISTINCT id) FROM (SELECT winner_id AS id FROM match_batch UNION ALL SELECT loser_id FROM match_batch)
UNION ALL SELECT 'match', count(*) FROM match_batch
UNION ALL SELECT 'player_match_stats', 2 * count(*) FROM match_batch
