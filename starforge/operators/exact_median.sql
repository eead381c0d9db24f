-- Exact median height of winners and of losers over the rows left by the level filter.
WITH kept AS (SELECT * FROM raw_matches WHERE tourney_level IS DISTINCT FROM 'D')
SELECT 'winner' AS side, median(CASE WHEN NOT isnan(winner_ht) THEN winner_ht END) AS median_ht FROM kept
UNION ALL
SELECT 'loser', median(CASE WHEN NOT isnan(loser_ht) THEN loser_ht END) FROM kept
