-- Missing heights replaced by their own column's exact median.
WITH kept AS (SELECT * FROM raw_matches WHERE tourney_level IS DISTINCT FROM 'D')
SELECT tourney_id, match_num, winner_id, loser_id,
       CASE WHEN winner_ht IS NULL OR isnan(winner_ht)
            THEN (SELECT median(CASE WHEN NOT isnan(winner_ht) THEN winner_ht END) FROM kept)
            ELSE winner_ht END AS winner_ht,
       CASE WHEN loser_ht IS NULL OR isnan(loser_ht)
            THEN (SELECT median(CASE WHEN NOT isnan(loser_ht) THEN loser_ht END) FROM kept)
            ELSE loser_ht END AS loser_ht
FROM kept
