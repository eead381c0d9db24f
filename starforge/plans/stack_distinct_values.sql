-- Distinct non-null country names of the batch's three country columns.
SELECT tourney_country AS name FROM match_batch WHERE tourney_country IS NOT NULL
UNION SELECT winner_country FROM match_batch WHERE winner_country IS NOT NULL
UNION SELECT loser_country FROM match_batch WHERE loser_country IS NOT NULL
