-- Missing seeds become 0, entries 'Main Draw', ranks and rank points 0.
SELECT tourney_id, match_num, winner_id, loser_id, coalesce(winner_seed, 0) AS winner_seed,
       coalesce(loser_seed, 0) AS loser_seed, coalesce(winner_entry, 'Main Draw') AS winner_entry,
       coalesce(loser_entry, 'Main Draw') AS loser_entry, coalesce(winner_rank, 0) AS winner_rank,
       coalesce(loser_rank, 0) AS loser_rank, coalesce(winner_rank_points, 0) AS winner_rank_points,
       coalesce(loser_rank_points, 0) AS loser_rank_points
FROM raw_matches
