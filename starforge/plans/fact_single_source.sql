-- Fact rows of the single-source star: stats rows whose every key is found by
-- inner lookups on stored values, numbered in (date, tournament, match, player) order.
WITH dim_player AS (
    SELECT CAST(row_number() OVER (ORDER BY player_id NULLS FIRST, name NULLS FIRST, hand NULLS FIRST, height NULLS FIRST,
                                            country_name NULLS FIRST, region NULLS FIRST) AS BIGINT) AS player_tk, *
    FROM (SELECT DISTINCT p.id AS player_id, p.name, p.hand, p.height, c.name AS country_name, c.region
          FROM db_player p LEFT JOIN db_country c ON p.country_fk = c.id)
), dim_tournament AS (
    SELECT CAST(row_number() OVER (ORDER BY tournament_id NULLS FIRST, name NULLS FIRST, surface NULLS FIRST,
                                            draw_size NULLS FIRST, level NULLS FIRST, city NULLS FIRST,
                                            country_name NULLS FIRST, region NULLS FIRST) AS BIGINT) AS tournament_tk, *
    FROM (SELECT DISTINCT t.id AS tournament_id, t.name, t.surface, t.draw_size, t.level, t.city,
                          c.name AS country_name, c.region
          FROM db_tournament t LEFT JOIN db_country c ON t.country_fk = c.id)
), dim_country AS (
    SELECT CAST(row_number() OVER (ORDER BY name NULLS FIRST, country_id NULLS FIRST, population NULLS FIRST,
                                            region NULLS FIRST) AS BIGINT) AS country_tk, *
    FROM (SELECT DISTINCT id AS country_id, name, population, region FROM db_country)
), dim_date AS (
    SELECT CAST(row_number() OVER (ORDER BY date) AS BIGINT) AS date_tk, date,
           CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
           CAST(quarter(date) AS INTEGER) AS quarter, CAST(year(date) AS INTEGER) AS year
    FROM (SELECT DISTINCT start_date AS date FROM db_tournament WHERE start_date IS NOT NULL)
), dim_match_info AS (
    SELECT CAST(row_number() OVER (ORDER BY round NULLS FIRST, best_of NULLS FIRST, score NULLS FIRST,
                                            seed NULLS FIRST, entry NULLS FIRST, rank NULLS FIRST) AS BIGINT) AS match_info_tk,
           score, best_of, round, seed, entry, rank
    FROM (SELECT DISTINCT m.score, m.best_of, m.round, s.seed, s.entry, s.rank
          FROM db_player_match_stats s JOIN db_match m ON s.match_fk = m.id)
), keyed AS (
    SELECT d.date_tk, p.player_tk, o.player_tk AS opponent_player_tk, t.tournament_tk, c.country_tk, mi.match_info_tk,
           s.is_winner, m.match_num, s.ace, s.double_fault, s.service_points, s.first_in, s.first_won, s.second_won,
           s.service_games, s.break_points_saved, s.break_points_faced, s.rank_points, m.minutes
    FROM db_player_match_stats s
    JOIN db_match m ON s.match_fk = m.id
    JOIN db_tournament tt ON m.tournament_fk = tt.id
    JOIN db_player pp ON s.player_fk = pp.id
    LEFT JOIN db_country cc ON pp.country_fk = cc.id
    JOIN dim_player p ON p.player_id = s.player_fk
    JOIN dim_player o ON o.player_id = CASE WHEN s.player_fk = m.winner_fk THEN m.loser_fk ELSE m.winner_fk END
    JOIN dim_tournament t ON t.tournament_id = tt.id
    JOIN dim_country c ON c.country_id = cc.id
    JOIN dim_date d ON d.date = tt.start_date
    JOIN dim_match_info mi ON coalesce(mi.score, '') = coalesce(m.score, '') AND coalesce(mi.best_of, -1) = coalesce(m.best_of, -1)
 AND coalesce(mi.round, '') = coalesce(m.round, '') AND coalesce(mi.seed, '') = coalesce(s.seed, '')
 AND coalesce(mi.entry, '') = coalesce(s.entry, '') AND coalesce(mi.rank, -1) = coalesce(s.rank, -1)
), fact_player_match AS (
    SELECT CAST(row_number() OVER (ORDER BY date_tk NULLS FIRST, tournament_tk NULLS FIRST, match_num NULLS FIRST, player_tk NULLS FIRST, opponent_player_tk NULLS FIRST, country_tk NULLS FIRST, match_info_tk NULLS FIRST, is_winner NULLS FIRST, ace NULLS FIRST, double_fault NULLS FIRST, service_points NULLS FIRST, first_in NULLS FIRST, first_won NULLS FIRST, second_won NULLS FIRST, service_games NULLS FIRST, break_points_saved NULLS FIRST, break_points_faced NULLS FIRST, rank_points NULLS FIRST, minutes NULLS FIRST) AS BIGINT) AS fact_player_match_tk, *
    FROM keyed
)
SELECT * FROM fact_player_match
