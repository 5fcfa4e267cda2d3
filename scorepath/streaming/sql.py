"""DuckDB reference queries that the tests compare with each streaming job's output once all input is processed."""

from scorepath.matches.sql import SCORED_ROWS_CTES
from scorepath.ratings.sql import FACT_CTES, MOVIE_RATING_STATS, RATED_TIME
from scorepath.reviews.sql import REVIEW_CTES
from scorepath.trips.sql import GRAPH_CTES

STREAM_MOVIE_SCORES = MOVIE_RATING_STATS

STREAM_TRENDING_MOVIES = f"""WITH {FACT_CTES}
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, movie_id)::INTEGER AS position,
       movie_id, count(*) AS num_ratings, avg(rating) AS avg_rating
FROM (SELECT *, date_trunc('week', {RATED_TIME})::DATE AS week_start FROM facts)
WHERE week_start IS NOT NULL GROUP BY week_start, movie_id QUALIFY position <= 10"""

STREAM_TRIP_EDGES = f"""WITH {GRAPH_CTES}
SELECT DISTINCT id, src, dst, started_ms, ended_ms, started_at::DATE AS start_day FROM edges"""

STREAM_STATION_TRAFFIC = f"""WITH {GRAPH_CTES},
moves(station_id, time, departs) AS (
    SELECT src, started_at, true FROM edges UNION ALL SELECT dst, ended_at, false FROM edges)
SELECT station_id, strftime(time, '%Y-%m-%d %H:00:00') AS hour_start, count(*) FILTER (departs) AS departures,
       count(*) FILTER (NOT departs) AS arrivals
FROM moves WHERE time IS NOT NULL GROUP BY ALL"""

STREAM_STATION_UPSERT = f"""WITH {GRAPH_CTES}
SELECT * FROM stations JOIN (SELECT id, count(name) AS sightings FROM ends GROUP BY id) USING (id)"""

STREAM_PLAYER_SCORES = f"WITH {SCORED_ROWS_CTES} SELECT player_name, games, mean_kills, total_score FROM players"

STREAM_PLAYER_SESSIONS = f"""WITH {SCORED_ROWS_CTES},
marked AS (
    SELECT *,
           match_date - lag(match_date) OVER (PARTITION BY player_name ORDER BY match_date) > INTERVAL 30 MINUTE
               AS opens
    FROM scored WHERE player_name <> '' AND match_date IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY player_name ORDER BY match_date) AS run FROM marked)
SELECT player_name, epoch_ms(min(match_date)) AS first_ms, epoch_ms(max(match_date)) AS last_ms, count(*) AS games,
       coalesce(sum(player_kills), 0)::BIGINT AS kills
FROM numbered GROUP BY player_name, run"""

STREAM_REVIEW_REPAIR = f"""WITH {REVIEW_CTES}
SELECT item_id, count(*) AS reviews, count(*) FILTER (recommend = 'True') AS recommended,
       count(*) FILTER (recommend = 'False') AS not_recommended
FROM reviews GROUP BY item_id"""
