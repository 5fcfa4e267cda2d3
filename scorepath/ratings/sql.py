"""The rating queries stated plainly in DuckDB's SQL. The tests compare each query with its statement."""

from scorepath.functions.sql import exact_integer_sql


def _build_field_sql(index: int, data_type: str | None = None) -> str:
    return (
        exact_integer_sql(f"f[{index}]", data_type)
        if data_type
        else f"nullif(f[{index}], '')"
    )


PARSED_FILE_LINES_CTES = f"""
split_lines AS (SELECT *, string_split(line, '::') AS f FROM rating_file_lines),
movie_lines AS (
    SELECT line_id, {_build_field_sql(1, "BIGINT")} AS movie_id, {_build_field_sql(2)} AS title, {_build_field_sql(3)} AS genres,
           CASE WHEN len(f) <> 3 THEN 'field_count' WHEN f[1] <> '' AND movie_id IS NULL THEN 'bad_integer'
                WHEN movie_id IS NULL THEN 'missing_id' ELSE 'ok' END AS status
    FROM split_lines WHERE file_name = 'movies.dat'),
user_lines AS (
    SELECT line_id, {_build_field_sql(1, "BIGINT")} AS user_id, {_build_field_sql(2)} AS gender, {_build_field_sql(3, "INTEGER")} AS age,
           {_build_field_sql(4, "INTEGER")} AS occupation, {_build_field_sql(5)} AS zip_code,
           CASE WHEN len(f) <> 5 THEN 'field_count'
                WHEN f[1] <> '' AND user_id IS NULL OR f[3] <> '' AND age IS NULL OR f[4] <> '' AND occupation IS NULL
                    THEN 'bad_integer'
                WHEN user_id IS NULL THEN 'missing_id' ELSE 'ok' END AS status
    FROM split_lines WHERE file_name = 'users.dat'),
rating_lines AS (
    SELECT line_id, {_build_field_sql(1, "BIGINT")} AS user_id, {_build_field_sql(2, "BIGINT")} AS movie_id,
           {_build_field_sql(3, "INTEGER")} AS rating, {_build_field_sql(4, "BIGINT")} AS rated_at,
           CASE WHEN len(f) <> 4 THEN 'field_count'
                WHEN f[1] <> '' AND user_id IS NULL OR f[2] <> '' AND movie_id IS NULL
                    OR f[3] <> '' AND rating IS NULL OR f[4] <> '' AND rated_at IS NULL THEN 'bad_integer'
                WHEN user_id IS NULL OR movie_id IS NULL THEN 'missing_id' ELSE 'ok' END AS status
    FROM split_lines WHERE file_name = 'ratings.dat')"""

RATED_TIME = "CASE WHEN rated_at BETWEEN 0 AND 253402300799 THEN make_timestamp(rated_at * 1000000) END"

FACT_CTES = """
facts AS (SELECT * FROM ratings JOIN movies USING (movie_id) JOIN movie_users USING (user_id)),
genre_facts AS (SELECT *, unnest(string_split(genres, '|')) AS genre FROM facts),
scores AS (
    SELECT movie_id, title, genres, count(*) AS num_reviews, avg(rating) AS avg_rating,
           (count(*) * avg(rating) + 30) / (count(*) + 10) AS bayesian_avg
    FROM facts GROUP BY ALL),
genre_scores AS (SELECT DISTINCT *, unnest(string_split(genres, '|')) AS genre FROM scores),
sides(side, sign) AS (VALUES ('best', -1), ('worst', 1))"""

_SCORE_COLUMNS = "movie_id, title, num_reviews, avg_rating, bayesian_avg"
_RATER_COLUMNS = "user_id, age, gender, occupation, rating"
_IS_COMEDY = "list_contains(string_split(genres, '|'), 'Comedy')"
_GENRE_COUNT = "coalesce(len(string_split(genres, '|')), 0)::INTEGER AS genre_count"
_USER_MEAN = "(SELECT avg(rating) FROM facts WHERE user_id = 1)"


def _build_movie_ranking_sql(direction: str, condition: str = "true") -> str:
    return f"""WITH {FACT_CTES}
SELECT row_number() OVER (ORDER BY round(bayesian_avg, 9) {direction} NULLS LAST, movie_id)::INTEGER AS position,
       {_SCORE_COLUMNS}
FROM scores WHERE {condition} QUALIFY position <= 10"""


RATING_FACTS = f"WITH {FACT_CTES} SELECT movie_id, title, genres, {_GENRE_COUNT}, {_RATER_COLUMNS} FROM facts"

RATINGS_OF_USER = f"""WITH {FACT_CTES}
SELECT movie_id, title, rating, strftime({RATED_TIME}, '%Y-%m-%d %H:%M:%S') AS rated_time, {_USER_MEAN} AS mean_rating
FROM facts WHERE user_id = 1"""

RATINGS_OF_TITLE = f"""WITH {FACT_CTES}
SELECT movie_id, title, genres, {_RATER_COLUMNS} FROM facts WHERE title = 'Velmora Lantern, The (1987)'"""

RATINGS_OF_GENRE = f"WITH {FACT_CTES} SELECT movie_id, title, genres, {_RATER_COLUMNS} FROM facts WHERE {_IS_COMEDY}"

RATINGS_PER_GENRE = (
    f"WITH {FACT_CTES} SELECT movie_id, user_id, rating, genre FROM genre_facts"
)

RATING_TIMES = (
    f"SELECT *, strftime({RATED_TIME}, '%Y-%m-%d %H:%M:%S') AS rated_time FROM ratings"
)

MOVIE_GENRE_LISTS = f"""
SELECT movie_id, to_json(string_split(genres, '|'))::VARCHAR AS genre_list, {_GENRE_COUNT} FROM movies"""

DISTINCT_GENRE_SETS = (
    f"SELECT genres, {_GENRE_COUNT}, count(*) AS movies FROM movies GROUP BY genres"
)

AVAILABLE_GENRES = """
SELECT genre, count(DISTINCT movie_id) AS movies
FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) GROUP BY genre"""

GENRE_EXISTS = f"SELECT count(*) > 0 AS found FROM movies WHERE {_IS_COMEDY}"

USER_EXISTS = "SELECT count(*) > 0 AS found FROM movie_users WHERE user_id = 1"

MOVIE_RATING_STATS = f"WITH {FACT_CTES} SELECT {_SCORE_COLUMNS} FROM scores"

MOVIE_SHRINKAGE = f"""WITH {FACT_CTES}
SELECT movie_id, num_reviews, avg_rating, bayesian_avg, bayesian_avg - avg_rating AS pull FROM scores"""

TOP_MOVIES = f"""WITH {FACT_CTES}
SELECT side,
       row_number() OVER (PARTITION BY side ORDER BY sign * round(bayesian_avg, 9) NULLS LAST, movie_id)::INTEGER
           AS position,
       {_SCORE_COLUMNS}
FROM scores, sides QUALIFY position <= 10"""

BOTTOM_MOVIES = _build_movie_ranking_sql("ASC")
TOP_MOVIES_BY_GENRE = _build_movie_ranking_sql("DESC", _IS_COMEDY)
BOTTOM_MOVIES_BY_GENRE = _build_movie_ranking_sql("ASC", _IS_COMEDY)

TOP_MOVIES_BY_MEAN = f"""WITH {FACT_CTES}
SELECT row_number() OVER (ORDER BY round(avg_rating, 9) DESC NULLS LAST, movie_id)::INTEGER AS position,
       movie_id, title, num_reviews, avg_rating
FROM scores QUALIFY position <= 10"""

GENRE_LEADERBOARDS = f"""WITH {FACT_CTES}
SELECT genre, side,
       row_number() OVER (PARTITION BY genre, side ORDER BY sign * round(bayesian_avg, 9) NULLS LAST, movie_id)::INTEGER
           AS position,
       {_SCORE_COLUMNS}
FROM genre_scores, sides QUALIFY position <= 10"""

MOVIE_RANK_SHIFT = f"""WITH {FACT_CTES}
SELECT movie_id, num_reviews, avg_rating, bayesian_avg,
       row_number() OVER (ORDER BY round(avg_rating, 9) DESC NULLS LAST, movie_id) AS mean_position,
       row_number() OVER (ORDER BY round(bayesian_avg, 9) DESC NULLS LAST, movie_id) AS bayesian_position,
       mean_position - bayesian_position AS shift
FROM scores"""

GENRE_MEAN_RANKING = f"""WITH {FACT_CTES}
SELECT genre, row_number() OVER (ORDER BY round(avg(rating), 9) DESC NULLS LAST, genre)::INTEGER AS position,
       count(*) AS num_ratings, avg(rating) AS avg_rating
FROM genre_facts GROUP BY genre"""

TOP_GENRES = f"SELECT * FROM ({GENRE_MEAN_RANKING}) WHERE position <= 10"

GENRE_RANKING_REQUEST = f"""
WITH requests(request) AS (VALUES ('Comedy'), ('Comedie')), known AS ({AVAILABLE_GENRES})
SELECT request, side AS answer, position, genre, {_SCORE_COLUMNS}
FROM requests JOIN ({GENRE_LEADERBOARDS}) ON genre = request
UNION ALL BY NAME
SELECT request, 'available' AS answer, row_number() OVER (PARTITION BY request ORDER BY genre)::INTEGER AS position,
       genre
FROM requests, known WHERE request NOT IN (SELECT genre FROM known)"""

GENRE_TASTE_BY_DEMOGRAPHIC = f"""WITH {FACT_CTES}
SELECT genre, dimension,
       CASE dimension WHEN 'gender' THEN gender WHEN 'age' THEN age::VARCHAR
            WHEN 'occupation' THEN occupation::VARCHAR END AS segment,
       count(*) AS num_ratings, count(DISTINCT user_id) AS users, avg(rating) AS avg_rating
FROM genre_facts, (VALUES ('gender'), ('age'), ('occupation'), ('all')) AS dimensions(dimension) GROUP BY ALL"""

MONTHLY_GENRE_TREND = f"""WITH {FACT_CTES},
dated AS (SELECT genre, rating, strftime({RATED_TIME}, '%Y-%m') AS month FROM genre_facts)
SELECT genre, month, count(*) AS num_ratings, avg(rating) AS avg_rating,
       sum(sum(rating)) OVER so_far / sum(count(*)) OVER so_far AS running_avg
FROM dated WHERE rating IS NOT NULL AND month IS NOT NULL
GROUP BY genre, month WINDOW so_far AS (PARTITION BY genre ORDER BY month)"""

EXACT_GENRE_AUDIENCE = f"""WITH {FACT_CTES}
SELECT genre, count(*) AS num_ratings, count(DISTINCT user_id) AS audience
FROM (SELECT user_id, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM facts) GROUP BY genre"""

USER_MEAN_RATING = f"WITH {FACT_CTES} SELECT {_USER_MEAN} AS mean_rating"

RECOMMEND_FOR_USER = (
    f"WITH {FACT_CTES} SELECT movie_id, title FROM facts WHERE rating >= {_USER_MEAN}"
)

FIRST_RECOMMENDATIONS = f"""
SELECT row_number() OVER (ORDER BY movie_id)::INTEGER AS position, movie_id, title
FROM (SELECT DISTINCT * FROM ({RECOMMEND_FOR_USER})) QUALIFY position <= 10"""

RECOMMENDATION_REQUEST = f"""WITH {FACT_CTES},
requests AS (
    SELECT request, user_id, (SELECT avg(rating) FROM facts WHERE facts.user_id = movie_users.user_id) AS mean_rating
    FROM (VALUES ('1'), ('2'), ('-5'), ('abc')) AS typed(request)
    LEFT JOIN movie_users ON user_id = try_cast(request AS BIGINT))
SELECT request, row_number() OVER (PARTITION BY request ORDER BY movie_id)::INTEGER AS position, 'ok' AS status,
       mean_rating, movie_id, title
FROM (SELECT DISTINCT request, mean_rating, movie_id, title FROM requests JOIN facts ON rating >= mean_rating)
QUALIFY position <= 10
UNION ALL BY NAME
SELECT request, 0 AS position, CASE WHEN user_id IS NULL THEN 'unknown_user' ELSE 'no_ratings' END AS status
FROM requests WHERE mean_rating IS NULL"""

THRESHOLD_RECOMMENDATIONS_ALL_USERS = f"""WITH {FACT_CTES},
means AS (SELECT user_id, avg(rating) AS mean_rating FROM facts GROUP BY user_id),
answers AS (
    SELECT mean_rating, sum(n)::BIGINT AS facts, count(DISTINCT movie_id) AS movies,
           array_to_string(list_sort(list(DISTINCT movie_id))[:10], ',') AS first_movies
    FROM (SELECT DISTINCT mean_rating FROM means)
    JOIN (SELECT movie_id, rating, count(*) AS n FROM facts GROUP BY ALL) ON rating >= mean_rating GROUP BY ALL)
SELECT user_id, mean_rating, coalesce(answers.facts, 0) AS candidate_facts,
       coalesce(answers.movies, 0) AS candidate_movies, first_movies
FROM movie_users LEFT JOIN means USING (user_id) LEFT JOIN answers USING (mean_rating)"""

GENRE_AFFINITY_RECOMMENDATIONS = f"""WITH {FACT_CTES},
favourites AS (
    SELECT user_id, genre
    FROM (SELECT user_id, rating, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM facts)
    WHERE genre <> '' AND rating IS NOT NULL GROUP BY user_id, genre
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY round((sum(rating) + 30) / (count(*) + 10), 9) DESC, genre) = 1)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(bayesian_avg, 9) DESC, movie_id)::INTEGER AS position,
       genre, movie_id, bayesian_avg
FROM favourites JOIN genre_scores USING (genre) ANTI JOIN facts USING (user_id, movie_id)
WHERE bayesian_avg IS NOT NULL QUALIFY position <= 10"""

SIMILAR_MOVIES = f"""WITH {FACT_CTES},
seen AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience FROM (SELECT DISTINCT user_id, movie_id FROM facts)),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS shared_users,
           count(*) / sqrt(min(a.audience) * min(b.audience)) AS similarity
    FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL HAVING count(*) >= 2)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, other_movie_id)::INTEGER
           AS position,
       other_movie_id, shared_users, similarity
FROM pairs QUALIFY position <= 10"""

RATING_JOIN_AUDIT = """
SELECT CASE WHEN r.user_id IS NULL OR r.movie_id IS NULL THEN 'null_id'
            WHEN m.movie_id IS NULL AND u.user_id IS NULL THEN 'unknown_both'
            WHEN m.movie_id IS NULL THEN 'unknown_movie' WHEN u.user_id IS NULL THEN 'unknown_user'
            ELSE 'joined' END AS outcome,
       count(*) AS num_rows, count(DISTINCT (r.user_id, r.movie_id, rating, rated_at)) AS distinct_rows,
       count(DISTINCT (r.user_id, r.movie_id)) AS distinct_pairs, count(*) FILTER (rating IS NULL) AS null_ratings,
       count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS out_of_range
FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id LEFT JOIN movie_users u ON r.user_id = u.user_id
GROUP BY outcome"""

RATINGS_UPSERT = f"""WITH {PARSED_FILE_LINES_CTES},
offered AS (
    SELECT *, 1 AS is_stored FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    UNION ALL SELECT user_id, movie_id, rating, rated_at, 0 FROM rating_lines WHERE status = 'ok')
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN is_stored = 1 THEN 'kept' WHEN max(is_stored) OVER (PARTITION BY user_id, movie_id) = 1 THEN 'updated'
            ELSE 'inserted' END AS action
FROM offered
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, is_stored DESC, rating DESC NULLS LAST) = 1"""

MOVIE_CATALOG_UPSERT = f"""WITH {PARSED_FILE_LINES_CTES},
delivered AS (
    SELECT * FROM movie_lines WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1)
SELECT d.movie_id, d.title, d.genres,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN d.title IS DISTINCT FROM m.title OR d.genres IS DISTINCT FROM m.genres THEN 'updated'
            ELSE 'unchanged' END AS action
FROM delivered d LEFT JOIN movies m ON d.movie_id = m.movie_id
UNION ALL SELECT *, 'untouched' FROM movies ANTI JOIN delivered USING (movie_id)"""
