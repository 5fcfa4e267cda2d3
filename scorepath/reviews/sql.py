"""The review queries stated plainly in DuckDB's SQL. The tests compare each query with its statement."""

from scorepath.sources.schemas import REVIEW_SCHEMA

_REVIEW_TEXT_PATTERN = r"""'(?s)"review": "(.*?)"\}'"""
_QUOTE_RECOMMEND_SQL = (
    r"""regexp_replace(line, '"recommend": ([^",]+),', '"recommend":"\1",', 'g')"""
)
_REVIEW_TYPES = " || ".join(
    f"json_type(doc, '$.reviews[*].{name}')" for name in REVIEW_SCHEMA.names
)
_REVIEW_FIELDS = ", ".join(
    f"entry ->> '{name}' AS {name}" for name in REVIEW_SCHEMA.names
)

LINES_WITH_DOUBLE_QUOTES = (
    """SELECT line_id, replace(line, '''', '"') AS line FROM review_lines"""
)

LINES_WITH_REQUOTED_TEXTS = f"""
SELECT line_id,
       string_agg(concat(outside, '"review": "' || replace(inside, '"', '''') || '"}}'), '' ORDER BY piece) AS line
FROM (
    SELECT line_id, unnest(around) AS outside, generate_subscripts(around, 1) AS piece,
           unnest(regexp_extract_all(line, {_REVIEW_TEXT_PATTERN}, 1)) AS inside
    FROM (SELECT *, string_split_regex(line, {_REVIEW_TEXT_PATTERN}) AS around FROM ({LINES_WITH_DOUBLE_QUOTES})))
GROUP BY line_id"""

LINES_WITH_QUOTED_VERDICTS = (
    f"SELECT line_id, {_QUOTE_RECOMMEND_SQL} AS line FROM ({LINES_WITH_DOUBLE_QUOTES})"
)

LINES_WITH_ESCAPED_BACKSLASHES = (
    r"SELECT line_id, replace(line, '\', '\\') AS line FROM review_lines"
)

REPAIRED_LINES = (
    f"SELECT line_id, {_QUOTE_RECOMMEND_SQL} AS line FROM ({LINES_WITH_REQUOTED_TEXTS})"
)

REVIEW_CTES = rf"""
documents AS (SELECT line_id, try_cast(replace(line, '\', '\\') AS JSON) AS doc FROM ({REPAIRED_LINES})),
records AS (
    SELECT line_id, doc ->> 'user_id' AS user_id, doc ->> 'user_url' AS user_url,
           json_extract(doc, '$.reviews[*]') AS entries, json_type(doc, '$.reviews') = 'ARRAY' AS has_list
    FROM documents
    WHERE json_type(doc) = 'OBJECT' AND coalesce(json_type(doc, '$.reviews'), 'NULL') IN ('ARRAY', 'NULL')
      AND list_has_all(['OBJECT'], json_type(doc, '$.reviews[*]'))
      AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, ['$.user_id', '$.user_url']) || {_REVIEW_TYPES})),
reviews AS (
    SELECT line_id, position::INTEGER AS position, user_id, {_REVIEW_FIELDS}
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position FROM records))"""

REVIEW_RECORDS_FLATTEN = f"""WITH {REVIEW_CTES}
SELECT line_id, position, user_id, item_id, recommend, posted, last_edited, helpful, funny, review FROM reviews"""

REVIEWED_ITEM_RANKING = f"""WITH {REVIEW_CTES},
counts AS (
    SELECT item_id, count(*) AS reviews, count(*) FILTER (recommend = 'True') AS recommended
    FROM reviews WHERE item_id IS NOT NULL AND recommend IN ('True', 'False') GROUP BY item_id),
shares AS (
    SELECT *, (recommended + 10 * (sum(recommended) OVER () / sum(reviews) OVER ())) / (reviews + 10) AS bayesian_share
    FROM counts)
SELECT item_id, row_number() OVER (ORDER BY round(bayesian_share, 9) DESC, item_id) AS position, reviews, recommended,
       bayesian_share
FROM shares"""

REVIEW_OVERLAP_PROFILE = f"""WITH {REVIEW_CTES},
pairs AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS items, count(*) OVER (PARTITION BY item_id) AS users
    FROM (SELECT DISTINCT user_id, item_id FROM reviews WHERE user_id IS NOT NULL AND item_id IS NOT NULL)),
ends(side, degree, shares) AS (
    SELECT 'user', count(*), max(users) > 1 FROM pairs GROUP BY user_id
    UNION ALL SELECT 'item', count(*), max(items) > 1 FROM pairs GROUP BY item_id)
SELECT side, degree, count(*) AS members, count(*) FILTER (shares) AS overlapping FROM ends GROUP BY ALL"""

CO_RECOMMENDED_ITEMS = f"""WITH {REVIEW_CTES},
liked AS (SELECT DISTINCT user_id, item_id FROM reviews WHERE recommend = 'True')
SELECT a.item_id, row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id)::INTEGER AS position,
       b.item_id AS other_item_id, count(*) AS shared_users
FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id QUALIFY position <= 10"""

USER_GAME_SUGGESTIONS = f"""WITH {REVIEW_CTES},
liked AS (SELECT DISTINCT user_id, item_id FROM reviews WHERE recommend = 'True' AND user_id || item_id IS NOT NULL),
together AS (
    SELECT a.item_id AS own, b.item_id, count(*) AS users FROM liked a JOIN liked b USING (user_id) GROUP BY ALL),
scores AS (
    SELECT user_id, together.item_id, sum(users)::BIGINT AS score FROM liked JOIN together ON liked.item_id = own
    GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INTEGER AS position,
       item_id, score
FROM scores ANTI JOIN reviews USING (user_id, item_id) QUALIFY position <= 10"""

MOST_HELPFUL_REVIEWS = rf"""WITH {REVIEW_CTES},
voted AS (
    SELECT * RENAME (position AS place), string_split(replace(helpful, ',', ''), ' ') AS words,
           try_cast(words[1] AS BIGINT) AS useful_votes, try_cast(words[3] AS BIGINT) AS total_votes
    FROM reviews WHERE user_id IS NOT NULL AND item_id IS NOT NULL
      AND regexp_replace(helpful, '\b(\d{{1,3}}(,\d{{3}})+|\d+)\b', '0', 'g') = '0 of 0 readers call this useful'),
firsts AS (
    SELECT *, (-useful_votes, total_votes, line_id, place) AS merit
    FROM voted WHERE useful_votes BETWEEN 1 AND total_votes
    QUALIFY row_number() OVER (PARTITION BY item_id, user_id ORDER BY merit) = 1)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY merit)::INTEGER AS position, line_id, user_id,
       useful_votes, total_votes, recommend, review
FROM firsts QUALIFY position <= 10"""
