"""The match queries stated plainly in DuckDB's SQL. The tests compare each query with its statement."""

from scorepath.functions.sql import decimal_sql, time_sql, truncated_int_sql

_NUMERIC_PARSERS = {
    "game_size": truncated_int_sql,
    "team_size": truncated_int_sql,
    "player_assists": truncated_int_sql,
    "player_knockdowns": truncated_int_sql,
    "player_dist_ride": decimal_sql,
    "player_dist_walk": decimal_sql,
    "player_dmg": truncated_int_sql,
    "player_kills": truncated_int_sql,
    "player_survive_time": decimal_sql,
    "team_placement": truncated_int_sql,
}

SCORED_ROWS_CTES = f"""
typed_rows AS (
    SELECT match_id, team_id, player_name, {time_sql("match_date")} AS match_date,
           {", ".join(f"{parse(name)} AS {name}" for name, parse in _NUMERIC_PARSERS.items())}
    FROM match_stats),
scored AS (
    SELECT *, 1010 - 10 * team_placement::BIGINT AS placement_score,
           placement_score + 50 * player_assists::BIGINT + 100 * player_kills::BIGINT + player_dmg AS match_score,
           player_name <> '' OR player_dist_walk > 0 AS active, match_date::DATE AS day
    FROM typed_rows),
players AS (
    SELECT player_name, count(*) AS games, avg(player_kills) AS mean_kills, count(match_score) AS scored_games,
           sum(match_score)::BIGINT AS total_score, count(DISTINCT [player_kills]) AS kill_pairs
    FROM scored GROUP BY player_name)"""

MATCH_NUMBERS = f"WITH {SCORED_ROWS_CTES} SELECT match_id, player_name, {', '.join(_NUMERIC_PARSERS)} FROM scored"

PLACEMENT_SCORES = f"WITH {SCORED_ROWS_CTES} SELECT match_id, player_name, team_placement, placement_score FROM scored"

MATCH_SCORES = (
    f"WITH {SCORED_ROWS_CTES} SELECT match_id, player_name, match_score FROM scored"
)

MATCH_ROW_SCORES = f"""WITH {SCORED_ROWS_CTES}
SELECT match_id, player_name, player_kills, player_assists, player_dmg, team_placement, placement_score, match_score
FROM scored"""

ACTIVE_MATCH_ROWS = f"""WITH {SCORED_ROWS_CTES}
SELECT match_id, team_id, player_name, player_dist_walk FROM scored WHERE active"""

ACTIVE_MATCH_SCORES = f"""WITH {SCORED_ROWS_CTES}
SELECT match_id, player_name, player_kills, match_score FROM scored WHERE active"""

DISTINCT_PLAYER_KILLS = (
    f"WITH {SCORED_ROWS_CTES} SELECT DISTINCT player_name, player_kills FROM scored"
)

MEAN_KILLS_PER_PLAYER = (
    f"WITH {SCORED_ROWS_CTES} SELECT player_name, mean_kills, games FROM players"
)

FREQUENT_PLAYERS = (
    f"WITH {SCORED_ROWS_CTES} SELECT player_name, games FROM players WHERE games >= 4"
)

PLAYER_TOTAL_SCORE = (
    f"WITH {SCORED_ROWS_CTES} SELECT player_name, total_score FROM players"
)

PLAYER_SCORE_RANKING = f"""WITH {SCORED_ROWS_CTES}
SELECT player_name, games, scored_games, total_score,
       CASE WHEN total_score IS NOT NULL THEN rank() OVER (ORDER BY total_score DESC NULLS LAST) END AS score_rank
FROM players"""

TOP_PLAYERS = f"""WITH {SCORED_ROWS_CTES}
SELECT row_number() OVER (ORDER BY round(mean_kills, 9) DESC NULLS LAST, player_name NULLS LAST)::INTEGER AS position,
       player_name, mean_kills, games, kill_pairs
FROM players QUALIFY position <= 10"""

KILL_OVERVIEW = f"""WITH {SCORED_ROWS_CTES}
SELECT count(*) AS games, avg(player_kills) AS mean_kills,
       (SELECT count(DISTINCT (player_name, player_kills)) FROM scored) AS kill_pairs,
       (SELECT max(mean_kills) FROM players) AS best_mean_kills
FROM scored"""

QUALIFIED_LEADERBOARDS = f"""WITH {SCORED_ROWS_CTES},
entries AS (
    SELECT board, player_name, count(*) AS games, avg(player_kills) AS mean_kills
    FROM scored JOIN (VALUES ('all', NULL), ('solo', 1), ('duo', 2), ('squad', 4)) AS boards(board, size)
        ON board = 'all' OR team_size = size
    WHERE active GROUP BY ALL)
SELECT board,
       row_number() OVER (PARTITION BY board ORDER BY round(mean_kills, 9) DESC, player_name NULLS LAST)::INTEGER
           AS position,
       player_name, games, mean_kills
FROM entries WHERE games >= 4 AND mean_kills IS NOT NULL QUALIFY position <= 10"""

TEAM_MATCH_RESULTS = f"""WITH {SCORED_ROWS_CTES},
teams AS (
    SELECT match_id, team_id, count(*) AS players, min(team_placement) AS placement, sum(player_kills)::BIGINT AS kills,
           sum(match_score)::BIGINT AS team_score
    FROM scored WHERE match_id IS NOT NULL AND team_id IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN team_score IS NOT NULL
               THEN rank() OVER (PARTITION BY match_id ORDER BY team_score DESC NULLS LAST)::INTEGER END AS score_rank
FROM teams"""

PLAYER_RECENT_FORM = f"""WITH {SCORED_ROWS_CTES}
SELECT DISTINCT player_name, day, count(*) OVER (PARTITION BY player_name, day) AS games,
       count(*) OVER week AS week_games, avg(player_kills) OVER week AS week_mean_kills
FROM scored WHERE day IS NOT NULL
WINDOW week AS (PARTITION BY player_name ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)"""

EXACT_ACTIVE_PLAYERS = f"""WITH {SCORED_ROWS_CTES},
named AS (SELECT day, player_name FROM scored WHERE player_name <> '')
SELECT d.day, count(*) FILTER (n.day = d.day) AS games,
       count(DISTINCT player_name) FILTER (n.day = d.day) AS daily_players,
       count(DISTINCT player_name) AS weekly_players
FROM (SELECT DISTINCT day FROM named) d JOIN named n ON n.day BETWEEN d.day - 6 AND d.day GROUP BY d.day"""
