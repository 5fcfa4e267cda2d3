"""The trip queries stated plainly in DuckDB's SQL. The tests compare each query with its statement."""

from scorepath.functions.sql import decimal_sql, haversine_sql, time_sql

GRAPH_CTES = f"""
typed AS (
    SELECT * REPLACE (
        {time_sql("started_at")} AS started_at, {time_sql("ended_at")} AS ended_at,
        {decimal_sql("start_lat", "90")} AS start_lat, {decimal_sql("start_lng", "180")} AS start_lng,
        {decimal_sql("end_lat", "90")} AS end_lat, {decimal_sql("end_lng", "180")} AS end_lng)
    FROM trips),
ends(id, name, latitude, longitude) AS (
    SELECT start_station_id, start_station_name, start_lat, start_lng FROM typed WHERE start_station_id IS NOT NULL
    UNION ALL SELECT end_station_id, end_station_name, end_lat, end_lng FROM typed WHERE end_station_id IS NOT NULL),
stations AS (
    SELECT * FROM ends WHERE name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY latitude + longitude IS NULL, name, latitude NULLS LAST, longitude NULLS LAST) = 1),
edges AS (
    SELECT ride_id AS id, rideable_type, start_station_id AS src, end_station_id AS dst, started_at, ended_at,
           epoch_ms(started_at) AS started_ms, epoch_ms(ended_at) AS ended_ms, ended_ms - started_ms AS duration_ms,
           started_at >= TIMESTAMP '2021-12-05' AND ended_at <= TIMESTAMP '2021-12-25' AS in_slice
    FROM typed WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL),
named_edges AS (
    SELECT e.*, coalesce(a.name, 'unknown') AS src_name, coalesce(b.name, 'unknown') AS dst_name,
           a.id IS NULL OR b.id IS NULL AS off_graph
    FROM edges e LEFT JOIN stations a ON src = a.id LEFT JOIN stations b ON dst = b.id),
station_pairs AS (
    SELECT a.id, b.id AS other_id, b.name AS other_name,
           {haversine_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS distance_km
    FROM stations a JOIN stations b ON a.id <> b.id)"""

_TRIP_KM = haversine_sql("start_lat", "start_lng", "end_lat", "end_lng")
_MAP_LINE_COLUMNS = "least(src_name, dst_name) AS name_a, greatest(src_name, dst_name) AS name_b, max(id) AS label"


def _top_ten_stations_sql(counts: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY trips DESC, station_id)::INTEGER AS position, station_id, trips
FROM ({counts}) QUALIFY position <= 10"""


TRIP_ORIGINS = """
SELECT start_station_id AS id, start_station_name AS name, start_lat AS latitude, start_lng AS longitude FROM trips"""

NAMED_TRIP_ORIGINS = (
    f"SELECT * FROM ({TRIP_ORIGINS}) WHERE id IS NOT NULL AND name IS NOT NULL"
)

STATION_SIGHTINGS = f"WITH {GRAPH_CTES} SELECT * FROM ends WHERE name IS NOT NULL"

STATION_VERTICES = f"WITH {GRAPH_CTES} SELECT * FROM stations"

TRIP_EDGES = f"WITH {GRAPH_CTES} SELECT id, rideable_type, src, dst, started_ms, ended_ms, duration_ms FROM edges"

TRIP_TIMES = f"""WITH {GRAPH_CTES}
SELECT ride_id, epoch_ms(started_at) AS started_ms, epoch_ms(ended_at) AS ended_ms FROM typed"""

TRIP_DURATIONS = f"WITH {GRAPH_CTES} SELECT src, dst, id, duration_ms FROM edges"

TRIP_GRAPH_SIZES = f"""WITH {GRAPH_CTES}
SELECT (SELECT count(*) FROM stations) AS vertices, count(*) AS edges, count(*) FILTER (src = dst) AS self_loops,
       count(*) FILTER (off_graph) AS edges_off_graph, count(*) FILTER (duration_ms IS NULL) AS untimed_edges
FROM named_edges"""

TIME_SUBGRAPH = f"WITH {GRAPH_CTES} SELECT id, rideable_type, src, dst, started_ms, ended_ms FROM edges WHERE in_slice"

LABELLED_TRIP_EDGES = (
    f"WITH {GRAPH_CTES} SELECT id, src, dst, src_name, dst_name FROM named_edges"
)

TRIPS_BY_STATION_NAME = (
    f"WITH {GRAPH_CTES} SELECT id, src_name, dst_name FROM named_edges"
)

STATION_MAP = (
    f"WITH {GRAPH_CTES} SELECT {_MAP_LINE_COLUMNS} FROM named_edges GROUP BY ALL"
)

STATION_MAP_EXPORT = f"""WITH {GRAPH_CTES}
SELECT scope, {_MAP_LINE_COLUMNS}
FROM named_edges JOIN (VALUES ('all'), ('slice')) AS scopes(scope) ON scope = 'all' OR in_slice GROUP BY ALL"""

STATION_IDENTITY_CONFLICTS = f"""WITH {GRAPH_CTES},
called AS (SELECT DISTINCT id, name FROM ends),
shared AS (
    SELECT a.id, count(DISTINCT b.id) AS others FROM called a JOIN called b ON a.name = b.name AND a.id <> b.id
    GROUP BY a.id)
SELECT id, count(*) AS sightings, count(DISTINCT name) AS names,
       count(DISTINCT (latitude, longitude)) FILTER (latitude + longitude IS NOT NULL) AS positions,
       coalesce(min(others), 0) AS namesakes
FROM ends LEFT JOIN shared USING (id) GROUP BY id HAVING (names, positions, namesakes) <> (1, 1, 0)"""

STATION_ARRIVALS = f"WITH {GRAPH_CTES} SELECT dst AS station_id, count(*) AS trips FROM edges GROUP BY dst"

STATION_DEPARTURES = f"WITH {GRAPH_CTES} SELECT src AS station_id, count(*) AS trips FROM edges GROUP BY src"

STATION_DEGREES = f"""WITH {GRAPH_CTES},
visits(id, other, arrives) AS (SELECT src, dst, false FROM edges UNION ALL SELECT dst, src, true FROM edges)
SELECT id, count(*) FILTER (arrives) AS in_degree, count(*) FILTER (NOT arrives) AS out_degree,
       in_degree - out_degree AS net_inflow, count(DISTINCT other) FILTER (other <> id) AS neighbours
FROM visits GROUP BY id"""

TOP_STATIONS_INCOMING = _top_ten_stations_sql(STATION_ARRIVALS)
TOP_STATIONS_OUTGOING = _top_ten_stations_sql(STATION_DEPARTURES)

DAILY_TOP_STATIONS = f"""WITH {GRAPH_CTES},
visits AS (
    SELECT started_at::DATE AS day, unnest(['incoming', 'outgoing']) AS direction, unnest([dst, src]) AS station_id
    FROM edges WHERE ended_at <= started_at::DATE + 1)
SELECT day, direction,
       row_number() OVER (PARTITION BY day, direction ORDER BY count(*) DESC, station_id)::INTEGER AS position,
       station_id, count(*) AS trips
FROM visits GROUP BY day, direction, station_id QUALIFY position <= 10"""

APPROX_BUSIEST_ROUTES = f"""WITH {GRAPH_CTES}
SELECT src, dst, count(*) AS trips, (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM edges GROUP BY src, dst QUALIFY count(*) * 1000 >= total_trips"""

TRIPS_IN_PROGRESS = f"""WITH {GRAPH_CTES}
SELECT strftime(instant, '%Y-%m-%d %H:%M:%S') AS snapshot_at, count(src) AS trips, count(DISTINCT src) AS origins
FROM generate_series(TIMESTAMP '2021-12-05', TIMESTAMP '2021-12-25', INTERVAL 1 HOUR) AS hours(instant)
LEFT JOIN edges ON started_at <= instant AND instant < ended_at GROUP BY instant"""

TRIP_LENGTHS = f"""WITH {GRAPH_CTES}
SELECT ride_id, start_lat, start_lng, end_lat, end_lng, {_TRIP_KM} AS distance_km FROM typed"""

TRIP_DISTANCES = f"""WITH {GRAPH_CTES}
SELECT ride_id, {_TRIP_KM} AS distance_km, epoch_ms(ended_at) - epoch_ms(started_at) AS duration_ms,
       CASE WHEN duration_ms > 0 THEN distance_km / (duration_ms / 3600000) END AS speed_kmh
FROM typed"""

STATION_DISTANCES = f"""WITH {GRAPH_CTES}
SELECT other_id AS id, other_name AS name, distance_km FROM station_pairs WHERE station_pairs.id = 'JC013'"""

NEAREST_BY_DISTANCE = f"""
SELECT * FROM ({STATION_DISTANCES}) WHERE distance_km IS NOT NULL ORDER BY round(distance_km, 6), id LIMIT 1"""

NEAREST_STATION_BY_DISTANCE = f"""WITH {GRAPH_CTES}
SELECT id, other_id AS nearest_id, distance_km
FROM stations LEFT JOIN (SELECT * FROM station_pairs WHERE distance_km IS NOT NULL) USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(distance_km, 6), other_id) = 1"""

STATIONS_WITHIN_RADIUS = f"""WITH {GRAPH_CTES}
SELECT id AS id_a, other_id AS id_b, distance_km
FROM station_pairs WHERE id < other_id AND round(distance_km, 6) <= 0.5"""

MIN_DURATION_BY_DESTINATION = f"""WITH {GRAPH_CTES}
SELECT dst, min(duration_ms) AS min_duration_ms FROM edges WHERE src = 'JC013' AND dst <> src GROUP BY dst"""

NEAREST_STATION_BY_TIME = f"""WITH {GRAPH_CTES}
SELECT src AS id, dst AS nearest_id, duration_ms FROM edges WHERE src <> dst AND duration_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY src ORDER BY duration_ms, dst) = 1"""

NEAREST_BY_TIME = f"SELECT * FROM ({NEAREST_STATION_BY_TIME}) WHERE id = 'JC013'"

ROUTE_DURATIONS = f"""WITH {GRAPH_CTES}
SELECT src, dst, count(*) AS trips, count(duration_ms) AS timed_trips, min(duration_ms) AS min_duration_ms,
       median(duration_ms) AS median_duration_ms
FROM edges WHERE src <> dst GROUP BY src, dst"""

TRIP_GRAPH_REPORT = f"""
SELECT 'slice' AS question, 1 AS position, NULL::VARCHAR AS station_id, count(*)::DOUBLE AS value FROM ({TIME_SUBGRAPH})
UNION ALL SELECT 'top_incoming', * FROM ({TOP_STATIONS_INCOMING})
UNION ALL SELECT 'top_outgoing', * FROM ({TOP_STATIONS_OUTGOING})
UNION ALL SELECT 'nearest_distance', 1, id, distance_km FROM ({NEAREST_BY_DISTANCE})
UNION ALL SELECT 'nearest_time', 1, nearest_id, duration_ms FROM ({NEAREST_BY_TIME})"""

STATION_REBALANCING = f"""WITH {GRAPH_CTES},
events(station_id, time, change) AS (
    SELECT src, started_at, -1 FROM edges UNION ALL SELECT dst, ended_at, 1 FROM edges),
balances AS (
    SELECT *, time::DATE AS day, sum(change) OVER (PARTITION BY station_id, day ORDER BY time) AS balance
    FROM events WHERE time IS NOT NULL)
SELECT station_id, day, count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
       least(min(balance), 0)::BIGINT AS lowest_balance, -lowest_balance AS bikes_needed
FROM balances GROUP BY station_id, day"""

DROPPED_TRIP_RECOVERY = f"""WITH {GRAPH_CTES},
dropped AS (SELECT DISTINCT * FROM typed WHERE start_station_id IS NULL OR end_station_id IS NULL),
open_ends(ride_id, side, lat, lng) AS (
    SELECT ride_id, 'src', start_lat, start_lng FROM dropped WHERE start_station_id IS NULL
    UNION ALL SELECT ride_id, 'dst', end_lat, end_lng FROM dropped WHERE end_station_id IS NULL),
matches AS (
    SELECT ride_id, side, id, {haversine_sql("lat", "lng", "latitude", "longitude")} AS km
    FROM open_ends, stations WHERE round(km, 6) <= 0.5
    QUALIFY row_number() OVER (PARTITION BY ride_id, side ORDER BY round(km, 6), id) = 1)
SELECT d.ride_id, coalesce(start_station_id, a.id) AS src, coalesce(end_station_id, b.id) AS dst, a.km AS src_km,
       b.km AS dst_km, src IS NOT NULL AND dst IS NOT NULL AS recovered
FROM dropped d LEFT JOIN matches a ON d.ride_id = a.ride_id AND a.side = 'src'
LEFT JOIN matches b ON d.ride_id = b.ride_id AND b.side = 'dst'"""
