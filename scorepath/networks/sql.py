"""The network queries that DuckDB's SQL can state. The tests compare each query with its statement."""

SOCIAL_EDGE_CTES = """
links AS (
    SELECT DISTINCT src, dst FROM social_edges
    WHERE src <> dst AND src IN (SELECT id FROM social_nodes) AND dst IN (SELECT id FROM social_nodes)),
ties AS (SELECT DISTINCT unnest([src, dst]) AS src, unnest([dst, src]) AS dst FROM links)"""

TRANSPORT_EDGE_CTES = """
roads AS (
    SELECT least(src, dst) AS id_a, greatest(src, dst) AS id_b, min(cost) AS cost FROM transport_edges
    WHERE cost > 0 AND src <> dst
      AND src IN (SELECT id FROM transport_nodes) AND dst IN (SELECT id FROM transport_nodes)
    GROUP BY ALL)"""


def _build_components_sql(edges: str) -> str:
    return f"""WITH RECURSIVE {SOCIAL_EDGE_CTES},
reach(id, other) AS (SELECT id, id FROM social_nodes UNION SELECT id, dst FROM reach JOIN {edges} ON other = src),
named AS (
    SELECT a.id, min(a.other) AS component FROM reach a JOIN reach b ON a.id = b.other AND a.other = b.id GROUP BY a.id)
SELECT *, count(*) OVER (PARTITION BY component) AS size FROM named"""


SOCIAL_DEGREES = f"""WITH {SOCIAL_EDGE_CTES}
SELECT id, (SELECT count(*) FROM links WHERE dst = id) AS followers,
       (SELECT count(*) FROM links WHERE src = id) AS following,
       (SELECT count(*) FROM links a JOIN links b ON a.src = b.dst AND a.dst = b.src WHERE a.src = id) AS mutual
FROM social_nodes"""

SOCIAL_COMPONENTS = _build_components_sql("ties")
SOCIAL_STRONG_COMPONENTS = _build_components_sql("links")

SOCIAL_TRIANGLES = f"""WITH {SOCIAL_EDGE_CTES},
corners AS (
    SELECT a.src
    FROM ties a JOIN ties b ON a.dst = b.src AND b.src < b.dst JOIN ties c ON c.src = a.src AND c.dst = b.dst),
counted AS (
    SELECT id, (SELECT count(*) FROM ties WHERE src = id) AS neighbours,
           (SELECT count(*) FROM corners WHERE src = id) AS triangles
    FROM social_nodes)
SELECT *, CASE WHEN neighbours > 1 THEN 2 * triangles / (neighbours * (neighbours - 1)) ELSE 0 END AS clustering
FROM counted"""
