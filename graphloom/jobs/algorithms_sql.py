"""Reference SQL (DuckDB dialect) for the graph algorithm jobs, as keyed recursive queries."""

from graphloom.jobs.graph_sql import over_bill_records


def _recursive(sql: str) -> str:
    return sql.replace("WITH b AS", "WITH RECURSIVE b AS", 1)


# Breadth-first hops from the busiest sponsor's nodes over undirected graph edges.
HOP_DISTANCE_FROM_PERSON_SQL = _recursive(over_bill_records(""",
adj AS (SELECT DISTINCT src AS a, dst AS b FROM edges WHERE src <> dst
        UNION SELECT DISTINCT dst, src FROM edges WHERE src <> dst),
p AS (SELECT key_value AS k FROM spon WHERE key_value IS NOT NULL GROUP BY key_value
      ORDER BY count(DISTINCT bill_id) DESC, key_value LIMIT 1),
bfs(id, hops) USING KEY (id) AS (
  SELECT node_id, 0 FROM vert WHERE key_value = (SELECT k FROM p)
  UNION
  SELECT DISTINCT adj.b, bfs.hops + 1 FROM bfs JOIN adj ON adj.a = bfs.id
  WHERE adj.b NOT IN (SELECT id FROM recurring.bfs)
)
SELECT v.node_id, v.key_value AS name, v.node_type AS label, CAST(bfs.hops AS INT) AS hops
FROM bfs JOIN vert v ON v.node_id = bfs.id"""))

# Smallest person key reachable through shared bills, by label propagation.
COSPONSOR_COMPONENTS_SQL = _recursive(over_bill_records(""",
links AS (SELECT DISTINCT key_value AS person_key, bill_id FROM
          (SELECT key_value, bill_id FROM spon UNION ALL SELECT key_value, bill_id FROM cos)
          WHERE key_value IS NOT NULL),
step AS (SELECT DISTINCT l1.person_key AS a, l2.person_key AS b FROM links l1 JOIN links l2 ON l1.bill_id = l2.bill_id),
comp(m, label) USING KEY (m) AS (
  SELECT DISTINCT person_key, person_key FROM links
  UNION
  SELECT s.b, min(c.label) FROM comp c JOIN step s ON s.a = c.m
  GROUP BY s.b
  HAVING min(c.label) < (SELECT r.label FROM recurring.comp r WHERE r.m = s.b)
)
SELECT m AS person_key, label AS component, count(*) OVER (PARTITION BY label) AS component_size FROM comp"""))
