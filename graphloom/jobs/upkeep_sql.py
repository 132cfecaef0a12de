"""Reference SQL (DuckDB dialect) for loading a bill graph and keeping it right."""

from graphloom.jobs.analytics_sql import NODE_DICTIONARY_EXTEND_SQL
from graphloom.jobs.graph_sql import BILL_GRAPH_BUILD_SQL, BILL_GRAPH_TYPED_SQL, BILL_VERTICES_CURRENT_SQL, BILL_VERTICES_SQL, INSTANT_EXPR
from graphloom.jobs.io_sql import BILL_JSON_INGEST_SQL


def _over(records: str, sql: str) -> str:
    """``sql`` with another table of records in place of ``bill_records``."""
    return sql.replace("FROM bill_records", f"FROM {records}")


_ACCEPTED = f"accepted AS MATERIALIZED (SELECT * EXCLUDE line_id FROM ({BILL_JSON_INGEST_SQL}))"

BILL_FEED_TO_STORE_SQL = f"""
WITH {_ACCEPTED},
ids AS MATERIALIZED ({_over("accepted", NODE_DICTIONARY_EXTEND_SQL)}),
named AS ({_over("accepted", BILL_GRAPH_BUILD_SQL)})
SELECT s.node_id AS src, src_name, src_label, d.node_id AS dst, dst_name, dst_label, relationship
FROM named JOIN ids s ON s.key_value = src_name AND s.node_type = src_label
     JOIN ids d ON d.key_value = dst_name AND d.node_type = dst_label
"""

# All white space of Unicode; RE2's \s is ASCII only.
_SPACE = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _folded(key: str) -> str:
    return f"nullif(trim(regexp_replace(lower({key}), '{_SPACE}', ' ', 'g')), '')"


_IDENTITIES = f"""seen AS MATERIALIZED (
  SELECT sponsor.name || ' ' || sponsor.state AS person_key, bill_id, 'sponsor_of' AS role,
         CASE WHEN {_folded('sponsor.thomas_id')} IS NOT NULL THEN sponsor.thomas_id END AS thomas_id FROM bill_records
  UNION SELECT c.name || ' ' || c.state, bill_id, 'cosponsor_of', NULL FROM bill_records b, unnest(b.cosponsors) AS t(c)),
persons AS MATERIALIZED (SELECT DISTINCT person_key, {_folded('person_key')} AS folded FROM seen WHERE person_key IS NOT NULL),
link AS MATERIALIZED (
  SELECT a.person_key AS one, b.person_key AS other FROM persons a JOIN persons b ON a.folded IS NOT DISTINCT FROM b.folded
  UNION SELECT a.person_key, b.person_key FROM (SELECT DISTINCT person_key, thomas_id FROM seen) a
  JOIN (SELECT DISTINCT person_key, thomas_id FROM seen) b USING (thomas_id)
  WHERE a.person_key IS NOT NULL AND b.person_key IS NOT NULL),
reach AS (SELECT one, other FROM link UNION SELECT r.one, l.other FROM reach r JOIN link l ON l.one = r.other),
person AS MATERIALIZED (SELECT one AS person_key, min(other) AS person FROM reach GROUP BY one),
named AS (SELECT person, person_key, row_number() OVER (PARTITION BY person ORDER BY count(DISTINCT bill_id) DESC, person_key) AS place
          FROM seen JOIN person USING (person_key) GROUP BY person, person_key),
total AS (SELECT person, count(DISTINCT bill_id) AS n_bills FROM seen JOIN person USING (person_key) GROUP BY person),
identity AS MATERIALIZED (SELECT p.person_key, n.person_key AS legislator, n_bills
             FROM person p JOIN named n ON n.person = p.person AND place = 1 JOIN total t ON t.person = p.person)"""

LEGISLATOR_IDENTITIES_SQL = f"WITH RECURSIVE {_IDENTITIES} SELECT * FROM identity"

BILL_GRAPH_RESOLVED_SQL = f"""
WITH RECURSIVE {_IDENTITIES},
acts AS (SELECT DISTINCT legislator, {_folded('bill_id')} AS bill, role FROM seen JOIN identity USING (person_key)
         WHERE {_folded('person_key')} IS NOT NULL),
edge AS (
  SELECT DISTINCT {_folded('bill_id')} AS src_name, 'bill' AS src_label, {_folded('s')} AS dst_name, 'subject' AS dst_label,
         'subject_of' AS relationship, 1 AS n_bills FROM bill_records b, unnest(b.subjects) AS t(s)
  UNION ALL SELECT legislator, 'MemberOfCongress', bill, 'bill', role, 1 FROM acts
  UNION ALL SELECT legislator, 'MemberOfCongress', congress, 'congress', 'member_of', count(DISTINCT bill)
  FROM acts JOIN (SELECT DISTINCT {_folded('bill_id')} AS bill, {_folded('congress')} AS congress FROM bill_records) USING (bill)
  GROUP BY legislator, congress)
SELECT * FROM edge WHERE src_name IS NOT NULL AND dst_name IS NOT NULL
"""

_ELEMENTS = "name, label, dst_name, dst_label, relationship"
_PROPERTIES = "title, updateDate, billType, billNumber, introducedAt, status, statusDate"
_VERTICES = (f"SELECT name, label, NULL AS dst_name, NULL AS dst_label, NULL AS relationship, "
             f"CASE WHEN label = 'bill' THEN struct_pack({', '.join(f'{p} := {p}' for p in _PROPERTIES.split(', '))}) END AS p")
_EDGES = f"SELECT DISTINCT src_name, src_label, dst_name, dst_label, relationship, NULL"

BILL_GRAPH_SYNC_SQL = f"""
WITH {_ACCEPTED},
delivered AS (SELECT * FROM bill_records WHERE bill_id NOT IN (SELECT bill_id FROM accepted) UNION ALL BY NAME SELECT * FROM accepted),
change AS (SELECT bill_id, max({INSTANT_EXPR.format(c='updated_at')}) AS changed FROM (
  SELECT bill_id, updated_at FROM delivered UNION ALL SELECT bill_id, updated_at FROM bill_updates) GROUP BY bill_id),
notice AS (SELECT bill_id, max({INSTANT_EXPR.format(c='withdrawn_at')}) AS withdrawn FROM bill_withdrawals GROUP BY bill_id),
standing AS MATERIALIZED (SELECT * FROM delivered WHERE bill_id NOT IN (
  SELECT bill_id FROM notice JOIN change USING (bill_id) WHERE withdrawn IS NOT NULL AND (changed IS NULL OR withdrawn > changed))),
before AS MATERIALIZED ({_VERTICES} FROM ({BILL_VERTICES_SQL}) UNION ALL {_EDGES} FROM ({BILL_GRAPH_TYPED_SQL})),
after AS MATERIALIZED ({_VERTICES} FROM ({_over("standing", BILL_VERTICES_CURRENT_SQL)})
          UNION ALL {_EDGES} FROM ({_over("standing", BILL_GRAPH_TYPED_SQL)})),
both_sides AS (SELECT {_ELEMENTS}, bool_or(side = 1) AS was, bool_or(side = 2) AS is_now,
               any_value(p) FILTER (side = 1) AS old, any_value(p) FILTER (side = 2) AS new
        FROM (SELECT *, 1 AS side FROM before UNION ALL SELECT *, 2 FROM after) GROUP BY {_ELEMENTS})
SELECT CASE WHEN relationship IS NULL THEN 'vertex' ELSE 'edge' END AS kind,
       CASE WHEN NOT was THEN 'add' WHEN NOT is_now THEN 'remove' ELSE 'update' END AS change, {_ELEMENTS},
       {', '.join(f'new.{p} AS {p}' for p in _PROPERTIES.split(', '))}
FROM both_sides WHERE was <> is_now OR old IS DISTINCT FROM new
"""

_FIELDS = ("congress", "official_title", "subjects_top_term", "bill_type", "number", "introduced_at", "status", "status_at")
_FACTS = "\nUNION ".join(
    [f"SELECT bill_id, iv, '{f}' AS kind, {f} AS value FROM version" for f in _FIELDS]
    + ["SELECT bill_id, iv, 'summary', summary.text FROM version",
       "SELECT bill_id, iv, 'sponsor', sponsor.name || ' ' || sponsor.state FROM version",
       "SELECT bill_id, iv, 'subject', s FROM version v, unnest(v.subjects) AS t(s)",
       "SELECT bill_id, iv, 'cosponsor', c.name || ' ' || c.state FROM version v, unnest(v.cosponsors) AS t(c)"])

BILL_CHANGE_LOG_SQL = f"""
WITH {_ACCEPTED},
version AS MATERIALIZED (SELECT *, {INSTANT_EXPR.format(c='updated_at')} AS iv FROM (
  SELECT * FROM bill_records UNION ALL BY NAME SELECT * FROM accepted) WHERE iv IS NOT NULL),
fact AS MATERIALIZED (SELECT * FROM ({_FACTS}) WHERE value <> ''),
step AS (SELECT bill_id, iv, lag(iv) OVER (PARTITION BY bill_id ORDER BY iv) AS before FROM (SELECT DISTINCT bill_id, iv FROM version))
SELECT step.bill_id, step.iv AS changed_at, kind, value, 'added' AS change FROM step JOIN fact f ON f.bill_id = step.bill_id AND f.iv = step.iv
WHERE before IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact g WHERE g.bill_id = f.bill_id AND g.iv = before AND g.kind = f.kind AND g.value = f.value)
UNION ALL
SELECT step.bill_id, step.iv, kind, value, 'removed' FROM step JOIN fact f ON f.bill_id = step.bill_id AND f.iv = step.before
WHERE NOT EXISTS (SELECT 1 FROM fact g WHERE g.bill_id = f.bill_id AND g.iv = step.iv AND g.kind = f.kind AND g.value = f.value)
"""
