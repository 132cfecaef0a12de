"""Reference SQL (DuckDB dialect) for the analysis jobs."""

from graphloom.jobs.graph_sql import INSTANT_EXPR, WINNER_ORDER, over_bill_records

MEMBER_CONGRESS_ACTIVITY_SQL = """
WITH f AS (SELECT DISTINCT person_key, congress, bill_id, role FROM (
  SELECT sponsor.name || ' ' || sponsor.state AS person_key, congress, bill_id, 'sponsor' AS role FROM bill_records
  UNION ALL
  SELECT c.name || ' ' || c.state, congress, bill_id, 'cosponsor' FROM bill_records, unnest(cosponsors) AS t(c))
  WHERE person_key IS NOT NULL AND congress IS NOT NULL)
SELECT person_key, congress, count(*) FILTER (WHERE role = 'sponsor') AS n_sponsored,
       count(*) FILTER (WHERE role = 'cosponsor') AS n_cosponsored
FROM f GROUP BY person_key, congress
"""

TOP_SPONSORS_PER_CONGRESS_SQL = """
WITH c AS (SELECT congress, person_key, count(DISTINCT bill_id) AS n_bills FROM (
  SELECT congress, sponsor.name || ' ' || sponsor.state AS person_key, bill_id FROM bill_records)
  WHERE congress IS NOT NULL AND person_key IS NOT NULL GROUP BY congress, person_key)
SELECT congress, CAST(rank AS INT) AS rank, person_key, n_bills FROM (
  SELECT *, row_number() OVER (PARTITION BY congress ORDER BY n_bills DESC, person_key) AS rank FROM c)
WHERE rank <= 10
"""

_BILL_SUBJECTS = ("bs AS (SELECT DISTINCT bill_id, key_value AS subject FROM subj WHERE key_value IS NOT NULL)")
SUBJECT_FREQUENCY_SQL = over_bill_records(
    ", " + _BILL_SUBJECTS + " SELECT subject, count(*) AS n_bills FROM bs GROUP BY subject")
SUBJECT_COOCCURRENCE_SQL = over_bill_records(
    ", " + _BILL_SUBJECTS + " SELECT a.subject AS subject_a, b.subject AS subject_b, count(*) AS n_bills "
    "FROM bs a JOIN bs b ON a.bill_id = b.bill_id AND a.subject < b.subject "
    "GROUP BY a.subject, b.subject HAVING count(*) >= 2")
_BILL_PEOPLE = ("bp AS (SELECT DISTINCT bill_id, key_value AS person_key FROM "
                "(SELECT bill_id, key_value FROM spon UNION ALL SELECT bill_id, key_value FROM cos) "
                "WHERE key_value IS NOT NULL)")
COSPONSOR_PAIRS_SQL = over_bill_records(
    ", " + _BILL_PEOPLE + " SELECT a.person_key AS person_a, b.person_key AS person_b, count(*) AS n_bills "
    "FROM bp a JOIN bp b ON a.bill_id = b.bill_id AND a.person_key < b.person_key "
    "GROUP BY a.person_key, b.person_key")
PEOPLE_BOTH_ROLES_SQL = over_bill_records(
    "SELECT s.key_value, s.n AS n_sponsored, c.n AS n_cosponsored FROM "
    "(SELECT key_value, count(DISTINCT bill_id) AS n FROM spon WHERE key_value IS NOT NULL GROUP BY key_value) s "
    "JOIN (SELECT key_value, count(DISTINCT bill_id) AS n FROM cos WHERE key_value IS NOT NULL GROUP BY key_value) c "
    "ON s.key_value = c.key_value")
BILLS_WITHOUT_SUBJECTS_SQL = over_bill_records(
    ", " + _BILL_SUBJECTS + " SELECT bill_id, count(*) AS n_records FROM b "
    "WHERE bill_id NOT IN (SELECT bill_id FROM bs) GROUP BY bill_id")
DUPLICATE_BILLS_SQL = """
SELECT bill_id, sum(copies)::BIGINT AS n_records, count(*) AS n_distinct_rows,
       count(DISTINCT updated_at) AS n_updated_at
FROM (SELECT *, count(*) AS copies FROM bill_records GROUP BY ALL)
GROUP BY bill_id HAVING sum(copies) >= 2
"""
KEY_COLLISIONS_SQL = over_bill_records(
    "SELECT key_value, CAST(count(*) AS INT) AS n_types, list(node_type ORDER BY node_type) AS node_types, "
    "list(node_id ORDER BY node_type) AS node_ids FROM dict WHERE key_value IS NOT NULL "
    "GROUP BY key_value HAVING count(*) >= 2")
BILL_DEGREE_SQL = over_bill_records(
    "SELECT v.node_id, v.key_value AS name, "
    "(SELECT count(*) FROM edges e WHERE e.relationship = 'subject_of' AND e.src = v.node_id) AS n_subject_of, "
    "(SELECT count(*) FROM edges e WHERE e.relationship = 'sponsor_of' AND e.dst = v.node_id) AS n_sponsor_of, "
    "(SELECT count(*) FROM edges e WHERE e.relationship = 'cosponsor_of' AND e.dst = v.node_id) AS n_cosponsor_of "
    "FROM vert v WHERE v.node_type = 'bill'")
GRAPH_SUMMARY_COUNTS_SQL = over_bill_records(
    "SELECT 'vertex' AS kind, node_type AS name, count(*) AS n FROM vert GROUP BY node_type "
    "UNION ALL SELECT 'edge', relationship, count(*) FROM edges GROUP BY relationship")
EDGE_ENDPOINT_CHECK_SQL = over_bill_records(
    "SELECT relationship, count(*) AS n_candidates, count(*) FILTER (WHERE node_created = 1) AS n_created, "
    "count(*) FILTER (WHERE node_created = 0) AS n_rejected FROM status GROUP BY relationship")

_MSGS = ("msgs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY update_id) AS dup FROM bill_updates) "
         "WHERE dup = 1)")
LATE_UPDATES_SQL = (
    "WITH " + _MSGS + ", inst AS (SELECT *, " + INSTANT_EXPR.format(c="updated_at") + " AS iv FROM msgs), "
    "v AS (SELECT * FROM inst WHERE iv IS NOT NULL) "
    "SELECT m.update_id, m.bill_id, m.received_at, "
    "CAST(floor((epoch_us(m.received_at) - epoch_us(min(o.received_at))) / 1000000) AS BIGINT) AS lag_seconds "
    "FROM v m JOIN v o ON o.bill_id = m.bill_id AND o.iv > m.iv AND o.received_at < m.received_at "
    "GROUP BY m.update_id, m.bill_id, m.received_at")
BILL_STATUS_HISTORY_SQL = (
    "WITH " + _MSGS + ", v AS (SELECT *, " + INSTANT_EXPR.format(c="updated_at") + " AS changed_at FROM msgs "
    "WHERE status IS NOT NULL), w AS (SELECT *, lag(status) OVER (PARTITION BY bill_id ORDER BY changed_at, update_id) "
    "AS prev FROM v WHERE changed_at IS NOT NULL) "
    "SELECT bill_id, CAST(row_number() OVER (PARTITION BY bill_id ORDER BY changed_at, update_id) AS INT) AS seq, "
    "status, update_id, changed_at FROM w WHERE prev IS NULL OR prev <> status")
BILL_UPDATES_MERGE_SQL = (
    "WITH " + _MSGS + ", versions AS ("
    "SELECT bill_id, official_title, updated_at, bill_type, number, introduced_at, status, status_at FROM bill_records "
    "UNION ALL SELECT bill_id, official_title, updated_at, bill_type, number, introduced_at, status, status_at "
    "FROM msgs WHERE bill_id IN (SELECT bill_id FROM bill_records)), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY bill_id ORDER BY " + WINNER_ORDER + ") AS rn FROM "
    "(SELECT *, " + INSTANT_EXPR.format(c="updated_at") + " AS iv FROM versions)) "
    "SELECT bill_id, official_title AS title, updated_at AS updateDate, bill_type AS billType, number AS billNumber, "
    "introduced_at AS introducedAt, status, status_at AS statusDate FROM ranked WHERE rn = 1")

_PRIOR = (
    "prior_split AS (SELECT line_id, string_split(line, chr(9)) AS f FROM prior_node_lines WHERE line <> ''), "
    "prior_scan AS (SELECT line_id, nullif(f[1], '') AS key_value, "
    "CASE WHEN regexp_full_match(nullif(f[2], ''), '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS node_id, "
    "nullif(f[3], '') AS node_type FROM prior_split)")
TSV_SCAN_SQL = "WITH " + _PRIOR + " SELECT line_id, key_value, node_id, node_type FROM prior_scan"
_OLD = ("old AS (SELECT key_value, node_type, min(node_id) AS node_id FROM prior_scan WHERE node_id IS NOT NULL "
        "AND node_type IN ('congress', 'subject', 'bill', 'sponsor', 'MemberOfCongress') GROUP BY key_value, node_type)")
PRIOR_DICTIONARY_DIFF_SQL = over_bill_records(
    ", " + _PRIOR + ", " + _OLD + " SELECT coalesce(o.key_value, d.key_value) AS key_value, "
    "coalesce(o.node_type, d.node_type) AS node_type, o.node_id AS old_id, d.node_id AS new_id, "
    "CASE WHEN o.node_id IS NULL THEN 'added' WHEN d.node_id IS NULL THEN 'removed' "
    "WHEN o.node_id = d.node_id THEN 'same' ELSE 'moved' END AS change "
    "FROM old o FULL OUTER JOIN dict d ON o.key_value IS NOT DISTINCT FROM d.key_value AND o.node_type = d.node_type")
NODE_DICTIONARY_EXTEND_SQL = over_bill_records(
    ", " + _PRIOR + ", " + _OLD.replace("node_id IS NOT NULL", "node_id > 0") + ", "
    "ranked_old AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY "
    "array_position(['congress', 'subject', 'bill', 'sponsor', 'MemberOfCongress'], node_type), "
    "key_value NULLS FIRST) AS claim FROM old) WHERE claim = 1), "
    "m AS (SELECT coalesce(o.key_value, k.key_value) AS key_value, coalesce(o.node_type, k.node_type) AS node_type, "
    "o.node_id AS old_id, k.node_type IS NOT NULL AS current, "
    "array_position(['congress', 'subject', 'bill', 'sponsor', 'MemberOfCongress'], coalesce(o.node_type, k.node_type)) AS r "
    "FROM ranked_old o FULL OUTER JOIN keys k ON o.key_value IS NOT DISTINCT FROM k.key_value AND o.node_type = k.node_type) "
    "SELECT key_value, old_id AS node_id, node_type, CASE WHEN current THEN 'kept' ELSE 'stale' END AS origin "
    "FROM m WHERE old_id IS NOT NULL UNION ALL "
    "SELECT key_value, CAST((SELECT max(node_id) FROM ranked_old) + row_number() OVER (ORDER BY r, key_value NULLS FIRST) "
    "AS BIGINT), node_type, 'new' FROM m WHERE old_id IS NULL")

# Exact values; the job's estimates equal them where a congress has fewer than about
# 1,100 distinct cosponsors (it recounts those exactly) and for every subject share.
APPROX_DISTINCT_COSPONSORS_SQL = """
SELECT b.congress, CAST(count(DISTINCT c.name || ' ' || c.state) AS DOUBLE) AS est_people
FROM bill_records b LEFT JOIN LATERAL unnest(b.cosponsors) AS t(c) ON true
WHERE b.congress IS NOT NULL
GROUP BY b.congress
"""
APPROX_SUBJECT_HEAVY_HITTERS_SQL = over_bill_records(
    "SELECT subject, est_share FROM (SELECT key_value AS subject, count(*) / sum(count(*)) OVER () AS est_share "
    "FROM subj WHERE key_value IS NOT NULL GROUP BY key_value) WHERE est_share >= 0.0075")
