"""Reference SQL (DuckDB dialect) for the bill graph jobs, used as independent checks.

Each constant computes, over views named after the tables (``bill_records`` ...), the
same rows as the job of the same name, written as a direct SQL model of the graph rules.
``BILL_GRAPH_CTES`` reads a view ``b`` of bill records; the constants bind it to
``bill_records``.
"""

# Shared common table expressions: subjects, cosponsors, node keys, dictionary, vertices
# and the five candidate edge sets (by key alone).
BILL_GRAPH_CTES = """
subj AS (SELECT bill_id, nullif(s, '') AS key_value FROM b, unnest(b.subjects) AS t(s)),
cos AS (SELECT bill_id, c.name AS co_sponsor_name, c.state AS co_sponsor_state,
               c.district AS co_sponsor_district, c.name || ' ' || c.state AS key_value
        FROM b, unnest(b.cosponsors) AS t(c)),
spon AS (SELECT bill_id, congress, sponsor.district AS sponsor_district,
                sponsor.name || ' ' || sponsor.state AS key_value FROM b),
keys AS (
  SELECT congress AS key_value, 'congress' AS node_type, 0 AS r FROM b
  UNION SELECT key_value, 'subject', 1 FROM subj
  UNION SELECT bill_id, 'bill', 2 FROM b
  UNION SELECT key_value, 'sponsor', 3 FROM spon
  UNION SELECT key_value, 'MemberOfCongress', 4 FROM cos),
dict AS (SELECT key_value, CAST(row_number() OVER (ORDER BY r, key_value NULLS FIRST) AS BIGINT) AS node_id,
                node_type FROM keys),
vert AS (SELECT * FROM dict WHERE key_value IS NOT NULL AND key_value <> ''),
cand AS (
  SELECT s.node_id AS src, s.key_value AS src_name, s.node_type AS src_label,
         d.node_id AS dst, d.key_value AS dst_name, d.node_type AS dst_label,
         'subject_of' AS relationship, 'subject_of' AS kind
  FROM subj JOIN dict s ON s.key_value = subj.bill_id JOIN dict d ON d.key_value = subj.key_value
  UNION ALL
  SELECT s.node_id, s.key_value, s.node_type, d.node_id, d.key_value, d.node_type, 'sponsor_of', 'sponsor_of'
  FROM spon JOIN dict s ON s.key_value = spon.key_value JOIN dict d ON d.key_value = spon.bill_id
  UNION ALL
  SELECT s.node_id, s.key_value, s.node_type, d.node_id, d.key_value, d.node_type, 'cosponsor_of', 'cosponsor_of'
  FROM cos JOIN dict s ON s.key_value = cos.key_value JOIN dict d ON d.key_value = cos.bill_id
  UNION ALL
  SELECT p.node_id, p.key_value, p.node_type, c.node_id, c.key_value, c.node_type, 'member_of', 'member_of_sponsor'
  FROM b r JOIN dict c ON c.key_value = r.congress JOIN spon s ON s.bill_id = r.bill_id
       JOIN dict p ON p.key_value = s.key_value
  UNION ALL
  SELECT p.node_id, p.key_value, p.node_type, c.node_id, c.key_value, c.node_type, 'member_of', 'member_of_cosponsor'
  FROM b r JOIN dict c ON c.key_value = r.congress JOIN cos s ON s.bill_id = r.bill_id
       JOIN dict p ON p.key_value = s.key_value),
status AS (SELECT *, CAST(coalesce(src <> 0 AND src_name <> '' AND dst_name <> '', false) AS INT) AS node_created
           FROM cand),
edges AS (SELECT src, src_name, src_label, dst, dst_name, dst_label, relationship, kind
          FROM status WHERE node_created = 1)
"""

_WITH_BILLS = "WITH b AS (SELECT * FROM bill_records),\n"


def over_bill_records(select: str) -> str:
    """Bind the shared expressions to ``bill_records`` and append a final SELECT."""
    return _WITH_BILLS + BILL_GRAPH_CTES + select


NODE_KEYS_SQL = over_bill_records("SELECT key_value, node_type FROM keys")
NODE_DICTIONARY_SQL = over_bill_records("SELECT key_value, node_id, node_type FROM dict")
CREATE_NODES_SQL = over_bill_records(
    "SELECT key_value, node_id, node_type, "
    "CAST(coalesce(key_value <> '', false) AS INT) AS node_created FROM dict")
EDGES_SUBJECT_OF_SQL = over_bill_records("SELECT src, dst, relationship FROM edges WHERE kind = 'subject_of'")
EDGES_SPONSOR_OF_SQL = over_bill_records("SELECT src, dst, relationship FROM edges WHERE kind = 'sponsor_of'")
EDGES_COSPONSOR_OF_SQL = over_bill_records("SELECT src, dst, relationship FROM edges WHERE kind = 'cosponsor_of'")
EDGES_MEMBER_OF_SPONSOR_SQL = over_bill_records(
    "SELECT src, dst, relationship FROM edges WHERE kind = 'member_of_sponsor'")
EDGES_MEMBER_OF_COSPONSOR_SQL = over_bill_records(
    "SELECT src, dst, relationship FROM edges WHERE kind = 'member_of_cosponsor'")
CREATE_RELATIONSHIPS_SQL = over_bill_records("SELECT src, dst, relationship, node_created FROM status")
BILL_GRAPH_BUILD_SQL = over_bill_records(
    "SELECT src, src_name, src_label, dst, dst_name, dst_label, relationship FROM edges")
BILL_GRAPH_DEDUP_SQL = over_bill_records(
    "SELECT DISTINCT src, src_name, src_label, dst, dst_name, dst_label, relationship FROM edges")
BILL_GRAPH_TYPED_SQL = over_bill_records(
    "SELECT src, src_name, src_label, dst, dst_name, dst_label, relationship FROM edges WHERE "
    "(kind = 'subject_of' AND src_label = 'bill' AND dst_label = 'subject') OR "
    "(kind = 'sponsor_of' AND src_label = 'sponsor' AND dst_label = 'bill') OR "
    "(kind = 'cosponsor_of' AND src_label = 'MemberOfCongress' AND dst_label = 'bill') OR "
    "(kind = 'member_of_sponsor' AND src_label = 'sponsor' AND dst_label = 'congress') OR "
    "(kind = 'member_of_cosponsor' AND src_label = 'MemberOfCongress' AND dst_label = 'congress')")
RESOLVE_ENDPOINTS_SQL = over_bill_records(
    "SELECT s.node_id AS src_id, s.node_type AS src_type, subj.bill_id, subj.key_value AS subject, "
    "d.node_id AS dst_id, d.node_type AS dst_type FROM subj "
    "JOIN dict s ON s.key_value = subj.bill_id JOIN dict d ON d.key_value = subj.key_value")
BRIDGE_JOIN_SQL = over_bill_records(
    "SELECT c.node_id AS congress_node, r.congress, r.bill_id, s.key_value AS person_key, "
    "s.sponsor_district, p.node_id AS person_node, p.node_type AS person_type "
    "FROM b r JOIN dict c ON c.key_value = r.congress JOIN spon s ON s.bill_id = r.bill_id "
    "JOIN dict p ON p.key_value = s.key_value")
INNER_JOIN_SQL = over_bill_records(
    "SELECT d.key_value, d.node_id, d.node_type, b.bill_id, b.official_title, b.updated_at, "
    "b.bill_type, b.number, b.introduced_at, b.status, b.status_at "
    "FROM dict d JOIN b ON d.key_value = b.bill_id")
DENSE_IDS_SQL = (
    "SELECT bill_id, CAST(row_number() OVER (ORDER BY bill_id) AS BIGINT) AS id "
    "FROM (SELECT DISTINCT bill_id FROM bill_records)")

# Winner among versions: latest ISO-8601 instant (with seconds and offset), then greatest
# tuple of the seven values, nulls lowest.  ``iv`` is the instant, or null.
INSTANT_EXPR = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(Z|[+-]\\d{{2}}:\\d{{2}})') "
    "THEN try_strptime(replace({c}, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') END")
WINNER_ORDER = (
    "iv DESC NULLS LAST, official_title DESC NULLS LAST, updated_at DESC NULLS LAST, "
    "bill_type DESC NULLS LAST, number DESC NULLS LAST, introduced_at DESC NULLS LAST, "
    "status DESC NULLS LAST, status_at DESC NULLS LAST")
_WINNERS = (
    "win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bill_id ORDER BY " + WINNER_ORDER
    + ") AS rn FROM (SELECT *, " + INSTANT_EXPR.format(c="updated_at") + " AS iv FROM b)) WHERE rn = 1)\n")
_PROPS = ("official_title AS title, updated_at AS updateDate, bill_type AS billType, number AS billNumber, "
          "introduced_at AS introducedAt, status, status_at AS statusDate")
UPDATE_NODE_PROPERTIES_SQL = over_bill_records(
    ", " + _WINNERS + "SELECT d.node_id, " + _PROPS + " FROM dict d JOIN win ON d.key_value = win.bill_id "
    "WHERE d.node_id <> 0")
CREATE_LABELLED_NODES_SQL = over_bill_records(
    ", " + _WINNERS + "SELECT d.node_id, d.key_value AS name, ['bill'] AS labels, CAST(NULL AS VARCHAR) AS label, "
    + _PROPS + " FROM dict d LEFT JOIN win ON d.key_value = win.bill_id "
    "WHERE d.node_type = 'bill' AND d.key_value <> ''")
BILL_VERTICES_SQL = over_bill_records(
    ", " + _WINNERS + "SELECT v.node_id AS id, v.key_value AS name, v.node_type AS label, "
    "CAST([] AS VARCHAR[]) AS labels, " + _PROPS + " FROM vert v LEFT JOIN win ON v.key_value = win.bill_id")

# Row counts of the 13 audit tables of one run.
AUDIT_OUTPUTS_SQL = over_bill_records("""SELECT * FROM (
  SELECT 'nodeBillDetails' AS name, (SELECT count(*) FROM dict d JOIN b ON d.key_value = b.bill_id) AS n_rows
  UNION ALL SELECT 'bills', (SELECT count(*) FROM dict)
  UNION ALL SELECT 'billsRel', (SELECT count(*) FROM status WHERE kind = 'subject_of')
  UNION ALL SELECT 'keyNodeList', (SELECT count(*) FROM dict)
  UNION ALL SELECT 'billRelID', (SELECT count(*) FROM dict d JOIN subj ON d.key_value = subj.bill_id)
  UNION ALL SELECT 'billRelValues', (SELECT count(*) FROM status WHERE kind = 'subject_of')
  UNION ALL SELECT 'billRelSponsorValues', (SELECT count(*) FROM status WHERE kind = 'sponsor_of')
  UNION ALL SELECT 'billRelCoSponsorValues', (SELECT count(*) FROM status WHERE kind = 'cosponsor_of')
  UNION ALL SELECT 'relCongressSponsor', (SELECT count(*) FROM status WHERE kind = 'member_of_sponsor')
  UNION ALL SELECT 'relCongressCoSponsor', (SELECT count(*) FROM status WHERE kind = 'member_of_cosponsor')
  UNION ALL SELECT 'congressSponsorlRel', (SELECT count(*) FROM status WHERE kind = 'member_of_sponsor')
  UNION ALL SELECT 'nodeBillUpdateDetails', (SELECT count(*) FROM dict d JOIN b ON d.key_value = b.bill_id)
  UNION ALL SELECT 'unionValues', (SELECT count(*) FROM dict))""")

# Rows per exported partition: vertices per label, edges per relationship.
GRAPH_EXPORT_SQL = over_bill_records(
    "SELECT 'vertex' AS kind, node_type AS part, count(*) AS n_rows FROM vert GROUP BY node_type "
    "UNION ALL SELECT 'edge', relationship, count(*) FROM edges GROUP BY relationship")

# Vertices with properties from the latest version across records and change messages.
BILL_VERTICES_CURRENT_SQL = over_bill_records(
    ", msgs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY update_id) AS dup FROM bill_updates) "
    "WHERE dup = 1), versions AS ("
    "SELECT bill_id, official_title, updated_at, bill_type, number, introduced_at, status, status_at FROM b "
    "UNION ALL SELECT bill_id, official_title, updated_at, bill_type, number, introduced_at, status, status_at "
    "FROM msgs WHERE bill_id IN (SELECT bill_id FROM b)), "
    "win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bill_id ORDER BY " + WINNER_ORDER
    + ") AS rn FROM (SELECT *, " + INSTANT_EXPR.format(c="updated_at") + " AS iv FROM versions)) WHERE rn = 1) "
    "SELECT v.node_id AS id, v.key_value AS name, v.node_type AS label, CAST([] AS VARCHAR[]) AS labels, "
    + _PROPS + " FROM vert v LEFT JOIN win ON v.key_value = win.bill_id")
