"""Reference SQL (DuckDB dialect) for the relational building-block jobs."""

from graphloom.jobs.graph_sql import over_bill_records

FLATTEN_VALUES_SQL = over_bill_records("SELECT bill_id, key_value FROM subj")
FLATTEN_RECORDS_SQL = over_bill_records(
    "SELECT bill_id, co_sponsor_name, co_sponsor_state, co_sponsor_district, key_value FROM cos")
MAP_LOOKUP_SQL = ("SELECT bill_id, sponsor.name AS sponsor_name, sponsor.state AS sponsor_state, "
                  "sponsor.district AS sponsor_district FROM bill_records")
CONCAT_KEY_SQL = "SELECT bill_id, sponsor.name || ' ' || sponsor.state AS key_value FROM bill_records"
LITERAL_TAG_SQL = "SELECT bill_id AS key_value, 'bill' AS node_type FROM bill_records"
PROJECT_RENAME_SQL = "SELECT congress AS congress_id, bill_id FROM bill_records"
DISTINCT_ROWS_SQL = ("SELECT DISTINCT sponsor.name || ' ' || sponsor.state AS key_value, "
                     "'sponsor' AS node_type FROM bill_records")
UNION_ALL_SQL = over_bill_records("SELECT key_value FROM spon UNION ALL SELECT key_value FROM cos")
GROUP_FLATTEN_SQL = over_bill_records("SELECT key_value, node_type FROM keys")
ORDER_BY_SQL = over_bill_records(
    "SELECT CAST(row_number() OVER (ORDER BY key_value NULLS FIRST) AS BIGINT) AS position, key_value, "
    "'subject' AS node_type FROM (SELECT DISTINCT key_value FROM subj)")
UNION_DISTINCT_SQL = over_bill_records(
    "SELECT CAST(row_number() OVER (ORDER BY key_value NULLS FIRST) AS BIGINT) AS position, key_value "
    "FROM (SELECT key_value FROM spon UNION SELECT key_value FROM cos)")
