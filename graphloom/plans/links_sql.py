"""Reference SQL (DuckDB dialect) for the link-dump jobs in ``graphloom.plans.links``."""

# Kept lines and their first two space-separated tokens.
LINK_PAIRS_CTE = r"""
toks AS (
    SELECT dump_file, line_no, string_split(line, ' ') AS t FROM link_lines WHERE contains(line, 'http')
),
pairs AS (
    SELECT dump_file, line_no, t[1] AS src_uri, t[2] AS dst_uri FROM toks
    WHERE len(t) >= 2 AND t[1] <> '' AND t[2] <> ''
)
"""

URI_PAIRS_SQL = "WITH " + LINK_PAIRS_CTE + "SELECT dump_file, line_no, src_uri, dst_uri FROM pairs"

RECODE_LINK_DUMP_SQL = (
    "WITH "
    + LINK_PAIRS_CTE
    + r""",
uris AS (SELECT src_uri AS uri FROM pairs UNION SELECT dst_uri FROM pairs),
ids AS (SELECT uri, row_number() OVER (ORDER BY uri) - 1 AS id FROM uris)
SELECT p.dump_file, p.line_no, p.src_uri, p.dst_uri, s.id AS src, d.id AS dst
FROM pairs p JOIN ids s ON s.uri = p.src_uri JOIN ids d ON d.uri = p.dst_uri
"""
)

LINK_IN_DEGREE_SQL = (
    "WITH " + LINK_PAIRS_CTE + "SELECT dst_uri AS uri, count(*) AS in_degree FROM pairs GROUP BY dst_uri"
)
