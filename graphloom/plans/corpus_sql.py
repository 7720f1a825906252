"""Reference SQL (DuckDB dialect) for the corpus jobs, over tables registered as
views under their own names.  Tests run these in DuckDB and compare the results
with the Spark jobs in ``graphloom.plans.corpus``."""

# Distinct graph lines, parsed into edges and rejects with the loader's rules.
PARSED_LINES_CTE = r"""
graph_lines AS (
    SELECT DISTINCT ON (file_path, line_no) file_path AS graph_id, line_no, line
    FROM edge_lines
    WHERE contains(regexp_extract(file_path, '[^/]*$'), '.txt')
),
trimmed AS (
    SELECT graph_id, line_no, line, trim(line, ' ' || chr(9) || chr(13)) AS t FROM graph_lines
),
split AS (
    SELECT graph_id, line_no, line, t, regexp_split_to_array(t, '[ \t]+') AS f FROM trimmed
),
classified AS (
    SELECT graph_id, line_no, line,
           CASE WHEN t = '' OR starts_with(t, '#') THEN 'skip'
                WHEN len(f) < 2 THEN 'fields'
                WHEN NOT regexp_full_match(f[1], '-?[0-9]+') OR NOT regexp_full_match(f[2], '-?[0-9]+')
                     OR try_cast(f[1] AS BIGINT) IS NULL OR try_cast(f[2] AS BIGINT) IS NULL THEN 'number'
                ELSE 'edge' END AS status,
           try_cast(f[1] AS BIGINT) AS src, try_cast(f[2] AS BIGINT) AS dst
    FROM split
),
edges AS (SELECT graph_id, line_no, src, dst FROM classified WHERE status = 'edge'),
verts AS (SELECT graph_id, src AS id FROM edges UNION SELECT graph_id, dst FROM edges)
"""

CORPUS_EDGES_SQL = "WITH " + PARSED_LINES_CTE + "SELECT graph_id, line_no, src, dst FROM edges"

EDGE_LINE_REJECTS_SQL = (
    "WITH " + PARSED_LINES_CTE + "SELECT graph_id, line_no, line, status AS reason FROM classified "
    "WHERE status IN ('fields', 'number')"
)

CORPUS_VERTICES_SQL = "WITH " + PARSED_LINES_CTE + "SELECT graph_id, id FROM verts"

CORPUS_COUNTS_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + r""",
nv AS (SELECT graph_id, count(*) AS vertices FROM verts GROUP BY graph_id),
ne AS (SELECT graph_id, count(*) AS edges, count(*) FILTER (WHERE src = dst) AS loops,
              count(DISTINCT (src, dst)) AS distinct_pairs FROM edges GROUP BY graph_id)
SELECT graph_id, vertices::BIGINT AS vertices, edges::BIGINT AS edges, loops::BIGINT AS loops,
       distinct_pairs::BIGINT AS distinct_pairs
FROM nv JOIN ne USING (graph_id)
"""
)

CORPUS_DENSITY_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + r""",
nv AS (SELECT graph_id, count(*) AS v FROM verts GROUP BY graph_id),
ne AS (SELECT graph_id, count(*) AS e, count(DISTINCT (src, dst)) FILTER (WHERE src <> dst) AS p
       FROM edges GROUP BY graph_id)
SELECT graph_id,
       CASE WHEN v >= 2 THEN 2.0e0 * e / (v * (v - 1.0e0)) END AS density,
       CASE WHEN v >= 2 THEN p * 1.0e0 / (v * (v - 1.0e0)) END AS simple_density
FROM nv JOIN ne USING (graph_id)
"""
)

VERTEX_DEGREES_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + r""",
ends AS (SELECT graph_id, src AS id, 0 AS i, 1 AS o FROM edges
         UNION ALL SELECT graph_id, dst, 1, 0 FROM edges)
SELECT graph_id, id, sum(i)::BIGINT AS in_degree, sum(o)::BIGINT AS out_degree,
       (sum(i) + sum(o))::BIGINT AS degree
FROM ends GROUP BY graph_id, id
"""
)

VERTEX_NEIGHBOURS_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + r"""
SELECT graph_id, src AS id, dst AS nbr FROM edges
UNION SELECT graph_id, dst, src FROM edges
"""
)

NEIGHBOURHOOD_WITHIN_TWO_HOPS_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + r""",
adj AS (SELECT DISTINCT graph_id, src AS id, dst AS nbr FROM edges WHERE src <> dst
        UNION SELECT graph_id, dst, src FROM edges WHERE src <> dst),
two AS (SELECT DISTINCT a.graph_id, a.id, b.nbr FROM adj a JOIN adj b ON a.graph_id = b.graph_id AND a.nbr = b.id
        WHERE b.nbr <> a.id)
SELECT graph_id, id, nbr, 1 AS dist FROM adj
UNION ALL
SELECT graph_id, id, nbr, 2 FROM two
WHERE NOT EXISTS (SELECT 1 FROM adj WHERE adj.graph_id = two.graph_id AND adj.id = two.id AND adj.nbr = two.nbr)
"""
)

VERTEX_TRIANGLES_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + r""",
und AS (SELECT DISTINCT graph_id, least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst),
tri AS (SELECT e1.graph_id, e1.a AS v, e1.b AS x, e2.b AS y
        FROM und e1 JOIN und e2 ON e1.graph_id = e2.graph_id AND e1.a = e2.a AND e1.b < e2.b
        JOIN und e3 ON e3.graph_id = e1.graph_id AND e3.a = e1.b AND e3.b = e2.b),
per AS (SELECT graph_id, v AS id FROM tri UNION ALL SELECT graph_id, x FROM tri UNION ALL SELECT graph_id, y FROM tri),
cnt AS (SELECT graph_id, id, count(*) AS n FROM per GROUP BY ALL)
SELECT verts.graph_id, verts.id, coalesce(cnt.n, 0)::BIGINT AS triangles
FROM verts LEFT JOIN cnt ON verts.graph_id = cnt.graph_id AND verts.id = cnt.id
"""
)

GRAPH_CATALOG_SQL = r"""
WITH f AS (
    SELECT file_path, size_bytes, regexp_extract(file_path, '[^/]*$') AS seg FROM graph_files
    WHERE contains(regexp_extract(file_path, '[^/]*$'), '.txt')
), n AS (
    SELECT file_path, size_bytes, regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS category,
           split_part(seg, '.txt', 1) AS name FROM f
)
SELECT file_path, category, name,
       CASE WHEN contains(name, '_') AND regexp_full_match(regexp_extract(name, '_([^_]*)$', 1), '[0-9]+')
            THEN try_cast(regexp_extract(name, '_([^_]*)$', 1) AS BIGINT) END AS "limit",
       size_bytes / 1048576.0e0 AS size_mib
FROM n
"""

DELIMITER_CONVERSION_SQL = r"""
SELECT DISTINCT ON (file_path, line_no) file_path, line_no, replace(line, chr(9), ',') AS line FROM edge_lines
"""

EDGE_LIST_EXPORT_SQL = (
    "WITH " + PARSED_LINES_CTE + "SELECT graph_id, line_no, src::VARCHAR || ' ' || dst::VARCHAR AS line FROM edges"
)

# The running counts of the streaming load converge to the batch counts.
CORPUS_STREAM_COUNTS_SQL = "SELECT graph_id, vertices, edges FROM (" + CORPUS_COUNTS_SQL + ")"
