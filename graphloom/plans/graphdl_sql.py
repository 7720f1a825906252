"""Reference SQL (DuckDB dialect) for the reified-graph jobs in ``graphloom.plans.graphdl``."""

# Distinct statements, edge and vertex resources, complete attributes with their
# winning cleaned value, and each edge's jointly chosen endpoints.
GRAPHDL_CTE = r"""
st AS (SELECT DISTINCT s, p, o FROM graphdl_statements),
edge_res AS (
    SELECT s AS uri FROM st
    WHERE (p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o = 'http://vocab.example.org/graphdl#Edge')
       OR p IN ('http://vocab.example.org/graphdl#source', 'http://vocab.example.org/graphdl#target')
    GROUP BY s
),
vert_res AS (
    SELECT s AS uri FROM st
    WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o = 'http://vocab.example.org/graphdl#Node'
    UNION
    SELECT o FROM st WHERE p IN ('http://vocab.example.org/graphdl#source', 'http://vocab.example.org/graphdl#target')
    UNION
    SELECT s FROM st WHERE p = 'http://vocab.example.org/graphdl#hasAttributeValue'
                       AND s NOT IN (SELECT uri FROM edge_res)
),
attrs AS (
    SELECT h.s AS element, k.o AS key,
           max(CASE WHEN starts_with(v.o, '"') THEN regexp_extract(v.o, '(?s)^"(.*)"[^"]*$', 1) ELSE v.o END) AS value
    FROM st h
    JOIN st k ON k.s = h.o AND k.p = 'http://vocab.example.org/graphdl#forAttribute'
    JOIN st v ON v.s = h.o AND v.p = 'http://vocab.example.org/graphdl#val'
    WHERE h.p = 'http://vocab.example.org/graphdl#hasAttributeValue'
    GROUP BY h.s, k.o
),
labels AS (SELECT element AS uri, value AS label FROM attrs WHERE key = 'http://vocab.example.org/graphdl#id'),
ends AS (
    SELECT a.s AS uri, a.o AS src, b.o AS dst
    FROM st a JOIN st b ON a.s = b.s
    WHERE a.p = 'http://vocab.example.org/graphdl#source' AND b.p = 'http://vocab.example.org/graphdl#target'
),
chosen AS (
    SELECT uri, src, dst FROM (
        SELECT uri, src, dst,
               row_number() OVER (PARTITION BY uri ORDER BY (src <> dst) DESC, src DESC, dst DESC) AS rn
        FROM ends
    ) WHERE rn = 1
)
"""

LITERAL_CLEANING_SQL = r"""
SELECT o,
       CASE WHEN starts_with(o, '"') THEN regexp_extract(o, '(?s)^"(.*)"[^"]*$', 1) ELSE o END AS value,
       starts_with(o, '"') AS is_literal
FROM (SELECT DISTINCT o FROM graphdl_statements)
"""

GRAPHDL_VERTICES_SQL = (
    "WITH "
    + GRAPHDL_CTE
    + r"""
SELECT v.uri, coalesce(l.label, v.uri) AS label FROM vert_res v LEFT JOIN labels l USING (uri)
"""
)

GRAPHDL_EDGES_SQL = (
    "WITH "
    + GRAPHDL_CTE
    + r"""
SELECT c.uri, c.src, c.dst, coalesce(l.label, c.uri) AS label FROM chosen c LEFT JOIN labels l USING (uri)
"""
)

GRAPHDL_PROPERTIES_SQL = (
    "WITH "
    + GRAPHDL_CTE
    + r"""
SELECT a.element, CASE WHEN e.uri IS NULL THEN 'vertex' ELSE 'edge' END AS kind, a.key, a.value
FROM attrs a LEFT JOIN edge_res e ON e.uri = a.element
"""
)

GRAPHDL_VISUAL_ATTRIBUTES_SQL = (
    "WITH "
    + GRAPHDL_CTE
    + r""",
picked AS (
    SELECT element,
           max(value) FILTER (WHERE key = 'http://vocab.example.org/graphdl#id') AS id_rdf,
           max(value) FILTER (WHERE key = 'http://www.w3.org/2000/01/rdf-schema#label') AS label,
           max(value) FILTER (WHERE key = 'http://vocab.example.org/graphdl#color') AS color,
           max(value) FILTER (WHERE key = 'http://vocab.example.org/graphdl#r') AS r,
           max(value) FILTER (WHERE key = 'http://vocab.example.org/graphdl#g') AS g,
           max(value) FILTER (WHERE key = 'http://vocab.example.org/graphdl#b') AS b,
           max(value) FILTER (WHERE key = 'http://vocab.example.org/graphdl#x') AS x,
           max(value) FILTER (WHERE key = 'http://vocab.example.org/graphdl#y') AS y,
           max(value) FILTER (WHERE key = 'http://vocab.example.org/graphdl#size') AS size
    FROM attrs GROUP BY element
)
SELECT v.uri, p.id_rdf, p.label, p.color,
       CASE WHEN regexp_full_match(trim(p.r), '[+-]?[0-9]+') THEN try_cast(trim(p.r) AS INTEGER) END AS r,
       CASE WHEN regexp_full_match(trim(p.g), '[+-]?[0-9]+') THEN try_cast(trim(p.g) AS INTEGER) END AS g,
       CASE WHEN regexp_full_match(trim(p.b), '[+-]?[0-9]+') THEN try_cast(trim(p.b) AS INTEGER) END AS b,
       CASE WHEN regexp_full_match(trim(p.x), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(trim(p.x) AS DOUBLE) END AS x,
       CASE WHEN regexp_full_match(trim(p.y), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(trim(p.y) AS DOUBLE) END AS y,
       CASE WHEN regexp_full_match(trim(p.size), '[+-]?[0-9]+') THEN try_cast(trim(p.size) AS INTEGER) END AS size
FROM vert_res v LEFT JOIN picked p ON p.element = v.uri
"""
)

GRAPHDL_DENSE_IDS_SQL = (
    "WITH "
    + GRAPHDL_CTE
    + r""",
ids AS (SELECT uri, row_number() OVER (ORDER BY uri) - 1 AS id FROM vert_res)
SELECT c.uri, s.id AS src, d.id AS dst
FROM chosen c JOIN ids s ON s.uri = c.src JOIN ids d ON d.uri = c.dst
"""
)


def _nt(col: str) -> str:
    """N-Triples spelling of a stored term column, in DuckDB SQL."""
    quoted = f"regexp_extract({col}, '(?s)^(\".*\")([^\"]*)$', 1)"
    suffix = f"regexp_extract({col}, '(?s)^(\".*\")([^\"]*)$', 2)"
    escaped = f"replace(replace(replace({quoted}, chr(10), '\\n'), chr(13), '\\r'), chr(9), '\\t')"
    fixed = (
        f"CASE WHEN starts_with({suffix}, '^^') AND NOT starts_with({suffix}, '^^<') "
        f"THEN '^^<' || substr({suffix}, 3) || '>' ELSE {suffix} END"
    )
    return (
        f"CASE WHEN starts_with({col}, '\"') THEN {escaped} || ({fixed}) "
        f"WHEN starts_with({col}, '_:') THEN {col} ELSE '<' || {col} || '>' END"
    )


NTRIPLES_EXPORT_SQL = f"""
SELECT s, p, o, {_nt('s')} || ' ' || {_nt('p')} || ' ' || {_nt('o')} || ' .' AS line
FROM (SELECT DISTINCT s, p, o FROM graphdl_statements)
"""
