"""Reference SQL (DuckDB dialect) for the GraphML jobs in ``graphloom.plans.graphml``."""

# Numbers are formatted like the JVM's %.2f: the shortest decimal text of the
# double, rounded half away from zero.  The first CTE entries pick distinct
# elements, the first data entry of each key, positions and kept edges.
GRAPHML_CTE = r"""
els AS (SELECT DISTINCT ON (doc, kind, xml_id) doc, kind, xml_id, source, target, data FROM graphml_elements),
entries AS (
    SELECT doc, kind, xml_id, unnest(data) AS e, generate_subscripts(data, 1) AS pos FROM els
),
kv AS (
    SELECT doc, kind, xml_id, e.key AS k, first(e.value ORDER BY pos) AS v
    FROM entries GROUP BY doc, kind, xml_id, e.key
),
nodes AS (
    SELECT n.doc, n.xml_id AS id,
           (SELECT v FROM kv WHERE kv.doc = n.doc AND kv.kind = 'node' AND kv.xml_id = n.xml_id AND k = 'x') AS xs,
           (SELECT v FROM kv WHERE kv.doc = n.doc AND kv.kind = 'node' AND kv.xml_id = n.xml_id AND k = 'y') AS ys
    FROM els n WHERE kind = 'node'
),
pos AS (
    SELECT doc, id, coalesce(try_cast(trim(xs) AS DOUBLE), 0.0) AS x, coalesce(try_cast(trim(ys) AS DOUBLE), 0.0) AS y
    FROM nodes
),
kept AS (
    SELECT e.doc, e.xml_id, e.source AS src, e.target AS dst,
           (SELECT v FROM kv WHERE kv.doc = e.doc AND kv.kind = 'edge' AND kv.xml_id = e.xml_id AND k = 'labele') AS labele
    FROM els e
    WHERE kind = 'edge'
      AND EXISTS (SELECT 1 FROM els n WHERE n.kind = 'node' AND n.doc = e.doc AND n.xml_id = e.source)
      AND EXISTS (SELECT 1 FROM els n WHERE n.kind = 'node' AND n.doc = e.doc AND n.xml_id = e.target)
),
sizes AS (SELECT doc, count(*) AS nv, sqrt(2000.0e0 * 2000.0e0 / count(*)) AS k FROM pos GROUP BY doc)
"""

REPULSION_FORCES_SQL = (
    "WITH "
    + GRAPHML_CTE
    + r""",
terms AS (
    SELECT v.doc, v.id, v.x - u.x AS ddx, v.y - u.y AS ddy, s.k,
           greatest(1e-4, sqrt((v.x - u.x) * (v.x - u.x) + (v.y - u.y) * (v.y - u.y))) AS d
    FROM pos v JOIN pos u ON v.doc = u.doc AND v.id <> u.id JOIN sizes s ON s.doc = v.doc
)
SELECT p.doc, p.id, coalesce(sum(ddx * (k * k / d) / d), 0.0) AS dx, coalesce(sum(ddy * (k * k / d) / d), 0.0) AS dy
FROM pos p LEFT JOIN terms t ON p.doc = t.doc AND p.id = t.id
GROUP BY p.doc, p.id
"""
)

LOCAL_REPULSION_FORCES_SQL = (
    "WITH "
    + GRAPHML_CTE
    + r""",
nbr AS (SELECT doc, src AS id, dst AS uid FROM kept WHERE src <> dst
        UNION SELECT doc, dst, src FROM kept WHERE src <> dst),
terms AS (
    SELECT v.doc, v.id, v.x - u.x AS ddx, v.y - u.y AS ddy, s.k,
           greatest(1e-4, sqrt((v.x - u.x) * (v.x - u.x) + (v.y - u.y) * (v.y - u.y))) AS d
    FROM nbr JOIN pos v ON v.doc = nbr.doc AND v.id = nbr.id JOIN pos u ON u.doc = nbr.doc AND u.id = nbr.uid
    JOIN sizes s ON s.doc = v.doc
)
SELECT p.doc, p.id, coalesce(sum(ddx * (k * k / d) / d), 0.0) AS dx, coalesce(sum(ddy * (k * k / d) / d), 0.0) AS dy
FROM pos p LEFT JOIN terms t ON p.doc = t.doc AND p.id = t.id
GROUP BY p.doc, p.id
"""
)

ATTRACTION_FORCES_SQL = (
    "WITH "
    + GRAPHML_CTE
    + r""",
ends AS (SELECT doc, src AS id, dst AS uid FROM kept UNION ALL SELECT doc, dst, src FROM kept),
terms AS (
    SELECT v.doc, v.id, v.x - u.x AS ddx, v.y - u.y AS ddy, s.k,
           greatest(1e-4, sqrt((v.x - u.x) * (v.x - u.x) + (v.y - u.y) * (v.y - u.y))) AS d
    FROM ends JOIN pos v ON v.doc = ends.doc AND v.id = ends.id JOIN pos u ON u.doc = ends.doc AND u.id = ends.uid
    JOIN sizes s ON s.doc = v.doc
)
SELECT p.doc, p.id, coalesce(sum(-ddx * (d * d / k) / d), 0.0) AS dx, coalesce(sum(-ddy * (d * d / k) / d), 0.0) AS dy
FROM pos p LEFT JOIN terms t ON p.doc = t.doc AND p.id = t.id
GROUP BY p.doc, p.id
"""
)

GEPHI_CSV_ROWS_SQL = (
    "WITH "
    + GRAPHML_CTE
    + r"""
SELECT doc, 'nodes' AS file, id AS a, xs AS b, ys AS c FROM nodes
UNION ALL
SELECT doc, 'edges', src, dst, coalesce(labele, '') FROM kept
"""
)

SIGMA_JSON_ROWS_SQL = (
    "WITH "
    + GRAPHML_CTE
    + r""",
numbered AS (
    SELECT doc, src, dst, src || '_' || dst AS base,
           row_number() OVER (PARTITION BY doc, src || '_' || dst ORDER BY xml_id) AS n
    FROM kept
)
SELECT doc, 'node' AS kind, id, NULL::VARCHAR AS source, NULL::VARCHAR AS target,
       'Node ' || id || ' (' || printf('%.2f', round(x::VARCHAR::DECIMAL(38, 12), 2)) || ', ' || printf('%.2f', round(y::VARCHAR::DECIMAL(38, 12), 2)) || ')' AS label,
       x, y, 2 AS size
FROM pos
UNION ALL
SELECT doc, 'edge', CASE WHEN n = 1 THEN base ELSE base || '_' || n END, src, dst, NULL, NULL, NULL, NULL
FROM numbered
"""
)

TRIPLET_INSPECTION_SQL = (
    "WITH "
    + GRAPHML_CTE
    + r""",
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY doc ORDER BY xml_id) AS rn FROM kept
)
SELECT f.doc, f.xml_id,
       f.src || ' (x:' || printf('%05.2f', round(coalesce(p.x, 0.0)::VARCHAR::DECIMAL(38, 12), 2)) || ', y:' || printf('%05.2f', round(coalesce(p.y, 0.0)::VARCHAR::DECIMAL(38, 12), 2))
       || '), linkTo( ' || f.dst || ' )=' || coalesce(f.labele, '') AS line
FROM firsts f LEFT JOIN pos p ON p.doc = f.doc AND p.id = f.src
WHERE rn <= 10
"""
)
