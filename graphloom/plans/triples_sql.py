"""Reference SQL (DuckDB dialect) for the RDF dump jobs in ``graphloom.plans.triples``."""

# The statement grammar, written out for SQL: quotes are doubled.
_IRI = r'<(?:[^<>"{}|^`\\\x00-\x20]|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8})*>'
_BLANK = r"_:[\pL\pN_:](?:[\pL\pN_:.\-]*[\pL\pN_:\-])?"
_LITERAL = (
    r'''"(?:[^"\\\n\r]|\\[tbnrf"''\\]|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8})*"'''
    + r"(?:@[A-Za-z]+(?:-[A-Za-z0-9]+)*|\^\^" + _IRI + ")?"
)
STATEMENT = (
    f"^({_IRI}|{_BLANK})[ \\t]*({_IRI})[ \\t]*({_IRI}|{_BLANK}|{_LITERAL})(?:[ \\t]*({_IRI}))?[ \\t]*\\.\\z"
)

# Parsed statement lines and the interaction star over the statement set.
PARSED_TRIPLES_CTE = (
    r"""
lines AS (SELECT DISTINCT ON (dump_file, line_no) dump_file, line_no, line,
                 trim(line, ' ' || chr(9)) AS t FROM triple_lines),
parsed AS (
    SELECT dump_file, line_no, line, t,
           CASE WHEN t = '' OR starts_with(t, '#') THEN 'skip'
                WHEN regexp_matches(t, '"""
    + STATEMENT
    + r"""') THEN 'statement' ELSE 'reject' END AS status
    FROM lines
),
raw AS (
    SELECT dump_file, line_no,
           regexp_extract(t, '"""
    + STATEMENT
    + r"""', ['s', 'p', 'o', 'g']) AS m
    FROM parsed WHERE status = 'statement'
),
stmts AS (
    SELECT dump_file, line_no,
           CASE WHEN starts_with(m.s, '<') THEN m.s[2:-2] ELSE m.s END AS s,
           m.p[2:-2] AS p,
           CASE WHEN starts_with(m.o, '<') THEN m.o[2:-2] ELSE m.o END AS o,
           CASE WHEN m.g = '' THEN NULL ELSE m.g[2:-2] END AS g
    FROM raw
),
st AS (SELECT DISTINCT s, p, o FROM stmts),
star AS (
    SELECT DISTINCT a.s AS d, t.o AS d_name, a.o AS i
    FROM st a JOIN st t ON t.s = a.s AND t.p = 'http://vocab.example.org/pharma#title'
    WHERE a.p = 'http://vocab.example.org/pharma#interactor-in'
      AND EXISTS (SELECT 1 FROM st y WHERE y.s = a.s AND y.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
                  AND y.o = 'http://vocab.example.org/pharma#Drug')
),
pairs AS (
    SELECT DISTINCT x.d AS d1, x.d_name AS d1_name, y.d AS d2, y.d_name AS d2_name, x.i
    FROM star x JOIN star y ON x.i = y.i WHERE x.d <> y.d
)
"""
)

TRIPLE_PARSE_SQL = "WITH " + PARSED_TRIPLES_CTE + "SELECT dump_file, line_no, s, p, o, g FROM stmts"

TRIPLE_REJECTS_SQL = "WITH " + PARSED_TRIPLES_CTE + "SELECT dump_file, line_no, line FROM parsed WHERE status = 'reject'"

DRUG_TITLE_BINDINGS_SQL = "WITH " + PARSED_TRIPLES_CTE + "SELECT d, d_name, i FROM star"

INTERACTION_PAIRS_SQL = "WITH " + PARSED_TRIPLES_CTE + "SELECT d1, d1_name, d2, d2_name, i FROM pairs"

INTERACTION_PAIRS_FIRST_THOUSAND_SQL = (
    "WITH "
    + PARSED_TRIPLES_CTE
    + r"""
SELECT pos::INTEGER AS pos, d1, d1_name, d2, d2_name, i FROM (
    SELECT row_number() OVER (ORDER BY d1, d1_name, d2,
                                       d2_name, i) AS pos, *
    FROM pairs
) WHERE pos <= 1000
"""
)

REIFIED_INTERACTIONS_SQL = (
    "WITH "
    + PARSED_TRIPLES_CTE
    + r"""
SELECT i AS s, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AS p, 'http://vocab.example.org/graphdl#Edge' AS o FROM pairs
UNION SELECT i, 'http://vocab.example.org/graphdl#source', d1 FROM pairs
UNION SELECT i, 'http://vocab.example.org/graphdl#target', d2 FROM pairs
UNION SELECT d1, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'http://vocab.example.org/graphdl#Node' FROM pairs
UNION SELECT d2, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'http://vocab.example.org/graphdl#Node' FROM pairs
"""
)

INTERACTION_EDGES_SQL = (
    "WITH "
    + PARSED_TRIPLES_CTE
    + r"""
SELECT i, max({'a': d1, 'b': d2}).a AS src, max({'a': d1, 'b': d2}).b AS dst
FROM pairs GROUP BY i
"""
)

DRUG_TARGET_GRAPH_SQL = (
    "WITH "
    + PARSED_TRIPLES_CTE.rstrip().rstrip(",")
    + r""",
titled AS (
    SELECT DISTINCT part.s AS e, part.o AS i, kind.o AS kind
    FROM stmts part
    JOIN stmts name ON name.s = part.s AND name.p = 'http://vocab.example.org/pharma#title'
    JOIN stmts kind ON kind.s = part.s AND kind.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
    WHERE part.p = 'http://vocab.example.org/pharma#interactor-in'
)
SELECT d.e AS drug, t.e AS target, count(DISTINCT d.i) AS interactions
FROM titled d JOIN titled t ON t.i = d.i
WHERE d.kind = 'http://vocab.example.org/pharma#Drug' AND t.kind = 'http://vocab.example.org/pharma#Target' AND d.e <> t.e
GROUP BY 1, 2
"""
)
