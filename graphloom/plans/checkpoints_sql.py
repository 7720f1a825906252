"""Reference SQL (DuckDB dialect) for the checkpoint jobs in ``graphloom.plans.checkpoints``."""

from graphloom.plans.corpus_sql import CORPUS_VERTICES_SQL

CHECKPOINT_CTE = r"""
saved AS (
    SELECT run_id, round, vertex_id, max(file_path) AS file_path, max(x) AS x, max(y) AS y
    FROM layout_checkpoints GROUP BY run_id, round, vertex_id
),
members AS (SELECT run_id, vertex_id FROM saved WHERE round = 1),
size AS (SELECT run_id, count(*) AS vertices FROM members GROUP BY run_id),
per_round AS (
    SELECT s.run_id, s.round, count(*) AS present
    FROM saved s JOIN members m ON m.run_id = s.run_id AND m.vertex_id = s.vertex_id
    GROUP BY s.run_id, s.round
),
complete AS (
    SELECT r.run_id, max(r.round) AS complete_round
    FROM per_round r JOIN size z ON z.run_id = r.run_id WHERE r.present = z.vertices GROUP BY r.run_id
),
runs AS (SELECT run_id, max(file_path) AS file_path, max(round) AS last_round FROM saved GROUP BY run_id)
"""

LAYOUT_CHECKPOINT_PROGRESS_SQL = (
    "WITH "
    + CHECKPOINT_CTE
    + r"""
SELECT r.run_id, r.file_path, r.last_round::INTEGER AS last_round, c.complete_round::INTEGER AS complete_round,
       r.last_round > c.complete_round AS partial, coalesce(z.vertices, 0)::BIGINT AS vertices
FROM runs r LEFT JOIN complete c USING (run_id) LEFT JOIN size z USING (run_id)
"""
)

LAYOUT_RESUME_STATE_SQL = (
    "WITH "
    + CHECKPOINT_CTE
    + r"""
SELECT s.run_id, s.file_path, s.round::INTEGER AS round, s.vertex_id, s.x, s.y
FROM saved s
JOIN complete c ON c.run_id = s.run_id AND c.complete_round = s.round
JOIN members m ON m.run_id = s.run_id AND m.vertex_id = s.vertex_id
"""
)

POSITIONED_GRAPHS_SQL = f"""
WITH state AS ({LAYOUT_RESUME_STATE_SQL}),
saved AS (
  SELECT file_path AS graph_id, vertex_id AS id, x, y FROM state
  WHERE (file_path, run_id) IN (SELECT (file_path, max(run_id)) FROM state GROUP BY file_path)
),
ends AS ({CORPUS_VERTICES_SQL})
SELECT coalesce(e.graph_id, s.graph_id) AS graph_id, coalesce(e.id, s.id) AS id,
       CASE WHEN s.id IS NULL THEN 'O' ELSE CAST(s.id AS VARCHAR) END AS label,
       coalesce(s.x, 0) AS x, coalesce(s.y, 0) AS y
FROM ends e FULL JOIN saved s ON e.graph_id = s.graph_id AND e.id = s.id
"""
