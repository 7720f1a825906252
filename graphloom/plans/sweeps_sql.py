"""Reference SQL (DuckDB dialect) for the sweep jobs in ``graphloom.plans.sweeps``."""

RANDOM_GRAPH_SWEEP_SQL = r"""
WITH valid AS (SELECT * FROM graph_sweeps WHERE n >= 1 AND p >= 0 AND p <= 1),
pairs AS (
    SELECT sweep_id, p, seed, s.src, d.dst
    FROM valid, LATERAL (SELECT range AS src FROM range(1, n + 1)) s, LATERAL (SELECT range AS dst FROM range(1, n + 1)) d
    WHERE s.src <> d.dst
)
SELECT sweep_id, src, dst FROM pairs
WHERE ('0x' || substr(md5(seed::VARCHAR || ':' || src::VARCHAR || ':' || dst::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 < p
"""
