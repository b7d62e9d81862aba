"""Reference SQL (DuckDB dialect) for the graph jobs, over the view ``trust_edges``.

The iterative algorithms are unrolled into one materialized step per round.
Tests run these in DuckDB and compare them with the Spark jobs.
"""

_VERTICES = "SELECT DISTINCT id FROM (SELECT src AS id FROM trust_edges UNION ALL SELECT dst FROM trust_edges)"

GRAPH_VERTICES_SQL = _VERTICES

IN_DEGREES_SQL = "SELECT dst AS id, COUNT(*) AS in_degree FROM trust_edges GROUP BY dst"

ADJACENCY_LIST_SQL = """
SELECT src, list_sort(list(dst)) AS dsts,
       CAST(src AS VARCHAR) || ': ' || array_to_string(list_sort(list(dst)), ' ') AS line
FROM trust_edges GROUP BY src"""

ADJACENCY_EDGES_SQL = "SELECT src, dst FROM trust_edges"

VERTEX_INDEX_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS idx, id,
       CASE WHEN id IN (SELECT src FROM trust_edges) THEN CAST(id AS VARCHAR) END AS title
FROM ({_VERTICES}) v"""

HITS_SEED_SQL = f"""
SELECT id, 1.0::DOUBLE AS score FROM ({_VERTICES}) v
WHERE id BETWEEN 1 AND (SELECT max(src) - 1 FROM trust_edges)"""

AUTHORITY_STEP_SQL = f"""
SELECT e.dst AS id, SUM(h.score) AS score
FROM trust_edges e JOIN ({HITS_SEED_SQL}) h ON e.src = h.id GROUP BY e.dst"""

HUB_STEP_SQL = f"""
SELECT e.src AS id, SUM(a.score) AS score
FROM trust_edges e JOIN ({AUTHORITY_STEP_SQL}) a ON e.dst = a.id GROUP BY e.src"""

L2_NORMALIZE_SQL = f"""
SELECT id, CASE WHEN sum(score * score) OVER () > 0
                THEN score / sqrt(sum(score * score) OVER ()) END AS score
FROM ({AUTHORITY_STEP_SQL}) a"""


def _pagerank(iterations: int, reset: float, source: int | None) -> str:
    teleport = "1.0" if source is None else f"CASE WHEN id = {source} THEN 1.0 ELSE 0.0 END"
    steps = [
        f"v AS MATERIALIZED ({_VERTICES})",
        "w AS MATERIALIZED (SELECT e.src, e.dst, 1.0 / d.deg AS w FROM trust_edges e JOIN "
        "(SELECT src, COUNT(*) AS deg FROM trust_edges GROUP BY src) d USING (src))",
        f"t AS MATERIALIZED (SELECT id, CAST({teleport} AS DOUBLE) AS t FROM v)",
        "r0 AS MATERIALIZED (SELECT id, t AS r FROM t)",
    ]
    for i in range(1, iterations + 1):
        steps.append(
            f"r{i} AS MATERIALIZED (SELECT t.id, {reset} * t.t + {1 - reset} * coalesce(s.c, 0.0) AS r "
            f"FROM t LEFT JOIN (SELECT w.dst AS id, SUM(p.r * w.w) AS c FROM w JOIN r{i - 1} p "
            f"ON w.src = p.id GROUP BY w.dst) s ON t.id = s.id)")
    target = "(SELECT COUNT(*) FROM v)" if source is None else "1.0"
    last = f"r{iterations}"
    return (f"WITH {', '.join(steps)} SELECT id, r * {target} / (SELECT SUM(r) FROM {last}) "
            f"AS pagerank FROM {last}")


PAGERANK_SQL = _pagerank(20, 0.2, None)

PERSONALIZED_PAGERANK_SQL = _pagerank(20, 0.2, 18)

TOP_VERTICES_SQL = f"SELECT id, pagerank FROM ({PAGERANK_SQL}) p ORDER BY pagerank DESC, id LIMIT 5"


def _hits_steps(iterations: int) -> list[str]:
    steps = [f"h0 AS MATERIALIZED ({HITS_SEED_SQL})"]
    for i in range(1, iterations + 1):
        steps.append(
            f"ar{i} AS MATERIALIZED (SELECT e.dst AS id, SUM(h.score) AS score FROM trust_edges e "
            f"JOIN h{i - 1} h ON e.src = h.id GROUP BY e.dst)")
        steps.append(
            f"a{i} AS MATERIALIZED (SELECT id, score / sqrt(SUM(score * score) OVER ()) AS score FROM ar{i})")
        steps.append(
            f"hr{i} AS MATERIALIZED (SELECT e.src AS id, SUM(a.score) AS score FROM trust_edges e "
            f"JOIN a{i} a ON e.dst = a.id GROUP BY e.src)")
        steps.append(
            f"h{i} AS MATERIALIZED (SELECT id, score / sqrt(SUM(score * score) OVER ()) AS score FROM hr{i})")
    return steps


def _hits(iterations: int) -> str:
    return (f"WITH {', '.join(_hits_steps(iterations))} "
            f"SELECT v.id, coalesce(a.score, 0.0) AS authority, coalesce(h.score, 0.0) AS hub "
            f"FROM ({_VERTICES}) v LEFT JOIN a{iterations} a ON v.id = a.id "
            f"LEFT JOIN h{iterations} h ON v.id = h.id")


def _hits_trace(iterations: int, k: int) -> str:
    parts = []
    for i in range(1, iterations + 1):
        for role, rel in (("authority", f"a{i}"), ("hub", f"h{i}")):
            parts.append(
                f"SELECT * FROM (SELECT {i} AS iteration, '{role}' AS role, CAST(row_number() OVER "
                f"(ORDER BY score DESC, id) AS INTEGER) AS rank, id, score FROM {rel}) x WHERE rank <= {k}")
    return f"WITH {', '.join(_hits_steps(iterations))} " + " UNION ALL ".join(parts)


HITS_SQL = _hits(10)

HITS_TRACE_SQL = _hits_trace(10, 20)


def _ranked(measure: str, sql: str, column: str) -> str:
    return (f"SELECT '{measure}' AS measure, CAST(row_number() OVER (ORDER BY {column} DESC, id) AS INTEGER)"
            f" AS rank, id, CAST({column} AS DOUBLE) AS score FROM ({sql}) x ORDER BY {column} DESC, id LIMIT 5")


LINK_RANK_REPORT_SQL = " UNION ALL ".join([
    f"SELECT * FROM ({_ranked('in_degree', IN_DEGREES_SQL, 'in_degree')})",
    f"SELECT * FROM ({_ranked('pagerank', PAGERANK_SQL, 'pagerank')})",
    f"SELECT * FROM ({_ranked('personalized', PERSONALIZED_PAGERANK_SQL, 'pagerank')})",
])
