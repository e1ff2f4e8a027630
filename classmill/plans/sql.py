"""Shared fragments for the jobs' reference SQL.

Each ``sql`` module reimplements its package's jobs in DuckDB SQL, over views named after the
input tables. The queries are written for clarity rather than scale and share no code with the
Spark jobs; the tests compare the two.
"""

CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn"""


def uniform(key: str, seed: str = "10") -> str:
    """Build an expression that hashes a key to a uniform value in [0, 1) for split assignment."""
    return f"('0x' || left(md5({seed} || ':' || {key}), 8))::bigint / 4294967296e0"


def three_way_split(u: str) -> str:
    """Build an expression that maps a uniform value to an 8:1:1 train/validation/test split."""
    return f"CASE WHEN {u} < 0.8e0 THEN 'train' WHEN {u} < 0.9e0 THEN 'validation' ELSE 'test' END"


def finite_or_null(expr: str) -> str:
    """Build a cast to double that yields null for null, NaN or infinite values."""
    return f"CASE WHEN isfinite({expr}::double) THEN {expr}::double END"


def parse_integer(expr: str, sql_type: str = "bigint") -> str:
    """Build an expression that parses a string as an integer, or yields null if invalid."""
    is_integer = f"regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
    return f"CASE WHEN {is_integer} THEN try_cast({expr} AS {sql_type}) END"


def number(expr: str) -> str:
    """Build an expression that parses a string as a finite double, or yields null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = finite_or_null(f"try_cast({expr} AS double)")
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {value} END"


def utc_date(timestamp: str) -> str:
    """Build an expression that formats a timestamp as a UTC date, or ``unknown`` if null."""
    return f"coalesce(strftime(make_timestamp(epoch_us({timestamp})), '%Y-%m-%d'), 'unknown')"


def auc(predicate: str = "true", prediction_col: str = "prediction") -> str:
    """Build an aggregate for the AUC of hard predictions over rows matching ``predicate``."""
    return f"""(avg({prediction_col}) FILTER (label = 1 AND {predicate})
        + avg(1 - {prediction_col}) FILTER (label = 0 AND {predicate})) / 2"""


def build_split_lines_cte(table: str, separator: str) -> str:
    """Build the ``<table>_cut`` CTE, adding ``fields`` (null if malformed) and ``is_header``."""
    field_re = f'("(?:[^"]|"")*"|[^"{separator}]*)'
    return f"""{table}_cut AS (
    SELECT line_id, folder, file_name, line,
        body = first(body) OVER (PARTITION BY folder, file_name ORDER BY line_id) AS is_header,
        CASE WHEN regexp_full_match(body, '{field_re}({separator}{field_re})*') THEN list_transform(
            regexp_extract_all(body || '{separator}', '{field_re}{separator}', 1),
            lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
        ) END AS fields
    FROM (SELECT *, if(right(line, 1) = chr(13), left(line, -1), line) AS body FROM {table}))"""


def build_svm_descent_cte(num_features: int, name: str = "svm") -> str:
    """Build CTEs ``<name>_descent`` (all iterations) and ``<name>`` (final weights per run).

    Reads ``<name>_runs(run, rowset, iterations, step, regularization)`` and
    ``<name>_rows(rowset, label, x)``. Uses compensated summation because large weights amplify
    rounding errors in margins near 0.
    """
    neg_gradient_sums = ", ".join(
        f"coalesce(fsum(z * x[{i}]) FILTER (z * list_dot_product(w, x) < 1), 0)"
        for i in range(1, num_features + 1)
    )
    return f"""{name}_descent AS (
    SELECT run, 0 AS t, list_resize([0e0], {num_features}, 0e0) AS w, 0e0 AS change, false AS converged
    FROM {name}_runs
    UNION ALL
    SELECT run, t + 1, moved, list_distance(moved, w),
        t > 0 AND list_distance(moved, w) < 1e-3 * greatest(sqrt(list_dot_product(moved, moved)), 1)
    FROM (
        SELECT *, list_transform(
            w, lambda v, i: v * (1 - rate * regularization) + rate / n * pull[i]) AS moved
        FROM (
            SELECT run, t, w, regularization, step / sqrt(t + 1) AS rate,
                greatest(count(z), 1) AS n, [{neg_gradient_sums}] AS pull
            FROM {name}_descent
            JOIN {name}_runs USING (run)
            LEFT JOIN (SELECT rowset, 2 * label - 1 AS z, x FROM {name}_rows) USING (rowset)
            WHERE t < iterations AND NOT converged
            GROUP BY ALL))),
{name} AS MATERIALIZED (SELECT run, arg_max(w, t) AS w FROM {name}_descent GROUP BY run)"""
