"""Plain SQL equivalents of the web page jobs; see ``classmill.plans.sql``."""

from classmill.plans import sql
from classmill.sources.schemas import PAGE_MEASURES_SCHEMA, PAGE_RECORD_SCHEMA

_TYPES = {field.name: field.dataType.simpleString() for field in PAGE_RECORD_SCHEMA}
_FIELDS = {name: f"fields[{index}]" for index, name in enumerate(_TYPES, start=1)}
_TEXT_COLUMNS = [name for name, data_type in _TYPES.items() if data_type == "string"]
_NUMERIC_COLUMNS = [name for name in _TYPES if name not in _TEXT_COLUMNS]
_TEXT_MEASURES = [name for name in PAGE_MEASURES_SCHEMA.names if name in _TEXT_COLUMNS]

MEASURES = ", ".join(PAGE_MEASURES_SCHEMA.names)
NUMERIC_MEASURES = ", ".join(
    f"{sql.number(measure) if measure in _TEXT_COLUMNS else sql.finite_or_null(measure)} AS {measure}"
    for measure in PAGE_MEASURES_SCHEMA.names
)
UNPARSABLE_MEASURES = ", ".join(
    f"CASE WHEN {measure} NOT IN ('', '?') AND {sql.number(measure)} IS NULL THEN '{measure}' END"
    for measure in _TEXT_MEASURES
)
HAS_UNKNOWN = f"list_contains([{', '.join(_TEXT_COLUMNS)}], '?')"
LOSS = """-ln(if(label = 1, least(greatest(probability, 1e-7), 1 - 1e-7),
    1 - least(greatest(probability, 1e-7), 1 - 1e-7)))"""


def _cast_field(name: str) -> str:
    if name in _TEXT_COLUMNS:
        return _FIELDS[name]
    if _TYPES[name] == "double":
        return sql.number(_FIELDS[name])
    return sql.parse_integer(_FIELDS[name], _TYPES[name])


def build_clean_cte(source: str, name: str = "clean") -> str:
    """Build a CTE of the valid pages in ``source``, with their split and numeric measures."""
    valid_measures_predicate = " AND ".join(
        f"(coalesce({measure}, '') = '' OR {sql.number(measure)} IS NOT NULL)"
        for measure in _TEXT_MEASURES
    )
    return f"""{name} AS MATERIALIZED (
    SELECT row_id, if({sql.uniform("row_id")} < 0.8e0, 'train', 'test') AS split, label,
        nullif(alchemy_category, '') AS alchemy_category, {NUMERIC_MEASURES}
    FROM (FROM {source} WHERE NOT {HAS_UNKNOWN} AND label IN (0, 1) AND {valid_measures_predicate}))"""


def build_scaled_cte(source: str, range_source: str) -> str:
    """Build the ``scaled`` CTE with the min-max scaled features of ``source``.

    Ranges come from ``range_source`` and categories from the ``clean`` CTE.
    """

    def build_unpivot_subquery(relation: str) -> str:
        return f"""(
        SELECT row_id, generate_subscripts(x, 1) AS i, unnest(x) AS value
        FROM (
            SELECT row_id, [{MEASURES}]
                || list_transform(categories, lambda c: if(c = alchemy_category, 1e0, 0)) AS x
            FROM {relation}, listed))"""

    return f"""{_CATEGORIES_CTE},
ranges AS (SELECT i, min(value) AS low, max(value) AS high FROM {build_unpivot_subquery(range_source)} GROUP BY i),
scaled AS (
    SELECT row_id, list(coalesce((value - low) / nullif(high - low, 0), 0) ORDER BY i) AS features
    FROM {build_unpivot_subquery(source)} LEFT JOIN ranges USING (i) GROUP BY row_id)"""


def _build_layer_cte(layer: int, input_cte: str, activation: str) -> str:
    return f"""layer_{layer} AS (
    SELECT row_id, to_unit AS unit, {activation} AS value
    FROM (FROM {input_cte} WHERE unit <> 'bias' UNION ALL SELECT row_id, 'bias', 1 FROM clean)
    JOIN network_weights ON layer = {layer} AND from_unit = unit
    GROUP BY row_id, to_unit)"""


_CATEGORIES_CTE = """listed AS (
    SELECT coalesce(list(DISTINCT alchemy_category ORDER BY alchemy_category), []) AS categories
    FROM clean WHERE alchemy_category IS NOT NULL)"""

PARSED_LINES = f"""{sql.build_split_lines_cte("web_page_lines", "\t")},
web_page_lines_parsed AS MATERIALIZED (
    SELECT line_id, folder, file_name, is_header, len(fields) AS field_count, 27 AS width,
        {", ".join(f"{_cast_field(name)} AS {name}" for name in _TYPES)},
        coalesce(field_count = width AND list_count([{", ".join(_NUMERIC_COLUMNS)}])
            = list_count([{", ".join(_FIELDS[name] for name in _NUMERIC_COLUMNS)}]), false) AS accepted
    FROM web_page_lines_cut),
loaded_pages AS (
    SELECT line_id AS row_id, {", ".join(_TYPES)} FROM web_page_lines_parsed WHERE accepted)"""

CLEAN_CTE = build_clean_cte("web_pages")

SCORED_CTE = f"""{CLEAN_CTE},
inputs AS (
    SELECT row_id,
        unnest({PAGE_MEASURES_SCHEMA.names} || ['alchemy_category_' || alchemy_category]) AS unit,
        unnest([{MEASURES}, 1]) AS value
    FROM clean),
{_build_layer_cte(1, "inputs", "greatest(sum(weight * value), 0)")},
{_build_layer_cte(2, "layer_1", "greatest(sum(weight * value), 0)")},
{_build_layer_cte(3, "layer_2", "sum(weight * value)")},
scored AS (
    SELECT row_id, split, label, alchemy_category,
        1 / (1 + exp(least(-coalesce(value, 0), 700))) AS sigmoid,
        if(sigmoid < 1e-300, 0, sigmoid) AS probability, (probability > 0.5)::int AS prediction
    FROM clean LEFT JOIN (FROM layer_3 WHERE unit = 'out') USING (row_id))"""

LOADED_PAGES = f"WITH {PARSED_LINES} SELECT * FROM loaded_pages"

INFERRED_TYPES = f"""WITH {sql.build_split_lines_cte("web_page_lines", "\t")},
cells AS (
    SELECT generate_subscripts(fields, 1) - 1 AS place, unnest(fields) AS cell
    FROM web_page_lines_cut WHERE len(fields) = 27 AND NOT is_header)
SELECT i::int AS position, count(place) - count(cell) AS empties,
    count(*) FILTER (cell = '?') AS unknowns, count({sql.parse_integer("cell")}) AS integers,
    count({sql.number("cell")}) - integers AS decimals,
    count(cell) - unknowns - integers - decimals AS texts,
    CASE WHEN unknowns + texts > 0 THEN 'string' WHEN decimals + empties > 0 THEN 'double'
        ELSE 'bigint' END AS inferred_type
FROM range(27) r(i) LEFT JOIN cells ON place = i GROUP BY i"""

CLEAN_PAGES = f"WITH {CLEAN_CTE} SELECT * FROM clean"

UNKNOWN_CELLS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS pages,
    count(*) FILTER ({name} = '?') AS "unknown",
    count(*) FILTER ({name} = '?'
        AND NOT list_contains([{", ".join(other for other in _TEXT_COLUMNS if other != name)}], '?'))
        AS only_unknown,
    count(*) FILTER (coalesce({name}, '') = '') AS missing,
    count(*) FILTER ({HAS_UNKNOWN}) AS dropped
FROM web_pages""" for name in _TEXT_COLUMNS
)

CATEGORY_INDICATORS = f"""WITH {CLEAN_CTE}, {_CATEGORIES_CTE}
SELECT row_id, list_position(categories, alchemy_category) - 1 AS position,
    'alchemy_category_' || alchemy_category AS column_name,
    list_transform(categories, lambda c: if(c = alchemy_category, 1, 0)) AS indicators
FROM clean, listed"""

SCALED_FEATURES = f"""WITH {CLEAN_CTE}, {build_scaled_cte("clean", "(FROM clean WHERE split = 'train')")}
SELECT row_id, split, label, features FROM clean JOIN scaled USING (row_id)"""

FEATURES_FROM_FILES = f"""WITH {PARSED_LINES}, {build_clean_cte("loaded_pages")}, {build_scaled_cte("clean", "clean")}
SELECT row_id, split, label, features FROM clean JOIN scaled USING (row_id)"""

MEASURE_RANGES = f"""WITH {CLEAN_CTE},
cells AS (
    SELECT measure, split, row_id, value,
        min(value) FILTER (split = 'train') OVER (PARTITION BY measure) AS train_min,
        max(value) FILTER (split = 'train') OVER (PARTITION BY measure) AS train_max
    FROM (SELECT unnest({PAGE_MEASURES_SCHEMA.names}) AS measure)
    LEFT JOIN (FROM clean UNPIVOT INCLUDE NULLS (value FOR measure IN ({MEASURES})))
        USING (measure))
SELECT measure, train_min, train_max, min(value) FILTER (split = 'test') AS test_min,
    max(value) FILTER (split = 'test') AS test_max, count(row_id) - count(value) AS missing,
    count(*) FILTER (split = 'test' AND value NOT BETWEEN train_min AND train_max) AS test_outside,
    count(DISTINCT value) FILTER (split = 'train') < 2 AS is_constant
FROM cells GROUP BY measure, train_min, train_max"""

TAIL_HOLDOUT = f"""WITH {CLEAN_CTE}
SELECT row_id,
    CASE WHEN clean.split = 'test' THEN 'test'
        WHEN row_number() OVER (PARTITION BY clean.split ORDER BY row_id)
            <= 9 * count(*) OVER (PARTITION BY clean.split) // 10 THEN 'fit'
        ELSE 'validation' END AS split,
    label
FROM clean"""

SCORED_PAGES = f"WITH {SCORED_CTE} SELECT row_id, probability, prediction FROM scored"

SPLIT_METRICS = f"""WITH {SCORED_CTE}
SELECT split, count(*) AS pages, avg({LOSS}) AS loss, avg((prediction = label)::int) AS accuracy,
    greatest(avg(label), avg(1 - label)) AS majority_share
FROM scored GROUP BY split"""

THRESHOLD_SWEEP = f"""WITH {SCORED_CTE}
SELECT split, step::int AS threshold_percent, {sql.CONFUSION_COUNTS},
    avg((prediction = label)::int) AS accuracy, avg(label) FILTER (prediction = 1) AS "precision",
    avg(prediction) FILTER (label = 1) AS recall
FROM (
    SELECT split, label, step, (probability > step / 100)::int AS prediction
    FROM scored, range(5, 100, 5) r(step))
GROUP BY split, step"""

WORST_ERRORS = f"""WITH {SCORED_CTE}
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY round(loss, 6) DESC, row_id)::int AS place,
    row_id, url, errors.label, probability, loss
FROM (
    SELECT *, coalesce(alchemy_category, '') AS category, {LOSS} AS loss
    FROM scored WHERE prediction <> label) AS errors
JOIN web_pages USING (row_id)
QUALIFY place <= 10"""
