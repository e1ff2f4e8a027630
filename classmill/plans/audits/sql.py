"""Reference SQL for the audits; see ``classmill.plans.sql``."""

from classmill.plans.digits import sql as digits
from classmill.plans.pages import sql as pages
from classmill.plans.passengers import sql as passengers
from classmill.sources.schemas import TABLE_SCHEMAS

_ALL_LINES_CTE = f"""{passengers.PARSED_LINES}, {digits.PARSED_LINES_CTE}, {pages.PARSED_LINES},
all_lines AS (
    SELECT 'passenger_lines' AS line_table, line_id, folder, file_name, is_header,
        field_count::int AS field_count, width, accepted
    FROM passenger_lines_parsed
    UNION ALL
    SELECT 'digit_lines', line_id, folder, file_name, is_header, field_count::int, width, accepted
    FROM digit_lines_parsed
    UNION ALL
    SELECT 'web_page_lines', line_id, folder, file_name, is_header, field_count::int, width,
        accepted
    FROM web_page_lines_parsed)"""

FILE_SHAPES = f"""WITH {_ALL_LINES_CTE}
SELECT line_table, folder, file_name, header_fields, count(*) FILTER (is_header) AS header_lines,
    count(*) FILTER (NOT is_header) AS data_lines,
    count(*) FILTER (NOT is_header AND coalesce(field_count <> header_fields, true)) AS odd_lines
FROM (
    SELECT *, first_value(field_count) OVER (
        PARTITION BY line_table, folder, file_name ORDER BY line_id) AS header_fields
    FROM all_lines)
GROUP BY ALL"""

REJECTED_LINES = f"""WITH {_ALL_LINES_CTE}
SELECT line_table, line_id, folder, file_name,
    CASE WHEN is_header THEN 'header' WHEN field_count IS NULL THEN 'broken'
        WHEN field_count <> width THEN 'field_count' ELSE 'bad_value' END AS reason,
    field_count
FROM all_lines WHERE NOT accepted"""

SPLIT_CLASS_COUNTS = f"""WITH {passengers.build_labeled_cte("passengers")}, {digits.LABELED_CTE}, {pages.CLEAN_CTE},
examples AS (
    SELECT 'passengers' AS dataset, split, label FROM labeled
    UNION ALL SELECT 'digit_images', split, label FROM labeled_images
    UNION ALL SELECT 'web_pages', split, label FROM clean)
SELECT dataset, coalesce(split, 'all') AS split, coalesce(label::varchar, 'all') AS label,
    count(*) AS row_count, count(*) / any_value(total) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY dataset) AS total FROM examples) AS counted
GROUP BY dataset, ROLLUP (counted.split, counted.label)"""

TABLE_SHAPES = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
    (SELECT count(*)::int FROM (DESCRIBE {name})) AS column_count
FROM {name}""" for name in TABLE_SCHEMAS
)
