"""Reference SQL for the individual preprocessing steps; see ``classmill.plans.sql``."""

from classmill.plans import sql
from classmill.plans.digits import sql as digits
from classmill.plans.pages import sql as pages
from classmill.plans.passengers import sql as passengers

DATA_LINES = f"""WITH {sql.build_split_lines_cte("passenger_lines", ",")}
SELECT line_id, folder, file_name, line FROM passenger_lines_cut WHERE NOT is_header"""

RECORDS_WITHOUT_NAMES = "SELECT * EXCLUDE (name, recorded_at) FROM passengers"

RECORDS_OF_KNOWN_AGE = "SELECT * FROM passengers WHERE isfinite(age)"

FEATURE_VECTORS = f"""
SELECT passenger_id, label::double AS label,
    [male, port_c, port_q, port_other, pclass, age, sibsp, parch, fare] AS features
FROM ({passengers.UNSCALED_FEATURES})"""

SCAN_MATRICES = f"""
SELECT image_id, {digits.MATRIX} AS image FROM digit_scans WHERE {digits.IS_VALID_IMAGE}"""

FIRST_PAGES = "SELECT * FROM web_pages ORDER BY row_id LIMIT 10"

PAGES_WITHOUT_UNKNOWNS = f"SELECT * FROM web_pages WHERE NOT {pages.HAS_UNKNOWN}"

PAGE_MODEL_COLUMNS = f"SELECT label, alchemy_category, {pages.MEASURES} FROM web_pages"

PAGE_NUMBERS = f"""
SELECT row_id, {pages.NUMERIC_MEASURES},
    nullif(concat_ws(',', {pages.UNPARSABLE_MEASURES}), '') AS unparsable
FROM web_pages"""
