"""Reference SQL for each streaming job's output once all input is processed; see ``plans.sql``."""

from classmill.plans import sql
from classmill.plans.digits import sql as digits
from classmill.plans.pages import sql as pages
from classmill.plans.passengers import sql as passengers

SCORED_PASSENGER_LINES = f"""WITH RECURSIVE {passengers.FILE_MODEL_CTE}
SELECT line_id, file_name, passenger_id, margin, prediction, description FROM scored_lines"""

PASSENGER_STATISTICS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(value) AS present,
    avg(value) AS mean, stddev_samp(value) AS deviation, min(value) AS minimum,
    max(value) AS maximum
FROM (SELECT {sql.finite_or_null(name)} AS value FROM passengers WHERE survived IN (0, 1))"""
    for name in ("pclass", "age", "sibsp", "parch", "fare")
)

MATCHED_OUTCOMES = f"""WITH RECURSIVE {passengers.MODEL_CTE}
SELECT passenger_id, recorded_at, reported_at, prediction, survived,
    prediction = survived AS is_correct
FROM {passengers.build_scored_subquery("passenger_arrivals")} JOIN passenger_outcomes USING (passenger_id)
WHERE survived IN (0, 1)
    AND epoch_us(reported_at) - epoch_us(recorded_at) BETWEEN 0 AND 168 * 3600000000"""

DAILY_DIGIT_COUNTS = f"""WITH RECURSIVE {digits.walk("digit_scans")}
SELECT {sql.utc_date("scanned_at")} AS day, coalesce(prediction, -1) AS prediction,
    count(*) AS images, max(scanned_at) AS last_scanned_at
FROM digit_scans LEFT JOIN stops USING (image_id) GROUP BY 1, 2"""

PREPARED_PAGE_LINES = f"""WITH {pages.PARSED_LINES}, {pages.CLEAN_CTE},
{pages.build_clean_cte("loaded_pages", "landed")},
{pages.build_scaled_cte("landed", "(FROM clean WHERE split = 'train')")}
SELECT row_id, label,
    alchemy_category IS NOT NULL AND NOT list_contains(categories, alchemy_category)
        AS new_category,
    features
FROM landed JOIN scaled USING (row_id), listed"""

DAILY_PAGE_METRICS = f"""WITH {pages.SCORED_CTE}
SELECT {sql.utc_date("crawled_at")} AS day, count(*) AS pages, count(probability) AS clean_pages,
    avg(page_loss) AS loss, avg(is_correct::int) AS accuracy, avg(probability) AS mean_probability
FROM web_pages
LEFT JOIN (
    SELECT row_id, probability, {pages.LOSS} AS page_loss, prediction = label AS is_correct
    FROM scored) USING (row_id)
GROUP BY 1"""
