"""Reference SQL for the digit jobs; see ``classmill.plans.sql``."""

from classmill.plans import sql

IS_VALID_IMAGE = "len(pixels) = 784 AND list_count(pixels) = 784"
MATRIX = "list_transform(range(28), lambda r: pixels[r * 28 + 1 : r * 28 + 28])"

PARSED_LINES_CTE = f"""{sql.build_split_lines_cte("digit_lines", ",")},
digit_lines_parsed AS MATERIALIZED (
    SELECT *, coalesce(field_count = width AND list_count(pixels) = 784
        AND (folder <> 'train' OR label BETWEEN 0 AND 9), false) AS accepted
    FROM (
        SELECT line_id, folder, file_name, is_header, len(fields) AS field_count,
            if(folder = 'train', 785, 784) AS width,
            if(folder = 'train', {sql.parse_integer("fields[1]", "int")}, NULL) AS label,
            list_transform(fields[-784:], lambda f: {sql.number("f")}) AS pixels
        FROM digit_lines_cut))"""

LABELED_CTE = f"""labeled_images AS MATERIALIZED (
    SELECT *, {sql.three_way_split(sql.uniform("image_id"))} AS split
    FROM digit_images WHERE label BETWEEN 0 AND 9 AND {IS_VALID_IMAGE})"""

_CELLS_CTE = f"""{LABELED_CTE},
cells AS (
    SELECT split, label, (generate_subscripts(pixels, 1) - 1)::int AS pixel, unnest(pixels) AS value
    FROM labeled_images)"""


def walk(image_table: str) -> str:
    """Build the tree traversal CTEs.

    ``visits`` holds every stored node on a valid image's path, and ``stops`` its terminal node.
    """
    return f"""visits AS (
    SELECT image_id, node_path, digit FROM {image_table}, tree_nodes
    WHERE node_path = 'T' AND {IS_VALID_IMAGE}
    UNION ALL
    SELECT image_id, child.node_path, child.digit
    FROM (
        SELECT image_id, node_path || if(pixels[pixel + 1] <= threshold, 'L', 'R') AS wanted
        FROM visits JOIN {image_table} USING (image_id) JOIN tree_nodes USING (node_path)
        WHERE pixel BETWEEN 0 AND 783 AND isfinite(threshold))
    JOIN tree_nodes child ON child.node_path = wanted),
stops AS (
    SELECT image_id, max(node_path) AS node_path, arg_max(digit, node_path) AS prediction
    FROM visits GROUP BY image_id)"""


CLASSIFIED_CTE = f"""{LABELED_CTE}, {walk("labeled_images")},
classified AS (
    SELECT image_id, split, label, node_path, prediction
    FROM labeled_images LEFT JOIN stops USING (image_id))"""

LOADED_IMAGES = f"""WITH {PARSED_LINES_CTE}
SELECT line_id AS image_id, folder, label, pixels FROM digit_lines_parsed WHERE accepted"""

LOADED_FILES = f"""WITH {PARSED_LINES_CTE}
SELECT folder, file_name, count(*) AS images, min(line_id) AS first_image_id,
    max(line_id) AS last_image_id, sum(list_sum(pixels)) AS pixel_sum
FROM digit_lines_parsed WHERE accepted GROUP BY ALL"""

SPLITS = f"""WITH {LABELED_CTE}
SELECT image_id, split, label, pixels::double[] AS features FROM labeled_images"""

PIXEL_STATISTICS = f"""WITH {_CELLS_CTE}
SELECT pixel, pixel // 28 AS pixel_row, pixel % 28 AS pixel_column, count(*) AS images,
    count(*) FILTER (value <> 0) AS inked, avg(value) AS mean,
    coalesce(stddev_samp(value), 0) AS deviation, min(value) AS minimum, max(value) AS maximum
FROM cells GROUP BY pixel"""

BIN_THRESHOLDS = f"""WITH {_CELLS_CTE},
ranked AS (
    SELECT pixel, value, row_number() OVER rising AS place, count(*) OVER rising AS at_or_below,
        count(*) OVER (PARTITION BY pixel) AS n
    FROM cells WHERE split = 'train' WINDOW rising AS (PARTITION BY pixel ORDER BY value))
SELECT DISTINCT pixel, value AS threshold, at_or_below, n - at_or_below AS above
FROM ranked
WHERE place IN (ceil(n / 5), ceil(2 * n / 5), ceil(3 * n / 5), ceil(4 * n / 5))
    AND at_or_below < n"""

PIXEL_GAINS = f"""WITH {_CELLS_CTE},
counts AS (SELECT pixel, value, label, count(*) AS k FROM cells WHERE split = 'train' GROUP BY ALL),
sides AS (
    SELECT pixel, threshold, unnest(['all', if(value <= threshold, 'left', 'right')]) AS side,
        label, k
    FROM counts JOIN (SELECT DISTINCT pixel, value AS threshold FROM counts) USING (pixel)),
shares AS (
    SELECT pixel, threshold, side, sum(sum(k)) OVER (PARTITION BY pixel, threshold, side) AS size,
        sum(k) / size AS p
    FROM sides GROUP BY pixel, threshold, side, label),
impurities AS (
    SELECT pixel, threshold, side, size, unnest(['gini', 'entropy']) AS impurity,
        unnest([1 - sum(p * p), -sum(p * log2(p))]) AS amount
    FROM shares GROUP BY pixel, threshold, side, size),
gains AS (
    SELECT impurity, pixel, threshold, (max(size) FILTER (side = 'left'))::bigint AS left_images,
        sum(if(side = 'all', 1, -1) * size * amount) / max(size) AS gain
    FROM impurities GROUP BY ALL)
SELECT impurity, pixel, min(threshold) FILTER (wins) AS threshold,
    arg_min(left_images, threshold) FILTER (wins) AS left_images,
    coalesce(max(gain) FILTER (wins), 0) AS gain
FROM (
    SELECT *, max(gain) OVER (PARTITION BY impurity, pixel) AS best,
        best > 1e-9 AND gain >= best - 1e-9 AS wins
    FROM gains)
GROUP BY impurity, pixel"""

SCORED_SCANS = f"""WITH RECURSIVE {walk("digit_scans")}
SELECT image_id, node_path, prediction FROM digit_scans LEFT JOIN stops USING (image_id)"""

PREVIEW = f"""WITH RECURSIVE {walk("digit_scans")}
SELECT (row_number() OVER (ORDER BY image_id) - 1)::int AS position, image_id, {MATRIX} AS image,
    prediction, printf('prediction:%.1f', prediction::double) AS caption
FROM digit_scans JOIN stops USING (image_id) ORDER BY image_id LIMIT 10"""

NODE_TRAFFIC = f"""WITH RECURSIVE {CLASSIFIED_CTE}
SELECT node_path, (length(node_path) - 1)::int AS depth, pixel IS NULL AS is_leaf,
    if(pixel BETWEEN 0 AND 783, pixel // 28, NULL) AS pixel_row,
    if(pixel BETWEEN 0 AND 783, pixel % 28, NULL) AS pixel_column, threshold, digit,
    count(label) AS images, count(*) FILTER (label = digit) AS correct
FROM tree_nodes
LEFT JOIN (SELECT node_path, label FROM visits JOIN labeled_images USING (image_id))
    USING (node_path)
GROUP BY ALL"""

DIGIT_ACCURACY = f"""WITH RECURSIVE {CLASSIFIED_CTE}
SELECT split, digit::int AS digit, count(*) FILTER (label = digit) AS labeled,
    count(*) FILTER (prediction = digit) AS predicted,
    count(*) FILTER (label = digit AND prediction = digit) AS correct,
    correct / nullif(predicted, 0) AS "precision", correct / nullif(labeled, 0) AS recall,
    count(*) FILTER (label = prediction) / count(*) AS split_accuracy
FROM classified, range(10) r(digit) GROUP BY split, r.digit"""

CONFUSION_MATRIX = f"""WITH RECURSIVE {CLASSIFIED_CTE}
SELECT truth::int AS label, answer::int AS prediction,
    count(*) FILTER (classified.prediction = answer) AS images,
    images / nullif(count(image_id), 0) AS label_share,
    min(image_id) FILTER (classified.prediction = answer) AS example_image_id
FROM (FROM range(10) a(truth), range(10) b(answer)) LEFT JOIN classified ON label = truth
GROUP BY truth, answer"""

DEPTH_CURVE = f"""WITH RECURSIVE {CLASSIFIED_CTE},
ends AS (
    SELECT split, label, max_depth, max(node_path) AS last_path, arg_max(digit, node_path) AS answer
    FROM (SELECT image_id, split, label, max_depth FROM labeled_images, range(16) r(max_depth)) cuts
    LEFT JOIN visits ON visits.image_id = cuts.image_id AND length(node_path) - 1 <= max_depth
    GROUP BY cuts.image_id, split, label, max_depth)
SELECT split, max_depth::int AS max_depth, count(*) AS images,
    count(*) FILTER (answer = label) AS correct, count(DISTINCT last_path) AS nodes_used,
    correct / images AS accuracy
FROM ends GROUP BY split, ends.max_depth"""

SPLIT_ACCURACY = f"""WITH RECURSIVE {CLASSIFIED_CTE}
SELECT split, count(*) AS row_count, count(*) FILTER (prediction = label) AS correct,
    correct / row_count AS accuracy
FROM classified GROUP BY split"""

PREDICTION_PAIRS = f"WITH RECURSIVE {CLASSIFIED_CTE} SELECT image_id, prediction, label FROM classified"
