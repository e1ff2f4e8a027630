"""Reference SQL for the passenger jobs; see ``classmill.plans.sql``."""

from classmill.plans import sql

_FEATURES = [
    "male",
    "port_c",
    "port_q",
    "port_other",
    "pclass",
    "age",
    "sibsp",
    "parch",
    "fare",
]
_FEATURE_COLUMNS = ", ".join(
    f"x[{i}] AS {name}" for i, name in enumerate(_FEATURES, start=1)
)
_DEFAULT_SETTINGS = "3 AS iterations, 50e0 AS step, 1e0 AS regularization"
_PREDICTION = "(list_dot_product(w, x) > 0)::int AS prediction"
_WEIGHT_NORM = "sqrt(list_dot_product(w, w))"
_SEGMENT = """coalesce(pclass, 0)::varchar AS class_group,
    CASE WHEN embarked IN ('C', 'Q') THEN embarked WHEN embarked <> '' THEN 'other' ELSE 'none' END
        AS port"""


def raw_features(mean_age: str) -> str:
    """Build a list expression of a record's nine unscaled features."""
    return f"""[
        if(sex = 'male', 1e0, 0), if(embarked = 'C', 1, 0), if(embarked = 'Q', 1, 0),
        if(embarked NOT IN ('C', 'Q', ''), 1, 0), coalesce(pclass, 0),
        coalesce({sql.finite_or_null("age")}, {mean_age}), coalesce(sibsp, 0), coalesce(parch, 0),
        coalesce({sql.finite_or_null("fare")}, 0)]"""


def build_labeled_cte(source: str, cte_name: str = "labeled") -> str:
    """Build a CTE of the labeled records in ``source``, adding ``label, u, split``."""
    return f"""{cte_name} AS MATERIALIZED (
    SELECT *, survived AS label, {sql.uniform("passenger_id")} AS u, {sql.three_way_split("u")} AS split
    FROM {source} WHERE survived IN (0, 1))"""


def fitted(source: str, cte_name: str = "fitted") -> str:
    """Build a single-row CTE of ``mean_age, means, deviations`` computed over ``source``."""
    means = ", ".join(
        "any_value(mean_age)" if i == 6 else f"avg(x[{i}])" for i in range(1, 10)
    )
    stddevs = ", ".join(
        f"if(min(x[{i}]) = max(x[{i}]), 0, stddev_samp(x[{i}]))" for i in range(1, 10)
    )
    return f"""{cte_name} AS MATERIALIZED (
    SELECT any_value(mean_age) AS mean_age, [{means}] AS means, [{stddevs}] AS deviations
    FROM (
        SELECT avg({sql.finite_or_null("age")}) OVER () AS mean_age, {raw_features("mean_age")} AS x
        FROM {source}))"""


def build_scaled_subquery(source: str, stats_cte: str = "fitted") -> str:
    """Build a subquery that adds the standardized feature vector ``x`` to ``source``."""
    return f"""(
    SELECT records.*, list_transform({raw_features("mean_age")},
        lambda v, i: if(deviations[i] = 0, 0, (v - means[i]) / deviations[i])) AS x
    FROM {source} AS records, {stats_cte})"""


def build_scored_subquery(source: str) -> str:
    """Build a subquery that adds the default model's ``margin, prediction, description``."""
    return f"""(
    SELECT *, list_dot_product(w, x) AS margin, {_PREDICTION},
        if(prediction = 1, '倖存', '死亡') AS description
    FROM {build_scaled_subquery(source)}, svm)"""


def build_default_model_cte(source: str) -> str:
    """Build CTEs ``labeled, fitted, examples`` and the default model ``svm`` from ``source``."""
    return f"""{_build_examples_cte(source)},
svm_runs AS (SELECT 0 AS run, 'train' AS rowset, {_DEFAULT_SETTINGS}),
svm_rows AS (SELECT split AS rowset, label, x FROM examples),
{sql.build_svm_descent_cte(9)}"""


def _build_examples_cte(source: str) -> str:
    return f"{build_labeled_cte(source)}, {fitted('labeled')}, examples AS MATERIALIZED {build_scaled_subquery('labeled')}"


def _build_profile_query(table: str, columns: str) -> str:
    column_names = columns.split()
    selects = []
    for name in column_names:
        value = f"nullif({name}::varchar, '')"
        total = "NULL::double"
        mean = "NULL::double"
        if name in ("survived", "pclass", "age", "sibsp", "parch", "fare"):
            value = sql.finite_or_null(name)
            total, mean = f"sum({value})", f"avg({value})"
        selects.append(
            f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
    {len(column_names)} AS column_count, count({value}) AS present, {total} AS total, {mean} AS mean
FROM {table}"""
        )
    return " UNION ALL ".join(selects)


MODEL_CTE = build_default_model_cte("passengers")

PARSED_LINES = f"""{sql.build_split_lines_cte("passenger_lines", ",")},
passenger_lines_parsed AS MATERIALIZED (
    SELECT line_id, folder, file_name, is_header, len(fields) AS field_count,
        if(folder = 'train', 12, 11) AS width,
        {sql.parse_integer("f[1]")} AS passenger_id, {sql.parse_integer("f[2]", "int")} AS survived,
        {sql.parse_integer("f[3]", "int")} AS pclass, f[4] AS name, f[5] AS sex,
        {sql.number("f[6]")} AS age, {sql.parse_integer("f[7]", "int")} AS sibsp,
        {sql.parse_integer("f[8]", "int")} AS parch, f[9] AS ticket, {sql.number("f[10]")} AS fare,
        f[11] AS cabin, f[12] AS embarked,
        coalesce(field_count = width AND passenger_id IS NOT NULL
            AND (folder <> 'train' OR survived IN (0, 1))
            AND list_count([pclass, age, sibsp, parch, fare])
                = list_count([f[3], f[6], f[7], f[8], f[10]]), false) AS accepted
    FROM (
        SELECT *, if(folder = 'train', fields, [fields[1], NULL] || fields[2:]) AS f
        FROM passenger_lines_cut))"""

FILE_MODEL_CTE = f"""{PARSED_LINES},
{build_default_model_cte("(FROM passenger_lines_parsed WHERE accepted AND folder = 'train')")},
scored_lines AS {build_scored_subquery("(FROM passenger_lines_parsed WHERE accepted AND folder <> 'train')")}"""

GRID_CTE = """grid AS (
    SELECT row_number() OVER (ORDER BY iterations, step, regularization)::int AS trial, *
    FROM (VALUES (1), (3), (5), (15), (25)) a(iterations),
        (VALUES (10e0), (50e0), (100e0), (200e0)) b(step),
        (VALUES (0.01e0), (0.1e0), (1e0)) c(regularization))"""

_OUTCOMES_CTE = """outcomes AS (
    SELECT passenger_id, survived, reported_at, count(*) OVER own AS reports,
        min(survived) OVER own <> max(survived) OVER own AS disputed
    FROM passenger_outcomes WHERE survived IN (0, 1)
    WINDOW own AS (PARTITION BY passenger_id)
    QUALIFY row_number() OVER (
        PARTITION BY passenger_id ORDER BY reported_at DESC NULLS LAST, survived DESC) = 1)"""

_LATEST_PREDICTIONS_CTE = f"""latest AS (
    SELECT passenger_id, recorded_at, margin, prediction, description
    FROM {build_scored_subquery("passenger_arrivals")}
    QUALIFY row_number() OVER (
        PARTITION BY passenger_id ORDER BY recorded_at DESC NULLS LAST, margin DESC) = 1)"""

LOADED_RECORDS = f"""WITH {PARSED_LINES}
SELECT * EXCLUDE (line_id, is_header, field_count, width, accepted)
FROM passenger_lines_parsed WHERE accepted"""

_RECORD = "pclass name sex age sibsp parch ticket fare cabin embarked recorded_at"
COLUMN_PROFILE = f"""{_build_profile_query("passengers", f"passenger_id survived {_RECORD}")}
UNION ALL {_build_profile_query("passenger_arrivals", f"passenger_id {_RECORD}")}"""

UNSCALED_FEATURES = f"""WITH {build_labeled_cte("passengers")}, {fitted("labeled")}
SELECT passenger_id, label, {_FEATURE_COLUMNS}
FROM (SELECT passenger_id, label, {raw_features("mean_age")} AS x FROM labeled, fitted)"""

STANDARDIZED_FEATURES = f"""WITH {_build_examples_cte("passengers")}
SELECT passenger_id, label, {_FEATURE_COLUMNS} FROM examples"""

SPLITS = f"WITH {build_labeled_cte('passengers')} SELECT passenger_id, label, u, split FROM labeled"

SCORING_DRIFT = f"""WITH {build_labeled_cte("passengers")}, {fitted("labeled")},
arrivals AS (SELECT {raw_features("mean_age")} AS x FROM passenger_arrivals, fitted)
SELECT {_FEATURES}[i] AS feature, means[i] AS training_mean, deviations[i] AS training_deviation,
    scoring_mean, if(deviations[i] = 0, 0, (scoring_mean - means[i]) / deviations[i]) AS shift
FROM fitted, (
    SELECT i, avg(x[i]) AS scoring_mean FROM range(1, 10) r(i) LEFT JOIN arrivals ON true GROUP BY i
)"""

CATEGORY_DICTIONARY = """
SELECT field, value, row_number() OVER (PARTITION BY field ORDER BY value) - 1 AS code,
    count(*) AS occurrences
FROM (
    SELECT unnest(['sex', 'ticket', 'cabin', 'embarked']) AS field,
        coalesce(unnest([sex, ticket, cabin, embarked]), '') AS value
    FROM passengers)
GROUP BY field, value"""

CATEGORY_CODES = """
SELECT passenger_id, if(sex = 'male', 1, 0) AS sex_code,
    CASE embarked WHEN 'C' THEN 1 WHEN 'Q' THEN 2 ELSE 3 END AS port_code,
    dense_rank() OVER (ORDER BY coalesce(ticket, '')) - 1 AS ticket_code,
    dense_rank() OVER (ORDER BY coalesce(cabin, '')) - 1 AS cabin_code
FROM passengers"""

EXTENDED_TICKET_DICTIONARY = """
SELECT ticket, row_number() OVER (ORDER BY is_new, ticket) - 1 AS code, is_new
FROM (
    SELECT coalesce(ticket, '') AS ticket, bool_and(is_arrival) AS is_new
    FROM (
        SELECT ticket, false AS is_arrival FROM passengers
        UNION ALL SELECT ticket, true FROM passenger_arrivals)
    GROUP BY 1)"""

ARRIVALS_WITH_OUTCOMES = f"""WITH {_OUTCOMES_CTE}
SELECT passenger_id, recorded_at, ticket, survived, reported_at,
    coalesce(reports, 0) AS reports, coalesce(disputed, false) AS disputed
FROM passenger_arrivals LEFT JOIN outcomes USING (passenger_id)"""

WEIGHTS = f"""WITH RECURSIVE {MODEL_CTE}
SELECT (i - 1)::int AS position, {_FEATURES}[i] AS feature, w[i] AS weight
FROM svm, range(1, 10) r(i)"""

CONVERGENCE = f"""WITH RECURSIVE {_build_examples_cte("passengers")},
svm_runs AS (
    SELECT 0 AS run, 'train' AS rowset, 100 AS iterations, 1e0 AS step, 0.01e0 AS regularization),
svm_rows AS (SELECT split AS rowset, label, x FROM examples),
{sql.build_svm_descent_cte(9)}
SELECT t AS iteration, {_WEIGHT_NORM} AS weight_length, change AS change_length,
    avg(greatest(0, 1 - (2 * label - 1) * list_dot_product(w, x))) AS hinge_loss,
    count(*) FILTER ((2 * label - 1) * list_dot_product(w, x) < 1) AS violations, converged
FROM svm_descent, examples WHERE t > 0 AND split = 'train' GROUP BY ALL"""

SCORED_ARRIVALS = f"""WITH RECURSIVE {MODEL_CTE}
SELECT passenger_id, margin, prediction, description FROM {build_scored_subquery("passenger_arrivals")}"""

CURRENT_PREDICTIONS = (
    f"WITH RECURSIVE {MODEL_CTE}, {_LATEST_PREDICTIONS_CTE} SELECT * FROM latest"
)

TICKET_RANKING = f"""WITH RECURSIVE {MODEL_CTE}
SELECT ticket, passenger_id, margin, rank() OVER (PARTITION BY ticket ORDER BY margin) AS risk_rank,
    count(*) OVER (PARTITION BY ticket) AS ticket_rows,
    count(*) FILTER (margin > 0) OVER (PARTITION BY ticket) AS ticket_survivors
FROM {build_scored_subquery("passengers")} WHERE ticket <> ''"""

SCORING_SKEW = f"""WITH RECURSIVE {MODEL_CTE},
own AS (SELECT coalesce(avg({sql.finite_or_null("age")}), 0) AS own_age FROM passenger_arrivals),
answers AS (
    SELECT prediction, (list_dot_product(w, {raw_features("own_age")}) > 0)::int AS raw_prediction,
        passenger_id
    FROM {build_scored_subquery("passenger_arrivals")}, own)
SELECT prediction, raw_prediction, count(passenger_id) AS row_count,
    count(passenger_id) / nullif((SELECT count(*) FROM answers), 0) AS share
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) pairs(prediction, raw_prediction)
LEFT JOIN answers USING (prediction, raw_prediction) GROUP BY prediction, raw_prediction"""

SPLIT_METRICS = f"""WITH RECURSIVE {MODEL_CTE}
SELECT split, {sql.CONFUSION_COUNTS}, avg((label = prediction)::int) AS accuracy, {sql.auc()} AS auc
FROM {build_scored_subquery("labeled")} GROUP BY split"""

# Compute AUC from the Mann-Whitney rank sum, assigning tied margins their average rank.
RANKING_AUC = f"""WITH RECURSIVE {MODEL_CTE}
SELECT split, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    (sum(place * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS ranking_auc
FROM (
    SELECT split, label, rank() OVER (PARTITION BY split ORDER BY margin)
        + (count(*) OVER (PARTITION BY split, margin) - 1) / 2 AS place
    FROM {build_scored_subquery("labeled")})
GROUP BY split"""

ROC_CURVE = f"""WITH RECURSIVE {MODEL_CTE}
SELECT DISTINCT split, dense_rank() OVER down AS point, margin,
    count(*) FILTER (label = 1) OVER down AS tp, count(*) FILTER (label = 0) OVER down AS fp,
    tp / nullif(count(*) FILTER (label = 1) OVER whole, 0) AS true_positive_rate,
    fp / nullif(count(*) FILTER (label = 0) OVER whole, 0) AS false_positive_rate,
    tp / (tp + fp) AS "precision"
FROM {build_scored_subquery("labeled")}
WINDOW whole AS (PARTITION BY split), down AS (PARTITION BY split ORDER BY margin DESC)"""

SEGMENT_METRICS = f"""WITH RECURSIVE {MODEL_CTE}
SELECT split, coalesce(sex_group, 'all') AS sex, coalesce(class_group, 'all') AS pclass,
    coalesce(port, 'all') AS port, {sql.CONFUSION_COUNTS},
    avg((label = prediction)::int) AS accuracy, {sql.auc()} AS auc
FROM (
    SELECT split, label, prediction, if(sex = 'male', sex, 'other') AS sex_group, {_SEGMENT}
    FROM {build_scored_subquery("labeled")}) AS segments
GROUP BY split, CUBE (sex_group, class_group, segments.port)"""

DAILY_OUTCOME_METRICS = f"""WITH RECURSIVE {MODEL_CTE}, {_LATEST_PREDICTIONS_CTE}, {_OUTCOMES_CTE}
SELECT {sql.utc_date("recorded_at")} AS day, count(*) AS predicted,
    count(*) FILTER (label IS NULL) AS pending, {sql.CONFUSION_COUNTS}, {sql.auc()} AS auc
FROM latest LEFT JOIN (SELECT passenger_id, survived AS label FROM outcomes) USING (passenger_id)
GROUP BY 1"""

PREDICTIONS_FROM_FILES = f"""WITH RECURSIVE {FILE_MODEL_CTE}
SELECT passenger_id, prediction, description, validation_auc, test_auc
FROM scored_lines, (
    SELECT {sql.auc("split = 'validation'")} AS validation_auc,
        {sql.auc("split = 'test'")} AS test_auc
    FROM {build_scored_subquery("labeled")})"""

_FOLD_STATISTICS_CTE = ", ".join(
    fitted(f"(FROM labeled WHERE floor(5 * u) <> {fold})", f"fitted_{fold}")
    for fold in range(5)
)
_FOLD_EXAMPLES = " UNION ALL ".join(
    f"SELECT {fold} AS rowset, floor(5 * u) = {fold} AS held_out, label, x "
    f"FROM {build_scaled_subquery('labeled', f'fitted_{fold}')}"
    for fold in range(5)
)
CROSS_VALIDATION = f"""WITH RECURSIVE {build_labeled_cte("passengers")}, {_FOLD_STATISTICS_CTE}, {GRID_CTE},
examples AS MATERIALIZED ({_FOLD_EXAMPLES}),
svm_runs AS (SELECT trial * 5 + rowset AS run, * FROM grid, range(5) r(rowset)),
svm_rows AS (FROM examples WHERE NOT held_out),
{sql.build_svm_descent_cte(9)},
folds AS (
    SELECT trial, {sql.auc()} AS auc
    FROM (
        SELECT trial, rowset, label, {_PREDICTION}
        FROM svm JOIN svm_runs USING (run) JOIN examples USING (rowset) WHERE held_out)
    GROUP BY trial, rowset),
trials AS (
    SELECT grid.*, count(auc)::int AS folds, avg(auc) AS mean_auc, min(auc) AS min_auc,
        max(auc) AS max_auc
    FROM grid LEFT JOIN folds USING (trial) GROUP BY ALL)
SELECT *, trial = (
    SELECT coalesce(min(trial), 1) FROM trials
    WHERE mean_auc >= (SELECT max(mean_auc) FROM trials) - 1e-12) AS is_best
FROM trials"""

SPLIT_STABILITY = f"""WITH RECURSIVE {_build_examples_cte("passengers")},
draws AS MATERIALIZED (
    SELECT run, label, x, {sql.three_way_split(sql.uniform("passenger_id", "run"))} AS split
    FROM examples, range(1, 11) r(run)),
svm_runs AS (SELECT run, run AS rowset, {_DEFAULT_SETTINGS} FROM range(1, 11) r(run)),
svm_rows AS (SELECT run AS rowset, label, x FROM draws WHERE split = 'train'),
{sql.build_svm_descent_cte(9)}
SELECT run::int AS seed, count(*) FILTER (split = 'train') AS train_rows,
    count(*) FILTER (split = 'validation') AS validation_rows,
    count(*) FILTER (split = 'test') AS test_rows,
    {sql.auc("split = 'validation'")} AS validation_auc, {sql.auc("split = 'test'")} AS test_auc
FROM (SELECT run, split, label, {_PREDICTION} FROM svm JOIN draws USING (run)) GROUP BY run"""

LEARNING_CURVE = f"""WITH RECURSIVE {_build_examples_cte("passengers")},
svm_runs AS (
    SELECT run, run AS rowset, {_DEFAULT_SETTINGS}
    FROM (VALUES (1), (5), (10), (20), (40), (80)) r(run)),
svm_rows AS (SELECT rowset, label, x FROM examples JOIN svm_runs ON u < run / 100),
{sql.build_svm_descent_cte(9)}
SELECT run AS percent, count(*) FILTER (u < run / 100) AS train_rows,
    {sql.auc("u < run / 100")} AS train_auc, {sql.auc("split = 'validation'")} AS validation_auc
FROM (SELECT run, u, split, label, {_PREDICTION} FROM svm, examples) GROUP BY run"""

FEATURE_ABLATION = f"""WITH RECURSIVE {_build_examples_cte("passengers")},
svm_runs AS (SELECT run, run AS rowset, {_DEFAULT_SETTINGS} FROM range(10) r(run)),
svm_rows AS (
    SELECT rowset, label, list_transform(x, lambda v, i: if(i = rowset, 0, v)) AS x
    FROM examples, svm_runs WHERE split = 'train'),
{sql.build_svm_descent_cte(9)}
SELECT coalesce({_FEATURES}[run], 'none') AS left_out, any_value({_WEIGHT_NORM}) AS weight_length,
    {sql.auc()} AS validation_auc,
    count(*) FILTER (prediction <> (list_dot_product(full_w, x) > 0)::int) AS changed
FROM (SELECT run, w, x, label, {_PREDICTION} FROM svm LEFT JOIN examples ON split = 'validation'),
    (SELECT w AS full_w FROM svm WHERE run = 0)
GROUP BY run"""

SEGMENT_MODELS = f"""WITH RECURSIVE {MODEL_CTE},
segments AS MATERIALIZED (
    SELECT {_SEGMENT}, class_group || port AS run, split, label, x, prediction AS overall
    FROM {build_scored_subquery("labeled")}),
own_rows AS (SELECT run AS rowset, label, x FROM segments WHERE split = 'train'),
own_runs AS (SELECT DISTINCT rowset AS run, rowset, {_DEFAULT_SETTINGS} FROM own_rows),
{sql.build_svm_descent_cte(9, "own")}
SELECT class_group AS pclass, port, count(*) FILTER (split = 'train') AS train_rows,
    count(*) FILTER (split <> 'train') AS held_out_rows,
    any_value({_WEIGHT_NORM}) AS weight_length, {sql.auc("split <> 'train'")} AS segment_auc,
    {sql.auc("split <> 'train'", "overall")} AS overall_auc
FROM (SELECT *, {_PREDICTION} FROM own JOIN segments USING (run)) GROUP BY class_group, port"""

RETRAINING = f"""WITH RECURSIVE {MODEL_CTE}, {_OUTCOMES_CTE},
records AS (
    FROM passengers UNION ALL BY NAME
    SELECT arrivals.*, survived
    FROM passenger_arrivals arrivals JOIN outcomes USING (passenger_id)),
{build_labeled_cte("records", "combined")}, {fitted("combined", "refitted")},
again_runs AS (FROM svm_runs),
again_rows AS MATERIALIZED (
    SELECT split AS rowset, label, x FROM {build_scaled_subquery("combined", "refitted")}),
{sql.build_svm_descent_cte(9, "again")},
models AS (
    SELECT model, train_rows, {sql.auc("split = 'validation'")} AS validation_auc,
        {sql.auc("split = 'test'")} AS test_auc
    FROM (
        SELECT 'current' AS model, split, label, prediction,
            (SELECT count(*) FROM labeled WHERE split = 'train') AS train_rows
        FROM {build_scored_subquery("combined")}
        UNION ALL
        SELECT 'retrained', rowset, label, {_PREDICTION},
            (SELECT count(*) FROM combined WHERE split = 'train')
        FROM again, again_rows)
    GROUP BY ALL)
SELECT *, model = if(
    sum(if(model = 'retrained', 1, -1) * validation_auc) OVER () > 1e-12, 'retrained', 'current'
) AS is_chosen
FROM models"""

HOLDOUT_METRICS = f"""WITH RECURSIVE {build_labeled_cte("passengers")},
{fitted("(FROM labeled WHERE split = 'train')")},
svm_runs AS (SELECT 0 AS run, 'train' AS rowset, {_DEFAULT_SETTINGS}),
svm_rows AS MATERIALIZED (SELECT split AS rowset, label, x FROM {build_scaled_subquery("labeled")}),
{sql.build_svm_descent_cte(9)}
SELECT split, {sql.CONFUSION_COUNTS}, avg((label = prediction)::int) AS accuracy, {sql.auc()} AS auc
FROM {build_scored_subquery("labeled")} GROUP BY split"""

# All columns of the grid search job except elapsed seconds, which SQL cannot reproduce.
GRID_TRIALS = f"""WITH RECURSIVE {FILE_MODEL_CTE}, {GRID_CTE},
tried_runs AS (SELECT trial AS run, 'train' AS rowset, * FROM grid),
tried_rows AS (FROM svm_rows),
{sql.build_svm_descent_cte(9, "tried")},
trials AS (
    SELECT run AS trial, any_value(w) AS weights,
        {sql.auc("split = 'validation'")} AS validation_auc, {sql.auc("split = 'test'")} AS tested
    FROM (SELECT run, w, split, label, {_PREDICTION} FROM tried, examples) GROUP BY run),
winner AS (
    SELECT coalesce(min(trial), 1) AS best FROM trials
    WHERE validation_auc >= (SELECT max(validation_auc) FROM trials) - 1e-12),
survivors AS (
    SELECT count(*) FILTER (list_dot_product(weights, x) > 0) AS n
    FROM scored_lines, trials, winner WHERE trial = best)
SELECT grid.*, validation_auc, trial = best AS is_best, if(is_best, tested, NULL) AS test_auc,
    if(is_best, n, NULL) AS predicted_survivors
FROM grid JOIN trials USING (trial), winner, survivors"""
