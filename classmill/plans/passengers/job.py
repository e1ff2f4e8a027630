"""End-to-end passenger job: ingest files, train, optionally tune, evaluate, and predict."""

from dataclasses import asdict, dataclass
from time import perf_counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from classmill.models.svm import SvmSettings
from classmill.models.svm_trainer import SvmRun, target
from classmill.operators.ingest import in_labeled_folder
from classmill.operators.splits import THREE_WAY_WEIGHTS, in_split
from classmill.operators.tuning import (
    Mode,
    Trial,
    TrialPlan,
    grid,
    build_sweep_trials,
    resolve_search_space,
)
from classmill.plans.passengers.model import (
    AUC_TOLERANCE,
    Examples,
    SurvivalModel,
    filter_labeled,
)
from classmill.plans.passengers.preparation import PASSENGER_FILES
from classmill.plans.passengers.scoring import publish_predictions
from classmill.sources.lines import TextFileSelection
from classmill.sources.store import Store
from classmill.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class SvmSearchSpace:
    """Candidate values for each hyperparameter. An empty list falls back to the defaults."""

    iterations: tuple[int, ...] = (1, 3, 5, 15, 25)
    step: tuple[float, ...] = (10.0, 50.0, 100.0, 200.0)
    regularization: tuple[float, ...] = (0.01, 0.1, 1.0)


# A sweep varies one hyperparameter and fixes the other two at these values.
SWEEP_BASE = SvmSettings(iterations=25, step=100.0, regularization=1.0)
DEFAULT_TRIAL = Trial(SvmSettings())
GRID = grid(SWEEP_BASE, **asdict(SvmSearchSpace()))

_TRIAL_SCHEMA = (
    "trial int, parameter string, iterations int, step double, regularization double, "
    "validation_auc double, is_best boolean, test_auc double, predicted_survivors bigint, "
    "seconds double"
)


@dataclass(frozen=True)
class PassengerJobResult:
    """The stored trials and predictions, with the selected model's validation and test AUC."""

    trials: DataFrame
    predictions: DataFrame
    validation_auc: float | None
    test_auc: float | None


def run_passenger_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mode: Mode = "default",
    values: SvmSearchSpace = SvmSearchSpace(),
    files: TextFileSelection = TextFileSelection(),
) -> PassengerJobResult:
    """Train on the labeled files and score the passengers in all other files.

    ``sweep`` mode also evaluates one hyperparameter at a time, but keeps the default model.
    ``grid`` mode tries all combinations and selects the best by validation AUC, without refitting.
    Trials share passes over the data, so each reports its share of training and validation time.

    Writes ``records``, ``quarantine``, ``model``, ``predictions``, ``trials``, and a ``report``
    with the line and split counts and the selected trial's hyperparameters and AUCs. Each output
    is published atomically, so restarting an interrupted job does not duplicate trials.
    """
    search_space = resolve_search_space(values, SvmSearchSpace())
    plan = TrialPlan.for_mode(
        mode,
        DEFAULT_TRIAL,
        build_sweep_trials(SWEEP_BASE, **search_space),
        grid(SWEEP_BASE, **search_space),
    )
    store = Store(spark, output)
    load_result = PASSENGER_FILES.load(data_dir, store, files)
    examples = Examples.of(
        filter_labeled(load_result.records.filter(in_labeled_folder()))
    )

    with examples.trainer(
        {split: target(in_split(split)) for split in THREE_WAY_WEIGHTS}
    ) as trainer:
        states = trainer.fit([SvmRun(trial.settings) for trial in plan.fitted])
        start_time = perf_counter()
        validation_results = trainer.evaluate(
            [(state.weights, "validation") for state in states]
        )
        validation_seconds = (perf_counter() - start_time) / len(states)
        selected_idx = plan.choose(
            [result.auc for result in validation_results], AUC_TOLERANCE
        )
        (test_result,) = trainer.evaluate([(states[selected_idx].weights, "test")])

    model = SurvivalModel(examples.preparation, states[selected_idx].weights)
    model.save(store)
    scored_df = model.score(load_result.records.filter(~in_labeled_folder()))
    output_df = scored_df.select("passenger_id", "prediction", "description")
    predictions_df = publish_predictions(output_df, store)
    counts = store.figures("predictions")

    rows = plan.describe()
    for row, state, result in zip(rows, states, validation_results, strict=True):
        row.update(
            validation_auc=result.auc,
            is_best=False,
            seconds=state.seconds + validation_seconds,
        )
    rows[selected_idx].update(
        is_best=True, test_auc=test_result.auc, predicted_survivors=counts["survivors"]
    )
    reported_trials_df = create_small_dataframe(
        spark, rows[: len(plan.reported)], _TRIAL_SCHEMA
    )
    trials_df = store.write_small("trials", reported_trials_df)
    split_counts = {
        "train": states[selected_idx].rows,
        "validation": validation_results[selected_idx].rows,
        "test": test_result.rows,
        "score": counts["scored"],
    }
    store.report(
        mode=mode, **load_result.counts, splits=split_counts, model=rows[selected_idx]
    )
    return PassengerJobResult(
        trials_df, predictions_df, validation_results[selected_idx].auc, test_result.auc
    )


def passenger_svm_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: TextFileSelection = TextFileSelection(),
) -> DataFrame:
    """Train the default SVM from the input files and score each unlabeled passenger."""
    result = run_passenger_job(spark, data_dir, output, files=files)
    return result.predictions.withColumns(
        {
            "validation_auc": lit(result.validation_auc).cast("double"),
            "test_auc": lit(result.test_auc).cast("double"),
        }
    )


def passenger_svm_sweep_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    values: SvmSearchSpace = SvmSearchSpace(),
    files: TextFileSelection = TextFileSelection(),
) -> DataFrame:
    """Run the passenger job, sweeping one SVM hyperparameter at a time (12 trials by default)."""
    trials_df = run_passenger_job(
        spark, data_dir, output, "sweep", values, files
    ).trials
    return trials_df.drop("is_best", "test_auc", "predicted_survivors")


def passenger_svm_grid_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    values: SvmSearchSpace = SvmSearchSpace(),
    files: TextFileSelection = TextFileSelection(),
) -> DataFrame:
    """Run the passenger job with SVM grid search and return all trials (60 by default)."""
    trials_df = run_passenger_job(spark, data_dir, output, "grid", values, files).trials
    return trials_df.drop("parameter")
