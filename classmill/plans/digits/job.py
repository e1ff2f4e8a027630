"""End-to-end digit job: load the files, train a tree, optionally tune, evaluate and predict."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, try_divide

from classmill.functions.encoding import decode_label
from classmill.models.tree_table import evaluate_trees
from classmill.models.tree_training import (
    GrownTree,
    TreeSettings,
    TreeTrainer,
    fit_tree,
)
from classmill.operators.ingest import LoadResult, in_labeled_folder
from classmill.operators.metrics import is_correct
from classmill.operators.splits import THREE_WAY_WEIGHTS, in_split, split_by_key
from classmill.operators.tuning import (
    Mode,
    Trial,
    TrialPlan,
    grid,
    build_sweep_trials,
    resolve_search_space,
)
from classmill.plans.digits.images import (
    DIGIT_FILES,
    NUM_CLASSES,
    NUM_PIXELS,
    as_images,
    with_image_and_caption,
)
from classmill.plans.digits.stored_tree import save_tree
from classmill.sources.lines import TextFileSelection
from classmill.sources.store import Progress, Store
from classmill.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class TreeSearchSpace:
    """Candidate values for each hyperparameter. Empty fields fall back to the mode's defaults."""

    impurity: tuple[str, ...] = ()
    max_depth: tuple[int, ...] = ()
    max_bins: tuple[int, ...] = ()


# Default search space per mode, and the baseline for the parameters that a sweep holds fixed.
SWEEP_VALUES = TreeSearchSpace(
    ("gini", "entropy"), (3, 5, 10, 15, 20, 25), (3, 5, 10, 50, 100, 200)
)
GRID_VALUES = TreeSearchSpace(("gini", "entropy"), (3, 5, 10, 15), (3, 5, 10, 50))
SWEEP_BASE = TreeSettings("gini", max_depth=10, max_bins=10)
DEFAULT_TRIAL = Trial(TreeSettings())

_SPLITS = [*THREE_WAY_WEIGHTS, "score"]
_TRIAL_SCHEMA = (
    "trial int, parameter string, impurity string, max_depth int, max_bins int, train_rows bigint, "
    "validation_rows bigint, depth int, leaves int, train_accuracy double, "
    "validation_accuracy double, is_best boolean, test_accuracy double, seconds double"
)


@dataclass(frozen=True)
class DigitJobResult:
    """The stored trials and predictions, and the selected tree's accuracy per split."""

    trials: DataFrame
    predictions: DataFrame
    accuracy: dict[str, float | None]


def plan_trials(mode: Mode, values: TreeSearchSpace = TreeSearchSpace()) -> TrialPlan:
    """Build the trial plan for a tuning mode."""
    search_space = resolve_search_space(
        values, GRID_VALUES if mode == "grid" else SWEEP_VALUES
    )
    return TrialPlan.for_mode(
        mode,
        DEFAULT_TRIAL,
        build_sweep_trials(SWEEP_BASE, **search_space),
        grid(SWEEP_BASE, **search_space),
    )


def run_digit_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mode: Mode = "default",
    values: TreeSearchSpace = TreeSearchSpace(),
    files: TextFileSelection = TextFileSelection(),
) -> DigitJobResult:
    """Train on the labeled files and classify the images in all files.

    Mode ``sweep`` also evaluates one parameter at a time, but keeps the default tree. Mode ``grid``
    evaluates all combinations and selects the best by validation accuracy, without refitting it.
    Trials share passes over the data; each trial's time covers binning, its own tree levels and its
    validation. Trees are checkpointed after every pass, so a restart on the same files resumes.

    Writes ``records``, ``quarantine``, ``tree``, ``predictions``, ``trials``, and a ``report`` with
    the line and split counts and the selected trial's parameters and accuracies.
    """
    plan = plan_trials(mode, values)
    store = Store(spark, output)
    load_result = DIGIT_FILES.load(data_dir, store, files, with_digest=True)
    images_df = _split_images(load_result)

    trial_settings = [trial.settings for trial in plan.fitted]
    bin_counts = [settings.max_bins for settings in trial_settings]
    with TreeTrainer(
        images_df.filter(in_split("train")),
        "pixels",
        NUM_PIXELS,
        NUM_CLASSES,
        bin_counts,
    ) as trainer:
        fitted_trees = trainer.grow(
            trial_settings, Progress(store, trial_settings, load_result.digest)
        )
    trial_metrics = _rate_trees(fitted_trees, images_df.filter(in_split("validation")))
    trial_rows = [
        trial | metrics
        for trial, metrics in zip(plan.describe(), trial_metrics, strict=True)
    ]
    selected_index = plan.choose([row["validation_accuracy"] for row in trial_rows])

    tree = fitted_trees[selected_index].tree
    save_tree(tree, store)
    predictions_df = _publish_predictions(tree.transform(images_df, "pixels"), store)
    prediction_metrics = store.figures("predictions")
    split_counts = {split: prediction_metrics[split] for split in _SPLITS}
    accuracy = {
        split: prediction_metrics[f"{split}_accuracy"] for split in THREE_WAY_WEIGHTS
    }

    trial_rows[selected_index].update(is_best=True, test_accuracy=accuracy["test"])
    reported_df = create_small_dataframe(
        spark, trial_rows[: len(plan.reported)], _TRIAL_SCHEMA
    )
    trials_df = store.write_small("trials", reported_df)
    store.report(
        mode=mode,
        **load_result.counts,
        splits=split_counts,
        model=trial_rows[selected_index],
    )
    return DigitJobResult(trials_df, predictions_df, accuracy)


def digit_tree_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: TextFileSelection = TextFileSelection(),
) -> DataFrame:
    """Train the default tree and return each image's prediction with its split's accuracy."""
    result = run_digit_job(spark, data_dir, output, files=files)
    accuracy = decode_label(col("split"), result.accuracy).cast("double")
    return result.predictions.withColumn("split_accuracy", accuracy)


def digit_tree_sweep_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    values: TreeSearchSpace = TreeSearchSpace(),
    files: TextFileSelection = TextFileSelection(),
) -> DataFrame:
    """Run the digit job, sweeping impurity, depth and bins one at a time (14 trials by default)."""
    trials_df = run_digit_job(spark, data_dir, output, "sweep", values, files).trials
    return trials_df.drop("is_best", "test_accuracy")


def digit_tree_grid_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    values: TreeSearchSpace = TreeSearchSpace(),
    files: TextFileSelection = TextFileSelection(),
) -> DataFrame:
    """Run the digit job with a grid search and return all trials (32 by default)."""
    return run_digit_job(spark, data_dir, output, "grid", values, files).trials.drop(
        "parameter"
    )


def digit_gallery_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: TextFileSelection = TextFileSelection(),
) -> DataFrame:
    """Train the default tree and write each unlabeled image's matrix, prediction and caption."""
    store = Store(spark, output)
    load_result = DIGIT_FILES.load(data_dir, store, files)
    images_df = _split_images(load_result)
    tree = fit_tree(
        images_df.filter(in_split("train")), "pixels", NUM_PIXELS, NUM_CLASSES
    )
    gallery_df = with_image_and_caption(
        tree.transform(images_df.filter(~in_labeled_folder()), "pixels")
    )
    stored_df = store.write(
        "gallery", gallery_df.select("image_id", "image", "prediction", "caption")
    )
    store.report(
        **load_result.counts, splits=dict(images_df.groupBy("split").count().collect())
    )
    return stored_df


def _split_images(load_result: LoadResult) -> DataFrame:
    """Split labeled images 8:1:1 and assign unlabeled images to the ``score`` split.

    Using a union lets a filter on the split prune folders that cannot contain it.
    """
    images_df = as_images(load_result.records)
    labeled_df = split_by_key(images_df.filter(in_labeled_folder()), "image_id").drop(
        "u"
    )
    return labeled_df.union(
        images_df.filter(~in_labeled_folder()).withColumn("split", lit("score"))
    )


def _rate_trees(fitted_trees: Sequence[GrownTree], validation: DataFrame) -> list[dict]:
    """Return each tree's size, accuracies, and combined training and validation time."""
    evaluations = evaluate_trees(
        [tree for tree, _ in fitted_trees], validation, "pixels"
    )
    summaries = (tree.summary() for tree, _ in fitted_trees)
    return [
        {
            "train_rows": summary.train_rows,
            "validation_rows": evaluation.rows,
            "depth": summary.depth,
            "leaves": summary.leaves,
            "train_accuracy": summary.train_accuracy,
            "validation_accuracy": evaluation.accuracy,
            "is_best": False,
            "seconds": fitted_tree.seconds + evaluation.seconds,
        }
        for fitted_tree, summary, evaluation in zip(
            fitted_trees, summaries, evaluations, strict=True
        )
    ]


def _publish_predictions(scored: DataFrame, store: Store) -> DataFrame:
    """Write predictions partitioned by split, computing counts and accuracies in the same pass."""
    metrics = {split: count_if(in_split(split)) for split in _SPLITS}
    for split in THREE_WAY_WEIGHTS:
        correct_count = count_if(in_split(split) & is_correct())
        metrics[f"{split}_accuracy"] = try_divide(correct_count, metrics[split])
    leaf = col("node_path").alias("leaf")
    predictions_df = scored.select("image_id", "split", "label", leaf, "prediction")
    return store.write(
        "predictions", predictions_df, partition_by=["split"], measure=metrics
    )
