"""Train the web page neural network and compare it with baseline models."""

from dataclasses import astuple, dataclass
from time import perf_counter
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from classmill.functions.keys import digest
from classmill.models.network_training import (
    NetworkSettings,
    NetworkTrainer,
    TrainingState,
)
from classmill.models.svm import SvmSettings
from classmill.models.svm_trainer import SvmRun, SvmTrainer, target
from classmill.models.tree_training import fit_tree
from classmill.operators.metrics import Confusion
from classmill.operators.splits import hold_out_tail, in_split
from classmill.plans.pages.cleaning import read_clean_pages
from classmill.plans.pages.model import PagePreparation, TrainedPageModel
from classmill.sources.store import Progress, Store
from classmill.sources.tables import (
    LIGHT_TASK_BYTES,
    create_small_dataframe,
    repartition_if_needed,
)

BASELINE_SVM_SETTINGS = SvmSettings(iterations=25, step=10.0, regularization=0.01)

_HISTORY_SCHEMA = (
    "epoch int, fit_pages bigint, loss double, acc double, "
    "validation_pages bigint, val_loss double, val_acc double"
)
_COMPARISON_SCHEMA = (
    "model string, positives bigint, negatives bigint, tp bigint, tn bigint, "
    "accuracy double, auc double, seconds double"
)


@dataclass(frozen=True)
class PageExamples:
    """Pages scaled using the training set's ranges and split into ``fit, validation, test``."""

    preparation: PagePreparation
    rows: DataFrame
    store: Store

    @classmethod
    def of(cls, clean_df: DataFrame, store: Store) -> Self:
        """Build the examples, materializing the cleaned pages first to avoid rereading the text."""
        metrics = {"digest": digest(clean_df.columns)}
        clean_df = store.write(
            "clean_pages",
            repartition_if_needed(clean_df, LIGHT_TASK_BYTES),
            measure=metrics,
        )
        preprocessor = PagePreparation.fit(clean_df)
        return cls(
            preprocessor,
            preprocessor.examples(hold_out_tail(clean_df, "row_id")),
            store,
        )

    def train(
        self,
        settings: NetworkSettings = NetworkSettings(),
        stop_after: int | None = None,
    ) -> TrainingState:
        """Train a network with one input per feature, checkpointing after each epoch.

        Training resumes if the store has a checkpoint for the same pages and settings.
        ``stop_after`` limits the number of epochs run by this call.
        """
        checkpoint = Progress(self.store, settings, self.store.figures("clean_pages"))
        with NetworkTrainer(
            self.rows, "row_id", self.preparation.width, settings
        ) as trainer:
            return trainer.fit(checkpoint, stop_after)

    def publish(self, state: TrainingState) -> None:
        """Save the ``model`` and write per-epoch loss and accuracy to the ``history`` table."""
        TrainedPageModel(self.preparation, state.network).save(self.store)
        history_df = create_small_dataframe(
            self.store.spark, map(astuple, state.history), _HISTORY_SCHEMA
        )
        columns = [
            "epoch",
            "fit_pages",
            "validation_pages",
            "loss",
            "acc",
            "val_loss",
            "val_acc",
        ]
        self.store.write_small("history", history_df.select(*columns))


def web_page_network_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Train the 40-30-1 network, save it with its preprocessor, and return its weights."""
    examples = PageExamples.of(read_clean_pages(spark, data_dir), Store(spark, output))
    state = examples.train(settings)
    examples.publish(state)
    return state.network.to_frame(spark)


def web_page_network_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: NetworkSettings = NetworkSettings(),
    epochs_per_sitting: int = 8,
) -> DataFrame:
    """Train in rounds of ``epochs_per_sitting`` epochs and return per-epoch loss and accuracy.

    Each round resumes from the checkpoint alone, just like a restart after a failure.
    """
    if epochs_per_sitting < 1:
        raise ValueError("a sitting needs at least one epoch")
    store = Store(spark, output)
    examples = PageExamples.of(read_clean_pages(spark, data_dir), store)
    state = examples.train(settings, epochs_per_sitting)
    while len(state.history) < settings.epochs:
        state = examples.train(settings, epochs_per_sitting)
    examples.publish(state)
    return store.read("history")


def web_page_model_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare a majority-class baseline, SVM, decision tree and network on the same test set."""
    examples = PageExamples.of(read_clean_pages(spark, data_dir), Store(spark, output))
    num_features = examples.preparation.width
    is_test = in_split("test")
    train_df = examples.rows.filter(~is_test)
    test_df = examples.rows.filter(is_test)

    def majority() -> Confusion:
        page_count, positive_count = train_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        return Confusion.count(
            test_df.withColumn("prediction", lit(int(2 * positive_count > page_count)))
        )

    def svm() -> Confusion:
        targets = {"train": target(~is_test), "test": target(is_test)}
        with SvmTrainer(
            examples.rows, col("features"), num_features, targets
        ) as trainer:
            (state,) = trainer.fit([SvmRun(BASELINE_SVM_SETTINGS)])
            return trainer.evaluate([(state.weights, "test")])[0]

    def tree() -> Confusion:
        tree_model = fit_tree(train_df, "features", num_features, classes=2)
        return Confusion.count(tree_model.transform(test_df, "features"))

    def network() -> Confusion:
        return Confusion.count(examples.train().network.transform(test_df, "features"))

    rows = []
    for evaluate_model in (majority, svm, tree, network):
        start_time = perf_counter()
        result = evaluate_model()
        seconds = perf_counter() - start_time
        counts = result.positives, result.negatives, result.tp, result.tn
        rows.append(
            (evaluate_model.__name__, *counts, result.accuracy, result.auc, seconds)
        )
    return create_small_dataframe(spark, rows, _COMPARISON_SCHEMA)
