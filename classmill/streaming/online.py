"""Online training of the survival SVM on a stream of labeled passenger records."""

from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from classmill.models.svm import SvmSettings, fit_svm
from classmill.operators.scaling import MeanImputer, StandardScaler
from classmill.operators.statistics import Moments, compute_moments
from classmill.plans.passengers.model import (
    FEATURES,
    PassengerPreprocessor,
    SurvivalModel,
    encode,
    filter_labeled,
)
from classmill.sources.store import Store
from classmill.sources.tables import create_small_dataframe
from classmill.streaming.runs import for_each_batch, stream_table

ONLINE_SVM_SETTINGS = SvmSettings(iterations=10, step=1.0, regularization=0.01)

_WEIGHT_SCHEMA = "position int, feature string, weight double, mean double, deviation double, rows_seen bigint"


@dataclass(frozen=True)
class OnlineSvm:
    """Running feature statistics and weights after all batches up to and including ``batch``."""

    batch: int
    moments: dict[str, Moments]
    weights: list[float]

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load the ``learner`` from the store, or return an untrained one if none is saved."""
        if not store.has("learner"):
            return cls(-1, dict.fromkeys(FEATURES, Moments()), [0.0] * len(FEATURES))
        state = store.load("learner")
        moments = {name: Moments(**stats) for name, stats in state["moments"].items()}
        return cls(state["batch"], moments, state["weights"])

    def save(self, store: Store) -> None:
        """Save the scoring ``model`` first, then the ``learner``, which commits the batch."""
        SurvivalModel(self.preparation, self.weights).save(store)
        store.save("learner", asdict(self))

    @property
    def preparation(self) -> PassengerPreprocessor:
        """The preprocessor fitted on all records so far. Age is constant until one is observed."""
        imputed_moments = {
            name: moments.imputed() for name, moments in self.moments.items()
        }
        imputer = MeanImputer({"age": self.moments["age"].mean})
        return PassengerPreprocessor(
            imputer, StandardScaler.from_moments(imputed_moments)
        )

    def learn(
        self, encoded_df: DataFrame, batch_id: int, settings: SvmSettings
    ) -> Self:
        """Merge a batch into the statistics and run gradient descent from the current weights.

        The weights then move towards the result by the batch's fraction of all rows seen, so every
        record is weighted equally regardless of batch boundaries.
        """
        batch_moments = compute_moments(encoded_df, FEATURES)
        moments = {
            name: previous.merge(batch_moments[name])
            for name, previous in self.moments.items()
        }
        updated = OnlineSvm(batch_id, moments, self.weights)
        if not batch_moments["age"].rows:
            return updated
        preprocessed_df = updated.preparation.transform(encoded_df)
        batch_weights = fit_svm(
            preprocessed_df, FEATURES, settings, start=self.weights
        ).weights
        batch_fraction = batch_moments["age"].rows / moments["age"].rows
        pairs = zip(self.weights, batch_weights, strict=True)
        return replace(
            updated, weights=[old + batch_fraction * (new - old) for old, new in pairs]
        )


def train_on_batch(
    encoded_df: DataFrame, batch_id: int, store: Store, settings: SvmSettings
) -> None:
    """Update the saved model with one batch. A batch replayed after a restart is skipped."""
    learner = OnlineSvm.load(store)
    if batch_id > learner.batch:
        learner.learn(encoded_df, batch_id, settings).save(store)


def stream_svm_online_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: SvmSettings = ONLINE_SVM_SETTINGS,
) -> DataFrame:
    """Train the survival SVM incrementally on streaming labeled records, and return its weights.

    Each batch runs ``settings.iterations`` iterations and is weighted by its row count. The model
    is saved after every batch.
    """
    store = Store(spark, output)
    encoded_df = encode(filter_labeled(stream_table(spark, data_dir, "passengers")))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        train_on_batch(batch_df, batch_id, store, settings)

    for_each_batch(
        encoded_df.select("label", *FEATURES), store, "learner", process_batch
    )
    learner = OnlineSvm.load(store)
    rows = []
    for name, weight in zip(FEATURES, learner.weights, strict=True):
        moments = learner.moments[name].imputed()
        rows.append(
            (len(rows), name, weight, moments.mean, moments.deviation, moments.rows)
        )
    return create_small_dataframe(spark, rows, _WEIGHT_SCHEMA)
