"""The page preprocessor and the two neural network models that score clean pages."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, get, lit, when, zeroifnull

from classmill.functions.arrays import constant_array, one_hot_vector
from classmill.functions.encoding import binary_flag
from classmill.models.named_network import NamedNetwork
from classmill.models.network import Network
from classmill.operators.categories import MOST_INDICATORS, OneHotEncoder
from classmill.operators.scaling import MinMaxScaler
from classmill.operators.splits import in_split
from classmill.plans.pages.cleaning import CATEGORY, MEASURES
from classmill.sources.store import Store
from classmill.sources.tables import collect_bounded, read_table


@dataclass(frozen=True)
class PagePreparation:
    """A fitted category encoder and the min-max range of each measure and one-hot indicator."""

    encoder: OneHotEncoder
    scaler: MinMaxScaler
    indicator_varies: list[bool]

    @classmethod
    def fit(cls, clean_df: DataFrame, range_splits: Sequence[str] = ("train",)) -> Self:
        """Fit the encoder on all pages and the min-max ranges on ``range_splits`` only.

        A single aggregation by category yields both: an indicator is non-constant if and only if
        those splits contain its category and at least one other.
        """
        category_stats = clean_df.groupBy(
            CATEGORY, in_split(*range_splits).alias("is_counted")
        ).agg(
            array(*map(F.min, MEASURES)).alias("lows"),
            array(*map(F.max, MEASURES)).alias("highs"),
        )
        rows = collect_bounded(category_stats, 2 * MOST_INDICATORS, "page categories")
        categories = sorted({row[CATEGORY] for row in rows} - {None})
        range_rows = [row for row in rows if row.is_counted]
        minimums, maximums = {}, {}
        for index, name in enumerate(MEASURES):
            bounds = {
                values[index] for row in range_rows for values in (row.lows, row.highs)
            } - {None}
            minimums[name], maximums[name] = min(bounds, default=None), max(
                bounds, default=None
            )
        seen_categories = {row[CATEGORY] for row in range_rows}
        indicator_varies = [
            category in seen_categories and len(seen_categories) > 1
            for category in categories
        ]
        return cls(
            OneHotEncoder(CATEGORY, categories),
            MinMaxScaler(minimums, maximums),
            indicator_varies,
        )

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load a preprocessor written by ``save``."""
        params = store.load("preparation")
        encoder = OneHotEncoder(**params["encoder"])
        scaler = MinMaxScaler(**params["scaler"])
        return cls(encoder, scaler, params["indicator_varies"])

    def save(self, store: Store) -> None:
        """Save the fitted parameters and feature names as the ``preparation`` document."""
        store.save("preparation", {"feature_names": self.feature_names, **asdict(self)})

    @property
    def feature_names(self) -> list[str]:
        return [*MEASURES, *self.encoder.names]

    @property
    def width(self) -> int:
        return len(self.feature_names)

    def transform(self, clean_df: DataFrame) -> DataFrame:
        """Add ``features``: the scaled measures followed by the one-hot indicators.

        Also adds ``position``, the page's category index or null. Supports streaming DataFrames.
        """
        position = col("position")
        indicator_varies = get(
            constant_array(self.indicator_varies, "boolean"), position
        )
        indicators = one_hot_vector(
            when(indicator_varies, position), len(self.encoder.categories)
        )
        measures = self.scaler.vector()
        indexed_df = clean_df.withColumn("position", self.encoder.position())
        return indexed_df.withColumn(
            "features", concat(measures, indicators.cast("array<double>"))
        )

    def examples(self, clean_df: DataFrame) -> DataFrame:
        """Transform clean pages and select ``row_id, split, label, features``."""
        return self.transform(clean_df).select("row_id", "split", "label", "features")


@dataclass(frozen=True)
class TrainedPageModel:
    """A network bundled with the preprocessor it was trained with."""

    preparation: PagePreparation
    network: Network

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load a model written by ``save``."""
        model_store = Store(store.spark, store.current("model").path)
        return cls(
            PagePreparation.load(model_store),
            Network.from_frame(model_store.read("network")),
        )

    def save(self, store: Store) -> None:
        """Save the preprocessor and network atomically so readers never see mismatched versions."""
        with store.publishing("model") as version:
            model_store = Store(store.spark, version.path)
            self.preparation.save(model_store)
            model_store.write_small("network", self.network.to_frame(store.spark))

    def score(self, clean_df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` to clean pages. Supports streaming DataFrames."""
        scored = self.network.transform(
            self.preparation.transform(clean_df), "features"
        )
        return scored.drop("position", "features")


@dataclass(frozen=True)
class NamedInputPageModel:
    """A network with named inputs and feature scaling folded into its first layer."""

    named: NamedNetwork

    def inputs(self) -> Column:
        """Build the input vector of unscaled measures and category indicators.

        Missing or unknown inputs default to 0.
        """
        values = []
        for name in self.named.inputs:
            if name in MEASURES:
                values.append(zeroifnull(name))
            elif name.startswith(f"{CATEGORY}_"):
                values.append(
                    binary_flag(col(CATEGORY), name.removeprefix(f"{CATEGORY}_"))
                )
            else:
                values.append(lit(0.0))
        return array(*values).cast("array<double>")

    def score(self, clean_df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` to clean pages. Supports streaming DataFrames."""
        return self.named.network.transform(clean_df, self.inputs())


def read_page_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> TrainedPageModel | NamedInputPageModel:
    """Load the trained or fine-tuned model in ``model_dir`` if given, else ``network_weights``."""
    if not model_dir:
        weights = read_table(spark, data_dir, "network_weights")
        return NamedInputPageModel(NamedNetwork.from_frame(weights))
    store = Store(spark, model_dir)
    if store.has("network_weights"):
        return NamedInputPageModel(
            NamedNetwork.from_frame(store.read("network_weights"))
        )
    return TrainedPageModel.load(store)
