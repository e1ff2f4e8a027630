"""Score with, describe and evaluate a digit decision tree stored as a node table.

Each job loads the tree from the input table ``tree_nodes``, or from a training job's output
directory if ``model_dir`` is given.
"""

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    isnull,
    left,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from classmill.models.tree_table import StoredTree, Tree, load_tree
from classmill.operators.joins import join_one_to_one
from classmill.operators.metrics import is_correct, multiclass_accuracy, sum_if
from classmill.operators.ordering import head
from classmill.plans.digits.images import (
    NUM_CLASSES,
    NUM_PIXELS,
    with_image_and_caption,
    is_valid_image,
    read_labeled_images,
    pixel_coordinates,
    read_valid_scans,
)
from classmill.sources.store import Store
from classmill.sources.tables import read_table, create_small_dataframe

MAX_PREVIEW_IMAGES = 25
MAX_PRUNING_DEPTH = 15

# Maps ``Node`` field names to the column names of a stored digit tree.
_NODE_COLUMNS = {"feature": "pixel", "label": "digit", "row_count": "images"}


def build_node_table(spark: SparkSession, tree: Tree) -> DataFrame:
    """Convert a tree to a DataFrame with the ``tree_nodes`` schema plus ``images, correct, gain``."""
    return tree.to_frame(spark).withColumnsRenamed(_NODE_COLUMNS)


def save_tree(tree: Tree, store: Store) -> DataFrame:
    """Write the tree's node table to the store as ``tree``."""
    write = store.write if isinstance(tree, StoredTree) else store.write_small
    return write("tree", build_node_table(store.spark, tree))


def read_tree(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> Tree:
    """Load the tree from ``model_dir`` if given, otherwise from the ``tree_nodes`` table."""
    if model_dir:
        nodes = Store(spark, model_dir).read("tree")
    else:
        nodes = read_table(spark, data_dir, "tree_nodes")
    column_to_field = {column: field for field, column in _NODE_COLUMNS.items()}
    return load_tree(nodes.withColumnsRenamed(column_to_field), NUM_PIXELS)


def digit_tree_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every scan with the stored tree and write the predictions (null for invalid scans)."""
    store = Store(spark, output)
    scans = read_table(spark, data_dir, "digit_scans").withColumn(
        "is_usable", is_valid_image()
    )
    scored = read_tree(spark, data_dir, model_dir).transform(
        scans, "pixels", col("is_usable")
    )
    predictions = store.write(
        "predictions",
        scored.select("image_id", "node_path", "prediction", "is_usable"),
        measure={"images": F.count("*"), "unusable": count_if(~col("is_usable"))},
    )
    store.report(**store.figures("predictions"))
    return predictions.drop("is_usable")


def digit_preview(
    spark: SparkSession,
    data_dir: str,
    offset: int = 0,
    count: int = 10,
    model_dir: str | None = None,
) -> DataFrame:
    """Preview up to 25 classified scans, starting at ``offset``, as captioned 28x28 matrices."""
    count = min(count, MAX_PREVIEW_IMAGES)
    indexed_scans = (
        head(read_valid_scans(spark, data_dir), ["image_id"], count, offset)
        .agg(sort_array(collect_list(struct("image_id", "pixels"))).alias("scans"))
        .select(posexplode("scans").alias("position", "scan"))
        .select("position", "scan.*")
    )
    scored = read_tree(spark, data_dir, model_dir).transform(indexed_scans, "pixels")
    preview = with_image_and_caption(scored.dropna(subset="prediction"))
    return preview.select("position", "image_id", "image", "prediction", "caption")


def digit_tree_describe(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each node with its split pixel's coordinates and how many labeled images reach it.

    Images are counted by terminal node, then rolled up to its ancestors using path prefixes.
    """
    tree = read_tree(spark, data_dir, model_dir)
    nodes = build_node_table(spark, tree).select(
        "node_path", "pixel", "threshold", "digit"
    )
    label_counts = (
        tree.transform(read_labeled_images(spark, data_dir), "pixels")
        .groupBy("node_path", "label")
        .count()
        .withColumn("steps", explode(sequence(lit(1), length("node_path"))))
        .groupBy(left("node_path", "steps").alias("node_path"), "label")
        .agg(F.sum("count").alias("count"))
    )
    node_counts = (
        nodes.join(label_counts, "node_path", "left")
        .groupBy(*nodes.columns)
        .agg(
            zeroifnull(F.sum("count")).alias("images"),
            sum_if(col("label") == col("digit"), "count").alias("correct"),
        )
    )
    derived_columns = {
        "depth": length("node_path") - 1,
        "is_leaf": isnull("pixel"),
        **pixel_coordinates(col("pixel")),
    }
    summary = node_counts.withColumns(derived_columns)
    return summary.select(
        "node_path", *derived_columns, "threshold", "digit", "images", "correct"
    )


def digit_tree_accuracy(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the stored tree's accuracy and per-digit precision and recall for each split."""
    digit = col("digit")
    labeled = sum_if(col("label") == digit, "count")
    predicted = sum_if(col("prediction") == digit, "count")
    correct = sum_if((col("label") == digit) & is_correct(), "count")
    return (
        _classify_images(spark, data_dir, model_dir)
        .groupBy("split", "label", "prediction")
        .count()
        .withColumn("digit", explode(sequence(lit(0), lit(NUM_CLASSES - 1))))
        .groupBy("split", "digit")
        .agg(
            labeled.alias("labeled"),
            predicted.alias("predicted"),
            correct.alias("correct"),
            try_divide(correct, predicted).alias("precision"),
            try_divide(correct, labeled).alias("recall"),
            (sum_if(is_correct(), "count") / F.sum("count")).alias("split_accuracy"),
        )
    )


def digit_split_accuracy(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the stored tree's accuracy on the labeled images in each split."""
    return multiclass_accuracy(_classify_images(spark, data_dir, model_dir), ["split"])


def digit_prediction_pairs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write the labeled images' predictions without labels, then join the labels on ``image_id``.

    This is how predictions produced separately from their labels are joined for evaluation.
    """
    predictions = _classify_images(spark, data_dir, model_dir).select(
        "image_id", "prediction"
    )
    labels = read_labeled_images(spark, data_dir).select("image_id", "label")
    return join_one_to_one(
        Store(spark, output).write("answers", predictions), labels, "image_id"
    )


def digit_confusion_matrix(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the stored tree's 10x10 confusion matrix, with an example image for each cell."""
    cells = create_small_dataframe(
        spark, product(range(NUM_CLASSES), repeat=2), "label int, prediction int"
    )
    counts = (
        _classify_images(spark, data_dir, model_dir)
        .groupBy(*cells.columns)
        .agg(F.count("*").alias("images"), F.min("image_id").alias("example_image_id"))
    )
    label_share = try_divide(
        "images", F.sum("images").over(Window.partitionBy("label"))
    )
    return (
        cells.join(counts, cells.columns, "full")
        .fillna(0, ["images"])
        .select(
            *cells.columns,
            "images",
            label_share.alias("label_share"),
            "example_image_id"
        )
        .filter(col("prediction").between(0, NUM_CLASSES - 1))
    )


def digit_tree_depth_curve(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the stored tree's accuracy per split when pruned to each depth from 0 to 15.

    Each image traverses the tree only once: its path in a pruned tree is a prefix of its full path.
    """
    tree = read_tree(spark, data_dir, model_dir)
    node_predictions = build_node_table(spark, tree).select(
        "node_path", col("digit").alias("prediction")
    )
    return (
        tree.transform(read_labeled_images(spark, data_dir), "pixels")
        .groupBy("split", "node_path", "label")
        .count()
        .withColumn("max_depth", explode(sequence(lit(0), lit(MAX_PRUNING_DEPTH))))
        .withColumn("node_path", left("node_path", col("max_depth") + 1))
        .join(node_predictions, "node_path", "left")
        .groupBy("split", "max_depth")
        .agg(
            F.sum("count").alias("images"),
            sum_if(is_correct(), "count").alias("correct"),
            count_distinct("node_path").alias("nodes_used"),
        )
        .withColumn("accuracy", col("correct") / col("images"))
    )


def _classify_images(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    tree = read_tree(spark, data_dir, model_dir)
    return tree.transform(read_labeled_images(spark, data_dir), "pixels")
