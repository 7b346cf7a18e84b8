"""Impute a vehicle's power supply from the register columns that predate that field.

Emissions and tank capacity both grow with vehicle size, so neither predicts the fuel type well on its own. Diesel,
petrol and gas are distinguished by the ratio of the two, and by their values relative to vehicles of the same model.

A random forest assigns vehicles to leaves, and predictions come from a table of label counts per leaf. The manually
entered field can therefore have any number of distinct labels, and each of them can be predicted.
"""

import logging

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    min_by,
    nullifzero,
    posexplode,
    struct,
    when,
    year,
)

from fleetloom.functions.text import tidy_code
from fleetloom.learning.holdout import EvaluationResult, is_held_out
from fleetloom.learning.peers import percentile_with_min_count, with_peer_statistics
from fleetloom.operators.joins import join_null_safe
from fleetloom.operators.ordered import add_global_row_number
from fleetloom.operators.skew import join_salted
from fleetloom.storage.workspace import checkpoint, materialize

log = logging.getLogger(__name__)

VEHICLE_TYPES = ("CAR", "VAN", "TRUCK", "MOTORBIKE")
PEER_GROUPINGS = (("vehicle_type", "model"), ("company_brand", "model"))
PEER_COMPARISON_COLUMNS = ("tank_capacity", "co2")
MIN_EXAMPLES = 3

NUM_TREES = 10
# MLlib's class limit for trees. Extra labels are assigned to classes round-robin and distinguished by leaf counts.
SPLIT_CLASSES = 100


def predict_power_supply(staged: DataFrame, seed: int = 1) -> EvaluationResult:
    """Predict every vehicle's power supply with a random forest, and measure its accuracy on held-out vehicles."""
    label = tidy_code("power_supply")
    vehicles_df = staged.withColumns(
        {"label": label, "held_out": label.isNotNull() & is_held_out("vehicle_key")}
    )
    is_train = col("label").isNotNull() & ~col("held_out")
    label_counts_df = vehicles_df.filter(is_train).groupBy("label").count()
    label_ranks_df = add_global_row_number(
        label_counts_df, [desc("count"), "label"], "rank", after=-1
    ).drop("count")
    num_labels, majority_label = label_ranks_df.agg(
        count("*"), min_by("label", "rank")
    ).first()

    output_cols = ("vehicle_key", "label", "held_out")
    if not num_labels:
        return EvaluationResult(
            vehicles_df.selectExpr(
                *output_cols, "string(NULL) AS predicted", "double(NULL) AS confidence"
            ),
            None,
            None,
        )

    features_df = _with_peer_medians(
        join_salted(vehicles_df, label_ranks_df, ["label"], "left"),
        vehicles_df.filter(is_train),
    )
    features_df = checkpoint(
        features_df.select(
            *output_cols,
            (col("rank") % SPLIT_CLASSES).alias("class"),
            _build_features(),
        )
    )
    model = _build_random_forest(min(num_labels, SPLIT_CLASSES), seed).fit(
        features_df.filter(is_train)
    )
    leaves = vector_to_array("leaves").cast("array<int>").alias("leaves")
    leaves_df = materialize(
        model.transform(features_df).select(*output_cols, leaves), "leaves"
    )
    scored_df = materialize(
        join_salted(
            leaves_df, _predict_from_leaves(leaves_df, is_train), ["leaves"]
        ).drop("leaves"),
        "power_supplies",
    )

    accuracy_aggs = (
        avg((col("label") == prediction).cast("int"))
        for prediction in (col("predicted"), majority_label)
    )
    accuracy, baseline = scored_df.filter("held_out").agg(*accuracy_aggs).first()
    log.info(
        "power supply: held-out accuracy %s, against %s for always guessing %s",
        accuracy,
        baseline,
        majority_label,
    )
    return EvaluationResult(scored_df, accuracy, baseline)


def _build_random_forest(num_classes: int, seed: int) -> RandomForestClassifier:
    """Build a forest whose depth and bins scale with the class count. Entropy splits many classes evenly."""
    size_params = {
        "numTrees": NUM_TREES,
        "maxDepth": 4 + num_classes.bit_length(),
        "maxBins": 32 + 4 * num_classes,
    }
    return RandomForestClassifier(
        labelCol="class",
        leafCol="leaves",
        impurity="entropy",
        featureSubsetStrategy="0.6",
        seed=seed,
        **size_params,
    )


def _predict_from_leaves(leaves_df: DataFrame, is_train: Column) -> DataFrame:
    """For each distinct ``leaves`` array, return the label with the highest mean leaf probability, and that value."""
    leaf_keys = ["tree", "leaf"]
    exploded_leaves = posexplode("leaves").alias("tree", "leaf")
    counts_df = (
        leaves_df.filter(is_train)
        .select("label", exploded_leaves)
        .groupBy(*leaf_keys, "label")
        .count()
    )
    leaf_stats_df = join_null_safe(
        counts_df,
        counts_df.groupBy(*leaf_keys).agg(F.sum("count").alias("examples")),
        leaf_keys,
    )
    votes_df = join_null_safe(
        leaves_df.select("leaves").distinct().select("leaves", exploded_leaves),
        leaf_stats_df,
        leaf_keys,
    )
    # Round so that ties don't depend on floating-point summation order.
    confidence_df = votes_df.groupBy("leaves", "label").agg(
        expr(f"round(sum(count / examples) / {NUM_TREES}, 9) AS confidence")
    )
    best_df = confidence_df.groupBy("leaves").agg(
        F.max(struct("confidence", "label")).alias("best")
    )
    return best_df.selectExpr("leaves", "best.label AS predicted", "best.confidence")


def _with_peer_medians(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the median of each comparison column over vehicles of the same model without a battery."""
    medians = {
        f"usual_{name}": percentile_with_min_count(
            when(col(name) > 0, col(name)), 0.5, MIN_EXAMPLES
        )
        for name in PEER_COMPARISON_COLUMNS
    }
    return with_peer_statistics(
        df,
        train_df.filter("coalesce(battery_capacity, 0) = 0"),
        PEER_GROUPINGS,
        medians,
    )


def _build_features() -> Column:
    """Build the feature vector. Trees tolerate outliers; nulls become -1, so a split can separate them from valid values."""
    numeric_features = (
        *map(col, ("battery_capacity", *PEER_COMPARISON_COLUMNS)),
        *(col(name) / col(f"usual_{name}") for name in PEER_COMPARISON_COLUMNS),
        col("co2") / nullifzero("tank_capacity"),
        year("vehicle_date"),
    )
    one_hot_types = (
        tidy_code("vehicle_type").eqNullSafe(vehicle_type)
        for vehicle_type in VEHICLE_TYPES
    )
    features = (
        *(greatest(feature, lit(-1)) for feature in numeric_features),
        *one_hot_types,
    )
    return array_to_vector(
        array(*(feature.cast("double") for feature in features))
    ).alias("features")
