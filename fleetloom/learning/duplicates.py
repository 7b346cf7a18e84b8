"""Probabilistic record linkage for keys that likely refer to one vehicle but share no chassis number or plate.

A blocking rule is a set of attributes that don't change on resale. Keys with chassis numbers serve as labelled data to
estimate each rule's precision. That gives a match its prior odds, which are updated with likelihood ratios for the
remaining evidence: mismatched attributes and the edit distances between the chassis numbers and between the plates.

Only identifiers within a small edit distance can raise the odds. A likely pair therefore either has similar identifiers
and is found through shared substrings, or matches a rule that is precise enough on its own, whose blocks contain few
vehicles. All other pairs are only counted, never generated.
"""

from collections import Counter
from collections.abc import Mapping
from itertools import combinations
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    levenshtein,
    lit,
    map_from_arrays,
    max_by,
    regexp_extract,
    split,
    struct,
    when,
    xxhash64,
)

from fleetloom.dimension.schema import VEHICLES
from fleetloom.functions.evaluation import evaluate_once
from fleetloom.functions.text import empty_to_null, serial_number, tidy_code
from fleetloom.operators.joins import join_null_safe
from fleetloom.operators.spelling import find_similar_pairs
from fleetloom.storage.workspace import materialize

# Every blocking rule combines the first registration date with at least two of these attributes.
MATCH_ATTRIBUTES = ("model", "tank_capacity", "battery_capacity", "co2", "horse_power")
BLOCKING_RULES = tuple(
    ("vehicle_date", *attributes)
    for size in range(2, len(MATCH_ATTRIBUTES) + 1)
    for attributes in combinations(MATCH_ATTRIBUTES, size)
)
IDENTIFIERS = ("chassis", "plate")

# Identifiers within this edit distance (the limit of find_similar_pairs) may be typos. Each distance has a weight.
MAX_EDIT_DISTANCE = 2
# Prior strength: above this many pairs, a model's observed precision outweighs the prior based on its key count.
PRIOR_PAIRS = 10

_NO_MATCH = -1
_BLOCK_KEYS = ["rule", "signature"]


def find_duplicates(dimension: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Pair each key with every smaller key that matches it under a rule but shares no chassis number or plate.

    Among keys with identical attributes and identifiers, the smallest represents the rest in ``duplicate_of``.
    ``matched_on`` lists the attributes of the best rule, and ``chassis`` says whether a number is ``missing`` or the
    two ``differ``. ``min_probability`` is the only cutoff; at 0, all pairs in every block are returned.
    """
    profiles_df = materialize(vehicle_profiles(dimension), "vehicle_profiles")
    rules_df = materialize(
        estimate_rule_precision(_build_rule_signatures(profiles_df)), "rules"
    )
    likelihood_ratios = _estimate_likelihood_ratios(profiles_df)
    identifier_pairs_df = join_null_safe(
        _pair_by_similar_identifiers(profiles_df), rules_df, ["rule", "scope"]
    )
    attribute_pairs_df = _pair_by_attributes(
        profiles_df, rules_df, likelihood_ratios["chassis"][0], min_probability
    )
    candidates_df = identifier_pairs_df.unionByName(attribute_pairs_df).filter(
        "vehicle_key > first.vehicle_key"
    )
    unlinked_df = candidates_df.filter(
        "(chassis = first.chassis OR plate = first.plate) IS NOT TRUE"
    )

    weights = (
        coalesce(get(lit(ratios), _distance(name) - _NO_MATCH), lit(1.0))
        for name, ratios in likelihood_ratios.items()
    )
    weighted_df = unlinked_df.withColumn("weight", evaluate_once(prod(weights)))
    scored_df = weighted_df.withColumn("probability", _match_probability(col("weight")))
    grouped_pairs = scored_df.filter(col("probability") >= min_probability).groupBy(
        VEHICLES.key,
        col("first.vehicle_key").alias("duplicate_of"),
        when(col("chassis") != col("first.chassis"), "differ")
        .otherwise("missing")
        .alias("chassis"),
    )
    best_match_df = grouped_pairs.agg(
        F.max(struct("probability", col("rule").alias("matched_on"))).alias("best")
    )
    return best_match_df.select(VEHICLES.key, "duplicate_of", "best.*", "chassis")


def vehicle_profiles(dimension: DataFrame) -> DataFrame:
    """Return the latest non-null value of each match attribute and identifier per vehicle key."""
    columns = {name: col(name) for name in ("vehicle_date", *MATCH_ATTRIBUTES)} | {
        "model": tidy_code("model"),
        "horse_power": empty_to_null(regexp_extract("horse_power", r"\d+", 0)),
        "chassis": serial_number("chassis_number"),
        "plate": serial_number("registration_number"),
    }
    sort_key = struct(*VEHICLES.order)
    last_non_null = (
        max_by(name, when(col(name).isNotNull(), sort_key)).alias(name)
        for name in columns
    )
    return (
        dimension.dropna(subset=VEHICLES.key)
        .withColumns(columns)
        .groupBy(VEHICLES.key)
        .agg(*last_non_null)
    )


def estimate_rule_precision(signatures_df: DataFrame) -> DataFrame:
    """Estimate the fraction of matching pairs that are true duplicates, per ``rule`` and ``scope``.

    ``scope`` is the vehicle model if the rule includes it. A key has the same few true matches regardless of model,
    while chance matches grow with the model's key count. Both rates are estimated across all models to give a prior
    precision, which is then updated with the model's observed pairs.
    """
    chassis_counts_df = signatures_df.groupBy(*_BLOCK_KEYS, "scope", "chassis").agg(
        expr("double(count(chassis)) AS keys")
    )
    block_counts_df = chassis_counts_df.groupBy(*_BLOCK_KEYS, "scope").agg(
        expr("sum(keys) AS keys"), expr("sum(keys * (keys - 1) / 2) AS right_pairs")
    )
    scope_counts_df = block_counts_df.groupBy("rule", "scope").agg(
        *map(
            expr,
            (
                "sum(keys) AS keys",
                "sum(keys * (keys - 1) / 2) AS pairs",
                "sum(right_pairs) AS right_pairs",
            ),
        )
    )
    scope_counts_df = materialize(scope_counts_df, "rule_counts")
    rates_df = scope_counts_df.groupBy("rule").agg(
        expr("(sum(right_pairs) + 1) / (sum(keys) + 1) AS true_rate"),
        expr("(sum(pairs - right_pairs) + 1) / (sum(keys * keys) + 1) AS chance_rate"),
    )
    prior_precision = expr("true_rate / (true_rate + chance_rate * (keys + 1))")
    precision = (col("right_pairs") + PRIOR_PAIRS * prior_precision) / (
        col("pairs") + PRIOR_PAIRS
    )
    # rates_df has one row per rule, so it is safe to broadcast.
    return scope_counts_df.join(broadcast(rates_df), "rule").select(
        "rule", "scope", precision.alias("precision")
    )


def _hash_if_complete(*columns: str) -> Column:
    any_null = " OR ".join(f"{name} IS NULL" for name in columns)
    return expr(f"if({any_null}, NULL, xxhash64({', '.join(columns)}))")


def _explode_signatures(
    profiles_df: DataFrame, signatures: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key and ``rule`` with a non-null ``signature``."""
    signature_by_rule = map_from_arrays(
        lit(list(signatures)), array(*signatures.values())
    )
    return profiles_df.select(
        "*", explode(signature_by_rule).alias(*_BLOCK_KEYS)
    ).dropna(subset="signature")


def _build_rule_signatures(profiles_df: DataFrame) -> DataFrame:
    signatures_df = _explode_signatures(
        profiles_df,
        {",".join(rule): _hash_if_complete(*rule) for rule in BLOCKING_RULES},
    )
    return signatures_df.withColumn(
        "scope", when(col("rule").contains("model"), col("model"))
    )


def _profile_struct() -> Column:
    return struct(VEHICLES.key, *IDENTIFIERS, *MATCH_ATTRIBUTES)


def _match_probability(weight: Column | float) -> Column:
    weighted_precision = col("precision") * weight
    return weighted_precision / (weighted_precision + 1 - col("precision"))


def _select_representatives(keys: DataFrame, *group_columns: str) -> DataFrame:
    """Deduplicate identical profiles within each group, returning the one with the smallest key as ``first``.

    All keys in a group must have the same registration date.
    """
    min_keys_df = keys.groupBy(*group_columns, *IDENTIFIERS, *MATCH_ATTRIBUTES).agg(
        F.min(VEHICLES.key).alias(VEHICLES.key)
    )
    return min_keys_df.select(*group_columns, _profile_struct().alias("first"))


def _pair_by_similar_identifiers(profiles_df: DataFrame) -> DataFrame:
    """Pair each key with every representative (``first``) with a similar chassis number or plate, per matching rule.

    Every rule includes the registration date, so one similarity search per date covers all rules.
    """
    group_columns = ["vehicle_date", "identifier"]
    identifier_entries = explode(
        map_from_arrays(lit(list(IDENTIFIERS)), array(*IDENTIFIERS))
    )
    identifiers_df = profiles_df.select(
        "*", identifier_entries.alias("identifier", "word")
    )
    similar_df = materialize(
        find_similar_pairs(identifiers_df, *group_columns), "close_identifiers"
    )
    identifiers_df = identifiers_df.join(
        similar_df, [*group_columns, "word"], "left_semi"
    )
    representatives_df = _select_representatives(
        identifiers_df, *group_columns, "word"
    ).withColumnRenamed("word", "other")
    pairs_df = identifiers_df.join(similar_df, [*group_columns, "word"]).join(
        representatives_df, [*group_columns, "other"]
    )
    matching_attributes = array(
        lit("vehicle_date"),
        *(when(_distance(name) == 0, name) for name in MATCH_ATTRIBUTES),
    )
    signatures_df = _build_rule_signatures(
        pairs_df.select(*profiles_df.columns, "first")
    )
    return signatures_df.filter(
        F.size(array_except(split("rule", ","), matching_attributes)) == 0
    )


def _pair_by_attributes(
    profiles_df: DataFrame,
    rules_df: DataFrame,
    chassis_mismatch_weight: float,
    min_probability: float,
) -> DataFrame:
    """Pair each key with the representatives in its blocks that could reach ``min_probability`` on attributes alone.

    Keys are joined to distinct chassis numbers before representatives (``first``), so pairs sharing a chassis number
    are never generated. If ``chassis_mismatch_weight`` would rule a pair out, the key is joined only to representatives
    with a null chassis number.
    """
    candidates_df = join_null_safe(
        _build_rule_signatures(profiles_df),
        rules_df.filter(_match_probability(1.0) >= min_probability),
        ["rule", "scope"],
    )
    can_match_any_chassis = col("chassis").isNull() | (
        _match_probability(chassis_mismatch_weight) >= min_probability
    )
    candidates_df = _filter_unresolved_blocks(candidates_df, can_match_any_chassis)
    representatives_df = _select_representatives(
        candidates_df, *_BLOCK_KEYS
    ).withColumn("sought", col("first.chassis"))
    block_chassis_df = candidates_df.selectExpr(
        *_BLOCK_KEYS, "chassis AS sought"
    ).distinct()
    expanded_df = join_null_safe(
        candidates_df.filter(can_match_any_chassis), block_chassis_df, _BLOCK_KEYS
    )
    probe_df = expanded_df.filter("(chassis = sought) IS NOT TRUE")
    probe_df = probe_df.unionByName(
        candidates_df.filter(~can_match_any_chassis), allowMissingColumns=True
    )
    return join_null_safe(probe_df, representatives_df, [*_BLOCK_KEYS, "sought"]).drop(
        "sought"
    )


def _filter_unresolved_blocks(
    signatures_df: DataFrame, can_match_any_chassis: Column
) -> DataFrame:
    """Keep blocks with a key that satisfies ``can_match_any_chassis`` and another key not linked to it by chassis.

    Most blocks contain a single vehicle. Comparing compact hashes prunes them without having to join full profiles.
    """
    signatures_df = signatures_df.withColumn("group", xxhash64(*_BLOCK_KEYS))
    vehicle_hash = xxhash64(
        "chassis", when(col("chassis").isNull(), struct(lit(0), VEHICLES.key))
    )
    blocks_df = signatures_df.groupBy("group").agg(
        (
            bool_or(can_match_any_chassis)
            & (F.min(vehicle_hash) != F.max(vehicle_hash))
        ).alias("open")
    )
    blocks_df = materialize(blocks_df.filter("open").select("group"), "open_groups")
    return materialize(
        signatures_df.join(blocks_df, "group", "left_semi").drop("group"),
        "open_members",
    )


def _pair_with_representative(signatures_df: DataFrame) -> DataFrame:
    """Pair the profile of each block's smallest key (``first``) with every other key in the block."""
    representatives_df = signatures_df.groupBy(*_BLOCK_KEYS).agg(
        F.min(_profile_struct()).alias("first"), count("*").alias("members")
    )
    return join_null_safe(
        signatures_df, representatives_df.filter("members > 1"), _BLOCK_KEYS
    ).filter("vehicle_key > first.vehicle_key")


def _distance(name: str) -> Column:
    """Return the edit distance between a pair's identifiers, or 0 for equal attributes.

    Unequal attributes and distances above ``MAX_EDIT_DISTANCE`` give ``_NO_MATCH``. A null on either side gives null.
    """
    left, right = col(name), col("first")[name]
    if name in IDENTIFIERS:
        return levenshtein(left, right, MAX_EDIT_DISTANCE)
    return when(left == right, 0).when(left != right, _NO_MATCH)


def _estimate_likelihood_ratios(profiles_df: DataFrame) -> dict[str, list[float]]:
    """Estimate the match/non-match likelihood ratio for each column and distance, starting at ``_NO_MATCH``.

    Keys sharing a plate serve as known matches for the chassis number, and keys sharing a chassis number do so for all
    other columns. Keys of the same model, grouped into hash buckets, serve as non-matches.
    """
    hash_bucket = xxhash64("model", xxhash64(VEHICLES.key) % 8)
    pairs_df = _pair_with_representative(
        _explode_signatures(
            profiles_df,
            {name: _hash_if_complete(name) for name in IDENTIFIERS}
            | {"lot": hash_bucket},
        )
    )
    columns = [*IDENTIFIERS, *MATCH_ATTRIBUTES]
    distances_df = pairs_df.select(
        "rule", explode(map_from_arrays(lit(columns), array(*map(_distance, columns))))
    )
    counts = Counter(
        {
            row[:3]: row[3]
            for row in distances_df.dropna()
            .groupBy("rule", "key", "value")
            .count()
            .collect()
        }
    )

    def compute_ratios(name: str) -> list[float]:
        levels = range(_NO_MATCH, MAX_EDIT_DISTANCE + 1 if name in IDENTIFIERS else 1)

        def estimate_probability(rule: str, level: int) -> float:
            return (counts[rule, name, level] + 1) / (
                sum(counts[rule, name, distance] for distance in levels) + len(levels)
            )

        match_rule = "plate" if name == "chassis" else "chassis"
        # Different vehicles are expected to mismatch, and rule precision already accounts for equal attributes.
        return [
            estimate_probability(match_rule, _NO_MATCH),
            1.0,
            *(
                estimate_probability(match_rule, distance)
                / estimate_probability("lot", distance)
                for distance in levels[2:]
            ),
        ]

    return {name: compute_ratios(name) for name in columns}
