"""Detect anomalous trips by scoring their deviation from peer group baselines."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    percentile,
    sqrt,
    struct,
    transform,
)

from farelane.functions.clock import is_weekend
from farelane.functions.keys import row_hash
from farelane.functions.numbers import clamp, round_to_multiple
from farelane.operators.joins import broadcast_if_small
from farelane.operators.ranking import rank_all
from farelane.schemas import ROUTE

# Trip detail columns and fact columns needed for scoring.
SCORED_DETAIL_COLUMNS = ("total_amount", "rate_code_id", "fare_amount")
SCORED_COLUMNS = (
    "surrogate_key",
    "pickup_date",
    "pickup_hour",
    *ROUTE,
    "pu_borough",
    "do_borough",
    "rate_code_id",
    "trip_distance",
    "trip_duration_sec",
    "fare_amount",
    "total_amount",
)

# Minimum number of trips needed for a reliable peer group baseline.
MIN_PEER_GROUP_SIZE = 30

# Minimum score to flag a trip, in robust standard deviations combined across all aspects.
ANOMALY_SCORE_THRESHOLD = 6.0

# Deviations are in log space. The spread is floored at 10%, or any change to a flat fare would
# give an infinite z-score. The IQR of a normal distribution is 1.349 standard deviations.
_MIN_SPREAD = 0.1
_STANDARD_NORMAL_IQR = 1.349


class PeerGroupKeys(NamedTuple):
    """Grouping columns for the fine (`close`) and coarse (`loose`) peer groups.

    If both groups are too small, scoring falls back to the global baseline.
    """

    close: Sequence[str]
    loose: Sequence[str]


# The aspects each trip is scored on, and the keys that define their peer groups.
_PEER_KEYS_BY_ASPECT = {
    "distance": PeerGroupKeys(ROUTE, ["pu_borough", "do_borough"]),
    "duration": PeerGroupKeys(
        ["_length", "pu_borough", "_day_part", "_weekend"], ["_length"]
    ),
    "fare": PeerGroupKeys(["_length", "rate_code_id"], ["_length"]),
    "extras": PeerGroupKeys(["_price"], ["rate_code_id"]),
}


def fit_peer_baselines(facts: DataFrame) -> DataFrame:
    """Compute the robust `center` and `spread` of each `aspect` per sufficiently large peer group.

    `peers` is the group ID, or null for the global baseline. Values are counted in 1% bins before
    the shuffle, so a group's quartiles come from at most a few thousand bins, regardless of its
    size. Coarse groups are rolled up from the fine groups' counts.
    """
    observations = (
        struct(
            lit(aspect).alias("aspect"),
            *(
                _peer_group_id(aspect, grain).alias(grain)
                for grain in PeerGroupKeys._fields
            ),
            round_to_multiple(col(f"_{aspect}"), 0.01).alias("value"),
        )
        for aspect in _PEER_KEYS_BY_ASPECT
    )
    quartiles = col("quartiles")
    spread = greatest(
        (quartiles[2] - quartiles[0]) / _STANDARD_NORMAL_IQR, lit(_MIN_SPREAD)
    )
    return (
        _add_scoring_features(facts)
        .select(inline(array(*observations)))
        .groupBy("aspect", *PeerGroupKeys._fields, "value")
        .agg(count("*").alias("trips"))
        .withColumn("peers", explode(array(*PeerGroupKeys._fields, lit(None))))
        .groupBy("aspect", "peers", "value")
        .agg(F.sum("trips").alias("trips"))
        .groupBy("aspect", "peers")
        .agg(
            F.sum("trips").alias("size"),
            percentile("value", [0.25, 0.5, 0.75], col("trips")).alias("quartiles"),
        )
        .filter(col("size") >= MIN_PEER_GROUP_SIZE)
        .select(
            "aspect",
            "peers",
            "size",
            quartiles[1].alias("center"),
            spread.alias("spread"),
        )
    )


def score_trips(facts: DataFrame, baselines_df: DataFrame) -> DataFrame:
    """Add a robust z-score for each aspect and flag anomalous trips.

    Each aspect uses the finest matching peer group in the materialized `baselines_df`, and scores
    zero if it has no baseline. `score` combines the z-scores, `main_aspect` names the largest
    contributor, and `is_unusual` flags the trips to review.
    """
    global_baselines = {
        row.aspect: row for row in baselines_df.filter(col("peers").isNull()).collect()
    }
    lookup_df = broadcast_if_small(baselines_df.select("peers", "center", "spread"))
    scored_df = _add_scoring_features(facts)
    z_scores = {}
    for aspect in _PEER_KEYS_BY_ASPECT:
        value, candidates = col(f"_{aspect}"), []
        for grain in PeerGroupKeys._fields:
            join_key, center_col, spread_col = (
                f"_{aspect}_{grain}_{name}" for name in lookup_df.columns
            )
            scored_df = scored_df.withColumn(
                join_key, _peer_group_id(aspect, grain)
            ).join(lookup_df.toDF(join_key, center_col, spread_col), join_key, "left")
            candidates.append((value - col(center_col)) / col(spread_col))
        if aspect in global_baselines:
            candidates.append(
                (value - global_baselines[aspect].center)
                / global_baselines[aspect].spread
            )
        z_scores[f"{aspect}_deviation"] = coalesce(*candidates, lit(0.0))
    scored_df = scored_df.withColumns(z_scores).select(*facts.columns, *z_scores)

    # The higher-order function also breaks whole-stage codegen here. Fusing the scoring with the
    # joins would generate a method too large for the JVM to compile and run several times slower.
    squares = transform(array(*z_scores), lambda z: z * z)
    score = sqrt(aggregate("_squares", lit(0.0), lambda acc, x: acc + x))
    max_position = array_position("_squares", array_max("_squares"))
    return (
        scored_df.withColumn("_squares", squares)
        .withColumns(
            {
                "main_aspect": lit(list(_PEER_KEYS_BY_ASPECT))[max_position - 1],
                "score": score,
            }
        )
        .withColumn("is_unusual", col("score") >= ANOMALY_SCORE_THRESHOLD)
        .drop("_squares")
    )


def with_review_rank(scores_df: DataFrame) -> DataFrame:
    """Add a 1-based `review_rank` to the materialized `scores_df`, null for unflagged trips.

    Anomalies are ranked per `main_aspect` so that frequent clock errors do not hide fare errors.
    """
    order_by = [desc("score"), "surrogate_key"]
    anomalies_df = rank_all(
        scores_df.filter("is_unusual"), order_by, per=["main_aspect"]
    )
    ranked_df = anomalies_df.withColumnRenamed("position", "review_rank")
    return ranked_df.unionByName(
        scores_df.filter("NOT is_unusual"), allowMissingColumns=True
    )


def _add_scoring_features(facts: DataFrame) -> DataFrame:
    """Add the log-transformed aspects and the bucketed columns used as peer group keys."""

    def clamped_log(col_name: str, min_value: float = 1e-6) -> Column:
        # Zero, negative and non-finite values are clamped to an extreme of the range.
        return log(clamp(col(col_name), min_value, 1e12))

    log_miles = clamped_log("trip_distance")
    log_fare = clamped_log("fare_amount")
    return facts.withColumns(
        {
            "_distance": log_miles,
            "_duration": clamped_log("trip_duration_sec", min_value=1),
            "_fare": log_fare,
            "_extras": clamped_log("total_amount") - log_fare,
            "_length": round_to_multiple(log_miles, 0.25),
            "_price": round_to_multiple(log_fare, 0.1),
            "_day_part": floor(col("pickup_hour") / 3),
            "_weekend": is_weekend(col("pickup_date")),
        }
    )


def _peer_group_id(aspect: str, grain: str) -> Column:
    key_cols = map(col, getattr(_PEER_KEYS_BY_ASPECT[aspect], grain))
    return row_hash(lit(f"{aspect} {grain}"), *key_cols)
