"""User segmentation and purchase propensity models."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import DAY, hour_end
from eventlens.models import CUTOFF_TS
from eventlens.models.classifier import fit_and_score
from eventlens.session import materialize
from eventlens.sources.tables import BEHAVIOR_EVENTS

# Maps each behaviour type to its count column.
BEHAVIOR_COUNT_COLUMNS = {"pv": "views", "cart": "carts", "fav": "favs", "buy": "buys"}


def purchase_propensity(
    spark: SparkSession, data_dir: str, *, cutoff: int = CUTOFF_TS, horizon: int = DAY
) -> DataFrame:
    """Predict each known user's purchase probability for the ``horizon`` seconds starting at ``cutoff``.

    Only events before ``cutoff`` are used. The model is trained one horizon earlier, where the labels are known.
    """
    history = BEHAVIOR_EVENTS.read(spark, data_dir, "user_id").filter(f"ts < {cutoff}")
    hourly = history.groupBy(
        "user_id", hour_end(), F.expr(f"ts < {cutoff - horizon} AS is_early")
    ).agg(
        *_behavior_count_exprs(),
        F.expr("count(*) AS history_events"),
        F.expr("1 AS active_hours"),
    )
    feature_cols = [*BEHAVIOR_COUNT_COLUMNS.values(), "active_hours"]
    training_aggs = ", ".join(
        f"sum({name}) FILTER (WHERE is_early) AS {name}" for name in feature_cols
    )
    users = hourly.groupBy("user_id").agg(
        *(
            F.expr(f"sum({name}) AS {name}")
            for name in [*feature_cols, "history_events"]
        ),
        F.expr(f"struct({training_aggs}) AS early"),
    )
    users = materialize(users, "shoppers")

    training_df = users.filter("early.active_hours > 0").selectExpr(
        "early.*", "buys > early.buys AS label"
    )
    scored = fit_and_score(
        training_df, users, [f"log1p({name})" for name in feature_cols]
    )
    return scored.select("user_id", "history_events", "score")


def visitor_segments(
    spark: SparkSession, data_dir: str, *, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each user's behaviour counts and ``segment``, assigned by k-means on the log-transformed counts."""
    feature_cols = list(BEHAVIOR_COUNT_COLUMNS.values())
    events = BEHAVIOR_EVENTS.read(spark, data_dir, "user_id")
    users = materialize(
        events.groupBy("user_id").agg(*_behavior_count_exprs()), "users"
    )
    if users.isEmpty():
        return users.selectExpr("*", "0L AS segment")

    features = array_to_vector(F.array(*map(F.log1p, feature_cols))).alias("features")
    # Many users have identical counts, so deduplicate the feature vectors and weight them by frequency.
    training_df = users.groupBy(*feature_cols).count().select(features, "count")
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="count",
        maxIter=100,
        tol=1e-3,
        solver="row",
    ).fit(training_df)
    return model.transform(users.select("*", features)).selectExpr(
        *users.columns, "bigint(prediction) AS segment"
    )


def _behavior_count_exprs() -> list[Column]:
    return [
        F.expr(f"count_if(behavior = '{behavior}') AS {name}")
        for behavior, name in BEHAVIOR_COUNT_COLUMNS.items()
    ]
