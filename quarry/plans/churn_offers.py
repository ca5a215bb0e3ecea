"""What it would take to keep a customer: the smallest change that turns a churn prediction."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.churn_models import MODEL_COLUMNS, load_churn_model, score_requests, train_churn_model
from quarry.plans.churn_sampling import churn_labelled
from quarry.session import materialize

#: The model version that is trained when it is first needed; any other has to exist.
STANDARD_VERSION = "0.1"


def _margin_at(model: PipelineModel, rows: DataFrame, num_streams: int, name: str) -> DataFrame:
    """``rows`` with the model's churn margin if every customer had ``num_streams`` plays."""
    asked = rows.withColumn("present", F.col("num_streams")).withColumn("num_streams", F.lit(num_streams).cast("long"))
    kept = [F.col("present").alias(c) if c == "num_streams" else F.col(c) for c in rows.columns]
    return model.transform(asked).select(*kept, vector_to_array("rawPrediction")[1].alias(name))


def _near_crossing(low: int, high: int) -> Column:
    """Whole numbers of plays, from ``low`` to ``high``, around the one where the margin changes sign.

    The margin is linear in the plays, so its values at both ends place the crossing; two numbers on
    either side of it make up for rounding.
    """
    slope = (F.col("margin_high") - F.col("margin_low")) / F.lit(float(max(high - low, 1)))
    crossing = F.coalesce(low - F.try_divide("margin_low", slope), F.col("num_streams").cast("double"))
    start = F.floor(F.greatest(F.lit(low - 2.0), F.least(F.lit(high + 2.0), crossing)))
    return F.filter(F.sequence(start - 2, start + 2), lambda n: n.between(low, high))


def smallest_changes(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """The smallest change of plays, and the best change of plan, that turn each churn prediction.

    ``customers`` has a unique ``customer_id`` and the model's input columns. Every customer whose churn
    probability is at least 0.5 gets a row for ``num_streams`` and one for ``subscriber_type``. Plays
    stay between the fewest and the most of any customer, and plans are those that customers have.
    ``new_value`` and ``new_proba`` are null where no such change brings the probability below 0.5.
    """
    customers = customers.select("customer_id", *MODEL_COLUMNS)
    # The plans on sale are few.
    low, high, plans = customers.agg(F.min("num_streams"), F.max("num_streams"),
                                     F.collect_set("subscriber_type")).first()
    if low is None:
        low = high = 0
    leaving = (score_requests(model, customers).where("y_proba >= 0.5")
               .select(*customers.columns, F.col("y_proba").alias("old_proba")))
    leaving = _margin_at(model, _margin_at(model, leaving, low, "margin_low"), high, "margin_high")

    change = lambda feature, plays, plan: F.struct(
        F.lit(feature).alias("feature"), plays.cast("long").alias("num_streams"), plan.alias("subscriber_type"))
    plays, plan = F.col("num_streams"), F.col("subscriber_type")
    # The present number of plays is listed too, so that each customer keeps a row.
    changes = F.concat(
        F.transform(F.concat(F.array(plays.cast("long")), _near_crossing(low, high)),
                    lambda n: change("num_streams", n, plan)),
        F.transform(F.array(plan, *map(F.lit, sorted(plans))), lambda p: change("subscriber_type", plays, p)))
    tried = leaving.select("customer_id", "country_name", "age", "old_proba", plays.alias("old_plays"),
                           plan.alias("old_plan"), F.explode(changes).alias("change"))
    scored = score_requests(model, tried.select("*", "change.*").drop("change"))
    is_plays = F.col("feature") == "num_streams"
    cost = F.when(is_plays, F.abs(plays - F.col("old_plays")).cast("double")).otherwise(F.col("y_proba"))
    best = F.min(F.when(F.col("y_proba") < 0.5, F.struct(cost.alias("cost"), plays, plan, "y_proba")))
    value = lambda plays, plan: F.when(is_plays, F.col(plays).cast("string")).otherwise(F.col(plan))
    return (scored.groupBy("customer_id", "feature", "old_plays", "old_plan", "old_proba").agg(best.alias("best"))
            .select("customer_id", "feature", value("old_plays", "old_plan").alias("old_value"),
                    value("best.num_streams", "best.subscriber_type").alias("new_value"),
                    "old_proba", F.col("best.y_proba").alias("new_proba")))


def churn_smallest_change(spark: SparkSession, data_dir: str, version: str = STANDARD_VERSION) -> DataFrame:
    """For each customer likely to leave, the change of viewing or plan that would keep them.

    Raises ``FileNotFoundError`` if the model ``version`` is neither saved nor the standard one.
    """
    if version == STANDARD_VERSION:
        train_churn_model(spark, data_dir, version)
    model = load_churn_model(spark, version, data_dir)
    return smallest_changes(model, materialize(churn_labelled(spark, data_dir)))
