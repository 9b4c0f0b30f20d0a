"""Forecast each phone's traffic for the next week using linear regression on a log scale."""

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    expm1,
    greatest,
    least,
    lit,
    log,
    when,
)

from linemill.functions.numbers import checked_sum, floor_div, log_scale
from linemill.functions.times import DAYS_PER_WEEK
from linemill.sinks.tables import write_table
from linemill.storage.workspace import checkpoint_reliably

# Log-scale features: previous week's traffic, mean weekly traffic, active days per week, and mean
# traffic per active day.
FEATURES = ["last_level", "mean_level", "activity", "day_level"]

_MAX_LOG_FLOW = 63 * math.log(2)


class WeeklyTraffic:
    """Weekly traffic per phone, indexed backwards from the latest record (week 0 is the latest)."""

    def __init__(self, records: DataFrame):
        daily_df = checkpoint_reliably(
            records.groupBy("phone", "log_date").agg(
                checked_sum("sum_flow").alias("flow")
            )
        )
        min_date, max_date = daily_df.agg(F.min("log_date"), F.max("log_date")).first()
        self.week_count = (
            (max_date - min_date).days // DAYS_PER_WEEK + 1 if max_date else 0
        )
        week = floor_div(datediff(lit(max_date), "log_date"), DAYS_PER_WEEK)
        self.weeks = daily_df.groupBy("phone", week.alias("week")).agg(
            checked_sum("flow").alias("flow"),
            count("*").alias("active_days"),
            F.sum(log_scale("flow")).alias("day_levels"),
        )

    def examples(self, week: int) -> DataFrame:
        """Return one example per phone seen before ``week``, labelled with that week's flow.

        Features use only earlier weeks. Week -1 is the upcoming week, where ``actual_flow`` is 0.
        """
        is_history = col("week") > week
        num_history_weeks = max(self.week_count - week - 1, 1)

        def sum_history(value):
            return F.sum(when(is_history, value))

        def sum_week_flow(week_index):
            return checked_sum(when(col("week") == week_index, col("flow")))

        active_days = sum_history(col("active_days"))
        return (
            self.weeks.groupBy("phone")
            .agg(
                sum_week_flow(week + 1).alias("previous_flow"),
                sum_week_flow(week).alias("actual_flow"),
                (sum_history(log_scale("flow")) / num_history_weeks).alias(
                    "mean_level"
                ),
                log(active_days / num_history_weeks).alias("activity"),
                (sum_history(col("day_levels")) / active_days).alias("day_level"),
            )
            .filter(col("activity").isNotNull())
            .withColumn("last_level", log_scale("previous_flow"))
        )


@dataclass(frozen=True)
class TrafficForecast:
    """A linear model of ln(1 + next week's traffic), with one weight for each of `FEATURES`."""

    weights: list[float]
    intercept: float

    @classmethod
    def learn(cls, examples: DataFrame) -> "TrafficForecast":
        """Fit by least squares. With no examples, fall back to predicting last week's traffic."""
        train_df = checkpoint_reliably(
            examples.select(
                array_to_vector(array(*FEATURES)).alias("features"),
                log_scale("actual_flow").alias("label"),
            )
        )
        if train_df.isEmpty():
            return cls([float(name == "last_level") for name in FEATURES], 0.0)
        model = LinearRegression(solver="normal", regParam=0.01).fit(train_df)
        return cls(model.coefficients.toArray().tolist(), model.intercept)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrafficForecast":
        """Load a model written by `save`."""
        row = spark.read.parquet(str(path)).first()
        return cls([row[name] for name in FEATURES], row.intercept)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row Parquet table with one column per weight."""
        params = {**dict(zip(FEATURES, self.weights)), "intercept": self.intercept}
        columns = [lit(value).alias(name) for name, value in params.items()]
        write_table(spark.range(1, numPartitions=1).select(columns), path)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Replace the feature columns with a finite, non-negative ``predicted_flow``."""
        terms = (weight * col(name) for name, weight in zip(FEATURES, self.weights))
        log_flow = least(
            greatest(sum(terms, self.intercept), lit(0.0)), lit(_MAX_LOG_FLOW)
        )
        return examples.withColumn("predicted_flow", expm1(log_flow)).drop(*FEATURES)


def compute_forecast_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean squared log error of the forecast and of a naive last-week baseline."""
    log_actual = log_scale("actual_flow")
    return predictions.agg(
        avg((log_scale("predicted_flow") - log_actual) ** 2).alias("model_error"),
        avg((log_scale("previous_flow") - log_actual) ** 2).alias("last_week_error"),
    )
