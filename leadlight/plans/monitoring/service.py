"""Daily scoring service health metrics: score distribution, latency and error rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from leadlight.functions.scores import has_score, is_live, latency_ms
from leadlight.functions.times import truncate_to_day
from leadlight.operators.quantiles import mean, quantile, rank_values, sample_stddev
from leadlight.operators.rows import deduplicate
from leadlight.sources.tables import read_table

_DAY_AND_VERSION = ["score_day", "model_version"]


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily score mean, standard deviation and exact percentiles per model version."""
    return (
        _rank_values_by_day(spark, data_dir, when(has_score(), col("score")))
        .groupBy(*_DAY_AND_VERSION)
        .agg(
            F.sum("n_equal").alias("n"),
            mean().alias("mean_score"),
            sample_stddev("value").alias("stddev_score"),
            *(
                quantile("value", pct / 100).alias(f"p{pct:02d}")
                for pct in (5, 25, 50, 75, 95)
            ),
        )
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each version's exact daily latency percentiles for successful attempts."""
    return (
        _rank_values_by_day(spark, data_dir, latency_ms())
        .groupBy(*_DAY_AND_VERSION)
        .agg(
            F.sum("n_equal").alias("n"),
            *(quantile("value", pct / 100).alias(f"p{pct}_ms") for pct in (50, 95, 99)),
            F.max("value").alias("max_ms"),
        )
    )


def scoring_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily live error rates and how many requests recovered on retry or never succeeded.

    A request and all its attempts are attributed to the day of its first attempt.
    """
    live_attempts = read_table(spark, data_dir, "score_log").filter(is_live())
    day = truncate_to_day("received_at").alias("day")
    has_failed = col("error_code").isNotNull().alias("has_failed")
    requests = (
        deduplicate(live_attempts, "score_id", "request_id", day, has_failed)
        .groupBy("request_id")
        .agg(
            F.min("day").alias("request_day"),
            count("*").alias("attempts"),
            count_if("has_failed").alias("failures"),
        )
    )
    attempts = col("attempts")
    failures = col("failures")
    return requests.groupBy("request_day").agg(
        count("*").alias("n_requests"),
        F.sum(attempts).alias("n_attempts"),
        F.sum(failures).alias("n_failed"),
        (F.sum(failures) / F.sum(attempts)).alias("error_rate"),
        count_if((failures > 0) & (failures < attempts)).alias("n_recovered"),
        count_if(failures == attempts).alias("n_lost"),
    )


def _rank_values_by_day(spark: SparkSession, data_dir: str, value: Column) -> DataFrame:
    attempts = deduplicate(
        read_table(spark, data_dir, "score_log"),
        "score_id",
        truncate_to_day("received_at").alias("score_day"),
        "model_version",
        value.alias("value"),
    )
    return rank_values(attempts, _DAY_AND_VERSION, "value")
