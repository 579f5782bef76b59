"""Jobs reporting on splits, feature distributions and external model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import reports as R
from barsmith.operators import splits as S
from barsmith.operators.barriers import barrier_labels as label_barriers
from barsmith.operators.bars import base_bar_features
from barsmith.operators.correlations import pair_correlations as correlate
from barsmith.plans.inputs import canonical_bars, current_scores
from barsmith.session import work_dir
from barsmith.sources.sinks import write_table


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.temporal_split(canonical_bars(spark, data_dir))


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.split_counts(S.temporal_split(canonical_bars(spark, data_dir)))


def features_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base bar features with the temporal split attached (no join: scalar bounds)."""
    bars = canonical_bars(spark, data_dir)
    return S.with_split(base_bar_features(bars), S.SplitBounds(bars))


def scored_test_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Current scores joined to test-period bar features, and the featured bars."""
    features = features_with_split(spark, data_dir)
    test = features.filter(F.col("split") == "test").select("ticker", "ts", "date", "close", "growth_future_1h")
    return current_scores(spark, data_dir).join(test, ["ticker", "ts"]), features


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.describe_columns(base_bar_features(canonical_bars(spark, data_dir)))


def future_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    test = features_with_split(spark, data_dir).filter(F.col("split") == "test")
    return R.exact_quantiles(test, "growth_future_1h", "ticker")


def approx_future_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_quantiles(base_bar_features(canonical_bars(spark, data_dir)), "growth_future_1h", "ticker")


def forward_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.forward_extremes(canonical_bars(spark, data_dir))


def barrier_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = canonical_bars(spark, data_dir)
    extremes = S.with_split(R.forward_extremes(bars), S.SplitBounds(bars))
    return R.barrier_hit_rates(extremes.filter(F.col("split") == "test"))


def threshold_signal(spark: SparkSession, data_dir: str, threshold: float = 0.58) -> DataFrame:
    return R.threshold_signal(current_scores(spark, data_dir), threshold)


def signal_counts(spark: SparkSession, data_dir: str, threshold: float = 0.58) -> DataFrame:
    return R.signal_counts(scored_test_rows(spark, data_dir)[0], threshold)


def signals_per_day(spark: SparkSession, data_dir: str, threshold: float = 0.58) -> DataFrame:
    return R.signals_per_day(scored_test_rows(spark, data_dir)[0], threshold)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.score_histogram(scored_test_rows(spark, data_dir)[0])


def predictor_scored_bars(spark: SparkSession, data_dir: str, predictor: str) -> DataFrame:
    scores = current_scores(spark, data_dir).filter((F.col("predictor") == predictor) & F.col("score").isNotNull())
    bars = base_bar_features(canonical_bars(spark, data_dir))
    return scores.join(bars, ["ticker", "ts"])


def daily_top_bottom(spark: SparkSession, data_dir: str, predictor: str = "boost_prob", k: int = 3) -> DataFrame:
    scores = current_scores(spark, data_dir).filter((F.col("predictor") == predictor) & F.col("score").isNotNull())
    bars = canonical_bars(spark, data_dir).select("ticker", "ts", "close", F.to_date("ts").alias("date"))
    return R.daily_top_bottom(scores.join(bars, ["ticker", "ts"]), k)


def daily_signal_view(spark: SparkSession, data_dir: str, predictor: str = "boost_prob",
                      threshold: float = 0.56, realised_only: bool = True) -> DataFrame:
    return R.daily_signal_view(predictor_scored_bars(spark, data_dir, predictor), threshold, realised_only)


def top_for_date(spark: SparkSession, data_dir: str, predictor: str = "boost_prob",
                 date: str | None = None, k: int = 5) -> DataFrame:
    return R.top_for_date(predictor_scored_bars(spark, data_dir, predictor), date, k)


def predictor_evaluation(spark: SparkSession, data_dir: str, threshold: float = 0.58) -> DataFrame:
    rows, features = scored_test_rows(spark, data_dir)
    return R.predictor_evaluation(rows, S.test_period_days(features), threshold)


def barrier_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write how a trade opened at every bar would end, as a training target, and return it."""
    out_dir = out_dir or work_dir(spark, "barrier_labels")
    write_table(label_barriers(canonical_bars(spark, data_dir)), out_dir)
    return spark.read.parquet(out_dir)


def pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the hourly growth of every two tickers; growth lies about 1."""
    return correlate(base_bar_features(canonical_bars(spark, data_dir)), "growth_1h", centre=1.0)
