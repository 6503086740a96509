"""Sketches and learned models over the merged daily log.

Approximate percentiles and distinct counts use Spark's mergeable sketches
(Greenwald-Khanna quantile summaries, HyperLogLog++), which aggregate
partially on every task, so one hot group never gathers its raw rows.
Models use Spark ML: the least-squares fit accumulates X'X and X'y in one
distributed pass and solves the small normal equations on the driver; the
logistic model is fitted by distributed L-BFGS.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import WEATHER_LABELS, WEEKDAYS, weekday_name

# Rank error of the quantile sketches is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

FIT_PASSES = 500


def quantiles(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
              keys: Sequence[str] = ()) -> DataFrame:
    """Approximate quantiles of ``value`` per key with the exact count n."""
    pct = F.percentile_approx(value, list(probs), QUANTILE_ACCURACY)
    rows = df.where(F.col(value).isNotNull())
    out = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), pct.alias("_q"))
    return out.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def monthly_distinct(df: DataFrame, who: str = "person_id", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ``who`` per calendar month of ``date``."""
    return (df.where(F.col("date").isNotNull())
            .groupBy(F.trunc("date", "month").alias("month_start"))
            .agg(F.approx_count_distinct(who, rsd).cast("double").alias("loggers")))


def deciles(df: DataFrame, value: str) -> DataFrame:
    """Approximate deciles 1..9 of ``value`` over the whole table."""
    probs = [k / 10 for k in range(1, 10)]
    q = (df.where(F.col(value).isNotNull())
         .agg(F.count(F.lit(1)).alias("n"),
              F.percentile_approx(value, probs, QUANTILE_ACCURACY).alias("_q")))
    return q.select(F.posexplode("_q").alias("_k", value), "n").select(
        (F.col("_k") + 1).cast("int").alias("decile"), "n", value)


def design(log: DataFrame, with_workout: bool = True) -> tuple[DataFrame, list[str]]:
    """Rows with a known weather label and the model's feature columns:
    workout flag, hours outside, weather and weekday indicators (Sunny and
    Monday are the reference levels)."""
    rows = log.where(F.col("weather").isin(*WEATHER_LABELS)).withColumn(
        "_dow", weekday_name("date"))
    feats: dict[str, F.Column] = {}
    if with_workout:
        feats["workout_bool"] = F.col("workout_bool")
    feats["hrs_outside"] = F.col("hrs_outside")
    for w in WEATHER_LABELS[1:]:
        feats[f"weather={w}"] = (F.col("weather") == w).cast("double")
    for d in WEEKDAYS[1:]:
        feats[f"weekday={d}"] = (F.col("_dow") == d).cast("double")
    names = list(feats)
    safe = {n: f"_f{i}" for i, n in enumerate(names)}
    return rows.select("*", *[c.alias(safe[n]) for n, c in feats.items()]), names


def require_converged(passes: int) -> None:
    """Raises if a fit used up its passes, as its result is then unfinished."""
    if passes >= FIT_PASSES:
        raise RuntimeError(f"the fit did not converge within {FIT_PASSES} passes")


def _coefficient_table(spark: SparkSession, names, intercept, coefs, n_rows) -> DataFrame:
    rows = [("intercept", float(intercept), int(n_rows))]
    rows += [(n, float(c), int(n_rows)) for n, c in zip(names, coefs)]
    return spark.createDataFrame(rows, "feature string, coefficient double, n_rows bigint")


def rating_regression(log: DataFrame) -> DataFrame:
    """Unregularised least-squares fit of rating on the design features."""
    rows, names = design(log.where(F.col("rating").isNotNull()), with_workout=True)
    cols = [f"_f{i}" for i in range(len(names))]
    # The training rows are used twice (count and fit): computed once, kept
    # in memory and disk while fitting.
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(rows).select(
        "features", "rating").persist()
    try:
        n_rows = data.count()
        model = LinearRegression(featuresCol="features", labelCol="rating", solver="normal",
                                 regParam=0.0, fitIntercept=True,
                                 standardization=False).fit(data)
        coefs = model.coefficients.toArray()
        intercept = model.intercept
    finally:
        data.unpersist()
    return _coefficient_table(log.sparkSession, names, intercept, coefs, n_rows)


def workout_propensity(log: DataFrame, reg: float = 0.001) -> DataFrame:
    """Logistic model of the workout flag: mean log-loss plus reg / 2 times
    the squared norm of the non-intercept coefficients."""
    rows, names = design(log.where(F.col("workout_bool").isin(0.0, 1.0)), with_workout=False)
    cols = [f"_f{i}" for i in range(len(names))]
    # Days with equal values are fitted as one, weighted by their number.
    days = rows.groupBy(*cols, "workout_bool").agg(F.count(F.lit(1)).cast("double").alias("days"))
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(days).select(
        "features", "workout_bool", "days").persist()
    try:
        n_rows = data.agg(F.sum("days")).first()[0]
        model = LogisticRegression(featuresCol="features", labelCol="workout_bool", weightCol="days",
                                   regParam=reg, elasticNetParam=0.0, standardization=False,
                                   fitIntercept=True, maxIter=FIT_PASSES, tol=1e-12).fit(data)
        require_converged(model.summary.totalIterations)
    finally:
        data.unpersist()
    return _coefficient_table(log.sparkSession, names, model.intercept,
                              model.coefficients.toArray(), n_rows)


def rating_forecast(log: DataFrame, horizon: int = 7, as_of: str | None = None) -> DataFrame:
    """Per person, the expected mean rating over the ``horizon`` days after
    the latest logged date (or ``as_of``).

    The forecast is the person's mean over all their history, drawn towards
    the mean of all people. ``prior_days`` says how far: a person with so many
    ratings is drawn half of the way. It is the spread of a person's ratings
    over the spread between people, both estimated from the log. Recent level
    and trend are left out, as they raised the error on held-out weeks.
    People without ratings have no forecast.
    """
    dated = log.where(F.col("date").isNotNull())
    if as_of is not None:
        dated = dated.where(F.col("date") <= F.lit(as_of).cast("date"))
    anchor = F.lit(as_of).cast("date") if as_of is not None else F.max("date")
    means = dated.groupBy("person_id").agg(
        anchor.alias("anchor_date"), F.count("rating").alias("n_ratings"),
        F.avg("rating").alias("person_mean"), F.var_samp("rating").alias("_var")).where("n_ratings > 0")
    noise = F.avg(F.col("_var") / F.col("n_ratings"))
    between = F.greatest(F.coalesce(F.var_samp("person_mean") - noise, F.lit(0.0)), F.lit(1e-6))
    everyone = means.agg(  # a single row
        F.avg("person_mean").alias("all_people_mean"),
        (F.coalesce(F.avg("_var"), F.lit(0.0)) / between).alias("prior_days"))
    share = F.col("n_ratings") / (F.col("n_ratings") + F.col("prior_days"))
    return means.crossJoin(F.broadcast(everyone)).select(
        "person_id", "anchor_date",
        F.date_add("anchor_date", 1).alias("forecast_start"),
        F.date_add("anchor_date", horizon).alias("forecast_end"),
        (F.col("all_people_mean") + share * (F.col("person_mean") - F.col("all_people_mean")))
        .alias("forecast_mean"), "person_mean", "n_ratings", "prior_days")


def routine_features(log: DataFrame) -> tuple[DataFrame, list[str]]:
    """Per person: workout share and mean hours outside (in tenths of the
    10-hour scale) per weekday; a weekday never logged takes the person's
    overall value."""
    by_day = (log.where(F.col("date").isNotNull()).withColumn("_dow", weekday_name("date"))
              .groupBy("person_id").pivot("_dow", list(WEEKDAYS))
              .agg(F.avg("workout_bool").alias("w"), F.avg("hrs_outside").alias("h")))
    overall = (log.where(F.col("date").isNotNull()).groupBy("person_id")
               .agg(F.avg("workout_bool").alias("_w"), F.avg("hrs_outside").alias("_h"),
                    F.count(F.lit(1)).alias("n_days")))
    feats = by_day.join(overall, "person_id")
    names = []
    cols = []
    for d in WEEKDAYS:
        names += [f"workout_{d.lower()}", f"hours_{d.lower()}"]
        cols += [F.coalesce(F.col(f"{d}_w"), F.col("_w")).alias(f"workout_{d.lower()}"),
                 (F.coalesce(F.col(f"{d}_h"), F.col("_h")) / 10).alias(f"hours_{d.lower()}")]
    return feats.select("person_id", "n_days", *cols), names


def routine_clusters(log: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of people by weekly routine (Spark ML, k-means||)."""
    feats, names = routine_features(log)
    # Features are read by every k-means pass; they are written to the
    # checkpoint folder once (one row per person) instead of being
    # recomputed from the log each time.
    data = VectorAssembler(inputCols=names, outputCol="features").transform(feats).checkpoint()
    model = KMeans(k=k, seed=seed, maxIter=FIT_PASSES, tol=1e-6, featuresCol="features",
                   predictionCol="cluster").fit(data)
    require_converged(model.summary.numIter)
    return model.transform(data).select("person_id", F.col("cluster").cast("int"),
                                        "n_days", *names)
