"""Per-person history analytics over the merged daily log.

The merged log has at most one row per person and day, so a person's rows
are bounded by the logged calendar. Windows partitioned by person therefore
sort a bounded group per person; everything else is a grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERSON = "person_id"


def runs_of_days(days: DataFrame, keys=(PERSON,)) -> DataFrame:
    """Maximal runs of consecutive dates per key: run length and last date.

    Gaps and islands: within a run, date minus the date's rank is constant.
    """
    order = Window.partitionBy(*keys).orderBy("date")
    return (days.withColumn("_grp", F.date_sub("date", F.row_number().over(order).cast("int")))
            .groupBy(*keys, "_grp")
            .agg(F.count(F.lit(1)).cast("int").alias("run"), F.max("date").alias("run_end"))
            .drop("_grp"))


def logging_streaks(log: DataFrame) -> DataFrame:
    """Per person: logged days, longest run (latest end on ties) and the run
    ending on the latest date."""
    runs = runs_of_days(log.select(PERSON, "date"))
    per_person = runs.groupBy(PERSON).agg(
        F.sum("run").cast("long").alias("logged_days"),
        F.max_by(F.struct("run", "run_end"), F.struct("run", "run_end")).alias("_longest"),
        F.max_by("run", "run_end").alias("current_run"))
    return per_person.select(PERSON, "logged_days", F.col("_longest.run").alias("longest_run"),
                             F.col("_longest.run_end").alias("longest_end"), "current_run")


def missing_days(log: DataFrame) -> DataFrame:
    """Every gap of unlogged days between two logged dates of a person."""
    order = Window.partitionBy(PERSON).orderBy("date")
    nxt = log.select(PERSON, "date").withColumn("_next", F.lead("date").over(order))
    gaps = nxt.where(F.datediff("_next", "date") > 1)
    return gaps.select(PERSON, F.date_add("date", 1).alias("gap_start"),
                       F.date_sub("_next", 1).alias("gap_end"),
                       (F.datediff("_next", "date") - 1).alias("gap_days"))


def late_entries(typed: DataFrame, exports: DataFrame) -> DataFrame:
    """Days missing from an earlier export that already covered their date.

    For each person and date D, first_seen is the earliest export holding D.
    Exports of that person taken before first_seen but on or after D (UTC
    day) missed it. They are counted with running counts over one timeline
    per person (the person's exports and, per day, the instants D 00:00 and
    first_seen), so no export is paired with every day, and the lines are
    scanned once.
    """
    first = (typed.where(F.col("date").isNotNull()).groupBy(PERSON, "date")
             .agg(F.min("exported_at").alias("first_seen")))
    day_start = F.timestamp_seconds(F.unix_date("date").cast("long") * 86400)
    bound = lambda name, t: F.struct(F.lit(name).alias("bound"), t.alias("t"))
    bounds = (first.select(PERSON, "date", "first_seen",
                           F.inline(F.array(bound("seen", F.col("first_seen")),
                                            bound("start", day_start))))
              .withColumn("is_export", F.lit(0)))
    daily_exports = exports.where(F.col("kind") == "daily_log").select(
        PERSON, F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("timestamp").alias("first_seen"),
        F.lit(None).cast("string").alias("bound"), F.col("exported_at").alias("t"),
        F.lit(1).alias("is_export"))
    # Bounds sort before exports at the same instant: counts are "strictly
    # earlier than the bound".
    order = (Window.partitionBy(PERSON).orderBy("t", "is_export")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    timeline = (daily_exports.unionByName(bounds)
                .withColumn("_before", F.sum("is_export").over(order))
                .where(F.col("is_export") == 0))
    counts = (timeline.groupBy(PERSON, "date")
              .agg(F.max("first_seen").alias("first_seen"),
                   F.max(F.when(F.col("bound") == "seen", F.col("_before"))).alias("_seen"),
                   F.max(F.when(F.col("bound") == "start", F.col("_before"))).alias("_start")))
    missed = F.greatest(F.col("_seen") - F.col("_start"), F.lit(0)).cast("long")
    return (counts.withColumn("missed_exports", missed)
            .where(F.col("missed_exports") > 0)
            .select(PERSON, "date", "first_seen", "missed_exports",
                    F.datediff(utc_day("first_seen"), F.col("date")).alias("lag_days")))


def utc_day(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def export_conflicts(typed: DataFrame) -> DataFrame:
    """Person-days whose values differ between the exports holding them,
    with the final (merged) rating.

    Lines are first reduced to distinct (person, day, version, export) rows
    with their first line number, in one partial aggregation, so a heavy
    exporter's repeated copies collapse before the shuffle. The final rating
    is the version of the newest export's first line for the day, which is
    exactly the merged log's choice, so the lines are scanned once.
    """
    version = F.struct("rating", "workout_bool", "hrs_outside", "weather")
    slim = (typed.where(F.col("date").isNotNull())
            .groupBy(PERSON, "date", version.alias("version"), "export_id", "exported_at")
            .agg(F.min("line_no").alias("line_no")))
    newest = F.struct(F.col("exported_at"), F.col("export_id"), -F.col("line_no"))
    per_day = (slim.groupBy(PERSON, "date")
               .agg(F.count_distinct("export_id").alias("n_exports"),
                    F.count_distinct("version").alias("n_versions"),
                    F.min("version.rating").alias("min_rating"),
                    F.max("version.rating").alias("max_rating"),
                    F.max_by("version.rating", newest).alias("final_rating")))
    return per_day.where(F.col("n_versions") >= 2)


def cohort_activity(log: DataFrame, people: DataFrame, weeks: int = 52) -> DataFrame:
    """Weekly retention of people grouped by their sign-up month."""
    cohorts = people.select(PERSON, "signed_up",
                            F.trunc("signed_up", "month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (log.select(PERSON, "date").join(cohorts, PERSON)
              .where(F.col("date") >= F.col("signed_up"))
              .withColumn("week_index",
                          F.floor(F.datediff("date", "signed_up") / 7).cast("int"))
              .where(F.col("week_index").between(0, weeks))
              .groupBy("cohort_month", "week_index")
              .agg(F.count_distinct(PERSON).alias("active")))
    return (active.join(sizes, "cohort_month")
            .withColumn("retention", F.col("active") / F.col("cohort_size")))


def rating_anomalies(log: DataFrame, days: int = 28, min_points: int = 7,
                     z_limit: float = 2.0) -> DataFrame:
    """Days whose rating departs by more than ``z_limit`` sample standard
    deviations from the person's ratings of the preceding ``days`` days."""
    rated = log.where(F.col("rating").isNotNull()).select(PERSON, "date", "rating")
    frame = (Window.partitionBy(PERSON).orderBy(F.unix_date("date"))
             .rangeBetween(-days, -1))
    base = rated.select(PERSON, "date", "rating",
                        F.count("rating").over(frame).alias("_n"),
                        F.avg("rating").over(frame).alias("baseline_mean"),
                        F.stddev_samp("rating").over(frame).alias("baseline_sd"))
    scored = (base.where((F.col("_n") >= min_points) & (F.col("baseline_sd") > 0))
              .withColumn("z", (F.col("rating") - F.col("baseline_mean")) / F.col("baseline_sd")))
    return scored.where(F.abs("z") > z_limit).drop("_n")


def trend_fit(log: DataFrame) -> DataFrame:
    """Least-squares trend of rating over days, in points per week, fitted
    in one aggregation from co-moments (invariant to the day origin)."""
    rated = log.where(F.col("rating").isNotNull()).withColumn("_x", F.unix_date("date").cast("double"))
    fit = rated.groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.covar_samp("_x", "rating").alias("_cov"), F.var_samp("_x").alias("_var"),
        F.avg("_x").alias("_mx"), F.avg("rating").alias("_my"), F.min("_x").alias("_x0"))
    slope = F.when(F.col("_var") > 0, F.col("_cov") / F.col("_var"))
    return fit.select(PERSON, "n_days", (slope * 7).alias("slope_per_week"),
                      (F.col("_my") - slope * (F.col("_mx") - F.col("_x0"))).alias("intercept"))


def smoothed_rating(log: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed rating per person in date order; NULL ratings
    carry the previous value, rows before the first rating stay NULL.

    Each person's days, at most one per date, are folded in one array: the
    first rating starts the value, and each later one moves it by ``alpha``.
    """
    days = log.groupBy(PERSON).agg(F.array_sort(F.collect_list(
        F.struct("date", "rating"))).alias("_days"))
    start = F.expr("named_struct('ema', cast(null as double), "
                   "'rows', cast(array() as array<struct<date:date,rating:double,ema:double>>))")

    def step(acc, day):
        ema = (F.when(day["rating"].isNull(), acc["ema"]).when(acc["ema"].isNull(), day["rating"])
               .otherwise(alpha * day["rating"] + (1 - alpha) * acc["ema"]))
        row = F.struct(day["date"].alias("date"), day["rating"].alias("rating"), ema.alias("ema"))
        return F.struct(ema.alias("ema"), F.concat(acc["rows"], F.array(row)).alias("rows"))

    return days.select(PERSON, F.inline(F.aggregate("_days", start, step)["rows"]))
