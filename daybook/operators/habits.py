"""Habit checklists: typing, audits, streaks and completion rates.

A habit export has one line per day with four Yes/No habits, the date twice
(a '@Month d, yyyy ' title and a Date cell), a stored day score and a
constant 'label (url)' stats cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import mean_where, parse_long_date, parse_number, parse_yes_no
from daybook.operators.dailylog import newest_wins

HABITS = ("habit_1", "habit_2", "habit_3", "habit_4")
# 'label (url)': everything before the last parenthesised part, and its content.
STATS_PATTERN = r"^(.*?)\s*\(([^()]*)\)$"

HABIT_LOG_COLUMNS = ("person_id", "date", "title_date", *HABITS, "done_count",
                     "stats_label", "stats_url", "export_id", "line_no")


def _count_true(cols) -> F.Column:
    total = F.lit(0)
    for c in cols:
        total = total + F.when(c, 1).otherwise(0)
    return total


def type_habit_lines(lines: DataFrame) -> DataFrame:
    """Typed habit lines (every line kept). ``lines`` carries person_id."""
    stats = F.trim("stats")
    has_form = stats.rlike(STATS_PATTERN)
    title = F.trim(F.regexp_replace(F.trim("name"), "^@", ""))
    return lines.withColumns({
        **{h: parse_yes_no(h) for h in HABITS},
        "date": parse_long_date("date"),
        "title_date": parse_long_date(title),
        "stats_label": F.when(has_form, F.trim(F.regexp_extract(stats, STATS_PATTERN, 1))),
        "stats_url": F.when(has_form, F.trim(F.regexp_extract(stats, STATS_PATTERN, 2))),
    }).withColumn("done_count", _count_true([F.col(h) for h in HABITS]).cast("int"))


def habit_log(typed: DataFrame) -> DataFrame:
    """One row per person and date from the newest export holding it."""
    payload = [c for c in HABIT_LOG_COLUMNS if c not in ("person_id", "date")]
    order = [F.col("exported_at"), F.col("export_id"), -F.col("line_no")]
    return newest_wins(typed.where(F.col("date").isNotNull()), ["person_id", "date"],
                       payload, order).select(*HABIT_LOG_COLUMNS)


def score_audit(lines: DataFrame) -> DataFrame:
    """Lines whose stored day score is unreadable or differs from the share
    of 'Yes' habits (a NULL cell counts as not done)."""
    yes = _count_true([F.lower(F.trim(F.col(h))) == "yes" for h in HABITS])
    out = lines.select("export_id", "line_no", "person_id",
                       parse_number("day_score").alias("stored_score"),
                       (yes / F.lit(len(HABITS))).alias("computed_score"))
    return out.where(F.col("stored_score").isNull()
                     | (F.col("stored_score") != F.col("computed_score")))


def date_audit(typed: DataFrame) -> DataFrame:
    """Lines whose date repeats within the export, or whose title date
    disagrees with the Date cell."""
    per_day = Window.partitionBy("export_id", "date")
    repeated = F.col("date").isNotNull() & (F.count(F.lit(1)).over(per_day) > 1)
    mismatch = ~F.col("title_date").eqNullSafe(F.col("date"))
    return (typed.select("export_id", "line_no", "person_id", "date", "title_date",
                         repeated.alias("repeated_date"), mismatch.alias("title_mismatch"))
            .where(F.col("repeated_date") | F.col("title_mismatch")))


def long_form(log: DataFrame) -> DataFrame:
    """(person_id, date, habit, done) rows, one per habit cell."""
    cells = F.array(*[F.struct(F.lit(h).alias("habit"), F.col(h).alias("done")) for h in HABITS])
    return log.select("person_id", "date", F.inline(cells))


def streaks(log: DataFrame) -> DataFrame:
    """Per person and habit: longest run of consecutive done days (its end,
    latest on ties) and the run ending on the person's latest date.

    Runs are found by the gaps-and-islands rule (date minus its rank among
    done days is constant within a run). One lineage: the person's latest
    date is a window over the same rows, and not-done cells form a group of
    their own so every person and habit keeps a row. Each person's rows are
    bounded by the calendar, so the per-person windows stay small.
    """
    cells = long_form(log).withColumn(
        "_last", F.max("date").over(Window.partitionBy("person_id")))
    done = F.coalesce(F.col("done"), F.lit(False))
    order = Window.partitionBy("person_id", "habit", done).orderBy("date")
    grp = F.when(done, F.date_sub("date", F.row_number().over(order).cast("int")))
    runs = (cells.withColumn("_grp", grp)
            .groupBy("person_id", "habit", "_grp")
            .agg(F.count(F.lit(1)).cast("int").alias("run"), F.max("date").alias("run_end"),
                 F.max("_last").alias("_last")))
    is_run = F.col("_grp").isNotNull()
    return (runs.groupBy("person_id", "habit")
            .agg(F.max(F.when(is_run, F.struct("run", "run_end"))).alias("_l"),
                 F.max(F.when(is_run & (F.col("run_end") == F.col("_last")),
                              F.col("run"))).alias("_cur"))
            .select("person_id", "habit",
                    F.coalesce(F.col("_l.run"), F.lit(0)).alias("longest_run"),
                    F.col("_l.run_end").alias("longest_end"),
                    F.coalesce("_cur", F.lit(0)).alias("current_run")))


def weekly_completion(log: DataFrame) -> DataFrame:
    """Per person and ISO week: rows, done cells, non-null cells and share."""
    done = _count_true([F.col(h) for h in HABITS])
    checks = _count_true([F.col(h).isNotNull() for h in HABITS])
    return (log.withColumn("week_start", F.date_trunc("week", "date").cast("date"))
            .groupBy("person_id", "week_start")
            .agg(F.count(F.lit(1)).alias("days"), F.sum(done).cast("long").alias("done"),
                 F.sum(checks).cast("long").alias("checks"))
            .withColumn("completion", F.try_divide(F.col("done"),
                                                   F.nullif(F.col("checks"), F.lit(0)))
                        .cast("double")))


def rating_effect(log: DataFrame, daily: DataFrame) -> DataFrame:
    """Per person and habit: mean rating on done days vs not-done days."""
    joined = long_form(log).join(daily.select("person_id", "date", "rating"),
                                 ["person_id", "date"])
    rated = F.col("rating").isNotNull()
    return (joined.groupBy("person_id", "habit")
            .agg(mean_where("rating", F.col("done")).alias("mean_done"),
                 mean_where("rating", ~F.col("done")).alias("mean_not_done"),
                 F.count_if(F.col("done") & rated).alias("n_done"),
                 F.count_if(~F.col("done") & rated).alias("n_not_done"))
            .withColumn("difference", F.col("mean_done") - F.col("mean_not_done")))


def transition_rates(log: DataFrame) -> DataFrame:
    """Per person and habit: how often done stays done and missed turns done
    from one day to the next (both days present and non-null)."""
    cells = long_form(log).where(F.col("done").isNotNull())
    order = Window.partitionBy("person_id", "habit").orderBy("date")
    pairs = (cells.withColumn("_next_date", F.lead("date").over(order))
             .withColumn("_next", F.lead("done").over(order))
             .where(F.col("_next_date") == F.date_add("date", 1)))
    return (pairs.groupBy("person_id", "habit")
            .agg(F.count_if(F.col("done")).alias("from_done"),
                 F.count_if(F.col("done") & F.col("_next")).alias("stay_done"),
                 F.count_if(~F.col("done")).alias("from_missed"),
                 F.count_if(~F.col("done") & F.col("_next")).alias("start_done"))
            .withColumn("p_stay", F.try_divide(F.col("stay_done"),
                                               F.nullif(F.col("from_done"), F.lit(0))).cast("double"))
            .withColumn("p_start", F.try_divide(F.col("start_done"),
                                                F.nullif(F.col("from_missed"), F.lit(0))).cast("double")))


def next_day_rating_effect(log: DataFrame, daily: DataFrame) -> DataFrame:
    """Per person and habit: mean rating on the day after a done day versus
    the day after a missed day (habit cell non-null, next day logged with a
    rating). A shifted equi-join on (person, date + 1); no pairs beyond one
    per day."""
    cells = long_form(log).where(F.col("done").isNotNull()).withColumn(
        "next_date", F.date_add("date", 1))
    nxt = daily.where(F.col("rating").isNotNull()).select(
        "person_id", F.col("date").alias("next_date"), "rating")
    joined = cells.join(nxt, ["person_id", "next_date"])
    return (joined.groupBy("person_id", "habit")
            .agg(mean_where("rating", F.col("done")).alias("next_mean_done"),
                 mean_where("rating", ~F.col("done")).alias("next_mean_missed"),
                 F.count_if(F.col("done")).alias("n_done"),
                 F.count_if(~F.col("done")).alias("n_missed"))
            .withColumn("difference", F.col("next_mean_done") - F.col("next_mean_missed")))
