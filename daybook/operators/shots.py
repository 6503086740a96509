"""Golf launch-monitor sessions: typing, derived metrics and club reports.

A session export has one line per shot with 27 text columns. ClubSpeed is 0
when the club head was not measured; then every club column reads 0 and
means "unknown", not zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import parse_number

# Ball-flight columns: device name -> typed name.
BALL_COLUMNS = (("Carry", "carry"), ("TotalDistance", "total_distance"),
                ("BallSpeed", "ball_speed"), ("BackSpin", "back_spin"),
                ("SideSpin", "side_spin"), ("HLA", "hla"), ("VLA", "vla"),
                ("Decent", "descent"), ("PeakHeight", "peak_height"),
                ("Offline", "offline"), ("rawSpinAxis", "raw_spin_axis"))
# Club-head columns, only meaningful when the club speed was measured.
CLUB_COLUMNS = (("ClubSpeed", "club_speed"), ("Path", "path"),
                ("SmashFactor", "smash_factor"))
DISTANCE_PATTERN = r"^\s*(\S+)\s*yds\s*$"

SHOT_COLUMNS = ("export_id", "line_no", "person_id", "session_at", "club",
                *[t for _, t in BALL_COLUMNS], "distance_to_pin",
                *[t for _, t in CLUB_COLUMNS])


def type_shots(lines: DataFrame) -> DataFrame:
    """Typed shots; ``lines`` carries person_id and session_at."""
    club_speed = parse_number("ClubSpeed")
    measured = club_speed.isNotNull() & (club_speed != 0)
    pin = F.col("DistanceToPin")
    return lines.select(
        "export_id", "line_no", "person_id", "session_at",
        F.upper(F.trim("Club")).alias("club"),
        *[parse_number(raw).alias(name) for raw, name in BALL_COLUMNS],
        F.when(pin.rlike(DISTANCE_PATTERN),
               parse_number(F.regexp_extract(pin, DISTANCE_PATTERN, 1))).alias("distance_to_pin"),
        *[F.when(measured, parse_number(raw)).alias(name) for raw, name in CLUB_COLUMNS])


def derived_metrics(shots: DataFrame) -> DataFrame:
    """Smash factor and spin axis recomputed from the measured numbers."""
    ratio = F.try_divide(F.col("side_spin"), F.nullif(F.col("back_spin"), F.lit(0.0)))
    axis = F.when(F.abs(ratio) <= 1, F.degrees(F.asin(ratio)))
    smash = F.try_divide(F.col("ball_speed"), F.nullif(F.col("club_speed"), F.lit(0.0)))
    return shots.select("export_id", "line_no", "club", smash.alias("smash_factor"),
                        axis.alias("spin_axis_deg"),
                        (axis - F.col("raw_spin_axis")).alias("axis_gap"))


def club_summary(shots: DataFrame) -> DataFrame:
    """Per person and club: shots, carry mean and spread, sideways miss and
    the share of shots with a measured club speed."""
    return shots.groupBy("person_id", "club").agg(
        F.count(F.lit(1)).alias("shots"),
        F.avg("carry").alias("mean_carry"),
        F.stddev_samp("carry").alias("sd_carry"),
        F.avg("offline").alias("mean_offline"),
        F.avg(F.abs("offline")).alias("mean_abs_offline"),
        (F.count("club_speed") / F.count(F.lit(1))).alias("measured_share"))


def club_medians(shots: DataFrame) -> DataFrame:
    """Exact median carry per person and club (mean of the two middle values
    on even counts). Spark's exact percentile keeps a count per distinct
    value, so memory follows the number of distinct carries, not shots."""
    return (shots.where(F.col("club").isNotNull() & F.col("carry").isNotNull())
            .groupBy("person_id", "club")
            .agg(F.count(F.lit(1)).alias("shots"), F.median("carry").alias("median_carry")))


def gapping(shots: DataFrame) -> DataFrame:
    """Clubs ordered by median carry per person with the gap to the next
    shorter club. A person's clubs are a short list."""
    med = club_medians(shots)
    order = Window.partitionBy("person_id").orderBy(F.desc("median_carry"), F.asc("club"))
    return (med.withColumn("position", F.row_number().over(order))
            .withColumn("gap_to_next", F.col("median_carry")
                        - F.lead("median_carry").over(order)))


def mishits(shots: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Shots whose carry is below ``threshold`` times the usual (median)
    carry of that person and club."""
    med = club_medians(shots).select("person_id", "club",
                                     F.col("median_carry").alias("usual_carry"))
    valid = shots.where(F.col("club").isNotNull() & F.col("carry").isNotNull())
    return (valid.join(med, ["person_id", "club"])
            .where(F.col("carry") < threshold * F.col("usual_carry"))
            .select("export_id", "line_no", "person_id", "club", "carry", "usual_carry",
                    (F.col("carry") / F.col("usual_carry")).alias("ratio")))


def session_summary(shots: DataFrame, on_line_yards: float = 10.0) -> DataFrame:
    """Per session: shots, distinct clubs, longest carry and the share of
    shots within ``on_line_yards`` of the target line."""
    on_line = F.count_if(F.abs("offline") <= on_line_yards)
    with_offline = F.count("offline")
    return (shots.groupBy("export_id", "person_id", "session_at")
            .agg(F.count(F.lit(1)).alias("shots"),
                 F.count_distinct("club").alias("clubs"),
                 F.max("carry").alias("max_carry"),
                 F.when(with_offline > 0, on_line / with_offline).alias("on_line_share")))


def dispersion(shots: DataFrame, least: float = 0.001) -> DataFrame:
    """Per person and club, the ellipse over which shots scatter.

    Its axes are the directions of greatest and least spread, from the variances and
    covariance of sideways miss and carry, which Spark adds up in parts. Spreads below
    ``least`` are 0, and an ellipse that is that close to a circle has no tilt.
    """
    points = shots.where("person_id is not null and club is not null and carry is not null and offline is not null")
    moments = points.groupBy("person_id", "club").agg(
        F.count(F.lit(1)).alias("shots"), F.avg("offline").alias("mean_offline"), F.avg("carry").alias("mean_carry"),
        F.var_samp("offline").alias("across"), F.var_samp("carry").alias("along"),
        F.covar_samp("offline", "carry").alias("joint"))
    middle = (F.col("across") + F.col("along")) / 2
    apart = F.hypot((F.col("across") - F.col("along")) / 2, F.col("joint"))

    def spread(variance: F.Column) -> F.Column:
        sd = F.sqrt(F.greatest(variance, F.lit(0.0)))
        return F.when(F.col("shots") >= 3, F.when(sd < least, 0.0).otherwise(sd))
    # Adding 0.0 turns a negative zero into a positive one, whose angle is 90 and not -90 degrees.
    tilt = F.degrees(F.atan2(2 * F.col("joint") + 0.0, F.col("along") - F.col("across"))) / 2
    return moments.withColumns({"major_sd": spread(middle + apart), "minor_sd": spread(middle - apart)}).select(
        "person_id", "club", "shots", "mean_offline", "mean_carry", "major_sd", "minor_sd",
        F.when(F.col("major_sd") - F.col("minor_sd") >= least, tilt).alias("tilt_deg"))
