"""Saved page-database responses: flattening and latest-version upserts.

Each response holds up to 100 page results; a later fetch repeats pages,
some of them edited. A page's stable key is its id; the version with the
greatest last_edited_time (then the later fetch, then the larger response
id) is current. ISO UTC text of one layout compares in time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions import first_text, normalise_weather, zero_to_null
from daybook.operators.dailylog import newest_wins

PAGE_COLUMNS = ("page_id", "person_id", "name", "date", "rating", "workout_bool",
                "hrs_outside", "weather", "last_edited_time")


def flatten(responses: DataFrame) -> DataFrame:
    """One row per result of every response, as given (no deduplication).

    rating 0 means 'not filled in' and becomes NULL; the other numbers stay.
    """
    exploded = responses.select("response_id", "person_id", "fetched_at",
                                F.posexplode("results").alias("pos", "r"))
    props = F.col("r.properties")
    return exploded.select(
        "response_id", F.col("pos").cast("int").alias("pos"),
        F.col("r.id").alias("page_id"), "person_id",
        first_text(props["Title"]["title"]).alias("name"),
        props["date"]["date"]["start"].alias("date_text"),
        zero_to_null(props["rating"]["number"]).alias("rating"),
        props["workout_bool"]["number"].alias("workout_bool"),
        props["hrs_outside"]["number"].alias("hrs_outside"),
        normalise_weather(first_text(props["weather"]["rich_text"])).alias("weather"),
        F.col("r.last_edited_time").alias("last_edited_time"),
        "fetched_at")


def type_versions(flat: DataFrame) -> DataFrame:
    """Page versions typed for the log: date from the first ten characters of
    date.start; NULL workout and hours count as 0."""
    return flat.withColumns({
        "date": F.try_to_date(F.substring("date_text", 1, 10), "yyyy-MM-dd"),
        "workout_bool": F.coalesce("workout_bool", F.lit(0.0)),
        "hrs_outside": F.coalesce("hrs_outside", F.lit(0.0)),
    })


VERSION_ORDER = ("last_edited_time", "fetched_at", "response_id")


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per page id: its highest-ranked version (fetched_at and
    response_id are kept for later upserts)."""
    payload = [c for c in PAGE_COLUMNS if c != "page_id"] + ["fetched_at", "response_id"]
    return newest_wins(versions, ["page_id"], payload, [F.col(c) for c in VERSION_ORDER])


def page_log(responses: DataFrame) -> DataFrame:
    """The typed page log: latest version of every page."""
    return latest_versions(type_versions(flatten(responses))).select(*PAGE_COLUMNS)


def edit_history(flat: DataFrame) -> DataFrame:
    """Per page: fetches, distinct versions, first and last edit times and
    ratings, and whether the rating changed."""
    first = F.min_by("rating", F.struct(*VERSION_ORDER))
    last = F.max_by("rating", F.struct(*VERSION_ORDER))
    return (flat.groupBy("page_id")
            .agg(F.max("person_id").alias("person_id"),
                 F.count(F.lit(1)).alias("fetches"),
                 F.count_distinct("last_edited_time").alias("versions"),
                 F.min("last_edited_time").alias("first_edited"),
                 F.max("last_edited_time").alias("last_edited"),
                 first.alias("first_rating"), last.alias("last_rating"))
            .withColumn("rating_changed",
                        ~F.col("first_rating").eqNullSafe(F.col("last_rating"))))
