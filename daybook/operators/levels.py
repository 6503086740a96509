"""Splits a person's rating history into lasting levels.

A level is a run of ratings that scatter around one mean. Of all splits into levels of
at least LEAST ratings, the one holds whose squared distances from the levels' means, and
a price per level, add up to the least. The price grows with how much the person's
ratings jump from one to the next, so restless people need a clearer shift.

The best split is found by dynamic programming over one person's ratings: at most one
per day, so a history never grows beyond its calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

LEAST = 14
TIED = 1e-6  # costs that are closer count as equal


def level_starts(ratings: np.ndarray) -> tuple[int, ...]:
    """Where the levels of the best split start.

    Of tied splits the one with fewer levels holds, then the one whose levels start earlier.
    """
    n = len(ratings)
    if n < 2 * LEAST:
        return (0,)
    price = np.mean(np.diff(ratings) ** 2) * np.log(n)  # twice half the mean squared jump
    x = ratings - ratings.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    cost, starts = np.full(n + 1, np.inf), [()] * (n + 1)  # of the ratings before each place
    cost[0] = 0.0
    for end in range(LEAST, n + 1):
        first = np.arange(end - LEAST + 1)
        total = sums[end] - sums[first]
        costs = cost[first] + squares[end] - squares[first] - total * total / (end - first) + price
        tied = np.flatnonzero(costs < costs.min() + TIED)
        best = tied[0] if len(tied) == 1 else min(tied, key=lambda i: (len(starts[i]), (*starts[i], i)))
        cost[end], starts[end] = costs[best], (*starts[best], int(best))
    return starts[n]


def rating_levels(log: DataFrame) -> DataFrame:
    """One row per person and level, numbered by date, with its span, mean and the
    shift from the level before. Days without a rating are skipped."""
    def levels(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date", ignore_index=True)
        ratings, starts = rows.rating.to_numpy(), level_starts(rows.rating.to_numpy())
        ends = [*starts[1:], len(rows)]
        means = np.array([ratings[a:b].mean() for a, b in zip(starts, ends)])
        return pd.DataFrame({
            "person_id": rows.person_id.iloc[0], "level": range(1, len(starts) + 1),
            "start_date": rows.date.iloc[list(starts)].to_numpy(), "end_date": rows.date.iloc[[e - 1 for e in ends]].to_numpy(),
            "n_ratings": np.diff([*starts, len(rows)]), "mean_rating": means,
            "shift": [None, *np.diff(means)]})
    rated = log.where("person_id is not null and date is not null and rating is not null")
    # Few bytes take long here, so the number of tasks follows the cores and not the bytes.
    tasks = 4 * log.sparkSession.sparkContext.defaultParallelism
    return rated.select("person_id", "date", "rating").repartition(tasks, "person_id").groupBy("person_id").applyInPandas(
        levels, "person_id long, level int, start_date date, end_date date, n_ratings long, mean_rating double, shift double")
