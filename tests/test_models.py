"""Sketches checked against exact ranks; models against numpy fits; the
forecast on held-out days."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.functions import WEATHER_LABELS, WEEKDAYS
from daybook.operators import models as ops
from daybook.plans import daily, models


def _rank_ok(values, q, got, slack=0.01):
    """``got`` is a value of the data whose ranks (all positions it holds
    when ties are spread out) come within slack * n of the target rank."""
    n = len(values)
    target = math.ceil(q * n)
    lowest = sum(1 for v in values if v < got) + 1
    highest = sum(1 for v in values if v <= got)
    tol = math.ceil(slack * n)
    return got in values and lowest - tol <= target <= highest + tol


def test_rating_quantiles_within_rank_bounds(spark, sf_mid):
    got = {r.person_id: r for r in models.approx_rating_quantiles(spark, sf_mid).collect()}
    log = daily.merged(spark, sf_mid).where("rating IS NOT NULL").select(
        "person_id", "rating").collect()
    by_person = {}
    for r in log:
        by_person.setdefault(r.person_id, []).append(r.rating)
    assert set(got) == set(by_person)
    for pid, vals in by_person.items():
        row = got[pid]
        assert row.n == len(vals)
        assert row.p10 <= row.p50 <= row.p90
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert _rank_ok(vals, q, v)


def test_monthly_loggers_close_to_exact(spark, sf_mid):
    got = {r.month_start: r.loggers for r in models.approx_monthly_loggers(spark, sf_mid).collect()}
    exact = {r.m: r.n for r in daily.typed(spark, sf_mid).where("date IS NOT NULL")
             .selectExpr("trunc(date, 'month') AS m", "person_id")
             .groupBy("m").agg(F.count_distinct("person_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_kpi_change_deciles_ranks(spark, sf_mid):
    got = models.kpi_change_deciles(spark, sf_mid).orderBy("decile").collect()
    vals = [r.pct_change for r in daily.week_over_week(spark, sf_mid).collect()
            if r.pct_change is not None]
    assert [r.decile for r in got] == list(range(1, 10))
    assert all(a.pct_change <= b.pct_change for a, b in zip(got, got[1:]))
    for r in got:
        assert r.n == len(vals) and _rank_ok(vals, r.decile / 10, r.pct_change)


def _design_matrix(rows, with_workout):
    X, y = [], []
    for r in rows:
        if r.weather not in WEATHER_LABELS:
            continue
        dow = WEEKDAYS[r.date.weekday()]
        feats = [1.0]
        if with_workout:
            feats.append(r.workout_bool)
        feats.append(r.hrs_outside)
        feats += [1.0 if r.weather == w else 0.0 for w in WEATHER_LABELS[1:]]
        feats += [1.0 if dow == d else 0.0 for d in WEEKDAYS[1:]]
        X.append(feats)
        y.append(r.rating if with_workout else r.workout_bool)
    return np.array(X), np.array(y)


def test_rating_model_equals_lstsq(spark, sf_mid):
    got = {r.feature: r for r in models.rating_model(spark, sf_mid).collect()}
    rows = daily.merged(spark, sf_mid).where("rating IS NOT NULL").collect()
    X, y = _design_matrix(rows, with_workout=True)
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    names = (["intercept", "workout_bool", "hrs_outside"]
             + [f"weather={w}" for w in WEATHER_LABELS[1:]]
             + [f"weekday={d}" for d in WEEKDAYS[1:]])
    assert set(got) == set(names)
    for name, b in zip(names, beta):
        assert got[name].coefficient == pytest.approx(b, abs=1e-6)
        assert got[name].n_rows == len(y)


def test_workout_model_minimises_objective(spark, sf_mid):
    got = {r.feature: r.coefficient for r in models.workout_propensity_model(spark, sf_mid).collect()}
    rows = daily.merged(spark, sf_mid).collect()
    X, y = _design_matrix(rows, with_workout=False)
    n, reg = len(y), 0.001
    w = np.zeros(X.shape[1])
    mask = np.ones_like(w)
    mask[0] = 0.0
    for _ in range(50):  # Newton steps on mean log-loss + reg/2 |w[1:]|^2
        p = 1 / (1 + np.exp(-X @ w))
        grad = X.T @ (p - y) / n + reg * mask * w
        hess = (X.T * (p * (1 - p))) @ X / n + reg * np.diag(mask)
        w -= np.linalg.solve(hess, grad)
    names = (["intercept", "hrs_outside"] + [f"weather={w_}" for w_ in WEATHER_LABELS[1:]]
             + [f"weekday={d}" for d in WEEKDAYS[1:]])
    for name, b in zip(names, w):
        assert got[name] == pytest.approx(b, abs=1e-4)


CUTOFFS = ("2026-01-31", "2026-06-30", "2026-10-31", "2027-01-31", "2027-03-31")


def test_forecast_beats_plain_means_on_held_out_weeks(spark, sf_mid):
    log = daily.merged(spark, sf_mid).where("rating IS NOT NULL").toPandas()
    log["date"] = log["date"].astype("datetime64[ns]")
    spark_log = daily.merged(spark, sf_mid)
    errors = {"forecast": [], "recent": [], "all": []}
    for cutoff in CUTOFFS:
        cut = np.datetime64(cutoff)
        past = log[log.date <= cut]
        week = log[(log.date > cut) & (log.date <= cut + np.timedelta64(7, "D"))]
        actual = week.groupby("person_id").rating.mean()
        guesses = {
            "forecast": ops.rating_forecast(spark_log, as_of=cutoff).toPandas().set_index("person_id").forecast_mean,
            "recent": past[past.date > cut - np.timedelta64(56, "D")].groupby("person_id").rating.mean(),
            "all": past.groupby("person_id").rating.mean()}
        people = actual.index.intersection(guesses["recent"].index)
        for name, guess in guesses.items():
            errors[name].append((guess[people] - actual[people]).abs().mean())
    means = {k: float(np.mean(v)) for k, v in errors.items()}
    assert means["forecast"] <= min(means["recent"], means["all"]), means


def test_routine_clusters_cover_everyone(spark, sf_mid):
    got = models.routine_clusters(spark, sf_mid).collect()
    again = {r.person_id: r.cluster for r in models.routine_clusters(spark, sf_mid).collect()}
    people = daily.merged(spark, sf_mid).select("person_id").distinct().count()
    assert len(got) == people == len(again)
    assert {r.person_id: r.cluster for r in got} == again
    assert len({r.cluster for r in got}) == 4


def test_club_carry_percentiles_within_rank_bounds(spark, sf_mid):
    from daybook.plans import activities
    got = {r.club: r for r in models.approx_club_carry_percentiles(spark, sf_mid).collect()}
    shots = activities.shot_log(spark, sf_mid).where("club IS NOT NULL AND carry IS NOT NULL")
    by_club = {}
    for r in shots.select("club", "carry").collect():
        by_club.setdefault(r.club, []).append(r.carry)
    assert set(got) == set(by_club)
    for club, vals in by_club.items():
        row = got[club]
        assert row.n == len(vals) and row.p50_carry <= row.p90_carry
        assert _rank_ok(vals, 0.5, row.p50_carry) and _rank_ok(vals, 0.9, row.p90_carry)
