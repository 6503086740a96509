"""Restated cards, loggers by range and shot dispersion against plain Python."""

import collections
import datetime
import itertools
import math
import random

import numpy as np
import pytest

from daybook.operators import shots

DAY0 = datetime.date(2030, 1, 1)


def test_shot_dispersion(spark):
    rng, rows = random.Random(3), []
    for person, tilt, n in ((1, 30, 200), (2, -60, 200), (3, 90, 50), (4, 0, 2)):
        for _ in range(n):  # made-up shots around an ellipse with the given tilt
            a, b, t = rng.gauss(0, 12), rng.gauss(0, 3), math.radians(tilt)
            rows.append((person, "I7", 150 + a * math.cos(t) - b * math.sin(t), a * math.sin(t) + b * math.cos(t)))
    rows += [(5, "DR", 200.0, float(x)) for x in range(5)] + [(6, "DR", 200.0, 1.0)] * 4 + [(7, None, 1.0, 1.0), (8, "DR", None, 1.0)]
    rows += [(9, "PW", 90.0 + x, 5.0) for x in range(5)]
    df = spark.createDataFrame(rows, "person_id long, club string, carry double, offline double").repartition(5)
    got = {r.person_id: r for r in shots.dispersion(df).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 9}
    for person in (1, 2, 3):
        points = np.array([r[3:1:-1] for r in rows if r[0] == person])
        values, vectors = np.linalg.eigh(np.cov(points.T))
        across, along = vectors[:, 1]
        angle = math.degrees(math.atan2(across, along))
        angle -= 180 * math.ceil((angle - 90) / 180)
        r = got[person]
        assert (r.minor_sd, r.major_sd) == pytest.approx(tuple(np.sqrt(values))) and r.tilt_deg == pytest.approx(angle)
        assert (r.mean_offline, r.mean_carry) == pytest.approx(tuple(points.mean(0)))
    assert (got[4].shots, got[4].major_sd, got[4].tilt_deg) == (2, None, None)
    assert (got[5].minor_sd, got[5].tilt_deg) == (0.0, 90.0) and got[9].tilt_deg == 0.0
    assert (got[6].major_sd, got[6].minor_sd, got[6].tilt_deg) == (0.0, 0.0, None)
