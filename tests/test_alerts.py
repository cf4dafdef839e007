"""Incidents near addresses, against the distance of every pair. Points are made up for the test."""

import math
import random

import pytest

from civicfeed.plans.alerts import within_radius


def feet(a, b):
    (la, lo), (lb, lp) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(min(1, math.sqrt(h))) / 0.3048


@pytest.mark.parametrize("radius", [1000, 300_000])
def test_every_pair_within_the_radius(spark, radius):
    rng = random.Random(radius)
    spread = radius / 364_000
    centres = [(42.5, -90.7), (10.0, 180.0), (10.0, -180.0), (89.999, 20.0), (-33.0, 151.0)]
    near = lambda: [max(-90.0, min(90.0, (c := rng.choice(centres))[0] + rng.uniform(-2, 2) * spread)), (c[1] + rng.uniform(-2, 2) * spread + 180) % 360 - 180]
    alerts = [(f"q{i}", *near()) for i in range(60)]
    incidents = [("s", str(i % 150), "", *near()) for i in range(200)]
    odd = [("s", "odd", "", *p) for p in ((0.0, 0.0), (None, 1.0), (float("nan"), 1.0), (42.5, float("inf")), (91.0, 0.0))]
    want = {}
    for q, *a in alerts:
        for _, i, _, *b in incidents:
            if (d := feet(a, b)) <= radius:
                want[q, i] = min(d, want.get((q, i), d))
    got = {(r.query, r.id): r.distance_ft for r in within_radius(
        spark.createDataFrame(alerts, "query string, lat double, lon double"),
        spark.createDataFrame(incidents + odd, "source string, id string, key string, lat double, lon double"), radius).collect()}
    assert want and got == pytest.approx(want, abs=1e-3)
