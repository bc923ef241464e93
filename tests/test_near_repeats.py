"""Near repeats against a comparison of all pairs, on made-up offenses around a crowded corner."""

from __future__ import annotations

import datetime as dt
import math
import random

from casemart.plans.near_repeats import EARTH_RADIUS, near_places, near_repeats

SCHEMA = ("incident_number string, incident_code string, incident_datetime timestamp_ntz, latitude double, longitude double, "
          "incident_category string")


def _metres(a, b):
    (p, q), (r, s) = ([math.radians(x) for x in y] for y in (a, b))
    return 2 * EARTH_RADIUS * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


def test_followers_equal_all_pairs(spark):
    source = random.Random(3)
    corners = [(37.77 + source.uniform(-0.004, 0.004), -122.42 + source.uniform(-0.004, 0.004)) for _ in range(25)]
    start, rows = dt.datetime(2024, 3, 1), []
    for n in range(700):
        place = corners[0] if n % 3 == 0 else source.choice(corners)
        at = start + dt.timedelta(hours=source.randrange(24 * 60)) if n % 5 else start + dt.timedelta(days=14 * source.randrange(3))
        case = f"c{source.randrange(450)}"  # some cases have several burglaries, at one place or several
        rows.append((case, f"{n}", at, *place, "Burglary" if n % 11 else "burglary"))
    got = {(r[0], r[1]): r["followers"] for r in near_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    burglaries = [r for r in rows if r[5] == "Burglary"]
    week = dt.timedelta(days=14)
    near = {(a, b) for a in corners for b in corners if _metres(a, b) <= 200}
    want = {(c, code): len({d for d, _, later, *there, _ in burglaries
                            if d != c and dt.timedelta(0) < later - at <= week and ((*here,), (*there,)) in near})
            for c, code, at, *here, _ in burglaries}
    assert got == want and max(want.values()) > 50


def test_places_meet_across_the_date_line_and_near_the_pole(spark):
    places = [(10.0, 179.9995), (10.0, -179.9995), (89.9999, 0.0), (89.9999, 180.0), (10.0, 0.0)]
    pairs = near_places(spark.createDataFrame(places, "latitude double, longitude double"), 200).collect()
    assert {tuple(r) for r in pairs} == {a + b for a in places for b in places if _metres(a, b) <= 200}
    assert len(pairs) == 9
