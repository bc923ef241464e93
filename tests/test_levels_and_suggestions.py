"""Change points against an exhaustive search, and suggestions against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from casemart.plans.change_points import best_cuts, weekly_change_points
from casemart.plans.suggestions import suggest_categories


def _all_cuts(n: int, least: int, start: int = 0):
    """Every way to cut ``n`` weeks, earlier cuts first."""
    for end in range(start + least, n - least + 1):
        for rest in _all_cuts(n, least, end):
            yield [start, *rest]
    yield [start]


def _cost(counts, cuts) -> float:
    n, total = len(counts), 0.0
    for a, b in zip(cuts, [*cuts[1:], n], strict=True):
        s = sum(counts[a:b])
        total += (2 * s * math.log((b - a) / s) if s else 0) + 2 * math.log(n)
    return total


@pytest.mark.parametrize("seed", range(12))
def test_cuts_equal_an_exhaustive_search(seed):
    source = random.Random(seed)
    levels = [source.choice([0, 1, 3, 9]) for _ in range(4)]
    counts = [max(0, levels[i // 5] + source.choice([-1, 0, 0, 1])) if seed else 0 for i in range(19)]
    ways = list(_all_cuts(19, 4))
    least = min(_cost(counts, c) for c in ways)
    assert best_cuts(np.array(counts)) == next(c for c in ways if _cost(counts, c) <= least + 1e-6)


def test_a_lasting_change_is_found_and_short_series_stay_whole(spark, rules):
    saturday = dt.datetime(2018, 1, 13, 12)
    rows = [("Central", "Burglary", saturday + dt.timedelta(weeks=w)) for w in range(40) for _ in range(2 if w < 25 else 9)]
    rows += [("Park", "Robbery", saturday), ("Park", "Robbery", saturday - dt.timedelta(weeks=9)), ("Mission", "Assault", dt.datetime(2017, 1, 1))]
    latest = spark.createDataFrame(rows, "district string, incident_category string, incident_datetime timestamp_ntz")
    got = {(r["district"], str(r["first_week"])): (str(r["last_week"]), r["offenses"], r["weekly_mean"], r["change"]) for r in weekly_change_points(latest, rules).collect()}
    assert got.pop(("Central", "2018-01-13")) == ("2018-06-30", 50, 2.0, None)
    assert got.pop(("Central", "2018-07-07")) == ("2018-10-13", 135, 9.0, 7.0)
    assert {d for d, _ in got} == {"Park"} and sum(x[1] for x in got.values()) == 1
    assert weekly_change_points(latest.limit(0), rules).isEmpty()


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggestions_equal_a_comparison_of_all_pairs(spark, rules):
    known = [(r["spelling"], r["label"], r["match_kind"]) for r in rules.table.collect()]
    source, texts = random.Random(8), ["", "ab", " Wepons  Offence ", "zzzz", None]
    for spelling, label, _ in known * 12:
        text = list(source.choice([spelling, label]) + source.choice(["", "", ", other"]))
        for _ in range(source.randrange(4)):
            at = source.randrange(len(text))
            text[at : at + source.randrange(2)] = source.choice(["", "x", "e"])
        texts.append("".join(text))
    feed = spark.createDataFrame([(t,) for t in texts], "incident_category string")
    got = {r["spelling"]: (r["rows"], r["suggestion"], r["edits"]) for r in suggest_categories(feed, rules).collect()}
    want = {}
    for text in (t.strip().lower() for t in texts if t is not None):
        if any(text == s if kind == "exact" else text.startswith(s) for s, _, kind in known):
            continue
        near = []
        for spelling, label, kind in known:
            for target in (spelling, label.lower()):
                forms = [text[:i] for i in range(len(text) + 1)] if kind == "prefix" else [text]
                near.append((min(_edits(f, target) for f in forms), label))
        edits, label = min(near)
        want[text] = (want.get(text, (0,))[0] + 1, *((label, edits) if edits <= 2 else (None, None)))
    assert got == want and sum(x[2] is not None for x in want.values()) > 50
