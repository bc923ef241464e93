"""Frequent sets of offense codes against a search through all sets."""

from __future__ import annotations

import random
from itertools import combinations
from math import prod

import pytest

from casemart.plans.code_sets import frequent_code_sets

SCHEMA = "incident_number string, incident_code string"


def _all_sets(cases: list[set[str]], least: int) -> dict[str, tuple[int, int, float]]:
    """Every set of codes, kept if no code can be added without losing a case."""
    n, found = len(cases), {}
    codes = sorted(set().union(*cases))
    for size in range(3, len(codes) + 1):
        for own in combinations(codes, size):
            having = [c for c in cases if c.issuperset(own)]
            if len(having) >= least and set.intersection(*having) == set(own):
                chance = prod(sum(code in c for c in cases) / n for code in own)
                found[",".join(own)] = size, len(having), len(having) / n / chance
    return found


@pytest.mark.parametrize("task_cases", [1000, 3, 0])
def test_code_sets_equal_an_exhaustive_search(spark, task_cases):
    own = random.Random(task_cases)
    # Made-up codes of uneven frequency; one case holds them all and one set repeats often.
    codes = [f"{k:02d}" for k in range(9)]
    cases = [{c for k, c in enumerate(codes) if own.random() < 0.7 / (1 + k / 3)} for _ in range(60)]
    cases = [c for c in cases if c] + [set(codes), set(codes[3:8]), set(codes[3:8])]
    rows = [(str(i), c) for i, held in enumerate(cases) for c in held] + [("0", None), ("none", None)]
    for least in (2, 5):
        got = frequent_code_sets(spark.createDataFrame(rows, SCHEMA), least, task_cases=task_cases).collect()
        want = _all_sets(cases, least)
        assert len(got) == len(want)
        for r in got:
            assert (r["size"], r["cases"], r["lift"]) == (*want[r["codes"]][:2], pytest.approx(want[r["codes"]][2]))


def test_few_codes_have_no_sets(spark):
    assert frequent_code_sets(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert frequent_code_sets(spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "a"), ("2", "b")], SCHEMA)).isEmpty()
