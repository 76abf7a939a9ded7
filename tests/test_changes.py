"""Change points against every possible way to cut, and made-up latency with a known change."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from spantally.plans.changes import best_cuts, change_points, latency_change_points
from spantally.plans.topic import trace_spans_all


def test_cuts_are_the_best_of_all():
    rng = random.Random(5)
    for _ in range(300):
        minutes = [[rng.choice([0, 0.5, 1]) + rng.choice([0, 0, 0.1]) for _ in range(rng.randint(1, 3))] for _ in range(rng.randint(1, 8))]
        penalty = rng.choice([0, 0.1, 0.25, 0.5, 1])

        def cost(cuts):
            parts = [sum(minutes[a:b], []) for a, b in itertools.pairwise([0, *cuts, len(minutes)])]
            return round(sum(sum((x - np.mean(p)) ** 2 for x in p) for p in parts) + penalty * len(cuts), 9)

        every = [c for k in range(len(minutes)) for c in itertools.combinations(range(1, len(minutes)), k)]
        expected = min(every, key=lambda c: (cost(c), len(c), c[::-1]))
        assert best_cuts(np.array([len(m) for m in minutes]), np.array([sum(m) for m in minutes]), penalty) == list(expected)


def test_a_lasting_change_is_found_and_single_slow_spans_are_not(spark):
    rng = random.Random(6)
    rows = [("server", uri, 60 * m + rng.randrange(60), 10**6 if rng.random() < 0.02 else rng.randint(80, 120) * (2 if uri is None and m >= 70 else 1))
            for uri in ("/steady", None) for m in range(-20, 120) for _ in range(5)]
    found = change_points(spark.createDataFrame(rows, "kind string, uri string, epoch_second long, duration_ms long")).collect()
    assert [r.spans for r in found if r.uri] == [700]
    first, second = sorted((r for r in found if r.uri is None), key=lambda r: r.from_second)
    assert (first.from_second, first.to_second, second.from_second) == (-1200, 69 * 60, 70 * 60)
    assert first.change is None and second.change == pytest.approx(2, rel=0.1)


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_periods_equal_those_of_plain_python(spark, data_root, table):
    groups = defaultdict(list)
    for s in trace_spans_all(spark, f"{data_root}/{table}").collect():
        groups[s.kind, s.uri].append((s.epoch_second // 60 * 60, s.duration_ms))
    expected = {}
    for group, spans in groups.items():
        durations = sorted(d for _, d in spans)
        first = {d: i for i, d in reversed(list(enumerate(durations)))}
        last = {d: i for i, d in enumerate(durations)}
        minutes = defaultdict(list)
        for minute, d in spans:
            minutes[minute].append(((first[d] + last[d]) / 2 + 1) / len(spans))
        at = sorted(minutes)
        cuts = best_cuts(np.array([len(minutes[m]) for m in at]), np.array([sum(minutes[m]) for m in at]), math.log(len(spans)) / 4)
        before = None
        for a, b in itertools.pairwise([0, *cuts, len(at)]):
            own = sorted(d for m, d in spans if at[a] <= m <= at[b - 1])
            median = own[(len(own) - 1) // 2]
            expected[*group, at[a]] = (at[b - 1], len(own), median, median / before if before else None)
            before = median
    found = {tuple(r)[:3]: tuple(r)[3:] for r in latency_change_points(spark, f"{data_root}/{table}").collect()}
    assert found == expected and len(found) > 0
