"""Trimmed rules against a comparison day by day, on rules that the tests make up."""

import datetime as dt
import random

import pytest

from apportion.operators import allocate as A
from apportion.operators import rules as RU

from .builders import one_center

FIRST = dt.date(2025, 1, 1)


def day(number):
    return FIRST + dt.timedelta(number)


def random_rules(draw, count):
    rows = []
    for i in draw.sample(range(1, 1000), count):
        start = draw.randrange(40)
        end = draw.choice([None, start + draw.randrange(-2, 30)])
        rows.append((i, draw.choice([1, 2]), draw.choice([1, 2]), f"{i % 90 + 1}.00", str(day(start)), end and str(day(end))))
    return rows


def winners(rows, last):
    """(center, cohort, day) -> the id of the rule that counts."""
    found = {}
    for i, center, cohort, _, start, end in sorted(rows, key=lambda r: (r[4], r[0])):
        for d in map(str, map(day, range(last))):
            if start <= d and (end is None or d <= end):
                found[center, cohort, d] = i
    return found


@pytest.mark.parametrize("seed", range(4))
def test_trimmed_rules_are_the_winners_of_each_day(spark, seed):
    draw = random.Random(seed)
    rows = random_rules(draw, 25)
    entries = [(n, draw.choice([1, 2]), str(day(draw.randrange(90))), "Travel", "10.00") for n in range(60)]
    ds = one_center(spark, entries, rows)
    trimmed = RU.trim_overlapping_rules(ds)
    found = [(r.rule_id, r.center_id, r.cohort_id, r.percent, str(r.effective_start), r.effective_end and str(r.effective_end)) for r in trimmed.collect()]
    days = winners(found, 120)
    assert days == winners(rows, 120)
    # No day twice, and no more rows than unbroken runs.
    covered = sum(1 for r in found for d in map(str, map(day, range(120))) if r[4] <= d and (r[5] is None or d <= r[5]))
    assert covered == len(days)
    starts = [key for key, i in days.items() if days.get((*key[:2], str(dt.date.fromisoformat(key[2]) - dt.timedelta(1)))) != i]
    assert len(found) == len(starts)
    cut = ds.replace(rules=one_center(spark, [], [(n, *r[1:]) for n, r in enumerate(found)]).rules)
    assert RU.overlapping_rules(cut).count() == 0 and A.allocation_conflicts(cut).count() == 0
    shares = [sorted(map(tuple, A.pending_allocations(x).collect())) for x in (ds, cut)]
    assert shares[0] == shares[1]


def test_rules_that_were_never_closed_follow_one_another(spark):
    rows = [(i, 1, 1, "10.00", str(day(i)), None) for i in range(300)]
    found = sorted((r.rule_id, str(r.effective_start), r.effective_end) for r in RU.trim_overlapping_rules(one_center(spark, [], rows)).collect())
    assert found == [(i, str(day(i)), day(i) if i < 299 else None) for i in range(300)]


def test_a_rule_inside_a_longer_one_leaves_two_pieces(spark):
    ds = one_center(spark, [], [(1, 1, 1, "60.00", "2025-01-01", None), (2, 1, 1, "40.00", "2025-03-01", "2025-03-31")])
    found = {(r.rule_id, str(r.effective_start), r.effective_end and str(r.effective_end)) for r in RU.trim_overlapping_rules(ds).collect()}
    assert found == {(1, "2025-01-01", "2025-02-28"), (2, "2025-03-01", "2025-03-31"), (1, "2025-04-01", None)}
