"""Name suggestions against a comparison of all pairs, on names that the tests make up."""

import random

import pytest

from apportion.operators.names import center_name_suggestions, closest_names

from .builders import D, centers, day, frame


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def folded(text):
    return " ".join(text.lower().split())


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_closest_names_equal_all_pairs(spark, edits):
    draw = random.Random(edits)
    names = ["".join(draw.choices("aAb é", k=draw.randint(0, 9))) for _ in range(120)]
    known, wanted = names[:60] + ["long name " * 40], names[60:] + ["long mame " + "long name " * 39]
    expected = set()
    for name in set(wanted):
        near = {k: edit_distance(folded(name), folded(k)) for k in known}
        least = min(near.values())
        expected |= {(name, k, d) for k, d in near.items() if d == least <= edits}
    tables = [spark.createDataFrame([(n,) for n in side], "name string") for side in (wanted, known)]
    assert {tuple(r) for r in closest_names(*tables, edits).collect()} == expected


def test_lines_and_money_are_counted_per_name(spark):
    lines = [(1, 1, "garden", "5.00"), (1, 2, "garden", None), (1, 3, "Garden", "7.00"), (1, 4, None, "1.00"), (1, 5, "Nowhere near", "2.00")]
    entries = frame(spark, "entry_feed", [(b, n, c, day("2025-01-01"), "v", "c", a and D(a), None, None) for b, n, c, a in lines])
    rules = frame(spark, "rule_feed", [("gardens", "X", D("1.00"), day("2025-01-01"), None, None)] * 2)
    found = {tuple(r) for r in center_name_suggestions(centers(spark, "Garden", "Warden"), entries, rules).collect()}
    assert found == {
        ("garden", "Garden", 0, 2, 0, D("5.00")),
        ("gardens", "Garden", 1, 0, 2, D("0.00")),
        ("Nowhere near", None, None, 1, 0, D("2.00")),
    }
