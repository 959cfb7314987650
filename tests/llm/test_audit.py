"""The filter audit against filters applied one after another, on documents that
the tests make up."""

import re
from itertools import permutations

from apportion.llm import audit

PROSE = "The quick brown fox jumps over a lazy dog while seven wizards box and juggle quartz"


def tables(spark, docs, labels):
    rows = [(i, text, source, "x", 0) for i, text, source in docs]
    # Extra columns with names that the operator uses itself.
    columns = "doc_id long, text string, source string, part string, failed int"
    return spark.createDataFrame(rows, columns), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def failures(docs):
    """The letters each document fails, by doc_id."""
    found = {}
    for i, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found[i] = {
            name
            for name, fails in {
                "A": len(words) < 50,
                "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                "D": re.search(r"[#$%&*|]", text),
                "E": any((other or "") == text and j < i for j, other, _ in docs),
            }.items()
            if fails
        }
    return found


def test_audit_equals_filters_applied_in_turn(spark):
    long_text = " ".join(f"word{i}" for i in range(80))
    docs = [
        (1, None, "a"),
        (2, "", "a"),
        (3, PROSE, None),
        (4, long_text, "a"),
        (5, long_text, "b"),
        (6, long_text, "a"),
        (7, long_text + " 100 %", ""),
        (8, "SHOUT " * 60, "a"),
        (9, "low\u00a0break\u2003stays \t\n\x0b\x0c\r " * 60, "b"),
        (10, long_text.upper(), "b"),
        (11, "x " * 200_000, "b"),
        (12, "SHOUT " * 60, "b"),
        (13, long_text.replace("word", "\u0416"), "c"),
    ]
    labels = [(1, 1, 0), (4, 1, None), (6, 1, 1), (8, 0, 1), (12, None, 1), (99, 1, 1)]
    fails = failures(docs)
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    expected = {}
    for part in {source or "" for _, _, source in docs}:
        members = [i for i, _, source in docs if (source or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                removed = [i for i in left if name in fails[i]]
                gone = [i for i in members if name in fails[i] and i not in left]
                left = [i for i in left if i not in removed]
                shapley[name] += len(removed)
                alone = [i for i in members if fails[i] == {name}]
                counts = [len(left), len(removed), len(gone), len(alone), len(good & {*removed}), len(toxic & {*removed})]
                expected[part, order, step] = counts
        for order, step in [key[1:] for key in expected if key[0] == part]:
            expected[part, order, step].append(shapley[order[step - 1]])
    documents, known = tables(spark, docs, labels)
    rows = audit.removal_audit(audit.failure_counts(documents.repartition(4), known)).collect()
    assert len(rows) == len(expected) == 4 * 120 * 5
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in rows} == expected


def test_repeated_rows_count_as_copies(spark):
    documents, known = tables(spark, [(1, "a", "s"), (1, "a", "s"), (None, "a", "s")], [(1, 1, 0), (1, 1, 0)])
    rows = audit.removal_audit(audit.failure_counts(documents, known)).filter("filter_order = 'EABCD'").collect()
    removed = {r.step: (r.removed, r.good_lost) for r in rows}
    assert removed == {1: (2, 1), 2: (1, 1), 3: (0, 0), 4: (0, 0), 5: (0, 0)}


def test_an_empty_table_has_no_audit(spark):
    documents, known = tables(spark, [], [])
    assert audit.removal_audit(audit.failure_counts(documents, known)).count() == 0
