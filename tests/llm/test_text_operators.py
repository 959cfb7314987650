"""Corpus operators against brute force on small texts that the tests make up:
nulls, empty texts, repeats, clashing column names and empty tables included."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from apportion.llm import decontaminate, exact, neardup, packing, shards, substrings, toxicity
from apportion.llm.components import components
from apportion.llm.tokens import Encoder, tokenizer_file
from pyspark.sql import functions as F

# Names that the operators use themselves.
CLASHING = "doc_id long, text string, shard string, kept string, fingerprint long, score string"


def words(seed, count):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 7))) for _ in range(count))


def documents(spark, texts):
    rows = [(i, x, "a", None, 1, "b") for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, CLASHING)


TEXTS = [None, "", "!?", "one two", "one two", words(1, 90), words(1, 90), words(2, 300), words(3, 120) + " É “x”\n\n" + words(2, 200)]
OPERATORS = [
    exact.mark_copies,
    neardup.near_duplicate_classes,
    substrings.remove_repeats,
    lambda docs: packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")),
    lambda docs: shards.shard_rows(docs, F.xxhash64("doc_id"), F.lit(1), 3),
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(documents(spark, [])).count() == 0


def test_exact_copies_keep_the_largest_id(spark):
    rows = {r.doc_id: r for r in exact.mark_copies(documents(spark, TEXTS)).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        group = [j for j, x in enumerate(TEXTS) if (x or "") == (text or "")]
        expected = (max(group), len(group), max(group) == i, hashlib.sha256((text or "").encode()).hexdigest())
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept, rows[i].text_sha256) == expected


def test_counting_filters_merge_without_loss(spark):
    values = [random.Random(5).getrandbits(63) for _ in range(400)]
    rows = [(x,) for i, x in enumerate(values) for _ in range(i % 3 + 1)]
    frame = spark.createDataFrame(rows, "fingerprint long").repartition(7)
    found = {r.fingerprint: r.copies for r in exact.repeated_fingerprints(frame, len(rows)).collect()}
    assert found == {x: n for x, n in Counter(x for x, in rows).items() if n > 1}


def test_near_copies_match_pairwise_similarity(spark):
    draw, texts = random.Random(7), []
    for group in range(12):
        base = words(group, draw.choice([30, 200, 600])).split()
        for _ in range(draw.choice([1, 3, 8])):
            edited = [w if draw.random() > draw.choice([0.01, 0.02, 0.1]) else "edit" for w in base]
            texts.append(" ".join(edited))
    texts += ["", None, "two words", "Two, words!"]

    def bag(text):
        w = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4) if w else 0))

    bags, label = [bag(x) for x in texts], list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if a == b or sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    found = {r.doc_id: r.class_id for r in neardup.near_duplicate_classes(documents(spark, texts)).collect()}
    assert found == dict(enumerate(label))


def edited_copies(count, most):
    """Copies of one text with up to `most` words replaced: many are too far from
    the text and from each other. Every tenth is edited a little further again."""
    draw, base, texts = random.Random(count), words(0, 150).split(), []
    for i in range(count):
        copy = texts[-1].split() if i % 10 == 9 else list(base)
        for _ in range(1 if i % 10 == 9 else draw.randint(0, most)):
            copy[draw.randrange(150)] = f"edit{draw.random()}"
        texts.append(" ".join(copy))
    return texts


def runs_of_five(text):
    w = text.replace(".", " ").split()
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}


def test_far_copies_of_a_large_group_are_still_linked(spark):
    texts = edited_copies(300, 12)
    sets, label = [runs_of_five(x) for x in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    found = {r.doc_id: r.class_id for r in neardup.near_duplicate_classes(documents(spark, texts)).collect()}
    assert len(set(label)) > 30 and found == dict(enumerate(label))


def test_further_candidates_grow_with_the_group(spark):
    """All copies are taken as apart and in one bucket, and none is near the text
    itself; every truly similar pair must be among the candidates."""
    counts = {}
    for size in (100, 400):
        texts = [x for x in edited_copies(size, 30) if len(runs_of_five(x) & runs_of_five(words(0, 150))) < 120]
        ids = spark.createDataFrame([(i, i) for i in range(len(texts))], "rep long, class long")
        few, sizes = neardup.rare_holders(neardup.unit_sets(documents(spark, texts), ids, 5), neardup.RARE)
        members = ids.withColumn("bucket", F.lit(1))
        both = neardup.pairs_by_rare_units(few, sizes, 0.8).union(neardup.pairs_by_common_units(members, sizes, 0.8))
        found = {(r.a, r.b) for r in both.collect()}
        sets = [runs_of_five(x) for x in texts]
        similar = {(i, j) for j in range(len(sets)) for i in range(j) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
        assert similar <= found and similar
        counts[size] = len(found)
    assert counts[400] < 8 * counts[100]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3)]
    found = {r.id: r.label for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


@pytest.mark.parametrize("length", [40, 400])
def test_repeated_strings_match_brute_force(spark, length):
    draw, texts = random.Random(length), list(TEXTS)
    shared = words(50, length // 3)
    texts += [words(60 + i, 20) + shared[draw.randint(0, 30) :] + words(90 + i, 20) for i in range(8)] + ["ab" * 500]
    raw = [(x or "").encode() for x in texts]
    times = Counter(b[i : i + length] for b in raw for i in range(len(b) - length + 1))
    rows = {r.doc_id: r for r in substrings.remove_repeats(documents(spark, texts), length).collect()}
    for k, b in enumerate(raw):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if times[b[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (rows[k].n_removed, rows[k].n_spans) == (int(gone.sum()), spans)
        assert bytes(rows[k].kept) == bytes(x for x, y in zip(b, gone) if not y)


def test_shards_have_equal_sizes_and_gapless_slots(spark):
    rows = spark.range(5000).select(F.col("id"), (F.col("id") % 50 + 1).alias("size"), F.xxhash64("id").alias("key"))
    placed = shards.shard_rows(rows, F.col("key"), F.col("size"), 8).collect()
    by_shard = [[r for r in placed if r.shard == k] for k in range(8)]
    sizes = [sum(r["size"] for r in x) for x in by_shard]
    assert max(sizes) - min(sizes) <= 100 and sum(sizes) == sum(k % 50 + 1 for k in range(5000))
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in by_shard)


def test_sharded_rows_keep_their_columns(spark):
    columns = "id long, key string, slice string, start string, row string, _key string, Slot string"
    rows = [(i, f"k{i}", "a", "b", None, f"x{i}", "old") for i in range(40)]
    found = shards.shard_rows(spark.createDataFrame(rows, columns), F.col("id") % 2, F.lit(1), 2, then=-F.col("id")).collect()
    assert {tuple(r)[:6] for r in found} == {r[:6] for r in rows}
    # Equal keys stand together, in the order of the second column.
    even = [r.id for r in sorted(found, key=lambda r: (r.shard, r.slot)) if r.id % 2 == 0]
    assert even == sorted(even, reverse=True)


def test_packing_holds_every_id_once(spark):
    content, texts = tokenizer_file("word_bpe_49k.json"), [*TEXTS, words(9, 4000), words(10, 1500)]
    codec = Encoder(content).tokenizer
    ids = [np.array([*codec.encode(x or "", add_special_tokens=False).ids, 2], "<u4") for x in texts]
    pieces = packing.pack_documents(documents(spark, texts), content).collect()
    for k, whole in enumerate(ids):
        own, at = sorted((r for r in pieces if r.doc_id == k), key=lambda r: r.start), 0
        for r in own:
            assert r.start == at and r.doc_tokens == len(whole)
            assert r.ids_crc32 == zlib.crc32(whole[at : at + r.length])
            at += r.length
        assert at == len(whole)
    sizes = Counter()
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sizes[r.sequence_id]
        sizes[r.sequence_id] += r.length
    assert sorted(sizes.values())[1:] == [4096] * (len(sizes) - 1)


def test_sequences_hold_related_documents_of_the_whole_corpus(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 40)
    content = tokenizer_file("word_bpe_49k.json")
    draw, known = random.Random(8), sorted(x for x in Encoder(content).tokenizer.get_vocab() if x.isascii() and x.isalpha() and len(x) > 4)
    draw.shuffle(known)
    common, *topics = (known[60 * k : 60 * k + 60] for k in range(41))
    texts = [" ".join(draw.choices(topics[k % 40], k=40) + draw.choices(common, k=20)) for k in range(800)]
    pieces = packing.pack_documents(documents(spark, texts), content, window=1024).collect()
    windows = {}
    for r in pieces:
        windows.setdefault(r.sequence_id, []).append(r.doc_id % 40)
    related = sum(max(Counter(x).values()) for x in windows.values())
    # Shards dealt without regard to content reach 0.2.
    assert related >= 0.4 * len(pieces)


def test_index_scores_are_bm25_with_every_shared_id():
    draw = np.random.default_rng(1)
    texts = [np.minimum(draw.geometric(0.1, draw.integers(1, 60)), 50).astype("<u2") for _ in range(60)]
    corpus = packing.Frequencies(5000, 30.0, draw.integers(60, 5000, 51))
    index = packing.LexicalIndex(texts, corpus)
    for seed in range(0, 60, 7):
        for k, text in enumerate(texts):
            score = 0.0
            for x in set(texts[seed].tolist()):
                n, times = corpus.holding[x], int((text == x).sum())
                score += np.log1p((5000 - n + 0.5) / (n + 0.5)) * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * len(text) / 30))
            assert index.scores(seed)[k] == pytest.approx(score)


def test_benchmark_items_are_found_in_edited_copies(spark):
    item = words(20, 40)
    edited = item.split()
    edited[7], edited[19] = "changed", "also changed"
    del edited[30]
    texts = [words(21, 50), f"{words(22, 30)} {item} {words(23, 30)}", f"{words(24, 10)} {' '.join(edited)}", None, "", item[: len(item) // 3]]
    benchmark = spark.createDataFrame([(1, item), (2, words(25, 30)), (3, None), (4, "a b"), (None, "x y z")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontaminate.find_items(documents(spark, texts), benchmark).collect()}
    assert set(found) == {(1, 1), (2, 1)} and found[1, 1] == 1 and 0.6 < found[2, 1] < 1


def test_copies_with_spread_changes_or_a_long_insertion_are_found(spark):
    short, long = words(30, 16), words(31, 40)
    changed = [w if k not in (2, 6, 10, 13) else "changed" for k, w in enumerate(short.split())]
    split = [*long.split()[:20], *words(32, 20).split(), *long.split()[20:]]
    texts = [f"{words(33 + k, 30)} {' '.join(x)} {words(43 + k, 30)}" for k, x in enumerate((changed, split))]
    benchmark = spark.createDataFrame([(1, short), (2, long)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontaminate.find_items(documents(spark, texts), benchmark).collect()}
    assert found == {(0, 1): 0.625, (1, 2): 0.75}


def test_alignment_matches_plain_smith_waterman():
    draw = random.Random(3)
    for _ in range(50):
        a, b = ([draw.randint(1, 4) for _ in range(draw.randint(1, 9))] for _ in range(2))
        row, best = [0] * (len(b) + 1), 0
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(max(0, row[j] + (2 if x == y else -1), row[j + 1] - 1, new[j] - 1))
            row, best = new, max(best, *new)
        assert decontaminate.align(np.array([a], np.uint64), np.array([b], np.uint64))[0] == best


def test_toxicity_learns_word_beginnings(spark):
    draw, texts, toxic = random.Random(4), [None, "", "?"], [0, 0, 0]
    for k in range(1200):
        text = words(k % 300, 40).split()
        if k % 6 == 0:  # made-up insults with many endings
            text[draw.randrange(40)] = "zork" + draw.choice("abcdefghij") + draw.choice("abcdefghij")
        texts.append(" ".join(text))
        toxic.append(int(k % 6 == 0))
    labels = spark.createDataFrame([*enumerate(toxic), (None, 1)], "doc_id long, toxic int")
    rows = toxicity.score_corpus(documents(spark, texts), labels).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == toxic[r.doc_id] for r in held) >= 0.97 * len(held)


def test_words_that_begin_alike_score_apart(spark):
    """The marked word and a harmless one share their first nine bytes; both are
    made up."""
    draw, texts, toxic = random.Random(8), [], []
    for k in range(900):
        marked = {0: "grumblenort", 1: "grumblesnack", 2: "grumblesnack"}.get(k % 6, "")
        body = words(5000 + k, 20).split()
        body.insert(draw.randrange(20), marked)
        texts.append(" ".join(body))
        toxic.append(int(k % 6 == 0))
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    rows = [r for r in toxicity.score_corpus(documents(spark, texts), labels).collect() if r.held_out]
    mean = [np.mean([r.score for r in rows if r.doc_id % 6 == k]) for k in (0, 1)]
    assert mean[0] > toxicity.REJECTED_FROM and mean[1] < toxicity.TOXIC_FROM / 2


def test_toxicity_of_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_corpus(documents(spark, []), labels).count() == 0
    assert {r.score for r in toxicity.score_corpus(documents(spark, ["a b", None]), labels).collect()} == {0.5}
