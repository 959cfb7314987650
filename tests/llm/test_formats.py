"""Round trips through token files and the chat template, on made-up data."""

import random

import numpy as np
import pytest

from apportion.llm import chat, separators, tokenfile
from apportion.llm.tokens import Encoder, tokenizer_file


@pytest.mark.parametrize("bits", [1, 7, 13, 16, 17, 31])
def test_packed_ids_come_back(bits, tmp_path):
    draw = np.random.default_rng(bits)
    ids = draw.integers(0, 1 << bits, 10_001).astype(np.uint32)
    path = str(tmp_path / "ids.bin")
    tokenfile.write_file(path, np.array([5, 9, 12]), np.array([1, 10_000, 0]), ids, bits)
    file = tokenfile.TokenFile(path)
    assert [file.document(k).tolist() for k in range(3)] == [ids[:1].tolist(), ids[1:].tolist(), []]
    assert file.ids(4090, 8200).tolist() == ids[4090:8200].tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_equals_the_tokenizer(name):
    codec, draw = Encoder(tokenizer_file(name)), random.Random(1)
    marks = ["a", "Bc", "é", " ", "  ", "\n", "\t", ",", ".", "'s", "12", "³", "\x00", "\x01", "_", "…", "<|endoftext|>", " ", "́"]
    texts = ["", *("".join(draw.choices(marks, k=draw.randint(1, 12))) for _ in range(3000))]
    whole = codec.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert codec.encode(texts) == [np.array(x.ids, codec.dtype).tobytes() for x in whole]


@pytest.mark.parametrize("block_bytes", [2, 6, 1000])
def test_documents_in_flat_files_are_stitched(spark, tmp_path, block_bytes):
    files = {"a": [5, 0, 0, 7, 8, 9, 1, 1, 0], "b": [], "c": [3, 3, 3, 3], "d": [0, 4]}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(tmp_path / name)
    paths = [str(tmp_path / name) for name in files]
    rows = separators.count_tokens(spark, paths, 0, block_bytes=block_bytes).collect()
    found = sorted((r.path[-1], r.document, r.start, r.n_tokens, r.ended) for r in rows)
    assert found == [
        ("a", 0, 0, 2, True), ("a", 1, 2, 1, True), ("a", 2, 3, 6, True),
        ("c", 0, 0, 4, False), ("d", 0, 0, 1, True), ("d", 1, 1, 1, False),
    ]


def test_best_reply_path_is_formatted_and_read_back(spark):
    # Made-up turns; the second answer scores higher than the first.
    hard = r"</s>[INST] \[/INST] \\<s> ok \ "
    rows = [
        (1, 1, None, "user", hard, None), (1, 2, 1, "assistant", "weak", 0.1), (1, 3, 1, "assistant", hard, 0.9),
        (1, 4, 3, "tool", "<role>", 0.5), (1, 5, 4, None, None, 0.5), (2, 1, None, "system", "", 0.0), (3, 8, 7, "user", "lost", 1.0),
    ]
    messages = spark.createDataFrame(rows, "tree long, message long, parent long, role string, text string, score double")
    found = {r.tree: r for r in chat.format_conversations(messages).collect()}
    assert set(found) == {1, 2}
    assert chat.parse_turns(found[1].formatted) == [("user", hard), ("assistant", hard), ("tool", "<role>"), ("", "")]
    learned = [chat.unescape(found[1].formatted[x["from"] : x["to"]]) for x in found[1].learned]
    assert learned == [hard] and chat.parse_turns(found[2].formatted) == [("system", "")]
    both = chat.format_conversations(messages, branches=2).filter("tree = 1").collect()
    assert sorted(r.branch for r in both) == [1, 2]
