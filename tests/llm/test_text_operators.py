"""Scores, leaks and token counts against plain versions, on small texts made up for these tests."""

import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadstar.llm import decontamination, token_counts, token_files, toxicity

SCHEMA = "doc_id long, text string, id string, score string, copy string"
WORDS = [a + b for a in ("ba", "ko", "mi", "ru", "te") for b in ("lan", "dor", "vex", "sum", "pil")]


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in rows], SCHEMA)


def test_joint_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    odds, change, expected = rng.normal(size=6), rng.normal(size=(2, 2)), np.zeros((2, 2, 5))
    for labels in itertools.product((0, 1), repeat=6):
        weight = np.exp(sum(odds * labels) + sum(change[a, b] for a, b in itertools.pairwise(labels)))
        for t, (a, b) in enumerate(itertools.pairwise(labels)):
            expected[a, b, t] += weight
    ahead, behind = toxicity.passes(odds, np.array([0]), change)
    assert np.allclose(toxicity.joint_marginals(odds, ahead, behind, change), expected / expected.sum(axis=(0, 1)))


@pytest.mark.parametrize("lengths", [[5], [1, 4, 2], [3, 3, 3, 1]])
def test_marginals_equal_the_sum_over_all_labellings(lengths):
    rng = np.random.default_rng(0)
    odds, change = rng.normal(size=sum(lengths)), rng.normal(size=(2, 2))
    expected, at = [], 0
    for n in lengths:
        total, toxic = 0.0, np.zeros(n)
        for labels in itertools.product((0, 1), repeat=n):
            weight = np.exp(sum(odds[at:at + n] * labels) + sum(change[a, b] for a, b in zip(labels, labels[1:])))
            total, toxic = total + weight, toxic + weight * np.array(labels)
        expected += list(toxic / total)
        at += n
    starts = np.cumsum(lengths) - lengths
    for steps in (None, 1, 2, 7):
        assert np.allclose(toxicity.marginals(odds, starts, change, steps), expected)


def test_toxic_texts_are_told_apart_on_texts_not_seen(spark):
    rng = np.random.default_rng(5)
    text = lambda toxic: " ".join(np.where(rng.random(40) < 0.15 * toxic, rng.choice(["grobian", "lumpazi"], 40), rng.choice(WORDS, 40)))
    model = toxicity.fit([text(i % 4 == 0) for i in range(400)], [int(i % 4 == 0) for i in range(400)], 0.25)
    rows = [(i, text(i % 2)) for i in range(60)] + [(100, None), (101, ""), (102, "x " * 30000), (None, "Grobian!")]
    got = {r.doc_id: r for r in toxicity.tag_toxicity(docs(spark, rows), model).collect()}
    assert all((got[i].score >= 0.3) == bool(i % 2 and ("grobian" in t or "lumpazi" in t)) for i, t in rows[:60])
    assert got[100].score == got[101].score < 0.3 and got[101].spans == []
    for i, t in rows[:60]:
        assert all(set(t[s.start:s.end].split()) <= {"grobian", "lumpazi"} for s in got[i].spans)


def test_without_both_labels_the_score_is_their_share():
    assert toxicity.fit([], [], 0.0).weights == {}


def test_reworded_questions_are_found_and_inconsistent_ones_are_not(spark):
    item = "On monday Anna buys 12 apples for 3 euro each, then Anna gives 12 of them to the old baker next door"
    copy = item.replace("Anna", "Peter").replace("12", "40").replace("3", "7")
    broken = "On monday Anna buys 12 apples for 3 euro each, then Bert gives 9 of them to the old baker next door"
    filler = " ".join(WORDS)
    rows = [(1, f"{filler} {item} {filler}"), (2, f"{filler}. {copy.upper().replace('PETER', 'Peter')} {filler}"), (3, f"{filler} {broken} {filler}"), (4, filler), (5, None), (6, ""), (None, item), (1, item)]
    benchmark = spark.createDataFrame([(10, item), (10, item), (11, None), (12, "too short"), (None, filler)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.reworded for r in decontamination.find_leaks(docs(spark, rows), benchmark).collect()}
    assert got == {(1, 10): False, (2, 10): True}
    assert decontamination.find_leaks(docs(spark, rows), benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(docs(spark, rows).limit(0), benchmark).count() == 0


TEXTS = st.text(st.sampled_from("aab cé.,'  \n\t\x1c ́İ1日<|endoftext|>sS"), max_size=60)
ODD = ["", " ", "aaa aaaa", "it's  I'll", "x<|endoftext|> y  <|endoftext|>", "a  b \x85 c", "DE!! x,y (z) 12.5|", "İx ΑΣ"]


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_tokens_equal_the_library(texts):
    texts += ODD
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "byte_bpe_50k.json")
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert token_counts.TokenCounts(path).of_texts(pa.array(texts, pa.large_string())).tolist() == expected
    path = os.path.join(folder, "word_bpe_49k.json")
    ids, counts = token_files.TokenIds(path).of_texts(pa.array(texts), 2)
    assert np.split(ids, np.cumsum(counts))[:-1].__repr__() == [np.array([*e.ids, 2], np.uint32) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)].__repr__()


@given(st.lists(st.sampled_from([0, 1, 255, 256, 65535, 65536, 2**24, 2**32 - 1])))
def test_numbers_survive_packing(numbers):
    control, data = token_files.pack(np.array(numbers, np.uint32))
    assert token_files.unpack(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), len(numbers)).tolist() == numbers


def test_token_files_hold_all_documents_in_order(spark, scratch_dir):
    path = token_files.default_tokenizer()
    rows = [(i * 7 % 50, f"text {i} " * (i % 5)) for i in range(50)] + [(60, None), (61, "again"), (61, "again"), (None, "left out")]
    got = token_files.read_tokens(token_files.write_tokens(docs(spark, rows), path, f"{scratch_dir}/tokens")).orderBy("start").collect()
    encode = Tokenizer.from_file(path).encode
    start = 0
    for (doc_id, text), row in zip(sorted((i, t or "") for i, t in rows if i is not None), got, strict=True):
        ids = np.array([*encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_tokens(token_files.write_tokens(docs(spark, rows).limit(0), path, f"{scratch_dir}/none")).count() == 0
