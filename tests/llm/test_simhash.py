import numpy as np
import pytest
import xxhash

from roadstar.llm.simhash import covering_masks, fingerprint, keep_one_of_each_group, simhash_groups

SCHEMA = "doc_id long, text string, bits string, component_id string"


def plain_fingerprint(text):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def components(ids, bits, most):
    """Brute force: the smallest id reachable over all pairs."""
    label = dict(zip(ids, ids))
    while True:
        new = {i: min(label[j] for j, b in zip(ids, bits) if (a ^ b).bit_count() <= most) for i, a in zip(ids, bits)}
        if new == label:
            return label
        label = new


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "a b c", "A b\tc\n d  e", "x y z w " * 40])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert fingerprint(text) == plain_fingerprint(text)


def test_every_close_pair_meets_under_a_mask():
    masks, rng = covering_masks(4), np.random.default_rng(1)
    for _ in range(2000):
        differing = sum(1 << int(i) for i in rng.choice(64, 4, replace=False))
        assert any(mask & differing == 0 for mask in masks)


@pytest.mark.parametrize("cell_rows", [3, 2048])
def test_groups_equal_those_of_all_pairs(spark, cell_rows):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(50)]
    texts = [None, "", "alone", "alone"]
    for _ in range(12):
        base = list(rng.choice(words, 500))
        for _ in range(6):
            copy = base.copy()
            copy[int(rng.integers(500))] = "changed"
            texts.append(" ".join(copy))
    rows = [(i * 3 + 7, text, "clash", "clash") for i, text in enumerate(texts)]
    got = {r.doc_id: r for r in simhash_groups(spark.createDataFrame(rows, SCHEMA), cell_rows=cell_rows).collect()}
    bits = [plain_fingerprint(r[1]) for r in rows]
    assert {i: r.component_id for i, r in got.items()} == components([r[0] for r in rows], bits, 4)
    assert [got[r[0]].fingerprint for r in rows] == [f"{b:016x}" for b in bits]
    assert len({r.component_id for r in got.values()}) < len(rows) - 20


def test_rows_without_id_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "same text here now", "", ""), (4, "same text here now", "", ""), (None, "other", "", "")], SCHEMA)
    assert sorted(str(r.component_id) for r in simhash_groups(rows).collect()) == ["4", "4", "None"]
    assert simhash_groups(rows.limit(0)).count() == 0
    assert keep_one_of_each_group(spark, rows, "").count() == 3
