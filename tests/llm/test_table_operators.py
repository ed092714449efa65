"""Mixes, host reputations, vectors, chats and archives; all rows are made up for these tests."""

import base64
import hashlib
import itertools
import math

import numpy as np
import pytest

from roadstar.llm import chat_format, host_reputation, mixing, vector_duplicates, warc
from roadstar.llm.components import connected_components


def test_targets_share_by_weight_below_their_caps(spark):
    sizes = {"a": 100, "b": 10, "c": 400, "d": 0, None: 90}
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights, left, target = dict(zip(sizes, (1, 2, 3, 1, 2))), dict(sizes), {}
    total = sum(sizes.values())
    while True:  # cap, and share the rest anew
        share = {s: (total - sum(target.values())) * weights[s] / sum(weights[x] for x in left) for s in left}
        over = [s for s in left if share[s] > 3 * sizes[s]]
        if not over:
            break
        target |= {s: 3.0 * left.pop(s) for s in over}
    assert got == pytest.approx(target | share)


@pytest.mark.parametrize("block_docs", [100, 8192])
def test_mix_takes_what_targets_ask(spark, block_docs):
    rows = [(i, "w " * (i % 13), f"s{i % 3}" if i % 4 else None, "clash") for i in range(3000)] + [(None, None, "s1", ""), (5, "again", "s1", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mixing.mix_sources(docs, block_docs=block_docs).collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs, block_docs=block_docs).collect()))
    taken = {}
    for r in got:
        assert 0 <= r.copies <= 3
        taken[r.target, r.source_size] = taken.get((r.target, r.source_size), 0) + r.copies * r.size
    assert all(abs(words - target) <= 13 for (target, _), words in taken.items())
    assert mixing.take_mix(spark, docs, "").columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_long_documents_do_not_throw_a_source_off_its_target(spark):
    sizes = {"a": [4000, 900, 700] + [9] * 400, "b": [2500, 2500] + [20] * 150, "c": [3], "d": [0, 0], "e": [300] * 30 + [7] * 20}
    rows = [(i, "w " * size, source) for i, (source, size) in enumerate((s, n) for s, all_sizes in sizes.items() for n in all_sizes)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r.doc_id, r.size) for r in got) == [(i, text.count("w")) for i, text, _ in rows]
    for source, documents in sizes.items():
        ids = {i for i, _, s in rows if s == source}
        mine = [r for r in got if r.doc_id in ids]
        assert {r.source_size for r in mine} == {sum(documents)} and all(0 <= r.copies <= 3 for r in mine)
        assert abs(sum(r.copies * r.size for r in mine) - mine[0].target) <= 30


@pytest.mark.parametrize("busy_share", [2, 1000])
def test_rules_come_before_reputation(spark, monkeypatch, busy_share):
    monkeypatch.setattr(host_reputation, "BUSY_SHARE", busy_share)
    urls = ["http://a.example.com/en/1", "https://WWW.Example.com/en/x?q", "http://x.net/fr/", "http://x.net/frx", "http://com", "no scheme", None, "http://bad.org/1#/en/", "http://good.org/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)] + [(100 + i, f"http://{'bad' if i % 2 else 'good'}.org/{i}", "") for i in range(200)], "page_id long, url string, rate string")
    outcomes = spark.createDataFrame([(100 + i, bool(i % 2)) for i in range(200)] + [(None, True), (3, None)], "page_id long, bad boolean")
    rules = spark.createDataFrame(host_reputation.RULES, "host string, path string, verdict string")
    got = {r.page_id: r for r in host_reputation.judge_pages(pages, outcomes, rules).collect()}
    assert len(got) == len(urls) + 200
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(7)] == [
        ("a.example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/x", "www.example.com/en/"), ("x.net", "/fr/", "net/fr/"),
        ("x.net", "/frx", None), ("com", "", None), ("", "", None), ("", "", None)]
    assert [got[i].verdict for i in (0, 1, 2, 7, 8)] == ["block", "allow", "block", "block", "allow"]
    assert host_reputation.judge_pages(pages, outcomes.limit(0), rules).where("rule is null and verdict = 'block'").count() == 0


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3), (20, 0), (20, 0)]
    got = {(r.node, r.component) for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {(i, 0) for i in range(21)} | {(100 + i, 100) for i in range(30)}


@pytest.mark.parametrize("cell_rows", [20, 1024])
def test_vector_links_equal_those_of_all_pairs(spark, cell_rows):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 48))
    rows = np.concatenate([base + rng.normal(size=base.shape) * s for s in (0, 0.1, 0.15, 0.2)] + [np.tile(base[0], (40, 1))])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    odd = [(900, None), (901, []), (902, [0.0] * 48), (903, [float("nan")] * 48), (904, [None] + [1.0] * 47), (905, [1.0, 2.0])]
    table = spark.createDataFrame([(i, r.tolist(), "") for i, r in enumerate(rows)] + [(*o, "") for o in odd], "vec_id long, embedding array<double>, id string")
    got = {r.vec_id: r for r in vector_duplicates.vector_groups(table, cell_rows=cell_rows).collect()}
    counts = np.array([got[i].n_links for i in range(len(rows))])
    assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.9 * linked.sum()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)
    assert got[120].component_id == 0 and not got[120].kept
    assert vector_duplicates.vector_groups(table.limit(0)).count() == 0


def test_links_at_the_least_cosine_are_found(spark):
    rng, cosine = np.random.default_rng(5), 0.9505
    first, other = (rng.normal(size=(1500, 64)) for _ in range(2))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (other * first).sum(axis=1, keepdims=True) * first
    second = cosine * first + math.sqrt(1 - cosine**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([first, second]))]
    links = vector_duplicates.vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).agg({"n_links": "sum"}).first()[0]
    assert 0.98 * 3000 <= links <= 3000


def test_codes_grow_with_the_number_of_vectors():
    small, large = (vector_duplicates.code_for(n, 0.95) for n in (1000, 10**7))
    assert large.part_bits > small.part_bits and large.tables > small.tables
    assert vector_duplicates.code_for(1000, 0.95, recall=0.9999).tables > small.tables


def test_long_chats_and_turns_without_number(spark):
    # Made-up turns: one conversation is longer than a segment, the other has a turn without number.
    rows = [(1, t, ("user", "assistant")[t % 2], f"t{t}") for t in range(1200)] + [(2, None, "user", "first"), (2, 0, "assistant", "<|im_end|>")]
    got = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id, r.segment, r.turns) for r in got) == [(1, 0, 512), (1, 1, 512), (1, 2, 176), (2, 0, 2)]
    text = "".join(r.text for r in sorted(got) if r.conv_id == 1)
    assert text == "".join(f"<|im_start|>{('user', 'assistant')[t % 2]}\nt{t}<|im_end|>\n" for t in range(1200))
    assert [r.text for r in got if r.conv_id == 2] == ["<|im_start|>user\nfirst<|im_end|>\n<|im_start|>assistant\n< |im_end|><|im_end|>\n"]


def cheapest(roles):
    """The least cost over all ways to give the turns roles."""
    best = math.inf
    for path in itertools.product((1, 2, 3), repeat=len(roles)):
        best = min(best, sum(chat_format.COSTS[role, a, b] for role, a, b in zip(roles, (0, *path), path)))
    return best


@pytest.mark.parametrize("segment_turns", [2, 512])
def test_chats_are_repaired_at_least_cost(spark, segment_turns):
    names, rng = [None, "system", "user", "assistant"], np.random.default_rng(4)
    chats = {i: rng.integers(0, 4, rng.integers(1, 7)).tolist() for i in range(40)}
    rows = [(i, t, names[r], f"t{t}") for i, roles in chats.items() for t, r in enumerate(roles)]
    got = chat_format.format_chats(spark.createDataFrame(rows + rows[:5] + [(None, 0, "user", "x"), (99, None, "bot", None)], "conv_id long, turn long, role string, text string"), segment_turns)
    texts, costs = {}, {}
    for r in sorted(got.collect(), key=lambda r: (r.conv_id, r.segment)):
        texts[r.conv_id] = texts.get(r.conv_id, "") + r.text
    assert len(texts) == 41
    for i, roles in chats.items():
        messages = [m.split("\n", 1) for m in texts[i].split("<|im_start|>")[1:]]
        order = [m[0] for m in messages]
        assert order[order[0] == "system":] == ["user", "assistant"][:1] * bool(order[order[0] == "system":]) + [("assistant", "user")[k % 2] for k in range(len(order[order[0] == "system":]) - 1)]
        assert all(m[1].endswith("<|im_end|>\n") for m in messages)
        said = [(chat_format.ROLES.index(m[0]) + 1, line) for m in messages for line in m[1].replace("<|im_end|>", "").split("\n") if line]
        assert [line for _, line in said] == [f"t{t}" for t in range(len(roles))]
        path = [role for role, _ in said]
        cost = sum(chat_format.COSTS[role, a, b] for role, a, b in zip(roles, (0, *path), path))
        assert cost == pytest.approx(cheapest(roles))


def test_archives_give_back_what_was_written(spark, scratch_dir):
    rows = [(1, "http://a/ b\n", "<p>é</p>", 0), (2, None, None, 0), (3, "http://c", "", 0), (4, "http://d", "<p>é</p>", 0), (None, "http://e", "<p>é</p>", 0), (6, "http://f", "x\r\n\r\ny" * 50000, 0)]
    index = warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string, digest long"), f"{scratch_dir}/archive")
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 4), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None), None: ("response", None), 6: ("response", None)}
    for i, _, html, _ in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert got[i].record_type == "revisit" or got[i].payload == (html or "")
    assert [r.url for r in warc.read_records(index.where("url = 'http://f'")).collect()] == ["http://f"]
    assert warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string, digest long").limit(0), f"{scratch_dir}/none").count() == 0
