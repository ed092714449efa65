"""Runs of repeated words against a search over all periods, on words made up for these tests."""

import hashlib

import numpy as np
import pytest

from roadstar.llm.periodic_runs import find_runs, periodic_runs, run_report


def all_runs(words, shortest=12):
    """Brute force: every period, every maximal stretch, each with its smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end - start + period >= shortest:
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def texts():
    rng = np.random.default_rng(0)
    fibonacci = ["0", "01"]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    for _ in range(60):
        part = rng.integers(0, 9, rng.integers(3, 70)).tolist()
        pair = (rng.integers(0, 2, rng.integers(1, 4)).tolist() * 60)[:rng.integers(10, 60)]
        yield from (rng.integers(0, 2, 200).tolist(), part * 2 + [8, 9] + part * 3, pair * 4, ([0] * 50 + [1]) * 3, [0] * int(rng.integers(1, 99)))
    yield [*map(int, fibonacci[-1])]


@pytest.mark.parametrize("first_scale", [8, 32])
def test_runs_equal_those_of_all_periods(first_scale):
    for words in texts():
        got = sorted((start, end - start, period) for period, start, end in find_runs(np.array(words), first_scale=first_scale).tolist())
        assert got == all_runs(words), words


def test_reports_of_odd_documents(spark):
    long = " ".join(f"w{i % 700}" for i in range(3000))
    rows = [(1, "a b c " * 5 + "end"), (2, None), (3, ""), (3, " \t"), (None, "x " * 12), (5, "x " * 11), (6, long), (7, "a b " * 12)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, runs string")
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    assert got == [(1, [(0, 15, 3)], "a b c end"), (2, [], ""), (3, [], ""), (3, [], ""), (None, [(0, 12, 1)], "x"), (5, [], " ".join("x" * 11)),
                   (6, [(0, 3000, 700)], " ".join(f"w{i}" for i in range(700))), (7, [(0, 12, 1)], "a b")]
    report = {r.doc_id: r for r in run_report(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(report[6])[1:] == (1, 0, 3000, 700, 4285, sha("0,3000,700\n"), sha(got[6][2]))
    assert tuple(report[2])[1:] == (0, None, None, None, None, sha(""), sha(""))
    assert run_report(docs.limit(0)).count() == 0
