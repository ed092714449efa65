"""Passages that repeat with a period: "a b c a b c a b c" and the like, of any length.

A run is a stretch of words in which every word equals the one ``period`` words later, as long as that
holds, and at least twice the period long. Short periods are found by comparing the text with itself at
each lag. Longer ones are sought scale by scale, for periods from ``scale`` up to twice that: of every
``scale`` words, the part (a quarter of the scale) with the least hash is marked. As both periods of a run
have the same parts, two equal marks lie one period apart, and comparing words in both directions from
there gives the run.

Parts that themselves repeat with a period of at most half their length can't serve as marks: too many of
them would be equal. All scales before have already found the runs that these lie in. What only such parts
can show is a run whose halves lie in two of these runs that touch, and it is sought there. So nothing is
missed, and the work stays near the number of words whatever the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.llm.shared import slices
from roadstar.llm.toxicity import split_words

SHORTEST = 12
# Periods below this are found by comparing at each lag; a power of two, 8 at least.
FIRST_SCALE = 32
NO_MARK = np.uint64(2**64 - 1)
RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _once(runs: np.ndarray) -> np.ndarray:
    """Rows of (period, start, end) in order, each stretch with its smallest period."""
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2], runs[:, 1]))]
    runs = runs[(np.diff(runs[:, 1:], axis=0, prepend=-1) != 0).any(axis=1)]
    return runs[np.lexsort((runs[:, 1], runs[:, 0]))]


def _at_lag(words: np.ndarray, period: int, shortest: int) -> np.ndarray:
    """All runs of ``period`` that are ``shortest`` words long or longer."""
    same = np.flatnonzero(words[period:] == words[:-period])
    first = np.flatnonzero(np.diff(same, prepend=-2) != 1)
    length = np.diff(first, append=len(same))
    kept = length >= max(period, shortest - period)
    start = same[first[kept]]
    return np.column_stack((np.full(len(start), period), start, start + length[kept] + period))


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


def _equal_marks(parts: np.ndarray, runs: np.ndarray, scale: int) -> np.ndarray:
    """Rows (period, position) where two equal marks lie ``scale`` to ``2 * scale`` words apart."""
    size = scale // 4
    inner = runs[(runs[:, 0] <= size // 2) & (runs[:, 2] - runs[:, 1] >= size)]
    edges = np.zeros(len(parts) + 1, np.int64)
    np.add.at(edges, inner[:, 1], 1)
    np.add.at(edges, inner[:, 2] - size + 1, -1)
    place = np.uint64((1 << len(parts).bit_length()) - 1)
    values = np.where(np.cumsum(edges[:-1]) > 0, NO_MARK, parts & ~place | np.arange(len(parts), dtype=np.uint64))
    least = _window_minima(values, scale - size + 1)
    least = least[np.diff(least, prepend=NO_MARK) != 0]
    marks = np.unique((least[least != NO_MARK] & place).astype(np.int64))
    marks = marks[np.argsort(parts[marks], kind="stable")]
    names, found, step = parts[marks], [np.empty((0, 2), np.int64)], 1
    while step < len(marks):
        apart = marks[step:] - marks[:-step]
        near = (names[step:] == names[:-step]) & (apart < 2 * scale)
        if not near.any():
            break
        near &= apart >= scale
        found.append(np.column_stack((apart[near], marks[:-step][near])))
        step += 1
    return np.concatenate(found)


def _touching(words: np.ndarray, runs: np.ndarray, scale: int) -> np.ndarray:
    """The same rows for runs whose two halves lie in touching runs of one much shorter period."""
    inner, found = runs[(runs[:, 0] <= scale // 8) & (runs[:, 2] - runs[:, 1] >= scale)], [np.empty((0, 2), np.int64)]
    for i in np.flatnonzero((np.diff(inner[:, 0]) == 0) & (inner[1:, 1] <= inner[:-1, 2])).tolist():
        (period, start, end), (_, other, last) = inner[i].tolist(), inner[i + 1].tolist()
        turn = np.lib.stride_tricks.sliding_window_view(words[start:start + 2 * period - 1], period)
        equal = np.flatnonzero((turn == words[other:other + period]).all(axis=1))
        if len(equal):
            lags = np.arange(scale + (other - start - equal[0] - scale) % period, 2 * scale, period)
            begin = np.maximum(start, other - lags)
            fits = np.minimum(end, last - lags) - begin >= lags
            found.append(np.column_stack((lags[fits], begin[fits])))
    return np.concatenate(found)


def _agree(left: np.ndarray, right: np.ndarray) -> int:
    """How many words agree from the start on."""
    at, step, most = 0, 64, min(len(left), len(right))
    while at < most:
        differ = np.flatnonzero(left[at:min(at + step, most)] != right[at:min(at + step, most)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return most


def _extended(words: np.ndarray, parts: np.ndarray, seeds: np.ndarray, scale: int) -> np.ndarray:
    """The runs that the seeds (period, position) lie in."""
    size = scale // 4
    lag, at = seeds.T
    # A run has ``scale`` equal words at least, so that another part on one side of the seed agrees too.
    after, before = np.minimum(at + size, len(parts) - 1 - lag), np.maximum(at - size, 0)
    seeds = np.unique(seeds[(parts[after] == parts[after + lag]) | (parts[before] == parts[before + lag])], axis=0)
    found, known = [], (0, 0)
    for period, position in seeds.tolist():
        if (period, position) < known:
            continue
        end = position + _agree(words[position:], words[position + period:])
        start = position - _agree(words[:position][::-1], words[:position + period][::-1])
        known = (period, end)
        if end - start >= period:
            found.append((period, start, end + period))
    return np.array(found, np.int64).reshape(-1, 3)


def find_runs(words: np.ndarray, longest: int | None = None, first_scale: int = FIRST_SCALE, shortest: int = SHORTEST) -> np.ndarray:
    """Rows (period, start, end) of all runs of at least ``shortest`` words, from numbers that stand for words.

    ``longest`` bounds the length of a run, if the words belong to several texts.
    """
    longest = longest or len(words)
    found = [np.empty((0, 3), np.int64)]
    found += [_at_lag(words, period, first_scale // 4) for period in range(1, min(first_scale, longest // 2 + 1))]
    runs, scale, size = _once(np.concatenate(found)), first_scale, 1
    parts = _mixed(words.astype(np.uint64))
    while 2 * scale <= longest:
        while size < scale // 4:
            parts = _mixed(parts[:-size] * np.uint64(0x9E3779B97F4A7C15) + parts[size:])
            size *= 2
        seeds = np.concatenate((_equal_marks(parts, runs, scale), _touching(words, runs, scale)))
        runs = _once(np.concatenate((runs, _extended(words, parts, seeds, scale))))
        scale *= 2
    return runs[runs[:, 2] - runs[:, 1] >= shortest]


def _runs_of_texts(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, sizes = split_words(batch.column(1))
            # A number of its own ends each text, so that no run reaches into the next.
            ends = np.cumsum(sizes)
            codes = np.insert(words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64), ends, -1 - np.arange(len(sizes)))
            runs = find_runs(codes, int(sizes.max(initial=0)), shortest=shortest)
            runs = runs[np.lexsort((runs[:, 0], runs[:, 1]))]
            owner = np.searchsorted(ends + np.arange(len(ends)), runs[:, 1])
            period, start, end = runs[:, 0], runs[:, 1] - owner, runs[:, 2] - owner
            repeated = np.zeros(len(words) + 1, np.int64)
            np.add.at(repeated, start + period, 1)
            np.add.at(repeated, end, -1)
            kept = np.cumsum(repeated[:-1]) == 0
            left = np.concatenate(([0], np.cumsum(np.concatenate(([0], np.cumsum(kept)))[ends] - np.concatenate(([0], np.cumsum(kept)))[ends - sizes])))
            texts = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(left), words.filter(pa.array(kept))), pa.scalar(" ", pa.large_string()))
            spans = pa.StructArray.from_arrays([pa.array(start - (ends - sizes)[owner]), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
            offsets = np.searchsorted(owner, np.arange(len(sizes) + 1)).astype(np.int32)
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), spans), texts.cast(pa.string())], ["doc_id", "runs", "collapsed"])
    return run


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period in words, in order) and ``collapsed`` of every row.

    ``collapsed`` is the text with only the first period of each run, its words joined by one space. Words
    stand between ASCII white space and are compared exactly. Null and empty texts have no runs and collapse
    to an empty text; rows that repeat an id, or have none, are treated like others.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_runs_of_texts(shortest), RUNS)


def run_report(docs: DataFrame) -> DataFrame:
    """The number of runs of every document, its longest run, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("_most", longest)
    length, period = F.col("_most")["length"], -F.col("_most")["shorter"]
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_most")["before"]).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
