"""Aligning the tokens of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both libraries say which part of the text a token comes from: tokenizers in characters, sentencepiece in
bytes. Where a text is plain ASCII these spans are the tokens' ends. They are too coarse where a token
holds only some bytes of a character; there the ends follow from the bytes that the tokens stand for.

Neither tokenizer joins what stands on both sides of a single space, so that texts are cut there and each
distinct piece is aligned once in a worker. How often two tokens are linked anywhere is counted over all
texts; the counts lie in a table on shared storage, from which tasks look up those of their texts.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadstar.llm.shared import file_system, shared_folder, slices, stored, table
from roadstar.llm.token_counts import BETWEEN, byte_symbols
from roadstar.llm.words import WordTable, kept_table, positions

PIECES_AT_ONCE = 500
# A link's code is the first id times this, plus the second.
SECOND_IDS = 1 << 20
# Bits of a link's code: first ids are below 2 ** 20 too.
TEXT_SHIFT = 40
# Counts that a task holds at a time, 17 bytes each.
COUNTS_AT_ONCE = 8_000_000
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<int>"


@dataclass
class Tokens:
    """The tokens of pieces of text that lie in a row: their ids, and where each ends in bytes."""

    ids: np.ndarray
    ends: np.ndarray


class TokenPair:
    """Two tokenizers: a byte-level one of the tokenizers library, and a sentencepiece model with byte fallback."""

    def __init__(self, first: str, second: str):
        self.first, self.second = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self.first.encode_special_tokens = True
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        vocabulary = self.first.get_vocab(with_added_tokens=False)
        self.first_bytes = {i: bytes(byte_of[c] for c in token if c in byte_of) for token, i in vocabulary.items()}
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = {i: bytes([int(name[3:5], 16)]) if self.second.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)}

    def encode(self, text: str) -> tuple[Tokens, Tokens] | None:
        """The tokens of both for a space and ``text``, or nothing if their bytes aren't these."""
        data, sides = b" " + text.encode(), []
        first = self.first.encode(" " + text, add_special_tokens=False)
        for ids, ends, known in ((first.ids, [end for _, end in first.offsets], self.first_bytes),
                                 (*self._second_spans(text), self.second_bytes)):
            made = [known[i] for i in ids]
            if b"".join(made) != data:
                return None
            sides.append(Tokens(np.array(ids, np.int64), np.array(ends, np.int64) if len(data) == len(text) + 1 else np.cumsum([*map(len, made)])))
        return tuple(sides)

    def _second_spans(self, text: str) -> tuple[list[int], list[int]]:
        found = self.second.encode(text, return_type="proto").pieces
        return [token.id for token in found], [token.end + 1 for token in found]


@dataclass
class Aligned:
    """For each piece: its groups as text, and its numbers of tokens, groups and links, which are 0 if a tokenizer changes it; ``links`` stand in a row for all."""

    groups: pa.Array
    sizes: np.ndarray
    links: np.ndarray


def _joined(parts: pa.Array, ends: np.ndarray) -> pa.Array:
    """The texts of ``parts`` up to each end, without anything between them."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(np.concatenate(([0], ends))), parts), pa.scalar("", parts.type))


def align(pair: TokenPair, pieces: list[str]) -> list[Aligned]:
    """Align pieces that single spaces join to a text."""
    encoded = pair.encode(" ".join(pieces))
    if not encoded and len(pieces) > 1:  # find the pieces that a tokenizer changes
        middle = len(pieces) // 2
        return align(pair, pieces[:middle]) + align(pair, pieces[middle:])
    if not encoded:
        return [Aligned(pa.array([""], pa.large_string()), np.zeros((1, 4), np.int64), np.empty(0, np.int64))]
    a, b = encoded
    stops = np.cumsum([len(piece.encode()) + 1 for piece in pieces])
    common = np.intersect1d(a.ends, b.ends, assume_unique=True)
    low = np.searchsorted(b.ends, np.concatenate(([0], a.ends[:-1])), "right")
    many = np.searchsorted(b.ends, a.ends) + 1 - low
    links = np.repeat(a.ids, many) * SECOND_IDS + b.ids[positions(low, many)]
    until = lambda ends: np.searchsorted(ends, stops, "right")
    sizes = np.column_stack((until(a.ends), until(b.ends), until(common), np.concatenate(([0], np.cumsum(many)))[until(a.ends)]))

    group_a, group_b = np.searchsorted(common, a.ends), np.searchsorted(common, b.ends)
    order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
    marks = np.where(np.concatenate((common[group_a] == a.ends, common[group_b] == b.ends)), np.repeat(["|", ";"], [len(a.ids), len(b.ids)]), ",")
    text = pc.binary_join_element_wise(pa.array(np.concatenate((a.ids, b.ids))).cast(pa.large_string()), pa.array(marks, pa.large_string()), pa.scalar("", pa.large_string()))
    groups = _joined(text.take(pa.array(order)), sizes[:, 0] + sizes[:, 1])
    return [Aligned(groups, np.diff(sizes, axis=0, prepend=0), links)]


class AlignedPieces(WordTable):
    """Rows (numbers of tokens, groups and links; first link) of pieces of text, with their groups and links."""

    def __init__(self, first: str, second: str):
        super().__init__(self._align)
        self.pair, self.groups, self.links = TokenPair(first, second), pa.array([], pa.large_string()), np.empty(0, np.int64)

    def keep(self, places: np.ndarray) -> None:
        super().keep(places)
        many = self.rows[:, 3]
        self.groups, self.links = self.groups.take(pa.array(places)), self.links[positions(self.rows[:, 4], many)]
        self.rows[:, 4] = np.cumsum(many) - many

    def _align(self, pieces: list[str]) -> np.ndarray:
        # Plain pieces are joined with plain ones; those that begin or end with white space stand alone.
        kind = [2 + i if piece[0].isspace() or piece[-1].isspace() else 1 - piece.isascii() for i, piece in enumerate(pieces)]
        order = np.argsort(np.array(kind, np.int64), kind="stable")
        made = [Aligned(pa.array([], pa.large_string()), np.empty((0, 4), np.int64), np.empty(0, np.int64))]
        for _, alike in itertools.groupby(order.tolist(), key=kind.__getitem__):
            for some in itertools.batched(alike, PIECES_AT_ONCE):
                made += align(self.pair, [pieces[i] for i in some])
        sizes, place = np.concatenate([m.sizes for m in made]), np.argsort(order)
        rows = np.column_stack((sizes, len(self.links) + np.cumsum(sizes[:, 3]) - sizes[:, 3]))[place]
        self.groups = pa.concat_arrays([self.groups, pa.concat_arrays([m.groups for m in made]).take(pa.array(place))])
        self.links = np.concatenate((self.links, *(m.links for m in made)))
        return rows

    def of_texts(self, texts: pa.Array) -> list[pa.Array]:
        """The columns of ``ALIGNED`` after the first, for texts that may be null."""
        split = [BETWEEN.split(text) if text else [] for text in texts.to_pylist()]
        sizes = np.array([*map(len, split)], np.int64)
        at, owner = self.places(pa.array([*itertools.chain.from_iterable(split)], pa.large_string())), np.repeat(np.arange(len(texts)), sizes)
        changed = np.bincount(owner, self.rows[at, 0] == 0, len(texts)) > 0
        at, owner = at[~changed[owner]], owner[~changed[owner]]
        rows = self.rows[at]
        totals = [np.bincount(owner, rows[:, i], len(texts)).astype(np.int64) for i in range(4)]
        groups = _joined(self.groups.take(pa.array(at)), np.cumsum(np.where(changed, 0, sizes)))
        # Each link once for each text, with its number of times.
        coded, times = np.unique((np.repeat(owner, rows[:, 3]) << TEXT_SHIFT) + self.links[positions(rows[:, 4], rows[:, 3])], return_counts=True)
        offsets = pa.array(np.searchsorted(coded, np.arange(len(texts) + 1) << TEXT_SHIFT).astype(np.int32))
        return [*map(pa.array, totals), pc.utf8_slice_codeunits(groups, 0, -1).cast(pa.string()),
                pa.ListArray.from_arrays(offsets, pa.array(coded & (1 << TEXT_SHIFT) - 1)), pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))]


def align_tokens(docs: DataFrame, first: str, second: str) -> DataFrame:
    """How the tokens of two tokenizers cover every text of ``docs``, with a space before it.

    Returns ``doc_id``; the numbers of tokens of both, of groups (stretches between bytes where tokens of
    both end) and of links (pairs of tokens that share bytes); ``groups`` as text, like ``a1,a2|b1;a3|b2,b3``;
    and the distinct ``links``, coded as ``first id * SECOND_IDS + second id``, with the ``times`` of each.

    ``first`` is a byte-level file of the tokenizers library and ``second`` a sentencepiece model, both where
    every executor can read them. Special strings are plain text. Texts that are null or empty, or that a
    tokenizer changes, have no tokens. Rows that repeat an id, or have none, are treated like others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept_table(("token alignment", first, second), lambda: AlignedPieces(first, second))
        for batch in slices(batches):
            yield pa.record_batch([batch.column(0), *known.of_texts(batch.column(1))],
                                  ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link``, ``docs`` (how many texts hold it) and ``best`` (no link of its first id is held by more)."""
    counts = stored(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("docs")), "link-counts")
    first = F.floor(F.col("link") / SECOND_IDS)
    most = counts.groupBy(first.alias("_first")).agg(F.max("docs").alias("_most"))
    return counts.join(most, first == F.col("_first")).select("link", "docs", (F.col("docs") == F.col("_most")).alias("best"))


@functools.lru_cache(maxsize=1)
def _part(path: str, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links in order, their counts, and whether each is a best one, of one part of a stored table."""
    system, inner = file_system(f"{path}/part={part}")
    rows = pq.read_table(inner, filesystem=system, partitioning=None).sort_by("link")
    return tuple(rows.column(c).to_numpy() for c in ("link", "docs", "best"))


def with_link_counts(aligned: DataFrame, counts: DataFrame, counts_at_once: int = COUNTS_AT_ONCE) -> DataFrame:
    """Add ``n_best`` (links whose count is the highest of their first id) and ``count_sum`` (over all links) to each row."""
    path = shared_folder(aligned.sparkSession, "best-links")
    counts = stored(counts, "counts")
    parts = counts.count() // counts_at_once + 1
    dealt = counts.withColumn("part", F.pmod(F.xxhash64("link"), F.lit(parts)))
    dealt.repartition("part").write.partitionBy("part").parquet(path)
    filled = sorted(r.part for r in dealt.select("part").distinct().collect())
    columns = [c for c in aligned.columns if c not in ("links", "times")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, times = batch.column("links"), batch.column("times").flatten().to_numpy()
            codes, ends = links.flatten().to_numpy(), np.concatenate(([0], np.cumsum(links.value_lengths().to_numpy())))
            best, total = np.zeros(len(codes) + 1, np.int64), np.zeros(len(codes) + 1, np.int64)
            for part in filled:
                known, docs, highest = _part(path, part)
                at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                here = known[at] == codes
                best[1:] += here * highest[at] * times
                total[1:] += here * docs[at] * times
            sums = [pa.array(np.diff(np.cumsum(x)[ends])) for x in (best, total)]
            yield pa.record_batch([*(batch.column(c) for c in columns), *sums], [*columns, "n_best", "count_sum"])

    schema = aligned.select(*columns).schema.add("n_best", "long").add("count_sum", "long")
    return aligned.mapInArrow(run, schema)


def aligned_corpus(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public tokenizers match in every document, with a digest of the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    kept = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    return with_link_counts(kept, link_counts(kept)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
