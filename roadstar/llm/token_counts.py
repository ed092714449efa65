"""Counting the tokens of texts by merging symbols in numpy arrays.

Byte-level pair encoding starts from the bytes of a pre-token and joins the pair of neighbours that was
learned first, again and again. Here all new pre-tokens stand in one ragged array: each round looks up
the rank of every pair, finds the lowest of each pre-token, and joins those pairs in all pre-tokens at
once. The symbols that are left when nothing can be joined are the tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.shared import slices, table
from roadstar.llm.words import WordTable, kept_table

LIMIT = 512
# The split pattern of byte-level tokenizers that names no other.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Spaces between two characters that aren't white space: no pre-token reaches over them.
BETWEEN = regex.compile(r"(?<=\S) (?=\S)")
WHITE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
NO_PAIR = np.int64(1 << 40)


def byte_symbols() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte: itself where it is visible, else the next unused from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class TokenCounts(WordTable):
    """How many tokens each piece of text has; special strings count as one token each."""

    def __init__(self, path: str):
        super().__init__(self._count)
        with open(path, encoding="utf-8") as file:
            made = json.load(file)
        vocabulary = made["model"]["vocab"]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in made["model"]["merges"]]
        self.size = max(vocabulary.values()) + 1
        self.symbols = np.array([vocabulary[c] for c in byte_symbols()], np.int64)
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.joined = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        special = [t["content"] for t in made["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def merged(self, pieces: list[bytes]) -> np.ndarray:
        """The number of tokens of each pre-token."""
        lengths = np.array([*map(len, pieces)], np.int64)
        counts = np.zeros(len(pieces), np.int64)
        symbols = self.symbols[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        while len(symbols):
            rank = np.full(len(symbols), NO_PAIR)
            rank[:-1] = np.where(owner[1:] == owner[:-1], self._rank(symbols[:-1], symbols[1:]), NO_PAIR)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(owner))
            least = np.minimum.reduceat(rank, starts)
            done = least == NO_PAIR
            counts[owner[starts[done]]] = sizes[done]
            joins = (rank == np.repeat(least, sizes)) & (rank < NO_PAIR)
            at = np.flatnonzero(joins)
            # Equal pairs that overlap, as in "aaa", are joined from the left.
            run = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            symbols[at] = self.joined[rank[at]]
            keep = np.repeat(~done, sizes)
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def _count(self, words: list[str]) -> np.ndarray:
        pieces: list[bytes] = []
        sizes, extra = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for i, word in enumerate(words):
            parts = [word]
            if self.special and self.special.search(word):
                parts = self.special.split(word)
                extra[i] = len(parts) - 1
            found = [piece.encode() for part in parts for piece in PATTERN.findall(part)]
            sizes[i] = len(found)
            pieces += found
        total = np.concatenate(([0], np.cumsum(self.merged(pieces))))
        ends = np.cumsum(sizes)
        return total[ends] - total[ends - sizes] + extra

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; ``texts`` has no nulls."""
        parts = pc.split_pattern(texts, " ")
        uneven = pc.match_substring_regex(texts, f"{WHITE} | {WHITE}|^ | $").to_numpy(zero_copy_only=False)
        words, owner = parts.flatten(), pc.list_parent_indices(parts).to_numpy()
        if uneven.any():
            split = [BETWEEN.split(text) for text in texts.filter(pa.array(uneven)).to_pylist()]
            regular = ~uneven[owner]
            words = pa.concat_arrays([words.filter(pa.array(regular)), pa.array([w for ws in split for w in ws], words.type)])
            owner = np.concatenate((owner[regular], np.repeat(np.flatnonzero(uneven), [*map(len, split)])))
        later = pa.array(np.diff(owner, prepend=-1) == 0)
        spaced = pc.binary_join_element_wise(pc.if_else(later, pa.scalar(" ", words.type), pa.scalar("", words.type)), words, pa.scalar("", words.type))
        return np.bincount(owner, self(spaced), len(texts)).astype(np.int64)


def _count_tokens(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept_table(("token counts", path), lambda: TokenCounts(path))
        for batch in slices(batches):
            texts = batch.column(1).cast(pa.large_string())
            yield pa.record_batch([batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(known.of_texts(texts))], ["doc_id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row; null texts count as empty.

    ``tokenizer`` is the JSON file of a byte-level pair encoding without normalizer.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(_count_tokens(tokenizer), "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def counted_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The tokens of every document."""
    return count_tokens(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
