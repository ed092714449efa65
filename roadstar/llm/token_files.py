"""Writing documents as token ids, in files that numpy decodes without a loop.

A file is a sequence of blocks. Each block ranks its token ids by frequency, so that common ones get
small numbers, and stores a number in as few bytes as it needs. The lengths stand apart from the data,
two bits each, four to a control byte: looking up control bytes in a table gives all lengths at once,
and their running sum says where each number begins.

A block holds, all little-endian: document, token and rank counts (3 x uint32), the ranked ids
(uint32), the documents' ids (int64) and token counts (uint32), the control bytes, and the data bytes.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadstar.llm.files import make_folder, new_file, open_file
from roadstar.llm.shared import shared_folder, slices, stored, table
from roadstar.llm.toxicity import split_words
from roadstar.llm.words import WordTable, kept_table, positions

END_ID = 2
BLOCK_TOKENS = 2_000_000
# Byte lengths of the four numbers that a control byte describes.
LENGTHS = np.array([[(control >> 2 * i & 3) + 1 for i in range(4)] for control in range(256)], np.uint8)
WORDS_AT_ONCE = 1000
# Words whose ids a Python worker keeps, about 200 bytes each.
KNOWN_WORDS = 800_000
MARKS = ".,;:!?|"
INDEX = "part int, block int, path string, offset long, length long, tokens long"


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    wide = np.pad(numbers.astype("<u4"), (0, -len(numbers) % 4))
    extra = (wide > 0xFF).astype(np.uint8) + (wide > 0xFFFF) + (wide > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    kept = np.arange(4) <= extra[:len(numbers), None]
    return control.tobytes(), wide[:len(numbers)].view(np.uint8).reshape(-1, 4)[kept].tobytes()


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack`` has written."""
    lengths = LENGTHS[control].ravel()[:count]
    begins = np.cumsum(lengths, dtype=np.int64) - lengths
    data = np.pad(data, (0, 3))
    out = data[begins].astype(np.uint32)
    for i in range(1, int(lengths.max(initial=1))):
        longer = np.flatnonzero(lengths > i)
        out[longer] |= data[begins[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return out


def write_block(ids: np.ndarray, docs: np.ndarray, counts: np.ndarray) -> bytes:
    often = np.bincount(ids)
    ranked = np.argsort(-often, kind="stable")[:np.count_nonzero(often)]
    rank = np.empty(len(often), np.uint32)
    rank[ranked] = np.arange(len(ranked))
    head = np.array([len(docs), len(ids), len(ranked)], "<u4")
    return b"".join((head.tobytes(), ranked.astype("<u4").tobytes(), docs.astype("<i8").tobytes(), counts.astype("<u4").tobytes(), *pack(rank[ids])))


def read_block(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids, document ids and token counts of a block."""
    docs, tokens, ranked = np.frombuffer(block, "<u4", 3).tolist()
    at = 12
    parts = []
    for kind, count in (("<u4", ranked), ("<i8", docs), ("<u4", docs), ("u1", -(-tokens // 4))):
        parts.append(np.frombuffer(block, kind, count, at))
        at += parts[-1].nbytes
    ids, names, counts, control = parts
    return ids[unpack(control, np.frombuffer(block, np.uint8, offset=at), tokens)], names, counts


class TokenIds(WordTable):
    """The token ids of words, for tokenizers that drop white space and mark the end of each part of a word.

    Such a tokenizer splits a word of letters into one part, and into two with punctuation marks after
    it. Many of these words are encoded at once and told apart by the parts' ends; others go one by one.
    """

    def __init__(self, path: str):
        super().__init__(self._encode, KNOWN_WORDS)
        self.tokenizer = Tokenizer.from_file(path)
        suffix = self.tokenizer.model.end_of_word_suffix
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self.ids = np.empty(0, np.uint32)

    def keep(self, places: np.ndarray) -> None:
        begins, lengths = self.rows[places].T
        self.ids = self.ids[positions(begins, lengths)]
        self.rows = np.column_stack((np.cumsum(lengths) - lengths, lengths))

    def _encode(self, words: list[str]) -> np.ndarray:
        encode = lambda text: np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        parts = np.array([0 if not (bare := word.rstrip(MARKS)).isalpha() else 1 if bare == word else 2 for word in words], np.int64)
        easy, hard = np.flatnonzero(parts), np.flatnonzero(parts == 0).tolist()
        lengths, begins, found, known = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [self.ids], len(self.ids)
        for at in range(0, len(easy), WORDS_AT_ONCE):
            some = easy[at:at + WORDS_AT_ONCE]
            ids, last = encode(" ".join([words[i] for i in some.tolist()])), np.cumsum(parts[some]) - 1
            ends = np.flatnonzero(self.closes[ids])
            if len(ends) != last[-1] + 1:  # lower case has split a letter in two
                hard += some.tolist()
                continue
            lengths[some] = np.diff(ends[last], prepend=-1)
            begins[some] = known + ends[last] + 1 - lengths[some]
            found.append(ids)
            known += len(ids)
        for i in hard:
            found.append(encode(words[i]))
            begins[i], lengths[i] = known, len(found[-1])
            known += lengths[i]
        self.ids = np.concatenate(found)
        return np.column_stack((begins, lengths))

    def of_texts(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text ending with ``end_id``, and their counts."""
        words, sizes = split_words(texts)
        rows = self(words)
        closing = np.cumsum(sizes)
        begins, lengths = np.insert(rows[:, 0], closing, -1), np.insert(rows[:, 1], closing, 1)
        ends = np.cumsum(lengths)
        at = np.repeat(begins - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
        last = ends[closing + np.arange(len(closing))] - 1
        at[last] = 0
        ids = self.ids[at] if len(self.ids) else np.zeros(len(at), np.uint32)
        ids[last] = end_id
        return ids, np.diff(last, prepend=-1)


def _write(folder: str, tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, path, out, waiting, blocks = kept_table(("token ids", tokenizer), lambda: TokenIds(tokenizer)), "", None, [], 0

        def flush() -> pa.RecordBatch:
            nonlocal waiting, blocks
            ids, docs, counts = map(np.concatenate, zip(*waiting))
            at, block = out.tell(), write_block(ids, docs, counts)
            out.write(block)
            waiting, blocks = [], blocks + 1
            return pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "block": blocks, "path": path, "offset": at, "length": len(block), "tokens": len(ids)}],
                                              pa.schema([("part", pa.int32()), ("block", pa.int32()), ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("tokens", pa.int64())]))

        for batch in slices(batches):
            if out is None:
                path, out = new_file(folder, ".tokens")
            ids, counts = known.of_texts(batch.column(1), end_id)
            waiting.append((ids, batch.column(0).to_numpy(), counts))
            if sum(len(w[0]) for w in waiting) >= BLOCK_TOKENS:
                yield flush()
        if waiting:
            yield flush()
        if out is not None:
            out.close()
    return run


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write all texts as token files in ascending order of ``doc_id``; returns the index of their blocks.

    ``tokenizer`` is a file of the tokenizers library that every executor can read. Null texts are
    written as empty ones; rows that repeat an id follow each other; rows without id are left out.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where("doc_id is not null")
    placed = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(placed.mapInArrow(_write(make_folder(folder), tokenizer, end_id), INDEX), "token-index")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            with open_file(row["path"]) as file:
                file.seek(row["offset"])
                ids, docs, counts = read_block(file.read(row["length"]))
            ends = np.cumsum(counts, dtype=np.int64)
            whole = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(whole[4 * (end - n):4 * end]) for end, n in zip(ends.tolist(), counts.tolist())]
            yield pa.record_batch([pa.array(docs), pa.array(row["before"] + ends - counts), pa.array(counts.astype(np.int64)), pa.array(sums, pa.int64())],
                                  ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_tokens(index: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids_crc32`` from the files of ``index``."""
    files = index.groupBy("part").agg(F.sum("tokens").alias("_all")).withColumn(
        "_before", F.coalesce(F.sum("_all").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = F.coalesce(F.sum("tokens").over(Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = index.withColumn("_within", within).join(files, "part").select("path", "offset", "length", (F.col("_before") + F.col("_within")).alias("before"))
    spread = stored(blocks, "token-blocks").repartition(max(1, index.count()))
    return spread.mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenized_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Write every document as token ids, and report from the files where each lies and what it holds."""
    return write_and_read(spark, table(spark, root, "documents"), root)


def write_and_read(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return read_tokens(write_tokens(docs, default_tokenizer(), shared_folder(spark, "tokens")))
