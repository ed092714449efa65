"""Token alignment against a byte-by-byte comparison, on texts made up for these tests."""

import collections
import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadstar.llm.token_alignment import SECOND_IDS, align_tokens, link_counts, with_link_counts
from roadstar.llm.token_counts import byte_symbols

TEXTS = ["It’s an ordinary text, as texts go: 12.5 %", "a  b", "▁ x", "a ▁", "héllo 😀 ①x\tq", "<|endoftext|> <s> </s> a", "\x00 a", " a", "a ", "\n\n a\r\nb",
         "　x \xa0 y\x1c z", "①" * 5, "", None, "    lots     of  space   ", "a  b", "antidisestablishmentarianism " * 50]


def by_bytes(first, second, text):
    """Tokens of both with the bytes they cover, or nothing if these aren't the text's."""
    byte = {c: i for i, c in enumerate(byte_symbols())}
    made = [[(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids],
            [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]]
    if not text or any(b"".join(data for _, data in side) != (" " + text).encode() for side in made):
        return None
    return [[(n, i) for n, (i, data) in enumerate(side) for _ in data] for side in made]


@pytest.mark.parametrize("counts_at_once", [8_000_000, 3])
def test_groups_and_links_equal_those_of_bytes(spark, counts_at_once):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    aligned = align_tokens(docs, *paths).cache()
    got = {r.doc_id: r for r in with_link_counts(aligned, link_counts(aligned), counts_at_once).collect()}
    links, expected = {}, {}
    for i, text in enumerate(TEXTS):
        sides = by_bytes(first, second, text or "")
        if sides is None:
            assert tuple(got[i])[1:] == (0, 0, 0, 0, "", 0, 0)
            continue
        pairs = sorted(set(zip(*sides)))
        links[i] = [(a[1], b[1]) for a, b in pairs]
        ends = [n for n in range(len(sides[0])) if all(n + 1 == len(side) or side[n][0] != side[n + 1][0] for side in sides)]
        groups = ["|".join(",".join(str(i) for _, i in sorted(set(side[start:end + 1]))) for side in sides) for start, end in zip([0, *(e + 1 for e in ends)], ends)]
        expected[i] = (len({n for n, _ in sides[0]}), len({n for n, _ in sides[1]}), len(groups), len(pairs), ";".join(groups))
    held = collections.Counter(pair for found in links.values() for pair in set(found))
    most = {a: max(n for (other, _), n in held.items() if other == a) for a, _ in held}
    for i, found in links.items():
        assert tuple(got[i])[1:] == (*expected[i], sum(held[p] == most[p[0]] for p in found), sum(held[p] for p in found)), TEXTS[i]
    assert {(r.link // SECOND_IDS, r.link % SECOND_IDS): r.docs for r in link_counts(aligned).collect()} == held
    assert with_link_counts(aligned.limit(0), link_counts(aligned.limit(0))).count() == 0
