"""The transducer and the packing against the tokenizers library."""

import random
import struct
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sparkintake.llm import bpe, packing
from sparkintake.llm import textbytes as tb

# Made-up texts with odd spacing, contractions, special tokens, long runs and rare characters.
ODD = [
    None, "", " ", "'s", "a's b'll'd 've", "''s", "\n's", " a  b\n\nc \t d  ", "a" * 3000, "é" * 2000, "ab" * 1500, " " * 1000 + "x",
    "<|endoftext|>", "a <|endoftext|>  b<|endoftext|><|endoftext|> ", "<|endof", "text|>", "don't we'll", "日本語 １２３ ½²", "🎉🎉 a🎉", "\r\n\r\n",
]


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def test_ids_and_text_match_the_library(library, tokenizer_file):
    random.seed(1)
    made = ["".join(random.choices("ab c'sdtrevml \n\té1½.<|>🎉", k=random.randint(0, 60))) for _ in range(3000)]
    coder = bpe.transducer(bpe.tokenizer_model(tokenizer_file))
    ids, firsts = coder.encode(*tb.text_bytes(pa.array(ODD + made)))
    for text, a, b in zip(ODD + made, firsts[:-1], firsts[1:]):
        assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert "".join(coder.decode(ids[a:b], block=3)) == (text or "")


def test_words_with_equal_hashes_keep_their_own_ids(library, tokenizer_file):
    # Two words that polynomial hashes modulo a power of two cannot tell apart, whatever their base.
    words = ["".join("ab"[(i.bit_count() + first) % 2] for i in range(2048)) for first in (0, 1)]
    data, offsets = tb.text_bytes(pa.array([*words, " ".join(words), words[0] + "a"]))
    assert len(set(tb.span_hashes(tb.prefix_hashes(data), offsets[:2], offsets[1:3]).tolist())) == 1
    coder = bpe.transducer(bpe.tokenizer_model(tokenizer_file))
    for _ in range(2):
        ids, firsts = coder.encode(data, offsets)
        for text, a, b in zip([*words, " ".join(words), words[0] + "a"], firsts[:-1], firsts[1:]):
            assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids


def test_short_and_long_units_are_encoded_alike(tokenizer_file):
    coder = bpe.transducer(bpe.tokenizer_model(tokenizer_file))
    random.seed(2)
    for _ in range(300):
        unit = "".join(random.choices("aehinorst", k=random.randint(1, 100))).encode()
        assert coder._encode_short(unit) == coder._encode_long(unit)


def test_every_token_lies_in_one_full_sequence(texts, library):
    rows = dict(enumerate(ODD + ["the cat sat on the mat " * n for n in range(1, 40)]))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in packing.pack_texts(texts(rows), window=256).collect():
        pieces[p.id].append(p)
        sequences[p.sequence_id].append(p)
    for i, text in rows.items():
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID], 0
        for p in sorted(pieces[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            at += p.length
            assert p.ids_crc32 == crc32(struct.pack(f"<{p.length}I", *ids[p.start : at]))
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256 and at & (at - 1) == 0


def test_neighbours_share_words():
    import numpy as np

    terms = [np.array(t, np.uint16) for t in ([1, 2, 3], [7, 8], [2, 3, 9], [3])]
    index = packing.Neighbours(terms, [np.ones(len(t), np.uint8) for t in terms], np.ones(packing.TERMS), 2.0)
    index.unused[0] = False
    assert list(index.ranked(0)) == [2, 3]


def test_ranking_equals_bm25_of_every_pair():
    import numpy as np

    random.seed(4)
    bags = [Counter(random.choices(range(60), k=random.randint(1, 40))) for _ in range(80)]
    weights = np.random.default_rng(4).uniform(0.1, 5, packing.TERMS)
    mean = sum(map(len, bags)) / len(bags)
    index = packing.Neighbours([np.array(list(b), np.uint16) for b in bags], [np.array(list(b.values()), np.uint8) for b in bags], weights, mean)
    for i, query in enumerate(bags[:70]):
        index.unused[i] = False
        scores = {
            j: sum(weights[t] * b[t] * (packing.K1 + 1) / (b[t] + packing.K1 * (1 - packing.B + packing.B * b.total() / mean)) for t in query if t in b)
            for j, b in enumerate(bags) if index.unused[j]
        }
        found = list(index.ranked(i))
        assert set(found) == {j for j, score in scores.items() if score}
        assert np.all(np.diff([scores[j] for j in found]) < 1e-5)


def test_an_empty_table_gives_no_pieces(texts):
    assert packing.pack_texts(texts({})).count() == 0
    assert bpe.encode_texts(texts({})).count() == 0
