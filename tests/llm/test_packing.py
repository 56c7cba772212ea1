"""Packing documents into sequences: token ids against the library, places against laws, sequences as a round trip.

All texts are made up by the tests.
"""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from jobprep.llm import packing, word_ids

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " ", "\n\n", "é 漢字 😀", "<|endoftext|> x", "a\x00b\x85c  d", "it's I'LL 42²", "\ta\vb ", "Straße İ é"]


def test_ids_are_those_of_the_library():
    draw = random.Random(1)
    letters = "aAbB'<|>xtofend.,0é́ΣÀßİ\x85\xa0漢😀\x00\x1c\t\n  ²½LlRE"
    texts = ODD + ["".join(draw.choice(letters) for _ in range(draw.randint(0, 30))) for _ in range(3000)]
    own = word_ids.encoder(FILE)
    ids, ends = own.encode(pa.array(texts, pa.string()))
    exact = own.library.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [x.tolist() for x in np.split(ids, ends)[:-1]] == [e.ids for e in exact]


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        word_ids.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_plan_uses_every_piece_once_and_few_sequences():
    draw = random.Random(2)
    for size in (7, 64, 300):
        for _ in range(30):
            counts = {n: draw.randint(1, 40) for n in draw.sample(range(1, size + 1), draw.randint(1, min(size, 50)))}
            rows = packing.plan(counts, size)
            filled = defaultdict(list)
            for length, n in counts.items():
                own = [r for r in rows.tolist() if r[0] == length]
                for i in range(n):
                    _, first, sequence, offset, each = max(r for r in own if r[1] <= i)
                    after, among = divmod(i - first, each)
                    filled[sequence + after].append((offset + among * length, length))
            for places in filled.values():
                end = 0
                for offset, length in sorted(places):
                    assert offset == end
                    end += length
                assert end <= size
            least = -(-sum(k * n for k, n in counts.items()) // size)
            large = sum(n for k, n in counts.items() if 2 * k > size)  # no two of these share a sequence
            assert len(filled) <= max(least, large) * 11 / 9 + 1


def test_a_gap_is_filled_by_two_pieces_for_the_smallest():
    # Greedily 6 + 3 leaves a gap of 1; 2 + 2 in place of 3 fills it.
    assert packing._filled(np.bincount([6, 3, 2, 2], minlength=11), 10) == {6: 1, 2: 2}


def test_documents_come_back_from_their_sequences(spark):
    draw = random.Random(3)
    texts = ODD + [" ".join(draw.choices(["river", "stone", "Tree,", "walks"], k=draw.randint(1, 90))) for _ in range(60)]
    rows = [(i if i != 12 else None, t, "x") for i, t in enumerate(texts)] + [(20, texts[20], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _task string").repartition(5)
    pieces = packing.packed(packing.token_pieces(docs, FILE, end_id=0, size=32, keep_ids=True), 32)
    packed = {r.sequence_id: r.ids for r in packing.sequences(pieces).collect()}
    assert max(map(len, packed.values())) <= 32 and set(packed) == set(range(len(packed)))
    found = defaultdict(list)
    for r in pieces.collect():
        ids = packed[r.sequence_id][r.offset : r.offset + r.length]
        assert ids == r.ids and r.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes()) and r.start == 32 * r.piece
        found[r.id].append((r.piece, ids))
    library = word_ids.encoder(FILE).library
    exact = defaultdict(Counter)
    for i, t, _ in rows:
        ids = library.encode(t or "", add_special_tokens=False).ids + [0]
        exact[i].update([(k // 32, *ids[k : k + 32]) for k in range(0, len(ids), 32)])
    assert {i: Counter((p, *ids) for p, ids in own) for i, own in found.items()} == exact
    assert sum(len(s) for s in packed.values()) == sum(len(ids) for own in found.values() for _, ids in own)


def test_no_documents_give_no_sequences(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert packing.packed(packing.token_pieces(docs, FILE, 0, 32), 32).count() == 0
