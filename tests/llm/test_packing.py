import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedforge.llm import packing

# Made up for the test: odd spacing, apostrophes, accents, marks, the names of special tokens.
TEXTS = [
    None, "", " ", "a", "It's the dog's, isn't it?? 'sup ''s a.'s .'t", "Él niño  çà et là́ é. x", "a1b22 c_d--e...f\tg\x0bh\r\n",
    "<|endoftext|> and <|startoftext|>", "漢字とカナ ١٢٣ word", "́start. ́x", "one two three " * 1500, "x" * 5000, "ﬁne ΑΣ ΑΣ. İstanbul", "a\x1cb\x85c​d",
]


def test_word_by_word_ids_equal_those_of_the_whole_text(spark):
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)] + [(3, "a", "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string")
    found = packing.tokenize_pieces(spark, docs, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(TEXTS):
        pieces = sorted({(r.piece, r.start, r.length, r.ids_crc32, bytes(r.ids)) for r in found if r.doc_id == i})
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(p[4] for p in pieces), "<u4").tolist() == ids, text
        assert [p[1] for p in pieces] == list(range(0, len(ids), 2048))
        assert all(p[2] == 2048 for p in pieces[:-1])
        assert all(zlib.crc32(p[4]) == p[3] for p in pieces)
    assert sum(r.doc_id == 3 for r in found) == 2  # repeated rows are packed each


@pytest.mark.parametrize("lengths", [[], [2048], [1] * 5000, [1500, 548, 1500, 548], list(range(1, 2048))])
def test_placement_is_gapless_and_nearly_full(lengths):
    lengths = np.array(lengths, dtype=np.int64)
    sequence, offset = packing.place(lengths)
    for number in np.unique(sequence):
        own = np.flatnonzero(sequence == number)
        own = own[np.argsort(offset[own])]
        assert offset[own].tolist() == [0, *np.cumsum(lengths[own])[:-1]]
        assert lengths[own].sum() <= 2048
    least = -(-int(lengths.sum()) // 2048)
    assert len(np.unique(sequence)) <= least * 1.02 + 1


def test_a_sequence_is_opened_only_if_no_open_one_has_room():
    lengths = np.random.default_rng(4).integers(300, 601, 5000)
    sequence, offset = packing.place(lengths)
    free = np.full(len(lengths), -1)
    for i in np.argsort(-lengths, kind="stable"):
        assert offset[i] or free.max() < lengths[i]
        free[sequence[i]] = 2048 - offset[i] - lengths[i]


def test_every_piece_gets_one_place(spark):
    docs = spark.createDataFrame([(i, "word " * (i * 7 % 900)) for i in range(300)], "doc_id long, text string")
    rows = packing.pack_documents(spark, docs).collect()
    assert len(rows) == 300
    by_sequence = {}
    for row in rows:
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in by_sequence.values():
        places.sort()
        assert [p[0] for p in places] == [sum(p[1] for p in places[:i]) for i in range(len(places))]
    assert not packing.pack_documents(spark, docs.limit(0)).collect()
