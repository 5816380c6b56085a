import glob
import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedforge.llm import token_files


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_str(token_files.tokenizer_json())
    found.encode_special_tokens = True
    return found


ODD = [
    None, "", " ", "\n\n", "word", " a  b\t\tc \n\n d ", "x\x1c y\x85\xa0 z　​ !\x1c!", "it's we'll 'tis  's", "日本語 テキスト", "<|endoftext|> end",
    " " * 3000 + "x" + "\n" * 2000, "q" * 5000, "🎉🎉 ᠎ é́",
]


def test_units_encode_like_whole_texts(tokenizer):
    encoder = token_files.UnitEncoder(token_files.tokenizer_json())
    rng = np.random.default_rng(3)
    letters = list(" \t\n\x1c\x85\xa0\u1680\u180e\u2003\u200b\u2028\u202f\u3000ab'sé1!.日")
    texts = ODD[1:] + ["".join(rng.choice(letters, rng.integers(1, 60))) for _ in range(20_000)]
    found = token_files._documents_ids(pa.array(texts), encoder, 7)
    for text, (count, ids) in zip(texts, found, strict=True):
        expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 7]
        assert (count, np.frombuffer(ids, "<u4").tolist()) == (len(expected), expected), repr(text)


def test_long_text_in_parts(tokenizer):
    encoder = token_files.UnitEncoder(token_files.tokenizer_json())
    text = "".join(t or "" for t in ODD) * 3
    ids = encoder.encode_long(np.frombuffer(text.encode(), np.uint8), part=50)
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_written_files_give_the_ids_back(spark, tokenizer, tmp_path):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(50 + i, f"made up text {i} " * (i % 9)) for i in range(200)]
    rows += [(None, "no id"), (60, "repeated id"), (60, "repeated id")]
    docs = spark.createDataFrame([(t, "x", i) for i, t in rows], "text string, ids string, doc_id long").repartition(3)
    token_files.write_token_files(spark, docs, str(tmp_path / "out"), file_bytes=1000)
    found = token_files.with_corpus_start(token_files.read_token_files(spark, str(tmp_path / "out"))).orderBy("start").collect()

    assert len({r["shard"] for r in found}) > 2
    assert [r["doc_id"] for r in found] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    start = 0
    for row in found:
        assert (row["start"], row["n_tokens"]) == (start, len(row["ids"]) // 4)
        start += row["n_tokens"]
    ids_of = lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
    expected = [(i, ids_of(t)) for i, t in rows]
    assert sorted(((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in found), key=str) == sorted(expected, key=str)


def test_one_document_is_read_by_its_index_entry(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame([(3 * i, f"text number {i}") for i in range(500)], "doc_id long, text string")
    token_files.write_token_files(spark, docs, str(tmp_path / "out"))
    dictionary = token_files.read_dictionary(spark, str(tmp_path / "out"))
    (path,) = [p for p in glob.glob(f"{tmp_path}/out/shards/part-*") if os.path.getsize(p)]
    with open(path, "rb") as file:
        ids = token_files.read_document(file, 300, dictionary)
        assert ids.tolist() == [*tokenizer.encode("text number 100", add_special_tokens=False).ids, 0]
        assert token_files.read_document(file, 301, dictionary) is None
        with pytest.raises(ValueError, match="another dictionary"):
            token_files.read_document(file, 300, dictionary + b"x")


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(spark, docs, str(tmp_path / "out"))
    assert token_files.read_token_files(spark, str(tmp_path / "out")).count() == 0
