import hashlib

from feedforge.llm import byte_tokens, section_tokens

# Made up for the test: contractions, runs of white space, marks and long texts.
TEXTS = [None, "", "  a  b\n\n c's", "naïve 漢字 ퟿ x  y", "word, " * 30_000, " " * 60_000 + "x", "x" * 120_000, "a \n" * 40_000, "<|endoftext|>"]


def test_round_trip_equals_the_library_on_whole_texts(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    found = {r.doc_id: r for r in byte_tokens.round_trip_digests(spark, docs).collect()}
    encoded = byte_tokens.encode_documents(spark, docs)
    ids = {r.doc_id: list(r.ids) for r in encoded.collect()}
    decoded = {r.doc_id: bytes(r.data) for r in byte_tokens.decode_documents(spark, encoded).collect()}
    tokenizer = byte_tokens.encoding(byte_tokens.rank_bytes())
    for i, text in enumerate(TEXTS):
        whole = tokenizer.encode_ordinary(text or "")
        assert ids[i] == whole and decoded[i] == (text or "").encode()
        assert found[i].n_tokens == len(whole)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, whole)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert not byte_tokens.encode_documents(spark, docs.limit(0)).collect()


def test_sections_add_up_and_follow_the_rule(spark):
    texts = [None, "", "one\ntwo é\n\nthree", "\n", "ab\n"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = section_tokens.count_section_tokens(spark, docs).orderBy("doc_id", "section").collect()
    tokenizer = byte_tokens.encoding(byte_tokens.rank_bytes())
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        assert sum(r.n_tokens for r in own) == len(tokenizer.encode_ordinary(text or ""))
        assert "".join((text or "")[r.start : r.start + r.n_chars] for r in own) == (text or "")


def test_a_token_across_a_boundary_counts_once_by_the_rule(spark):
    # The sections "th" and "e end" cut the token "the".
    docs = spark.createDataFrame([(1, "the end", [0, 2])], "doc_id long, text string, cuts array<int>")
    count = lambda rule: [r.n_tokens for r in section_tokens.count_section_tokens(spark, docs, rule=rule, starts_col="cuts").orderBy("section").collect()]
    assert count("start") == [1, 1] and count("end") == [0, 2]


def test_long_white_space():
    """Runs far beyond what the split pattern can match, and shorter ones against it."""
    tokenizer = byte_tokens.encoding(byte_tokens.rank_bytes())
    for run in (" " * 20_000, "\n \t" * 7_000, "\u3000 " * 6_000):
        for text in (run, f"a{run}b", f"a{run}", f"{run}'s x {run}!{run}"):
            assert byte_tokens.encode(tokenizer, text, piece=100) == tokenizer.encode_ordinary(text)
    text = "a" + " " * 1_200_000 + "b"
    assert tokenizer.decode(byte_tokens.encode(tokenizer, text)) == text
