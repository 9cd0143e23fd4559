"""Token ids equal those of the tokenizer library on whole texts, however the chunks fall, and decode to the text."""

from __future__ import annotations

import os

import pytest
import tiktoken

from llm_data import DOC, doc_rows, prose
from salelift.llm.byte_bpe import PRETOKENS, RANK_FILE, decode_tokens, encode_texts, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def expected(ranks, rows):
    whole = tiktoken.Encoding("whole", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={})
    return sorted(((-1 if i is None else i), whole.encode_ordinary(t or ""), (t or "").encode()) for i, t, *_ in rows)


def got(df):
    return sorted(((-1 if r.doc_id is None else r.doc_id), list(r.token_ids), bytes(r.decoded)) for r in df.collect())


@pytest.mark.parametrize("chunk, overlap", [(32_768, 1_024), (97, 30), (40, 40)])
def test_ids_of_chunked_texts_equal_those_of_whole_texts(docs, ranks, chunk, overlap):
    assert got(encode_texts(docs, ranks, decoded=True, chunk=chunk, overlap=overlap)) == expected(ranks, doc_rows())


def test_white_space_runs_contractions_and_long_words_across_chunk_ends(spark, ranks):
    rows = [(i, text, None, None, None) for i, text in enumerate(
        [" " * 300 + "end", "a\n\n\n b" * 80, "it's we'll they've " * 40, "'s's're'" * 60, "9" * 500 + " x", "x\x1c y" * 90, prose(5, 200)])]
    assert got(encode_texts(spark.createDataFrame(rows, DOC), ranks, decoded=True, chunk=50, overlap=20)) == expected(ranks, rows)


def test_empty_table_and_clashing_columns(docs, no_docs, ranks):
    assert encode_texts(no_docs, ranks).count() == 0
    clash = docs.selectExpr("*", "'x' as token_ids", "1 as key", "2 as piece")
    assert encode_texts(clash, ranks, chunk=100, overlap=20).count() == docs.count()


def test_null_ids_decode_to_no_bytes(spark, ranks):
    rows = spark.createDataFrame([(1, None), (2, [])], "doc_id bigint, token_ids array<int>")
    assert [bytes(r.decoded) for r in decode_tokens(rows, ranks).collect()] == [b"", b""]
