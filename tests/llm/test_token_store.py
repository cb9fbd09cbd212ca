"""Tests for byte-level BPE, Re-Pair grammar compression and the token store built on them."""

from __future__ import annotations

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeweir.llm import corpus
from lakeweir.llm.arrays import TOKEN
from lakeweir.llm.byte_bpe import ByteBpe
from lakeweir.llm.grammar import compress
from lakeweir.llm.queries import stored_tokens
from lakeweir.llm.token_store import TokenStore
from lakeweir.llm.vocabularies import BYTE_BPE, WORD_BPE, get_tokenizer_path
from tests.llm.support import (
    NO_BREAK_SPACE,
    EDGE_CASE_DOCS,
    documents,
    reference_token_ids,
    sample_rows,
)
from tests.support import multiset, data_folder

TEXT_FRAGMENTS = [
    *" \n\t\r.,'!<|>1aSsàé漢\x85",
    NO_BREAK_SPACE,
    "\N{EM SPACE}",
    "'ll",
    "<|endoftext|>",
]


def as_bytes(ids) -> bytes:
    return np.array(ids, TOKEN).tobytes()


@pytest.fixture(scope="module")
def tokenizer(spark) -> ByteBpe:
    return corpus.load_training_tokenizer(spark)


def test_per_word_encoding_matches_full_text_encoding(tokenizer):
    reference = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))

    @settings(deadline=None, max_examples=300, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
            | st.text()
        )
    )
    def assert_matches_reference(texts):
        expected = [
            [*reference.encode(text, add_special_tokens=False).ids, 0] for text in texts
        ]
        encoded = tokenizer.encode(pa.array(["skipped", *texts])[1:])
        assert encoded.to_pylist() == list(map(as_bytes, expected))

    assert_matches_reference()


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(ValueError):
        ByteBpe(spark, Path(get_tokenizer_path(WORD_BPE)).as_uri())


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(st.lists(st.integers(0, 3), max_size=6), max_size=8), st.data())
def test_grammar_expands_any_range_to_original_ids(phrases, data):
    ids = [n for phrase in phrases for n in phrase * data.draw(st.integers(1, 20))]
    grammar = compress(np.array(ids, TOKEN))
    start, stop = (data.draw(st.integers(0, len(ids) + 2)) for _ in range(2))

    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize("phrase", [[7], [1, 2, 3, 1, 2, 4]])
def test_compresses_repetition_into_nested_rules(phrase):
    grammar = compress(np.array(phrase * 4096, TOKEN))

    assert len(grammar.sequence) + 2 * len(grammar.left) < 80
    assert len(grammar) == 4096 * len(phrase) and grammar.lengths.max() >= 1024


def test_stored_tokens_match_reference_tokenizer(spark):
    docs = sorted(sample_rows("documents", "doc_id", "text", size="sf0.001"))
    encoded_docs = [
        [*ids, 0] for ids in reference_token_ids(BYTE_BPE, [text for _, text in docs])
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(as_bytes(ids)))
        for (doc_id, _), offset, ids in zip(docs, offsets, encoded_docs)
    ]

    assert multiset(stored_tokens(spark, data_folder("sf0.001"))) == multiset(expected)


def test_edge_case_rows_form_contiguous_stream_with_random_access(
    spark, tokenizer, tmp_path
):
    docs = documents(spark, EDGE_CASE_DOCS, "shard", "ids", "start")
    TokenStore(spark, str(tmp_path)).write(docs, tokenizer, shard_text_bytes=200)
    store = TokenStore(spark, str(tmp_path))
    rows = store.documents().orderBy("start").collect()

    doc_ids, texts = zip(*EDGE_CASE_DOCS)
    expected = [as_bytes([*ids, 0]) for ids in reference_token_ids(BYTE_BPE, texts)]
    assert multiset((row.doc_id, row.ids) for row in rows) == multiset(
        zip(doc_ids, expected)
    )
    assert [row.doc_id for row in rows] == [None, None, *sorted(filter(None, doc_ids))]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]

    stream = b"".join(row.ids for row in rows)
    files = list(tmp_path.glob("shards/*.parquet"))
    footers = [pq.read_metadata(file) for file in files]
    assert sum(footer.num_row_groups for footer in footers) > max(3, len(files))
    assert all(footer.num_row_groups == footer.num_rows for footer in footers)
    assert sum(file.stat().st_size for file in files) < len(stream) / 2
    for start, stop in [(0, 1), (100, 9_000), (len(stream) // 4 - 3, 10**9), (5, 5)]:
        chunks = sorted(store.between(start, stop).collect())
        assert b"".join(chunk.ids for chunk in chunks) == stream[4 * start : 4 * stop]


def test_empty_input_produces_empty_store(spark, tokenizer, tmp_path):
    store = TokenStore(spark, str(tmp_path)).write(documents(spark, []), tokenizer)

    assert store.documents().collect() == store.between(0, 9).collect() == []
