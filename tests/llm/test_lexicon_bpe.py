"""Tests for the transducer lexicon and exact BPE merging against the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from lakeweir.llm.arrays import TOKEN
from lakeweir.llm.lexicon_bpe import LexiconBpe, find_frequent_words
from lakeweir.llm.queries import lexicon_round_trip
from lakeweir.llm.transducer import Transducer, compile_transducer
from lakeweir.llm.vocabularies import BYTE_BPE, WORD_BPE, get_tokenizer_path
from lakeweir.llm.word_model import STABLE_UNICODE_RANGES, WordModel
from tests.llm.support import (
    COMBINING_ACUTE,
    EDGE_CASE_DOCS,
    documents,
    reference_token_ids,
    sample_rows,
)
from tests.support import multiset, data_folder

TEXT_FRAGMENTS = [
    *" \n.'!<|1aSséİΣ漢\x1c\x85",
    COMBINING_ACUTE,
    "'LL",
    "<|endoftext|>",
    "the" * 12,
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(WORD_BPE))


@pytest.fixture(scope="module")
def model(library) -> WordModel:
    return WordModel(library.to_str())


def bpe_encode(model: WordModel, text: str) -> list[int]:
    ids = model.merge(pa.array(model.words(text), pa.string())).to_pylist()
    return np.frombuffer(b"".join(ids), TOKEN).tolist()


def build_transducer(lexicon, folder) -> Transducer:
    (folder / "lexicon").write_bytes(compile_transducer(lexicon))
    return Transducer(str(folder / "lexicon"))


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text())
def test_bpe_encoding_matches_reference_tokenizer(model, library, text):
    assert bpe_encode(model, text) == library.encode(text, add_special_tokens=False).ids


def test_stable_unicode_characters_match_reference_tokenizer(model, library):
    stable_chars = [
        chr(code)
        for first, last in STABLE_UNICODE_RANGES
        for code in range(first, last + 1)
    ]
    text = "".join(
        f"a{character}1{character}.{character}{character} "
        for character in stable_chars
    )

    assert bpe_encode(model, text) == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("size", [0, 1, 300])
def test_transducer_returns_token_ids_only_for_lexicon_words(tmp_path, size):
    rng = random.Random(size)
    words = [bytes(rng.choices(b"ab\x00\xff", k=rng.randrange(7))) for _ in range(900)]
    lexicon = {
        word: rng.choices([1, 2, 2**31], k=rng.randrange(4)) for word in words[:size]
    }
    in_lexicon, ids = build_transducer(lexicon, tmp_path).look_up(pa.array(words))

    assert in_lexicon.tolist() == [word in lexicon for word in words]
    outputs = [
        np.frombuffer(packed_ids, TOKEN).tolist() for packed_ids in ids.to_pylist()
    ]
    assert outputs == [lexicon[word] for word in words if word in lexicon]


def test_words_with_different_token_ids_share_suffix_states(tmp_path):
    lexicon = {
        bytes([first_byte]) + b"alking": [first_byte, 7] for first_byte in b"bcstw"
    }

    assert build_transducer(lexicon, tmp_path).states == len("walking") + 2


def test_corpus_round_trip_hashes_match_reference_tokenizer(spark, library):
    doc_ids, texts = zip(*sample_rows("documents", "doc_id", "text", size="sf0.001"))
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, TOKEN)).hexdigest(),
            hashlib.sha256(
                library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, ids in zip(doc_ids, reference_token_ids(WORD_BPE, texts))
    ]

    assert multiset(lexicon_round_trip(spark, data_folder("sf0.001"))) == multiset(
        expected
    )


@pytest.mark.parametrize("max_words", [0, 1_000])
def test_edge_case_tokenization_is_independent_of_lexicon_size(
    spark, library, max_words
):
    docs_df = documents(spark, EDGE_CASE_DOCS, "word", "uses", "ids")
    bpe = LexiconBpe.for_corpus(
        docs_df, get_tokenizer_path(WORD_BPE), max_words=max_words
    )
    encoded_df = docs_df.select("text", bpe.encode("text").alias("ids"))
    rows = encoded_df.withColumn("decoded", bpe.decode("ids")).collect()

    assert len(rows) == len(EDGE_CASE_DOCS)
    for row, ids in zip(
        rows, reference_token_ids(WORD_BPE, [row.text for row in rows])
    ):
        assert np.frombuffer(row.ids, TOKEN).tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    edge_case_ids = lit(np.array([320, 10**6], TOKEN).tobytes()), lit(None)
    assert tuple(docs_df.select(*map(bpe.decode, edge_case_ids)).first()) == (
        "a</w>",
        "",
    )


def test_lexicon_respects_size_limit_with_tied_frequencies(spark):
    docs_df = documents(spark, [(1, "A a b b"), (2, "a c c d")])
    path = get_tokenizer_path(WORD_BPE)

    assert [sorted(find_frequent_words(docs_df, path, limit)) for limit in (2, 9)] == [
        ["a"],
        [*"abc"],
    ]
    assert find_frequent_words(documents(spark, []), path, 9) == []


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(ValueError):
        LexiconBpe(spark, get_tokenizer_path(BYTE_BPE), [])
