"""Quality classifier using a factorisation machine over word, structure and metadata features."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    xxhash64,
)

from lakeweir.llm import arrays
from lakeweir.llm.examples import sample_labelled_documents
from lakeweir.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from lakeweir.llm.tasks import map_arrow_chunks, sanitize_text

MIN_QUALITY_SCORE = 0.3

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = [
    list(chars.encode())
    for chars in (
        string.ascii_uppercase,
        string.digits,
        "#*$%&<>",
        "|",
        "!?",
        ".,;:",
        " ",
        "\n",
    )
]
_NUM_WORD_STATISTICS = 3

# Feature index layout: structure statistics, then metadata hash buckets, then word hash buckets.
_METADATA_OFFSET = len(_BYTE_CLASSES) + _NUM_WORD_STATISTICS
_METADATA_BUCKETS = 1 << 10
_WORD_OFFSET = _METADATA_OFFSET + _METADATA_BUCKETS
_WORD_BUCKETS = 1 << 16
_NUM_FEATURES = _WORD_OFFSET + _WORD_BUCKETS

# A text's word features have unit L2 norm; each statistic ranges from 0 to this value.
_STATISTIC_SCALE = 4.0


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the expressions for its categorical metadata features."""

    machine: FactorizationMachine
    metadata: Sequence[Column] = ()

    def score(self, text: Column | str = "text") -> Column:
        """Predict the probability of label 1 from each row's full text and metadata.

        Never returns null: null text is scored as empty, and null metadata is its own category.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self.machine)

        def predict_quality(texts: pa.Array, categories: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_model.value.probabilities(
                    _extract_features(texts, categories)
                )
            )

        return map_arrow_chunks(
            predict_quality,
            "double",
            sanitize_text(text),
            _hash_metadata(self.metadata),
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[Column] = (),
    max_examples: int = 10_000,
    rank: int = 8,
    steps: int = 300,
) -> QualityModel:
    """Train a quality model on at most ``max_examples`` labelled documents.

    See :func:`~lakeweir.llm.examples.sample_labelled_documents` for sampling and the handling of
    null, duplicate and conflicting labels. The model has a fixed size and is independent of input
    partitioning. With no training examples it predicts 0.5. Other columns of ``docs`` are ignored.
    """
    inputs = docs.select("doc_id", "text", _hash_metadata(metadata).alias("categories"))
    schema = "struct<features: array<int>, values: array<float>>"
    entries = map_arrow_chunks(
        _extract_feature_lists, schema, sanitize_text("text"), col("categories")
    )
    sample = sample_labelled_documents(inputs, labels, max_examples).withColumn(
        "entries", entries
    )
    examples = sample.select("doc_id", "label", "entries.*").toArrow().sort_by("doc_id")

    features, offsets = arrays.get_values_and_offsets(examples["features"])
    feature_matrix = SparseRows(
        features, arrays.get_values_and_offsets(examples["values"])[0], offsets
    )
    targets = examples["label"].to_numpy()
    model = fit_factorization_machine(
        feature_matrix, targets, n_features=_NUM_FEATURES, rank=rank, steps=steps
    )
    return QualityModel(model, metadata)


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep rows scoring at least ``min_score``, with all columns. Rows are scored independently."""
    return docs.where(model.score() >= min_score)


def size_bucket(text: Column | str) -> Column:
    """Return the log2 bucket of the text's byte length, usable as metadata for any document."""
    return floor(log2(coalesce(octet_length(text), lit(0)) + 1))


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = [
        xxhash64(lit(i), value.cast("string")) for i, value in enumerate(metadata)
    ]
    return array(*(pmod(h, lit(_METADATA_BUCKETS)) for h in hashes)).cast("array<int>")


def _extract_feature_lists(texts: pa.Array, categories: pa.Array) -> pa.Array:
    features, values, offsets = _extract_features(texts, categories)
    columns = [features.astype(np.int32), values.astype(np.float32)]
    list_arrays = [arrays.to_list_array(column, offsets) for column in columns]
    return pa.StructArray.from_arrays(list_arrays, ["features", "values"])


def _extract_features(texts: pa.Array, categories: pa.Array) -> SparseRows:
    hashes, offsets = arrays.hash_words(texts)
    row_indices = arrays.offsets_to_row_indices(offsets)
    n_words = np.maximum(np.diff(offsets), 1)
    buckets = (hashes % _WORD_BUCKETS).astype(np.int64)
    row_bucket_keys, counts = np.unique(
        row_indices * _WORD_BUCKETS + buckets, return_counts=True
    )
    word_rows, word_buckets = np.divmod(row_bucket_keys, _WORD_BUCKETS)

    is_adjacent_repeat = ~arrays.run_start_mask(hashes) & ~arrays.run_start_mask(
        row_indices
    )
    ratios = np.column_stack(
        [
            _byte_class_ratios(texts),
            np.bincount(word_rows, minlength=len(texts)) / n_words,
            np.bincount(row_indices[is_adjacent_repeat], minlength=len(texts))
            / n_words,
            1 / n_words,
        ]
    )
    statistic_rows, statistic_indices = np.indices(ratios.shape).reshape(2, -1)
    codes, code_offsets = arrays.get_values_and_offsets(categories)

    feature_groups = [
        (statistic_rows, statistic_indices, _STATISTIC_SCALE * np.sqrt(ratios.ravel())),
        (
            arrays.offsets_to_row_indices(code_offsets),
            _METADATA_OFFSET + codes,
            np.ones(len(codes)),
        ),
        (word_rows, _WORD_OFFSET + word_buckets, np.sqrt(counts / n_words[word_rows])),
    ]
    rows, features, values = map(np.concatenate, zip(*feature_groups))
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        features[order], values[order], arrays.lengths_to_offsets(np.bincount(rows))
    )


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    text_bytes, offsets = arrays.get_bytes_and_offsets(texts)
    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, byte_values in enumerate(_BYTE_CLASSES):
        byte_to_class[byte_values] = class_id
    class_ids = np.split(byte_to_class[text_bytes], offsets[1:-1])
    counts = np.array(
        [np.bincount(ids, minlength=len(_BYTE_CLASSES) + 1) for ids in class_ids]
    )
    return counts[:, :-1] / np.maximum(np.diff(offsets), 1)[:, None]
