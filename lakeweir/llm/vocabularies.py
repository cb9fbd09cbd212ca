"""Locate and read tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from lakeweir import storage

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return f"{(directory or os.environ['TOKENIZER_DIR']).rstrip('/')}/{name}"


def read_tokenizer_json(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON from a URI or a local path on the driver."""
    if urlparse(path).scheme:
        return storage.read_text(spark, path)
    return Path(path).read_text("utf-8")
