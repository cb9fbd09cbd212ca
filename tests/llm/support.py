"""Test documents and helpers. All texts defined here are synthetic, some deliberately malformed."""

from __future__ import annotations

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from lakeweir.llm.vocabularies import get_tokenizer_path
from tests.support import data_folder, create_df

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, num_words: int) -> str:
    """Generate seeded random words, some capitalized or followed by a period."""
    rng = random.Random(seed)
    syllables = "an be ci do el fu ga ho is ju ka lo mé nü or pa".split()
    word_formats = ["{}"] * 8 + ["{}.", "Q{}"]
    stems = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(rng.choice(word_formats).format(stem) for stem in stems)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n ",
    "one",
    "It's two  words,\r\nisn't it?  \n\n  We'll see: 3.14 <|endoftext|> ok <|endoftext|>",
    f"a{NO_BREAK_SPACE} b{NO_BREAK_SPACE}{NO_BREAK_SPACE}  e{COMBINING_ACUTE} à  İ ΟΔΟΣ \x00\x1f x",
    "漢字かな交じり文 🙂🙂 Привет, мир! ²³ ٣",
    "z" * 5_000,
    "again " * 3_000,
    random_text(0, 30_000),
]

# One row per edge-case text, plus a duplicate row, an ID with two texts, and null and negative IDs.
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS, 10),
    (30, random_text(1, 40)),
    (30, random_text(1, 40)),
    (31, random_text(2, 40)),
    (31, random_text(3, 40)),
    (None, random_text(4, 40)),
    (None, None),
    (-5, random_text(5, 40)),
]


def documents(spark: SparkSession, rows, *extra_columns: str) -> DataFrame:
    """Build a multi-partition ``(doc_id, text)`` DataFrame, plus columns to test name collisions."""
    docs_df = create_df(spark, "doc_id bigint, text string", *rows)
    return docs_df.withColumns({name: lit("mine") for name in extra_columns})


def sample_rows(table_name: str, *columns: str, size: str = "sf0.01") -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(
        f"{data_folder(size)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(f"[^{ASCII_WHITESPACE}]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_ASCII_LOWER_TABLE)


def reference_token_ids(tokenizer_name: str, texts) -> list[list[int]]:
    """Return reference token IDs by encoding each full text with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
