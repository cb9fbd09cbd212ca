"""Infer each host's page template from equivalence classes of tokens.

Follows Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (SIGMOD 2003). A
token's occurrence vector holds its count on each page of a host. Tokens generated by the same part
of a template share a vector, which content tokens rarely do. An equivalence class is valid if its
tokens always appear in the same order and it nests with other classes instead of crossing them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from lakeweir.llm.frames import broadcast_if_small
from lakeweir.llm.html_tokens import Page, Text
from lakeweir.llm.tasks import map_arrow_chunks, sanitize_text
from lakeweir.workspace import Stage, materialize, staging

# With fewer pages than this, matches can occur by chance.
MIN_PAGES = 5
# Upper bound on the in-memory size of a template token.
TOKEN_BYTES = 64

_OCCURRENCE_TYPE = pa.struct(
    {
        "token": pa.int64(),
        "is_text": pa.bool_(),
        "times": pa.int64(),
        "chars": pa.int64(),
    }
)
_TOKENIZED_PAGE_TYPE = pa.struct(
    {"sequence": pa.binary(), "occurrences": pa.list_(_OCCURRENCE_TYPE)}
)
_PLACEMENT_TYPE = pa.struct(
    {
        "class_id": pa.int64(),
        "order": pa.int64(),
        "parent_id": pa.int64(),
        "sound": pa.bool_(),
    }
)


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL, or an empty string if the URL is null."""
    host = regexp_extract(
        url, r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return coalesce(lower(host), lit(""))


def deduce_templates(
    pages: DataFrame, *, min_share: float = 0.2, min_text_pages: int = MIN_PAGES
) -> DataFrame:
    """Return one row per host and valid equivalence class, given ``url`` and ``html`` columns.

    Each row has the ``host``, a ``class_id``, the ``parent_id`` of the enclosing class (null at the
    top level), the number of ``pages`` containing the class, and its ``tokens``. Each token has
    ``chars``, the mean length of the plain text it contains on those pages.

    A class must include a markup token and appear on at least ``min_share`` of its host's pages.
    Text tokens must also appear on at least ``min_text_pages`` pages. A template is therefore at
    most ``1 / min_share`` times the size of an average page. All pages count, including duplicates.
    Pages are only ever aggregated, so a host of any size is distributed across all tasks.
    """
    return_type = from_arrow_type(_TOKENIZED_PAGE_TYPE).simpleString()
    tokens = map_arrow_chunks(_tokenize, return_type, sanitize_text("html")).alias(
        "tokens"
    )
    tokenized = pages.select(extract_host("url").alias("host"), tokens).select(
        "host", "tokens.*"
    )
    with staging() as stage:
        tokenized = stage(tokenized.withColumn("page", monotonically_increasing_id()))
        classes = stage(
            _build_equivalence_classes(tokenized, min_share, min_text_pages, stage)
        )
        return materialize(
            classes.join(
                _filter_valid_classes(tokenized, classes, stage), ["host", "class_id"]
            )
        )


def _build_equivalence_classes(
    pages: DataFrame, min_share: float, min_text_pages: int, stage: Stage
) -> DataFrame:
    """Group frequent tokens by occurrence vector, hashed as its dot product with page hashes."""
    vector_hash = F.sum(
        xxhash64("page").cast("decimal(20, 0)") * col("times").cast("int")
    )
    token_stats = (
        pages.select("host", "page", inline("occurrences"))
        .groupBy("host", "token", "is_text")
        .agg(
            vector_hash.alias("vector"),
            F.count("*").alias("pages"),
            F.sum("chars").alias("chars"),
        )
        .where(~col("is_text") | (col("pages") >= min_text_pages))
    )
    frequent_tokens = token_stats.join(stage(pages.groupBy("host").count()), "host")
    frequent_tokens = frequent_tokens.where(col("pages") >= min_share * col("count"))
    member = struct("token", "is_text", (col("chars") / col("pages")).alias("chars"))
    classes = frequent_tokens.groupBy("host", "vector", "pages").agg(
        F.min("token").alias("class_id"),
        sort_array(collect_list(member)).alias("tokens"),
    )
    return classes.where(exists("tokens", lambda token: ~token["is_text"])).drop(
        "vector"
    )


def _filter_valid_classes(
    pages: DataFrame, classes: DataFrame, stage: Stage
) -> DataFrame:
    """Return the classes that are valid, with the same token order, on every page they occur on."""
    members = classes.select("host", "class_id", explode("tokens.token").alias("token"))
    member_list = collect_list(struct("token", "class_id")).alias("members")
    hosts = stage(members.groupBy("host").agg(member_list))
    hosts = broadcast_if_small(hosts, length("host") + size("members") * TOKEN_BYTES)

    return_type = from_arrow_type(pa.list_(_PLACEMENT_TYPE)).simpleString()
    inputs = col("sequence"), col("members.token"), col("members.class_id")
    validated = pages.join(hosts, "host").withColumn(
        "seen", map_arrow_chunks(_validate_page_classes, return_type, *inputs)
    )
    is_valid = bool_and("sound") & (F.min("order") == F.max("order"))
    results = validated.select("host", inline("seen")).groupBy("host", "class_id")
    results = results.agg(
        is_valid.alias("valid"), F.min("parent_id").alias("parent_id")
    )
    return results.where("valid").drop("valid")


def _tokenize(htmls: pa.Array) -> pa.Array:
    rows = []
    for html in htmls.to_pylist():
        tokens, token_counts, char_counts = Page(html).tokens, Counter(), Counter()
        for token, node in tokens:
            key = token, isinstance(node, Text)
            token_counts[key] += 1
            char_counts[key] += node.chars if node else 0
        sequence = np.array([token for token, _ in tokens], np.int64).tobytes()
        rows.append(
            (
                sequence,
                [
                    (*key, count, char_counts[key])
                    for key, count in token_counts.items()
                ],
            )
        )
    return pa.array(rows, _TOKENIZED_PAGE_TYPE)


def _validate_page_classes(
    sequences: pa.Array, tokens: pa.Array, class_ids: pa.Array
) -> pa.Array:
    columns = (
        column.to_numpy(zero_copy_only=False)
        for column in (sequences, tokens, class_ids)
    )
    rows = [
        _compute_placements(
            np.frombuffer(page, np.int64).tolist(),
            dict(zip(host_tokens.tolist(), ids.tolist())),
        )
        for page, host_tokens, ids in zip(*columns)
    ]
    return pa.array(rows, pa.list_(_PLACEMENT_TYPE))


def _compute_placements(
    sequence: list[int], token_to_class: Mapping[int, int]
) -> list[tuple]:
    """Return the id, token order hash, parent and validity of each class on a page.

    A class is valid if its tokens repeat in a fixed order and each repetition falls between two
    consecutive tokens of the enclosing class.
    """
    sequence = [token for token in sequence if token in token_to_class]
    class_tokens = defaultdict(list)
    for token in sequence:
        class_tokens[token_to_class[token]].append(token)
    orders = {
        class_id: list(dict.fromkeys(tokens))
        for class_id, tokens in class_tokens.items()
    }
    valid_ids = {
        class_id
        for class_id, tokens in class_tokens.items()
        if tokens == orders[class_id] * tokens.count(tokens[0])
    }

    parents, stack = {}, []
    for token in sequence:
        class_id = token_to_class[token]
        if class_id not in valid_ids:
            continue
        if token == orders[class_id][0]:
            parents[class_id] = stack[-1] if stack else None
            stack.append(class_id)
        while stack[-1] != class_id:
            valid_ids.remove(stack.pop())
        if token == orders[class_id][-1]:
            stack.pop()
    return [
        (
            class_id,
            hash(tuple(orders[class_id])),
            parents.get(class_id),
            class_id in valid_ids,
        )
        for class_id in class_tokens
    ]
