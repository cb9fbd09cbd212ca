"""Extract a web page's article text from the main slots of its host's template."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    length,
    struct,
)

from lakeweir.llm.frames import broadcast_if_small, unique_column_name
from lakeweir.llm.html_tokens import CONTAINERS, HEADINGS, Block, Page, Text
from lakeweir.llm.tasks import map_arrow_chunks, sanitize_text
from lakeweir.llm.templates import (
    MIN_PAGES,
    TOKEN_BYTES,
    deduce_templates,
    extract_host,
)
from lakeweir.workspace import materialize

# Weight multipliers for the text of any subtree that contains one of these elements.
_TAG_WEIGHTS = {"article": 8, "main": 8, "h1": 2}
_DOMINANT_SHARE = 0.6
# Sibling paragraphs with at least this fraction of a container's weight belong to the same article.
_PROSE_SHARE = 0.2
_CONTAINER_TAGS = frozenset({"div", "ol", "section", "table", "ul"})


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column with each page's article to a DataFrame with ``url`` and ``html``.

    ``templates`` comes from :func:`~lakeweir.llm.templates.deduce_templates` and is inferred from
    ``pages`` by default. Template text is treated as boilerplate; all other text fills its slots.
    The article is the innermost template element holding most of the host's slot text, excluding
    anything marked up as menus, ads, forms, comments and the like. Its blocks are joined with a
    single space, with character references decoded and whitespace collapsed.

    A null or empty page, or one without an article, yields empty text. Pages with a null URL count
    as one host. A host's only page, or a page from an unknown host, is scored on its own text.
    Duplicate pages keep their article. All rows and columns are preserved, except that an existing
    ``text`` column is overwritten.
    """
    templates = deduce_templates(pages) if templates is None else templates
    host_col = unique_column_name(pages, "template_host")
    tokens_col = unique_column_name(pages, "template_tokens")
    tokens = templates.select(col("host").alias(host_col), "pages", inline("tokens"))
    fields = ["token", *_TokenStats._fields]
    hosts = materialize(
        tokens.groupBy(host_col).agg(collect_list(struct(*fields)).alias(tokens_col))
    )
    hosts = broadcast_if_small(
        hosts, length(host_col) + F.size(tokens_col) * TOKEN_BYTES
    )

    template_arrays = [coalesce(col(tokens_col)[field], array()) for field in fields]
    text = map_arrow_chunks(
        _extract_articles, "string", sanitize_text("html"), *template_arrays
    )
    joined = pages.join(hosts, extract_host("url") == col(host_col), "left")
    return joined.withColumn("text", text).drop(host_col, tokens_col)


class _TokenStats(NamedTuple):
    """The number of a host's pages that contain a token, and its average plain text length."""

    pages: int
    chars: float


def _extract_articles(*columns: pa.Array) -> pa.Array:
    texts = []
    for html, tokens, pages, chars in zip(
        *(c.to_numpy(zero_copy_only=False) for c in columns)
    ):
        template = dict(
            zip(tokens.tolist(), map(_TokenStats, pages.tolist(), chars.tolist()))
        )
        texts.append(_TemplateAlignment(Page(html), template).article())
    return pa.array(texts, pa.string())


class _TemplateAlignment:
    """A page aligned with its host's template.

    ``fixed_chars`` and ``emphasis`` are keyed by ``id(node)`` and omit boilerplate blocks.
    """

    def __init__(self, page: Page, template: Mapping[int, _TokenStats]):
        self.root, self.template = page.root, template
        self.fixed_chars: dict[int, int] = {}
        self.emphasis: dict[int, int] = {}
        for _, node in reversed([(page.root.token, page.root), *page.tokens]):
            if isinstance(node, Text):
                self.fixed_chars[id(node)] = node.chars if node.token in template else 0
                self.emphasis[id(node)] = 1
            elif node and not node.furniture:
                child_ids = [id(child) for child in self._content(node)]
                self.fixed_chars[id(node)] = sum(map(self.fixed_chars.get, child_ids))
                tag_weight = _TAG_WEIGHTS.get(node.tag, 1)
                self.emphasis[id(node)] = max(
                    [tag_weight, *map(self.emphasis.get, child_ids)]
                )

    def article(self) -> str:
        """Descend to the article's block and return its text, including any heading just above."""
        block, headings = self.root, []
        while block.tag != "article" and (dominant := self._dominant_child(block)):
            children = self._content(block)
            if position := next(
                i for i, child in enumerate(children) if child is dominant
            ):
                headings = [
                    child
                    for child in children[:position]
                    if _get_tag(child) in HEADINGS
                ]
            block = dominant
        # If template text makes up most of the average article, the pages are duplicates.
        is_duplicate = self._slot_chars(block) < self.fixed_chars[id(block)]
        return " ".join(
            self._texts([*headings, *block.children], keep_fixed=is_duplicate)
        )

    def _dominant_child(self, block: Block) -> Block | None:
        """Return the child container that holds the whole article, or None if there is none."""
        children = self._content(block)
        sizes = list(map(self._slot_chars, children))
        sizes = sizes if any(sizes) else [child.chars for child in children]
        weights = [
            size * self.emphasis[id(child)] for child, size in zip(children, sizes)
        ]
        if not any(weights):
            return None
        max_weight = max(weights)
        best = children[weights.index(max_weight)]
        prose_weight = sum(
            weight
            for child, weight in zip(children, weights)
            if _get_tag(child) in ("", "p")
        )
        is_dominant = (
            max_weight >= _DOMINANT_SHARE * sum(weights)
            and prose_weight < _PROSE_SHARE * max_weight
        )
        if (
            is_dominant
            and _get_tag(best) in CONTAINERS
            and not self._is_repetition(best, children)
        ):
            return best
        return None

    def _is_repetition(self, block: Block, siblings: list[Block | Text]) -> bool:
        """Return whether a block is one of several repeated sibling containers.

        Containers with the same name have distinct roles only if the template includes them all.
        """
        same_name = [
            other for other in siblings if _get_tag(other) and other.name == block.name
        ]
        page_counts = {
            self.template.get(other.token, _TokenStats(0, 0)).pages
            for other in same_name
        }
        return len(same_name) > 1 and (
            len(page_counts) > 1 or min(page_counts) < MIN_PAGES
        )

    def _slot_chars(self, node: Block | Text) -> float:
        """Return the length of a node's slot text, using the host's average when available."""
        return max(
            self.template.get(node.token, node).chars - self.fixed_chars[id(node)], 0
        )

    def _content(self, block: Block) -> list[Block | Text]:
        return [child for child in block.children if id(child) in self.fixed_chars]

    def _texts(self, nodes: list[Block | Text], keep_fixed: bool) -> Iterator[str]:
        """Yield the text under ``nodes``, skipping menus (containers whose slots hold only links)."""
        stack = nodes[::-1]
        while stack:
            node = stack.pop()
            if isinstance(node, Text):
                if keep_fixed or node.token not in self.template:
                    yield node.text
            elif not node.furniture:
                template_chars = 0 if keep_fixed else self.fixed_chars[id(node)]
                if node.chars > template_chars or node.tag not in _CONTAINER_TAGS:
                    stack += reversed(node.children)


def _get_tag(node: Block | Text) -> str:
    return node.tag if isinstance(node, Block) else ""
