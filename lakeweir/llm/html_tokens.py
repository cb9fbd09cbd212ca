"""Parse a web page into a token sequence and a tree of blocks, tolerating malformed markup.

A token is the start of a block element, its end, or a run of text. Each token is hashed with its
ancestor path, so the same tag in different roles yields different tokens. Containers with the same
name are distinguished by their position among their siblings.
"""

from __future__ import annotations

import functools
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html import unescape

import xxhash

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Page layout elements.
CONTAINERS = frozenset(
    "article body center div form html main section table tbody td tr".split()
)

# HTML block-level, void and raw text elements.
_BLOCKS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = "iframe noembed noframes noscript script style textarea title".split()

# The open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and words in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe""".split()
)
# Prefixes of classes that describe an element's context or topic rather than the element itself.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MARKUP = re.compile(
    r"""<(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:-->|\Z))|<[!?/][^>]*>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_SELF_CLOSING = ("/", " /", '"/', "'/")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}


@dataclass(slots=True)
class Text:
    """A text node. ``chars`` counts its characters outside links and boilerplate."""

    token: int
    text: str
    chars: int


@dataclass(slots=True)
class Block:
    """A block element.

    ``name`` is its tag and first label, ``furniture`` flags it as boilerplate, and ``chars`` is the
    total over its descendant text nodes.
    """

    token: int
    tag: str
    name: str
    furniture: bool = False
    chars: int = 0
    children: list[Block | Text] = field(default_factory=list)


class Page:
    """A parsed HTML page.

    ``root`` is the block tree. ``tokens`` pairs each token with its node, or None for an end token.
    """

    def __init__(self, html: str):
        self.root = Block(0, "", "")
        self.tokens: list[tuple[int, Block | Text | None]] = []
        self._open: list[tuple[str, Block | None]] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._blocks = [(self.root, -1)]
        self._namesakes: Counter[tuple[int, str]] = Counter()
        self._run: list[str] = []
        self._plain_chars = 0

        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._text(html[pos : markup.start()])
            pos = markup.end()
            slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if tag in ("br", "hr"):
                self._run.append(" ")
            elif slash:
                self._end(tag)
            elif tag not in _BLOCKS and attributes[-2:] in _SELF_CLOSING:
                continue
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
            elif tag and tag not in _VOID:
                self._start(tag, attributes)
        self._text(html[pos:])
        self._close_from(0)
        self._flush()

    def _text(self, raw_text: str) -> None:
        if raw_text:
            self._run.append(unescape(raw_text))
            if not self._depths["a"]:
                self._plain_chars += len(self._run[-1].strip())

    def _flush(self) -> None:
        if text := " ".join("".join(self._run).split()):
            block = self._blocks[-1][0]
            text_node = Text(
                _hash_token(f"#{text}", block.token), text, self._plain_chars
            )
            block.children.append(text_node)
            block.chars += text_node.chars
            self.tokens.append((text_node.token, text_node))
        self._run, self._plain_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        name, boilerplate_hints = _get_name_and_boilerplate_hints(tag, attributes)
        if self._depths["article"]:
            boilerplate_hints -= {"header"}
        block = None
        if tag in _BLOCKS or boilerplate_hints:
            self._flush()
            tags_to_close = (
                {"p", *_IMPLIED_END_TAGS.get(tag, ())} if tag in _BLOCKS else ()
            )
            while self._blocks[-1][0].tag in tags_to_close:
                self._close_from(self._blocks[-1][1])
            if tag == "main" or tag == "h1" and self._depths["article"]:
                self._clear_wrappers()
            parent = self._blocks[-1][0]
            self._namesakes[id(parent), name] += tag in CONTAINERS
            role = f"{name} {self._namesakes[id(parent), name]}"
            block = Block(
                _hash_token(role, parent.token), tag, name, bool(boilerplate_hints)
            )
            parent.children.append(block)
            self.tokens.append((block.token, block))
            self._blocks.append((block, len(self._open)))
        self._depths[tag].append(len(self._open))
        self._open.append((tag, block))

    def _clear_wrappers(self) -> None:
        """Clear the boilerplate flag on ``div`` and ``form`` wrappers around the main content.

        Some sites wrap the whole page in a form, or in a ``div`` named after its sidebar.
        """
        for block, _ in self._blocks:
            if block.tag in ("article", "main"):
                break
            block.furniture &= block.tag not in ("div", "form")

    def _end(self, tag: str) -> None:
        """Handle an end tag. A plain inline element does not close a block opened inside it."""
        depths = self._depths[tag]
        if depths and (self._open[depths[-1]][1] or depths[-1] > self._blocks[-1][1]):
            self._close_from(depths[-1])
        elif tag in _BLOCKS:
            self._flush()

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, block = self._open.pop()
            self._depths[tag].pop()
            if block:
                self._flush()
                self._blocks.pop()
                if block.furniture:
                    block.chars = 0
                self._blocks[-1][0].chars += block.chars
                self.tokens.append((~block.token, None))


def _hash_token(name: str, parent_token: int) -> int:
    return xxhash.xxh3_64_intdigest(name.encode(), parent_token) >> 1


@functools.lru_cache(maxsize=4096)
def _get_name_and_boilerplate_hints(
    tag: str, attributes: str
) -> tuple[str, frozenset[str]]:
    """Return an element's name and the hints that mark it as boilerplate.

    The name distinguishes the element from its siblings and is stable across pages.
    """
    if tag in ("html", "body", "main"):
        return tag, frozenset()
    attrs = {
        name: "".join(groups)
        for name, *groups in _ATTRIBUTE.findall(attributes.lower())
    }
    labels = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    element_labels = [
        label for label in labels if not label.startswith(_MODIFIER_PREFIXES)
    ]
    words = [re.findall("[a-z]+", label) for label in element_labels]
    hints = _BOILERPLATE_WORDS.intersection(word for label in words for word in label)
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        hints |= {"hidden"}
    return ".".join([tag, *(words[0] if words else ())]), hints | (
        {tag} & _BOILERPLATE_TAGS
    )
