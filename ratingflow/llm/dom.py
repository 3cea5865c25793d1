"""Parse HTML into a tree of block elements with text runs as leaves.

The parser handles only what affects a page's visible blocks: raw-text elements, comments, and optional, unmatched or
missing end tags. Inline markup does not split a text run. Parsing is linear in page size, even for malformed HTML.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Block-level tags, grouped by node kind. Each one ends the current text run.
BLOCK_TAGS = {
    "paragraph": "p pre blockquote figcaption caption address dd dt summary legend",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "item": "li",
    "list": "ul ol dl menu dir",
    "cell": "td th",
    "table": "table thead tbody tfoot tr",
    "box": "div section center figure details hgroup fieldset",
    "article": "article main",
    "margin": "nav aside footer dialog search",
    "header": "header",
    "form": "form",
}
# Keywords in tag names, classes, ids and roles that indicate which page section an element belongs to.
HINT_WORDS = {
    "content": "article main content post entry story text body prose blog",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar toc tabs skip",
    "header": "header masthead topbar banner logo brand",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side rail widget complementary related recommended popular trending teaser",
    "notice": "notice cookie cookies consent gdpr alert dialog modal popup overlay disclaimer paywall",
    "advert": "ad ads adv advert adverts advertisement advertising adsense adslot sponsor sponsored promo promotion",
    "form": "form search login signup subscribe subscription newsletter",
    "comment": "comment comments reply replies respond responses discussion thread feedback",
    "meta": "share sharing social meta byline author tags",
}
HINTS = list(HINT_WORDS)
KINDS = ["text", *BLOCK_TAGS]

_TAG_TO_KIND = {
    tag: KINDS.index(kind) for kind, tags in BLOCK_TAGS.items() for tag in tags.split()
}
_WORD_TO_HINT_BIT = {
    word: 1 << bit
    for bit, words in enumerate(HINT_WORDS.values())
    for word in words.split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
_RAW_TEXT_TAGS = "script style title textarea noscript noframes noembed iframe".split()
_NON_RENDERED_TAGS = frozenset(
    "template svg select datalist button object canvas audio video".split()
)
_FORM_CONTROL_TAGS = frozenset("input button select textarea".split())
# Start tag -> (tags it implicitly closes, scope boundary tags). An element stays open if a boundary is open inside it.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    "a": (("a",), tuple(_TAG_TO_KIND)),
}
_HEADING_TAGS = tuple(f"{BLOCK_TAGS['title']} {BLOCK_TAGS['heading']}".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifiers such as "has-sidebar" or "tag-social" describe the page or its topic rather than the element itself.
_MODIFIER_PATTERN = re.compile(
    r"(?<![^\s_-])(?:has|no|with|without|tag|category)[-_]\S*", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Node(NamedTuple):
    """A block element or text run. A run inherits the hints of the inline elements that wrap most of its text."""

    parent: int
    kind: int
    hints: int
    depth: int
    chars: int = 0
    link_chars: int = 0
    inline_tags: int = 0
    echoes_title: bool = False
    controls: int = 0


@dataclass
class Forest:
    """Flattened page trees in document order. Node ``n``'s subtree is ``nodes[n:ends[n]]``; a root is its own parent."""

    nodes: list[Node] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    roots: list[int] = field(default_factory=list)

    def add(self, node: Node, text: str = "") -> int:
        """Append a node that has no children yet and return its index."""
        self.nodes.append(node)
        self.ends.append(len(self.nodes))
        self.texts.append(text)
        return len(self.nodes) - 1


def parse_pages(pages: list[str]) -> Forest:
    """Parse each page into a tree, decoding character references and collapsing whitespace in text runs."""
    forest = Forest()
    for html in pages:
        _TreeBuilder(forest).read(html)
    return forest


class _OpenElement(NamedTuple):
    tag: str
    block: int
    is_block: bool
    is_hidden: bool
    is_link: bool
    inline_hints: int


class _TreeBuilder:
    def __init__(self, forest: Forest) -> None:
        root = forest.add(Node(len(forest.nodes), _TAG_TO_KIND["div"], 0, 0))
        forest.roots.append(root)
        self._forest = forest
        self._stack = [_OpenElement("", root, True, False, False, 0)]
        self._places: dict[str, list[int]] = {"": [0]}
        self._run: list[tuple[str, _OpenElement]] = []
        self._inline_tags, self._title = 0, ""

    def read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._text(html[position : markup.start()])
            position, (slash, tag, attributes) = markup.end(), markup.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if slash:
                self._end(tag)
                continue
            self._start(tag, attributes)
            if tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                end_tag = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
                if end_tag and tag == "title" and not self._title:
                    self._title = " ".join(
                        _decode_entities(html[position : end_tag.start()]).split()
                    )
                position = end_tag.end() if end_tag else len(html)
        self._text(html[position:])
        self._close_from(0)

    def _text(self, text: str) -> None:
        if text and not self._stack[-1].is_hidden:
            self._run.append(
                (_decode_entities(text) if "&" in text else text, self._stack[-1])
            )

    def _start(self, tag: str, attributes: str) -> None:
        kind = _TAG_TO_KIND.get(tag)
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, boundary_tags = _IMPLIED_END_TAGS[tag]
            if (
                stack_index := self._innermost(tags_to_close)
            ) > 0 and stack_index > self._innermost(boundary_tags):
                self._close_from(stack_index)
        if (kind or tag == "hr") and not self._stack[-1].is_hidden:
            self._end_run()
        if (
            kind
            and self._places.get("p")
            and self._places["p"][-1] > self._innermost(_NON_RENDERED_TAGS)
        ):
            self._close_from(self._places["p"][-1])

        nodes = self._forest.nodes
        parent = self._stack[-1]
        self._inline_tags += not kind
        if tag in _FORM_CONTROL_TAGS:
            nodes[parent.block] = nodes[parent.block]._replace(
                controls=nodes[parent.block].controls + 1
            )
        if tag == "br":
            self._text(" ")
        if (
            tag in _VOID_TAGS
            or tag in _RAW_TEXT_END_PATTERNS
            or (tag in _NON_RENDERED_TAGS and attributes.endswith("/"))
        ):
            return
        hints, is_hidden = _get_hints_and_hidden(tag, attributes)
        is_hidden = is_hidden or parent.is_hidden
        is_link = parent.is_link or (tag == "a" and "href" in attributes.lower())
        self._places.setdefault(tag, []).append(len(self._stack))
        if kind and not is_hidden:
            block = self._forest.add(
                Node(parent.block, kind, hints, nodes[parent.block].depth + 1)
            )
            self._stack.append(
                _OpenElement(tag, block, True, False, is_link, parent.inline_hints)
            )
        else:
            self._stack.append(
                _OpenElement(
                    tag,
                    parent.block,
                    False,
                    is_hidden,
                    is_link,
                    parent.inline_hints | hints,
                )
            )

    def _end(self, tag: str) -> None:
        stack_index = self._innermost(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,))
        if stack_index == 0:
            self._text(" " if tag in ("p", "br") else "")
        elif (
            tag in _TAG_TO_KIND
            or tag == "a"
            or self._stack[stack_index].block == self._stack[-1].block
        ):
            self._close_from(stack_index)
        elif (
            self._stack[stack_index].inline_hints
            != self._stack[stack_index - 1].inline_hints
        ):
            self._close_from(stack_index)

    def _innermost(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        """Return the stack index of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            [indices[-1] for tag in tags if (indices := self._places.get(tag))],
            default=0,
        )

    def _close_from(self, stack_index: int) -> None:
        while len(self._stack) > stack_index:
            if self._stack[-1].is_block:
                self._end_run()
                self._forest.ends[self._stack[-1].block] = len(self._forest.nodes)
            self._places[self._stack.pop().tag].pop()

    def _end_run(self) -> None:
        if not self._run:
            return
        run, inline_tags, self._run, self._inline_tags = (
            self._run,
            self._inline_tags,
            [],
            0,
        )
        if text := " ".join("".join([fragment for fragment, _ in run]).split()):
            link_chars, chars_by_hint_mask = 0, Counter()
            for fragment, element in run:
                link_chars += element.is_link * len(fragment.strip())
                if element.inline_hints:
                    chars_by_hint_mask[element.inline_hints] += len(fragment.strip())
            hints = max(
                (
                    mask
                    for mask, chars in chars_by_hint_mask.items()
                    if 2 * chars > len(text)
                ),
                default=0,
            )
            block = self._stack[-1].block
            depth = self._forest.nodes[block].depth + 1
            matches_title = 2 * len(text) > len(self._title) and text in self._title
            counts = len(text), min(link_chars, len(text)), inline_tags
            self._forest.add(Node(block, 0, hints, depth, *counts, matches_title), text)


def _decode_entities(text: str) -> str:
    # Truncate numeric references: int() rejects thousands of digits, and a valid code point has at most seven.
    return unescape(
        _NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text) if "&#" in text else text
    )


def _get_hints_and_hidden(tag: str, attributes: str) -> tuple[int, bool]:
    """Return an element's hint bitmask and whether it is hidden."""
    if not attributes and tag.isalpha():
        return _WORD_TO_HINT_BIT.get(tag, 0), tag in _NON_RENDERED_TAGS
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        [
            tag,
            *(
                attrs.get(name, "")
                for name in ("class", "id", "role", "itemprop", "aria-label")
            ),
        ]
    )
    hints = sum(
        {
            _WORD_TO_HINT_BIT.get(word.lower(), 0)
            for word in _NAME_PART_PATTERN.findall(_MODIFIER_PATTERN.sub("", names))
        }
    )
    return hints, tag in _NON_RENDERED_TAGS or "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
