"""Lenient HTML parser that builds a tree of block elements with text nodes as leaves."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import islice

import xxhash

TEXT_TAG = "#text"

# HTML tags, grouped by how the parser handles them.
PROSE_TAGS = frozenset(
    f"{TEXT_TAG} address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol"
    " p pre summary ul".split()
)
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_LAYOUT_TAGS = frozenset(
    "article center details div fieldset form header main section table tbody td tfoot th thead"
    " tr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe noscript script style textarea title".split()
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "p": PROSE_TAGS | _LAYOUT_TAGS | {"aside", "footer", "menu", "nav"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in class names, ids and roles that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related replies share sidebar social sponsor"
    " sponsored subscribe widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Matches page-specific numeric suffixes, as in "post-1234", and modifiers such as "has-sidebar".
_IGNORED_NAME_PATTERN = re.compile(r"[-_]\d{3,}\b|\b(has|no|with|without)[-_]\S+")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


class Node:
    """A block element or text node. Only nodes with the same ``label`` can be aligned."""

    __slots__ = (
        "tag",
        "label",
        "children",
        "text",
        "chars",
        "link_chars",
        "links",
        "is_marked",
        "has_main",
        "has_headline",
    )

    def __init__(self, tag: str, label: str, text: str = "", is_marked: bool = False):
        self.tag = tag
        self.label = label
        self.text = text
        self.is_marked = is_marked
        self.children: list[Node] = []
        self.chars = len(text)
        self.link_chars = 0
        self.links = 0
        self.has_main = tag == "main"
        self.has_headline = tag == "h1"

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack.extend(reversed(node.children))

    def is_furniture(self, page: Node) -> bool:
        """Return whether this node is boilerplate, based on its markup, heading or link density.

        A wrapper containing the headline and most of the text is kept even if it is a form or
        has a boilerplate class name.
        """
        if self.tag in _BOILERPLATE_TAGS:
            return True
        if not (
            self.is_marked or self._is_mostly_links() or self._is_titled_as_furniture()
        ):
            return False
        has_most_text = 2 * self.chars > page.chars - page.link_chars
        return not (self.has_main or has_most_text and self.has_headline)

    def _is_mostly_links(self) -> bool:
        if self.tag == "p" or self.link_chars <= 0.7 * self.chars:
            return False
        is_standalone_link = self.tag == "div" and not self.has_headline
        return self.links > 1 or is_standalone_link

    def _is_titled_as_furniture(self) -> bool:
        """Return whether this is a div with a heading such as "3 comments" or "Related posts"."""
        if (
            self.tag != "div"
            or not self.children
            or self.children[0].tag not in _SUBHEADING_TAGS
        ):
            return False
        words = (
            word
            for node in self.children[0].walk()
            for word in node.text.lower().split()
        )
        heading_words = list(islice(words, 3))
        return len(heading_words) <= 2 and not _BOILERPLATE_KEYWORDS.isdisjoint(
            heading_words
        )


def parse_html(html: str | None) -> Node:
    """Parse an HTML page into a tree, with no limit on nesting depth."""
    html = html or ""
    builder = _TreeBuilder()
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.close(tag)
        elif tag in _END_TAG_PATTERNS:
            if not attributes.endswith("/"):
                position = _END_TAG_PATTERNS[tag].search(html, position).end()
        else:
            builder.open(tag, attributes)
    builder.add_text(html[position:])
    return builder.finish()


def _describe_element(tag: str, attributes: str) -> tuple[str, set[str], bool]:
    """Return an element's label, its class, id and role tokens, and whether it is hidden."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    raw_names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    names = _IGNORED_NAME_PATTERN.sub("", raw_names)
    tokens = {token.rstrip("0123456789") for token in re.findall("[a-z0-9]+", names)}
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    return " ".join([tag, *sorted(names.split())]), tokens, is_hidden


class _TreeBuilder:
    def __init__(self):
        self._blocks = [Node("body", "body")]
        self._open: list[tuple[str, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []

    def add_text(self, raw: str) -> None:
        text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", raw)) if "&" in raw else raw
        self._parts.append(text)
        if self._open_tags["a"]:
            self._blocks[-1].link_chars += len(text.strip())
            self._blocks[-1].links += 1

    def open(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._parts.append(" ")
            return
        if (
            tag in _IGNORED_TAGS
            or tag in _BOILERPLATE_TAGS
            and attributes.endswith("/")
        ):
            return
        label, tokens, is_marked = tag, (), tag == "form"
        if attributes and (tag != "a" or "class" in attributes):
            label, tokens, is_hidden = _describe_element(tag, attributes)
            is_heading = tag == "h1" or tag in _SUBHEADING_TAGS
            is_marked |= is_hidden or not (
                is_heading or _BOILERPLATE_KEYWORDS.isdisjoint(tokens)
            )
        if tag == "header" or "header" in tokens:
            is_marked |= not (self._open_tags["article"] or self._open_tags["main"])
        # In code blocks, classes such as "comment" indicate syntax highlighting, not boilerplate.
        if is_marked and (self._open_tags["pre"] or self._open_tags["code"]):
            is_marked = False
        is_block = (
            is_marked
            or tag in PROSE_TAGS
            or tag in _LAYOUT_TAGS
            or tag in _BOILERPLATE_TAGS
        )
        if is_block:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._blocks[-1].tag, ()):
                self.close(self._blocks[-1].tag)
            self._end_text()
            self._blocks.append(Node(tag, label, is_marked=is_marked))
        self._open.append((tag, is_block))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its unclosed descendants."""
        if tag in PROSE_TAGS or tag in _LAYOUT_TAGS:
            self._end_text()
        if self._open_tags[tag]:
            while self._end_element() != tag:
                pass

    def finish(self) -> Node:
        while self._open:
            self._end_element()
        self._end_text()
        return self._blocks[0]

    def _end_element(self) -> str:
        tag, is_block = self._open.pop()
        self._open_tags[tag] -= 1
        if is_block:
            self._end_text()
            self._attach(self._blocks.pop())
        return tag

    def _end_text(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._attach(
                    Node(TEXT_TAG, xxhash.xxh3_64_hexdigest(text.encode()), text)
                )
            self._parts.clear()

    def _attach(self, node: Node) -> None:
        parent = self._blocks[-1]
        parent.children.append(node)
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.links += node.links
        parent.has_main |= node.has_main
        parent.has_headline |= node.has_headline
