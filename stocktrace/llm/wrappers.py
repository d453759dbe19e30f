"""Wrapper induction: align the DOM structure shared by a site's pages and extract article text."""

from __future__ import annotations

from collections.abc import Generator, Hashable, Iterator, Sequence
from typing import NamedTuple

import xxhash

from stocktrace.llm.core.dom import PROSE_TAGS, TEXT_TAG, Node

# Minimum smoothed frequency, count / (similar pages + 1), for text at a path to count as template.
MIN_TEMPLATE_SHARE = 0.6
_MIN_TEMPLATE_SHARE_IN_ARTICLE = 0.8

# Minimum share of variable text for a slot with a headline and paragraphs to count as the article.
_MIN_ARTICLE_SHARE = 0.25

NodePairs = list[tuple[Node, Node]]


def simple_tree_matching(left: Node, right: Node) -> NodePairs:
    """Return the maximum matching of same-label nodes that preserves ancestry and sibling order.

    Implements Yang, "Identifying Syntactic Differences Between Two Programs". Only children with
    equal labels are compared, so matching stays cheap with thousands of distinct siblings.
    """
    if left.label != right.label:
        return []
    # Use an explicit stack because DOM depth can exceed Python's recursion limit.
    stack = [_match_subtrees(left, right)]
    pairs = None
    while stack:
        try:
            stack.append(_match_subtrees(*stack[-1].send(pairs)))
            pairs = None
        except StopIteration as exc:
            stack.pop()
            pairs = exc.value
    return pairs


def _match_subtrees(
    left: Node, right: Node
) -> Generator[tuple[Node, Node], NodePairs, NodePairs]:
    """Match two same-label nodes, yielding child pairs and receiving their matchings via send()."""
    columns_by_label: dict[str, list[int]] = {}
    for column, left_child in enumerate(left.children):
        columns_by_label.setdefault(left_child.label, []).append(column)
    # Each cell is (matching size, pairs of the last subtree, previous cell). The cells form a
    # Fenwick tree for prefix-maximum queries: the best matching of the children before a column.
    cells = [(0, None, None)] * (len(left.children) + 1)

    def query_prefix_max(column: int) -> tuple:
        best = cells[0]
        while column:
            best = cells[column] if cells[column][0] >= best[0] else best
            column &= column - 1
        return best

    for right_child in right.children:
        for column in reversed(columns_by_label.get(right_child.label, ())):
            pairs = yield left.children[column], right_child
            prev_cell = query_prefix_max(column)
            index = column + 1
            cell = (prev_cell[0] + len(pairs), pairs, prev_cell)
            while index < len(cells) and cell[0] > cells[index][0]:
                cells[index] = cell
                index += index & -index
    matching, (_, pairs, prev_cell) = [(left, right)], query_prefix_max(
        len(left.children)
    )
    while pairs:
        matching += pairs
        _, pairs, prev_cell = prev_cell
    return matching


class Skeleton:
    """The element tree of a layout, with node IDs assigned in document order."""

    def __init__(self, outline: Sequence[tuple[int, str]]):
        """Rebuild the tree from a sequence of (depth, label) pairs."""
        path: list[Node] = []
        self._numbers: dict[Node, int] = {}
        for node_id, (depth, label) in enumerate(outline):
            node = Node("", label)
            self._numbers[node], path[depth:] = node_id, [node]
            if depth:
                path[depth - 1].children.append(node)
        self._root = path[0]

    def align(self, other: Skeleton) -> dict[int, int]:
        """Map each matched node ID in ``other`` to the corresponding ID in this skeleton."""
        pairs = simple_tree_matching(self._root, other._root)
        return {other._numbers[right]: self._numbers[left] for left, right in pairs}

    def totals(self, node_values: dict[int, int]) -> dict[int, int]:
        """Sum ``node_values`` over each node and its descendants, keyed by node ID."""
        totals: dict[int, int] = {}
        for node, node_id in reversed(self._numbers.items()):
            descendant_total = sum(
                totals[self._numbers[child]] for child in node.children
            )
            totals[node_id] = node_values.get(node_id, 0) + descendant_total
        return totals


class TextOccurrence(NamedTuple):
    """The location and length of a text node on a page."""

    place: int
    """Hash of the text and its tag path."""
    box: int
    """Hash of the tag path of the innermost enclosing layout container."""
    node: int
    """Index of the parent node in the page outline."""
    chars: int


class PageStructure:
    """A page's element tree with boilerplate removed and similar siblings merged into one node.

    ``outline`` holds each node's depth and label, and ``members`` the elements merged into it.
    ``boxes`` holds the path hashes of the layout containers, down to those that contain prose.
    ``layout`` hashes only these, so a table or image inside an article does not affect it.
    """

    def __init__(self, page: Node):
        self.outline: list[tuple[int, str]] = []
        self.members: list[list[Node]] = []
        self.boxes: list[int] = []
        self.texts: dict[Node, TextOccurrence] = {}
        stack = [([page], 0, 0, 0, True)]
        while stack:
            members, depth, parent_hash, box_hash, may_be_box = stack.pop()
            first, node_id = members[0], len(self.outline)
            path_hash = _hash_text(first.label, parent_hash)
            self.outline.append((depth, first.label))
            self.members.append(members)
            if is_box := may_be_box and first.tag not in PROSE_TAGS:
                self.boxes.append(box_hash := path_hash)
            sibling_groups: dict[Hashable, list[Node]] = {}
            for child in (child for member in members for child in member.children):
                if child.text:
                    self.texts[child] = TextOccurrence(
                        _hash_text(child.label, path_hash),
                        box_hash,
                        node_id,
                        child.chars,
                    )
                elif not child.is_furniture(page):
                    sibling_groups.setdefault(_sibling_signature(child), []).append(
                        child
                    )
            may_contain_boxes = first is page or is_box and not _contains_prose(first)
            stack += (
                (group, depth + 1, path_hash, box_hash, may_contain_boxes)
                for group in reversed(sibling_groups.values())
            )
        self.layout = _hash_text(str(self.boxes))

    def content(self) -> int:
        """Return a content hash that is equal for pages differing only in boilerplate."""
        return _hash_text(str((self.outline, list(map(tuple, self.texts.values())))))


def _hash_text(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _sibling_signature(node: Node) -> Hashable:
    """Return the key used to group structurally similar siblings."""
    return node.label, node.tag in PROSE_TAGS or frozenset(
        child.tag for child in node.children
    )


def _contains_prose(node: Node) -> bool:
    return node.tag == "article" or any(
        child.tag in (TEXT_TAG, "p") for child in node.children
    )


def count_variable_chars(page: Node, template_nodes: set[Node]) -> dict[Node, int]:
    """Count non-template characters in each node's subtree. Boilerplate nodes are omitted."""
    nodes = [page]
    for node in nodes:
        nodes += [
            child
            for child in node.children
            if child.text or not child.is_furniture(page)
        ]
    sizes: dict[Node, int] = {}
    for node in reversed(nodes):
        if node.text:
            sizes[node] = 0 if node in template_nodes else node.chars
        else:
            sizes[node] = sum(sizes.get(child, 0) for child in node.children)
    return sizes


class NodeUsage(NamedTuple):
    """Statistics for one node, aggregated over all pages with the same layout."""

    share: float
    """Smoothed frequency: pages containing the node / (total pages + 1)."""
    mean_chars: float
    """Mean length of the node's variable text across the pages that contain it."""


def extract_article_text(page: Node, usage: dict[Node, NodeUsage]) -> str:
    """Extract the text of the page's main content slot, excluding template text and boilerplate.

    ``usage`` covers aligned slots and template text. Other nodes are scored from this page alone.
    """

    def get_template_nodes(min_share: float) -> set[Node]:
        return {
            node
            for node, stats in usage.items()
            if node.text and stats.share >= min_share
        }

    template_nodes = get_template_nodes(MIN_TEMPLATE_SHARE)
    sizes = count_variable_chars(page, template_nodes)
    expected_chars: dict[Node, float] = dict(sizes)
    for node in reversed(list(_iter_content_nodes(page, sizes))):
        if node in usage and node.tag not in PROSE_TAGS:
            expected_chars[node] = usage[node].mean_chars
        elif node.tag not in PROSE_TAGS:
            expected_chars[node] = sum(
                expected_chars.get(child, 0) for child in node.children
            )

    def extract_slot_texts(slot: Node) -> list[str]:
        excluded = (
            get_template_nodes(_MIN_TEMPLATE_SHARE_IN_ARTICLE)
            if slot.tag == "article"
            else template_nodes
        )
        text_nodes = [node for node in _iter_content_nodes(slot, sizes) if node.text]
        # A mostly constant slot holds an article duplicated across the site, so keep all its text.
        template_chars = sum(node.chars for node in text_nodes if node in excluded)
        is_duplicate_article = slot is not page and template_chars > max(
            expected_chars[slot], sizes[slot]
        )
        return [
            node.text
            for node in text_nodes
            if is_duplicate_article or node not in excluded
        ]

    return " ".join(
        text
        for slot in _find_article_slots(page, expected_chars)
        for text in extract_slot_texts(slot)
    )


def _iter_content_nodes(root: Node, sizes: dict[Node, float]) -> Iterator[Node]:
    """Iterate over ``root`` and its descendants in document order, skipping boilerplate."""
    return (node for node in root.walk() if node in sizes)


def _find_article_slots(
    page: Node, expected_chars: dict[Node, float]
) -> Iterator[Node]:
    """Yield the smallest nodes that together contain the whole article, in document order."""
    subtree_tags: dict[Node, set[str]] = {}
    for node in reversed(list(_iter_content_nodes(page, expected_chars))):
        node_tags = (
            {node.tag} & {"main", "article", "h1", "p"}
            if expected_chars[node]
            else set()
        )
        subtree_tags[node] = node_tags.union(
            *(subtree_tags.get(child, ()) for child in node.children)
        )
    stack = [(page, True)]
    while stack:
        node, may_narrow = stack.pop()
        if may_narrow:
            selected, best = _narrow_to_article(node, expected_chars, subtree_tags)
            stack += [(slot, slot is best) for slot in reversed(selected)]
        else:
            yield node


def _narrow_to_article(
    parent: Node, expected_chars: dict[Node, float], subtree_tags: dict[Node, set[str]]
) -> tuple[list[Node], Node | None]:
    """Return the article nodes (``parent`` or its children) and the next to search, if any."""

    def find_slots_containing(tag: str) -> list[Node]:
        return [
            child
            for child in slots
            if child.tag not in PROSE_TAGS and tag in subtree_tags[child]
        ]

    slots = [child for child in parent.children if expected_chars.get(child)]
    if parent.tag == "article" or not slots:
        return [parent], None
    semantic_slots = find_slots_containing("main") or find_slots_containing("article")
    headline_slots = find_slots_containing("h1")
    # Teasers and comments may also use <article> and be longer, so the headline takes precedence.
    if semantic_slots:
        slots = [
            child
            for child in slots
            if child in semantic_slots or child in headline_slots
        ]
    total_chars = sum(map(expected_chars.get, slots))
    candidates = [
        child for child in find_slots_containing("p") if child in headline_slots
    ]
    best = candidates[0] if len(candidates) == 1 else None
    if not best or expected_chars[best] < _MIN_ARTICLE_SHARE * total_chars:
        best = max(slots, key=expected_chars.get)
        if best.tag in PROSE_TAGS or 2 * expected_chars[best] <= total_chars:
            return (slots if semantic_slots else [parent]), None

    is_paragraph = all(child.tag == TEXT_TAG for child in best.children)
    is_repeatable = best.tag == "section" or is_paragraph or best.label != best.tag
    selected = []
    for child in slots:
        is_continuation = is_repeatable and child.label == best.label
        is_headline = child in headline_slots and best not in headline_slots
        if child is best or is_continuation or is_headline or child.tag in PROSE_TAGS:
            selected.append(child)
    return selected, best
