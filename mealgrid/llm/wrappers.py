"""Wrapper induction with union-free regular expressions over page tokens (Crescenzi, Mecca and Merialdo, VLDB 2001).

A wrapper is a sequence of tags, text slots and groups, each of which may be optional or repeated. A single
page is itself a wrapper. Two wrappers are merged by aligning them: mismatched text turns a literal into a
slot, consecutive matching nodes become a repeated group, and nodes present on only one side become optional.

All traversals are iterative, so pages may be nested to any depth.
"""

import json
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import takewhile

from mealgrid.llm.html_tokens import ITEM_TAGS, EXCLUDED_ROLES, Element

GROUP = "()"
# Replaces a named subtree that was split off to be generalised separately.
PLACEHOLDER = "@"
VARIES = -1

COUNT_FIELDS = (
    "instances",
    "chars",
    "link_chars",
    "item_chars",
    "children",
    "captions",
)
STAT_FIELDS = ("repeated", "pages", *COUNT_FIELDS, "literal", "story")
STORED_FIELDS = ("label", "role", "optional", *STAT_FIELDS)


@dataclass(slots=True, eq=False, repr=False)
class Pattern:
    """A wrapper node, with statistics aggregated over its instances on all merged pages.

    ``item_chars`` counts the non-link characters in its direct paragraphs and lists. ``literal`` is the checksum of a
    slot's texts on a page, or of their trailing call to action. ``story`` is the checksum of the titles and longest
    block of the pages containing it. Each becomes ``VARIES`` once two pages differ. The last three fields are not
    serialized: ``blocks`` holds a single page's text block indices for this node, ``openings`` holds hashes of the tag
    sequences the node can start with, and ``places`` caches the child positions by label for a finalized wrapper.
    """

    label: str
    role: str = ""
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    instances: int = 1
    chars: int = 0
    link_chars: int = 0
    item_chars: int = 0
    children: int = 0
    captions: int = 0
    literal: int = VARIES
    story: int = VARIES
    parts: list["Pattern"] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)
    openings: set[int] = field(init=False)
    places: dict[str, list[int]] | None = None

    def __post_init__(self) -> None:
        self.find_openings()

    @property
    def tag(self) -> str:
        """The element's tag name, without its class."""
        return self.label.partition(".")[0]

    def __str__(self) -> str:
        tokens, stack = [], [self]
        while stack:
            if isinstance(node := stack.pop(), str):
                tokens.append(node)
                continue
            name = f"{node.label}:{node.role}" if node.role else node.label
            prefix, suffix = (
                GROUP
                if node.label == GROUP
                else (f"<{name} ", ">") if node.parts else (name, "")
            )
            body = [item for child in node.parts for item in (" ", child)][1:]
            stack += [
                suffix + ("", "+", "?", "*")[node.repeated + 2 * node.optional],
                *reversed(body),
                prefix,
            ]
        return "".join(tokens)

    def walk(self) -> Iterator["Pattern"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.parts)

    def find_openings(self) -> None:
        """Recompute ``openings`` from the child nodes."""
        prefixes = set()
        for child in self.parts if self.role not in ("main", "header") else ():
            prefixes |= child.openings
            if not child.optional and child.role not in EXCLUDED_ROLES:
                break
        self.openings = (
            prefixes
            if self.label == GROUP
            else {hash((self.label, self.role, p)) for p in prefixes or [0]}
        )


def to_json(pattern: Pattern) -> str:
    """Serialize a wrapper for table storage as a list of nodes in document order, each with its child count."""
    return json.dumps(
        [
            [*(getattr(node, name) for name in STORED_FIELDS), len(node.parts)]
            for node in pattern.walk()
        ]
    )


def from_json(text: str) -> Pattern:
    """Deserialize a wrapper produced by :func:`to_json`."""
    subtrees: list[Pattern] = []
    for *values, child_count in reversed(json.loads(text)):
        subtrees.append(
            Pattern(*values, parts=[subtrees.pop() for _ in range(child_count)])
        )
    return subtrees[0]


def build_page_pattern(page: Element, blocks: Sequence[str]) -> Pattern:
    """Build the wrapper for one page, collapsing repeats into groups and dropping the contents of boilerplate."""
    elements, stack = [], [page]
    while stack:
        element = stack.pop()
        elements.append(
            (
                element,
                children := [] if element.role in EXCLUDED_ROLES else element.children,
            )
        )
        stack += reversed(children)
    titles = [
        blocks[text.block]
        for elem, texts in elements
        if elem.tag == "h1"
        for text in texts
        if text.block >= 0
    ]
    longest_block = max(
        (blocks[elem.block] for elem, _ in elements if elem.block >= 0),
        key=len,
        default="",
    )
    content_hash = _checksum(" ".join([*titles, longest_block]))

    subtrees: list[Pattern] = []
    for element, children in reversed(elements):
        nodes = _collapse_all_repeats([subtrees.pop() for _ in children])
        pattern = Pattern(
            element.label,
            element.role,
            chars=element.chars,
            link_chars=element.link_chars,
            parts=nodes,
        )
        pattern.children = len(children)
        pattern.item_chars = sum(
            child.chars - child.link_chars
            for child in children
            if child.tag in ITEM_TAGS
        )
        if element.block >= 0:
            pattern.literal, pattern.story = (
                _checksum(element.call or blocks[element.block]),
                content_hash,
            )
            pattern.blocks, pattern.captions = [element.block], element.caption
        subtrees.append(pattern)
    return subtrees[0]


def split_at_named_parts(page: Pattern) -> list[tuple[int, str, Pattern]]:
    """Split a page pattern into its root and named subtrees, leaving a placeholder where each subtree was.

    Return ``(parent fragment index, enclosing tag, fragment)`` tuples in document order. ``page`` is consumed.
    """
    fragments, stack = [], [(-1, "", page, True)]
    while stack:
        parent_idx, tag, node, is_fragment_root = stack.pop()
        if is_fragment_root:
            fragments.append((parent_idx, tag, node))
            parent_idx = len(fragments) - 1
        tag = tag if node.label == GROUP else node.tag
        stack += [
            (parent_idx, tag, child, child.label != child.tag)
            for child in reversed(node.parts)
        ]
        node.parts = [
            child if child.label == child.tag else _make_placeholder(child)
            for child in node.parts
        ]
    return fragments


def reassemble_pattern(fragments: Sequence[Pattern]) -> Pattern:
    """Rebuild a page pattern from the fragments produced by :func:`split_at_named_parts`."""
    page, *subtrees = fragments
    replacements = iter(subtrees)
    for node in page.walk():
        if node.label == PLACEHOLDER:
            replacement = next(replacements)
            for name in (*STORED_FIELDS, "parts"):
                setattr(node, name, getattr(replacement, name))
    return page


def add_up(total: Pattern, other: Pattern) -> Pattern:
    """Merge in the statistics of other pages with identical structure, like :func:`merge` but without alignment."""
    for target, source in zip(total.walk(), other.walk(), strict=True):
        _merge_stats(target, source, same_page=False)
    return total


def merge(wrapper: Pattern, other: Pattern, same_page: bool = False) -> Pattern:
    """Generalise ``wrapper`` in place to also match everything ``other`` matches. ``other`` is consumed."""
    pairs = [(wrapper, other)]
    for target, source in pairs:
        _merge_stats(target, source, same_page)
        aligned = align(target.parts, source.parts)
        pairs += filter(all, aligned)
        target.parts = [left or right for left, right in aligned]
        for child, pair in zip(target.parts, aligned, strict=True):
            child.optional |= not all(pair)
    for target, _ in reversed(pairs):
        target.find_openings()
    return wrapper


def align(
    left: list[Pattern], right: list[Pattern]
) -> list[tuple[Pattern | None, Pattern | None]]:
    """Match as many nodes as possible while preserving order. Unmatched nodes are paired with None.

    Uses bit-parallel longest common subsequence (LCS), with each row of the DP table stored as an integer bitmask.
    """
    if _all_alike(left, right):
        return list(zip(left, right, strict=True))
    left, right = _apply_model_groups(right, left), _apply_model_groups(left, right)
    rows = [(1 << len(left)) - 1]
    positions = _index_positions(left)
    for node in right:
        matches = rows[-1] & sum(
            1 << pos
            for pos in positions.get(node.label, ())
            if are_alike(left[pos], node)
        )
        rows.append((rows[-1] + matches | rows[-1] - matches) & rows[0])

    pairs, i, j = [], len(left), len(right)
    while i or j:
        prefix_mask = (1 << i) - 1
        if i and rows[j] >> (i - 1) & 1:
            end, i = i, (~rows[j] & prefix_mask).bit_length()
            pairs += [(unmatched, None) for unmatched in reversed(left[i:end])]
        elif (rows[j] & prefix_mask).bit_count() == (
            rows[j - 1] & prefix_mask
        ).bit_count():
            j -= 1
            pairs.append((None, right[j]))
        else:
            i, j = i - 1, j - 1
            pairs.append((left[i], right[j]))
    return pairs[::-1]


def find_alignment_candidates(wrapper: Pattern, page: Pattern) -> list[Pattern]:
    """Return only the children of a finalized wrapper that affect alignment with the children of ``page``.

    Each candidate's next sibling is included so that non-adjacent nodes are not mistaken for a group.
    """
    if wrapper.places is None:
        wrapper.places = _index_positions(wrapper.parts)
    group_members = [
        child for node in page.parts if node.label == GROUP for child in node.parts
    ]
    labels = {GROUP, *(node.label for node in page.parts + group_members)}
    positions = {
        pos + offset
        for label in labels
        for pos in wrapper.places.get(label, ())
        for offset in (0, 1)
    }
    return [wrapper.parts[pos] for pos in sorted(positions - {len(wrapper.parts)})]


def are_alike(left: Pattern, right: Pattern) -> bool:
    """Return whether two nodes share a label, a role and, if both have children, an opening tag sequence."""
    if left.label != right.label or left.role != right.role:
        return False
    return not (left.parts and right.parts and left.openings.isdisjoint(right.openings))


def _make_placeholder(node: Pattern) -> Pattern:
    return Pattern(PLACEHOLDER, node.role, pages=node.pages, instances=node.instances)


def _merge_stats(target: Pattern, source: Pattern, same_page: bool) -> None:
    for name in COUNT_FIELDS:
        setattr(target, name, getattr(target, name) + getattr(source, name))
    target.optional |= source.optional
    target.repeated |= source.repeated
    target.story = target.story if target.story == source.story else VARIES
    if target.literal != source.literal:
        target.literal = (
            _checksum(f"{target.literal} {source.literal}") if same_page else VARIES
        )
    if same_page:
        target.blocks += source.blocks
    else:
        target.pages += source.pages


def _checksum(text: str) -> int:
    return zlib.crc32(text.encode())


def _index_positions(nodes: Sequence[Pattern]) -> dict[str, list[int]]:
    positions = {}
    for pos, node in enumerate(nodes):
        positions.setdefault(node.label, []).append(pos)
    return positions


def _all_alike(left: Sequence[Pattern], right: Sequence[Pattern]) -> bool:
    return len(left) == len(right) and all(map(are_alike, left, right))


def _collapse_all_repeats(nodes: list[Pattern]) -> list[Pattern]:
    """Collapse consecutive repeats of every period, shortest period first."""
    period = 1
    while 2 * period <= len(nodes):
        nodes = (
            _collapse_repeats(nodes, period) if _may_repeat(nodes, period) else nodes
        )
        period += 1
    return nodes


def _may_repeat(nodes: Sequence[Pattern], period: int) -> bool:
    """Check if ``period`` consecutive nodes match the next ``period``. Such a run must span a multiple of the period."""

    def match_length(positions: range) -> int:
        return sum(
            1
            for _ in takewhile(
                lambda i: are_alike(nodes[i], nodes[i + period]), positions[:period]
            )
        )

    end = len(nodes) - period
    return any(
        match_length(range(i, end)) + match_length(range(i - 1, -1, -1)) >= period
        for i in range(0, end, period)
    )


def _collapse_repeats(nodes: list[Pattern], period: int) -> list[Pattern]:
    """Replace each run of matching sequences of ``period`` nodes with a single repeated node."""
    collapsed, start = [], 0
    while start < len(nodes):
        end = start + period
        while _all_alike(nodes[start : start + period], nodes[end : end + period]):
            end += period
        if end == start + period:
            collapsed.append(nodes[start])
            start += 1
            continue
        repeats = [
            _make_group(nodes[i : i + period]) for i in range(start, end, period)
        ]
        collapsed.append(
            reduce(lambda acc, repeat: merge(acc, repeat, same_page=True), repeats)
        )
        collapsed[-1].repeated, start = True, end
    return collapsed


def _apply_model_groups(
    model: Sequence[Pattern], nodes: list[Pattern]
) -> list[Pattern]:
    """Group each run of ``nodes`` that matches a single occurrence of a ``model`` group, so the two can align."""
    bodies = [
        group.parts for group in model if group.label == GROUP and len(group.parts) > 1
    ]
    grouped, start = [], 0
    while bodies and start < len(nodes):
        length = next(
            (
                len(body)
                for body in bodies
                if _all_alike(body, nodes[start : start + len(body)])
            ),
            1,
        )
        grouped.append(_make_group(nodes[start : start + length]))
        start += length
    return grouped or nodes


def _make_group(nodes: list[Pattern]) -> Pattern:
    if len(nodes) == 1:
        return nodes[0]
    chars = sum(node.chars for node in nodes)
    link_chars = sum(node.link_chars for node in nodes)
    pages = max(node.pages for node in nodes)
    instances = min(node.instances for node in nodes)
    return Pattern(
        GROUP,
        pages=pages,
        instances=instances,
        chars=chars,
        link_chars=link_chars,
        parts=nodes,
    )
