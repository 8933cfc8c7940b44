"""Identify the slots in a page's pattern that contain the article.

Selection uses host-level statistics: each part's average text length, whether its text varies, and whether it repeats.
The article container is selected first, so that a two-line article is found even next to a long sidebar. All variable
text in the container is kept, unless the markup identifies it as non-article content or it is a user comment.
Individual texts are never filtered by length.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

from mealgrid.llm.html_tokens import (
    HEADING_TAGS,
    ITEM_TAGS,
    LINKS,
    PROSE_TAGS,
    TEXT,
    EXCLUDED_ROLES,
)
from mealgrid.llm.wrappers import (
    STAT_FIELDS,
    GROUP,
    VARIES,
    Pattern,
    align,
    are_alike,
    find_alignment_candidates,
)

# Text belongs to the template if it is identical on all its pages, and at least this many of them are not duplicates.
MIN_LITERAL_PAGES = 3
# A container's score is multiplied if it follows the page title, and divided if its name suggests boilerplate.
TITLE_BONUS = 3
SUSPECT_DISCOUNT = 4

LIST_TAGS = frozenset({"ul", "ol", "dl"})
# Elements whose static text labels adjacent variable text, such as an "Ingredients" heading.
LABEL_TAGS = HEADING_TAGS | frozenset(
    "thead tbody tfoot tr th td caption legend summary figcaption".split()
)


@dataclass(slots=True, eq=False, repr=False)
class Node:
    """A candidate article part. ``number`` is its preorder index in the page, and ``last`` is its last descendant's.

    ``prose`` is the host-level count of non-link characters in its slots, and ``story`` counts those that are variable
    and outside any record. ``has_text`` is true if any slot is neither static nor link-only. ``tags`` holds the item
    tags in its subtree, ``article`` is the outermost enclosing node marked up as an article, and ``within`` holds the
    enclosing contexts, such as a header or record.
    """

    part: Pattern
    number: int
    parent: "Node | None"
    last: int
    children: list["Node"] = field(default_factory=list)
    prose: int = 0
    story: int = 0
    has_text: bool = False
    tags: frozenset[str] = frozenset()
    article: "Node | None" = None
    within: frozenset[str] = frozenset()

    def holds(self, other: "Node") -> bool:
        """Check whether ``other`` is this node or one of its descendants."""
        return self.number <= other.number <= self.last

    def lineage(self) -> Iterator["Node"]:
        """Yield this node, then its ancestors up to the root."""
        node = self
        while node:
            yield node
            node = node.parent


def apply_wrapper_stats(page: Pattern, wrapper: Pattern) -> None:
    """Align a page or page fragment with its wrapper and copy the host-level statistics to each matched part."""
    pairs = [(wrapper, page)]
    for wrapper_part, page_part in pairs:
        for name in STAT_FIELDS:
            setattr(page_part, name, getattr(wrapper_part, name))
        candidates = (
            find_alignment_candidates(wrapper_part, page_part)
            if page_part.parts
            else []
        )
        label_counts = Counter(child.label for child in page_part.parts)
        for match, child in align(candidates, page_part.parts):
            # A container whose position varies, such as an ad between paragraphs, appears in the wrapper several times.
            if (
                child
                and child.label not in ITEM_TAGS
                and label_counts[child.label] == 1
            ):
                similar_parts = [
                    candidate for candidate in candidates if are_alike(candidate, child)
                ]
                match = max(
                    similar_parts, key=lambda candidate: candidate.pages, default=None
                )
            if match and child:
                pairs.append((match, child))


def find_article_slots(page: Pattern) -> set[int]:
    """Return the indices, in ``page.walk()`` order, of the parts that make up the article."""
    nodes = _flatten_page(page)
    container, title = _find_container_and_title(nodes)
    article_root = container.article or _find_title_container(title, container)
    body = (
        {container.article}
        if container.article
        else {container, *_find_same_name_siblings(container)}
    )
    roots = (
        {title, article_root}
        if article_root
        else {title, *body, *_find_lead_nodes(title, container)}
    )
    protected = {*container.lineage(), *body, *(title.lineage() if title else ())}
    last_paragraph = max(
        (
            node.number
            for node in nodes
            if _is_paragraph_of(node, article_root or container)
        ),
        default=-1,
    )

    selected: set[Node] = set()
    for node in nodes:
        if node.parent in body:
            body.add(node)
        if node in roots or node.parent in selected:
            is_label = node.parent in selected and not (
                node.parent.has_text or node.parent in protected
            )
            is_comment = node.number > last_paragraph and (
                _has_byline if node in body else _is_record
            )(node)
            is_unrelated = (
                node.part.tag == "article"
                or node.part.role == "suspect"
                and node not in body
            )
            if (
                node in protected
                or is_label
                or not (is_comment or is_unrelated or _is_boilerplate(node))
            ):
                selected.add(node)
    return {node.number for node in selected}


def _flatten_page(page: Pattern) -> list[Node]:
    """Flatten a page in preorder, skipping groups and excluded roles, and add subtree stats and ancestor context."""
    nodes, stack, index = [], [(page, None)], 0
    while stack:
        part, parent = stack.pop()
        if part.label != GROUP and part.role not in EXCLUDED_ROLES:
            nodes.append(Node(part, index, parent, index))
            if parent:
                parent.children.append(nodes[-1])
            parent = nodes[-1]
        stack += [(child, parent) for child in reversed(part.parts)]
        index += 1

    for node in reversed(nodes):
        part, children = node.part, node.children
        if part.label == TEXT:
            node.has_text, node.prose = (
                not _is_literal(part),
                part.chars - part.link_chars,
            )
            node.story = node.prose * node.has_text
        elif children:
            node.last, node.has_text = children[-1].last, any(
                child.has_text for child in children
            )
            node.prose = sum(child.prose for child in children)
            node.story = (
                0 if _is_record(node) else sum(child.story for child in children)
            )
        node.tags = (ITEM_TAGS & {part.tag}).union(*(child.tags for child in children))

    for node in nodes[1:]:
        part, parent = node.part, node.parent
        node.article = parent.article or (node if part.role == "article" else None)
        context_flags = {
            "article": part.role == "article" and not part.repeated,
            "main": part.role == "main",
            "header": part.role == "header"
            and (part.tag == "header" or not node.tags.isdisjoint(HEADING_TAGS)),
            "suspect": part.role == "suspect" and "h1" not in node.tags,
            "record": _is_record(node),
            "item": part.tag in ITEM_TAGS,
        }
        node.within = parent.within.union(
            name for name, applies in context_flags.items() if applies
        )
    return nodes


def _find_container_and_title(nodes: list[Node]) -> tuple[Node, Node | None]:
    """Return the best container, scored by direct text, markup and title position, and its preceding main heading."""
    candidates = [node for node in nodes if node.within.isdisjoint(("item", "header"))]
    for role in ("article", "main"):
        candidates = [box for box in candidates if role in box.within] or candidates
    # Records can be the article only if the title has no sibling paragraphs, as on a forum page.
    outside_records = [box for box in candidates if "record" not in box.within]
    if any(
        {"h1", "p"} <= {child.part.tag for child in box.children}
        for box in outside_records
    ):
        candidates = outside_records

    titles = [node for node in nodes if node.part.tag == "h1" and node.has_text]
    body_ends = sorted(node.last for node in nodes if _is_body(node))

    def score_container(box: Node) -> tuple[float, Node, Node | None]:
        direct_items = [
            child
            for child in box.children
            if child.part.tag in ITEM_TAGS or child.part.repeated
        ]
        start = next(
            (
                child.number
                for child in direct_items
                if child.story and child.part.tag != "h1"
            ),
            box.last + 1,
        )
        num_preceding = bisect_left(titles, start, key=lambda title: title.number)
        title = (
            titles[num_preceding - 1]
            if num_preceding
            and titles[num_preceding - 1].article in (None, box.article)
            else None
        )
        # A title belongs to the first run of paragraphs after it, regardless of any bylines and dates in between.
        follows_title = title and bisect_left(body_ends, title.last + 1) >= bisect_left(
            body_ends, start
        )
        weight = (TITLE_BONUS if follows_title else 1) / (
            SUSPECT_DISCOUNT if "suspect" in box.within else 1
        )
        return _direct_text_length(box) * weight, box, title

    _, container, title = max(
        map(score_container, candidates), key=lambda scored: scored[0]
    )
    leading_nodes = (container.parent or container).children[:1]
    return container, title or next(
        (
            node
            for node in leading_nodes
            if node.part.tag in HEADING_TAGS and node.has_text
        ),
        None,
    )


def _direct_text_length(box: Node) -> float:
    """Return the host-level mean variable text length of a container's direct paragraphs and repeated sections."""

    def estimate_variable_chars(chars: int, sample: list[Node]) -> float:
        return (
            chars
            * sum(node.story for node in sample)
            / max(sum(node.prose for node in sample), 1)
        )

    item_chars = estimate_variable_chars(
        box.part.item_chars,
        [child for child in box.children if child.part.tag in ITEM_TAGS],
    )
    sections = (
        child
        for child in box.children
        if child.part.repeated and child.part.tag not in ITEM_TAGS
    )
    return (
        sum(
            (
                estimate_variable_chars(node.part.chars - node.part.link_chars, [node])
                for node in sections
            ),
            item_chars,
        )
        / box.part.instances
    )


def _find_same_name_siblings(container: Node) -> list[Node]:
    """Return siblings with the same name as the container, which continue the article after an interruption."""
    siblings = container.parent.children if container.parent else []
    return [
        node
        for node in siblings
        if node.part.label == container.part.label != container.part.tag
    ]


def _find_title_container(title: Node | None, container: Node) -> Node | None:
    """Return the lowest common ancestor of the title and container, if it is not the root and starts with the title.

    These conditions exclude page-level layout elements.
    """
    for depth, ancestor in enumerate(title.lineage() if title else ()):
        if ancestor.holds(container):
            return (
                ancestor
                if ancestor.parent and ancestor.number + depth == title.number
                else None
            )
    return None


def _find_lead_nodes(title: Node | None, container: Node) -> list[Node]:
    """Return article nodes outside the container: text around the title, and bylines between title and container."""
    if not title or container.holds(title):
        return []
    common_ancestor = next(node for node in container.lineage() if node.holds(title))
    between = [
        node
        for node in common_ancestor.children
        if title.number < node.number and node.last < container.number
    ]
    title_siblings = title.parent.children if title.parent.parent else between
    bylines = [
        node for node in between if node.tags == {TEXT} and "suspect" not in node.within
    ]
    return bylines + [
        node for node in title_siblings if node.part.tag in ITEM_TAGS | {"section"}
    ]


def _is_body(node: Node) -> bool:
    """Check whether a node is a run of variable paragraphs rather than a byline or lead."""
    has_multiple_items = node.part.children > node.part.instances and not node.tags <= {
        TEXT,
        LINKS,
    }
    return (
        node.story > 0
        and "h1" not in node.tags
        and (node.part.repeated or has_multiple_items)
    )


def _is_paragraph_of(node: Node, article: Node) -> bool:
    return (
        node.part.tag == "p"
        and node.has_text
        and "record" not in node.within
        and article.holds(node)
    )


def _is_literal(slot: Pattern) -> bool:
    return (
        slot.literal != VARIES
        and slot.story == VARIES
        and slot.pages >= MIN_LITERAL_PAGES
    )


def _is_boilerplate(node: Node) -> bool:
    """Check whether a node in the article is navigation or a static notice. Items are classified as a unit."""
    part, parent = node.part, node.parent
    if "item" in parent.within:
        return False
    if "header" in node.within:
        return node.tags.isdisjoint(HEADING_TAGS)
    if node.has_text or part.tag in LABEL_TAGS:
        return False
    if TEXT not in node.tags or part.link_chars == part.chars:
        return True
    is_heading = {TEXT} < node.tags <= HEADING_TAGS | {TEXT} or part.role == "header"
    is_field = parent.part.repeated and parent.has_text and _caption(node) > 0
    is_content = (
        part.label in PROSE_TAGS | LIST_TAGS | {"table", "figure"}
        or part.tag == "section"
        or bool(_fields(node))
    )
    return not (
        is_heading
        or is_field
        or is_content
        and not node.within.isdisjoint(("article", "main"))
    )


def _fields(box: Node) -> list[Node]:
    """Return a repeated container's fields, excluding nested lists, or an empty list if it has fewer than two."""
    if not box.part.repeated or box.part.tag not in ("div", "li", "article"):
        return []
    while len(box.children) == 1:
        box = box.children[0]
    fields = [child for child in box.children if child.part.tag not in LIST_TAGS]
    return fields if len(fields) > 1 else []


def _is_record(box: Node) -> bool:
    """Check whether a container may be a comment or teaser. Article sections with a minor heading can also match."""
    fields = _fields(box)
    return bool(fields) and (
        _has_byline(box) or not fields[0].tags.isdisjoint({"h4", "h5", "h6", LINKS})
    )


def _has_byline(box: Node) -> bool:
    """Check whether a repeated container starts or ends with a name or date line, rather than a heading or caption."""
    fields = _fields(box)

    def get_mean_length(node: Node) -> float:
        return node.part.chars / node.part.instances

    def is_byline(line: Node) -> bool:
        return (
            _caption(line) < 0
            and "p" in box.tags
            or _caption(line) == 0
            and line.tags <= {TEXT, LINKS}
        )

    return any(
        is_byline(line) and get_mean_length(line) < max(map(get_mean_length, fields))
        for line in fields[:1] + fields[-1:]
    )


def _caption(node: Node) -> int:
    """Return 1 if the node's first slot contains mostly captions, -1 if mostly bylines, and 0 otherwise."""
    while node.children:
        node = node.children[0]
    return round(node.part.captions / node.part.instances)
