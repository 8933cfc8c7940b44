"""Parse possibly malformed HTML into a balanced stream of block tags and text blocks.

Inline markup is flattened into the surrounding text. Missing end tags are inferred, so the stream is stored as a tree.
"""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

# Text block types. A LINKS block has no words outside its site navigation links.
TEXT, LINKS = "#text", "#links"
# The roles of elements that are never part of an article. "furniture" means boilerplate.
EXCLUDED_ROLES = ("furniture", "hidden")

# Standard HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote figcaption caption address summary".split()
)
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog button".split())
# Elements that are kept or dropped whole, as one item of an article.
ITEM_TAGS = PROSE_TAGS | {"ul", "ol", "dl", "figure", TEXT, LINKS}
BREAK_TAGS = frozenset({"br", "hr"})
VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
DOCUMENT_TAGS = frozenset({"html", "head", "body"})
BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "article main section div center hgroup figure details fieldset legend".split()
    )
    | frozenset("ul ol li dl dt dd table thead tbody tfoot tr td th".split())
)
NON_TEXT_TAGS = "script style title textarea noscript template iframe svg select object video audio canvas".split()
# Maps a start tag to the open tags it implicitly closes and the scope boundaries that stop the search.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Words that commonly identify boilerplate in class, id and role attributes.
BOILERPLATE_WORDS = re.compile(
    r"ads?|adv|advert\w*|adsense|adslot|adbox|sponsor\w*|promo\w*|banners?|(?:top|main|side|sub|site)?(?:nav|menu)"
    r"|navbar|navigation|menubar|topbar|toolbar|breadcrumbs?|crumbs?|pagination|pager|masthead|(?:site|page)?header"
    r"|hdr|(?:site|page)?footer|foot|ftr|contentinfo|copyright|legal|disclaimer|side|sidebar|aside|rail|complementary"
    r"|widgets?|related|recommended|popular|trending|teasers?|cookies?\w*|consent|gdpr|notices?|alert|alertdialog"
    r"|dialog|popup|modal|newsletter|subscribe|signup|login|search|share|sharing|social|comments?|commentlist"
    r"|disqus|replies|reply|respond|responses"
)
# Layout words that leave a name's meaning intact (cookie-bar). Any other word changes it (related-work).
LAYOUT_WORDS = re.compile(
    r"top|bottom|left|right|main|primary|secondary|site|page|global|inline|mobile|sticky|js|posts?|entry|articles?"
    r"|stories|reader|user|area|bar|block|box|buttons?|col|column|container|content|cta|form|icons|inner|items?|links"
    r"|list|module|panel|section|slot|thread|unit|wrap|wrapper|body|text|leaderboard|rectangle|skyscraper"
)
# Names with a boilerplate suffix (cookie-policy-banner), excluding purely descriptive modifiers (no-ads).
BOILERPLATE_NAME = re.compile(
    r"(?!.*\b(?:has|with|without|no|and|tag|category) ).* (?:ads?|comments|sidebar|banner|nav)"
)
# Headings that identify otherwise unmarked boilerplate. Containers after a comments heading also count as comments.
BOILERPLATE_HEADING = re.compile(
    r"(?P<comments>(?:\d+ |reader |user )?(?:comments?|kommentare|commentaires|comentarios)(?: \(\d+\))?:?"
    r"|\d+ (?:responses|replies)|leave a (?:comment|reply))"
    r"|(?:related|recent|popular) (?:articles|posts|stories)|advertisement|share this:?",
    re.IGNORECASE,
)
# Headings, classes and ids of reference lists. Their links are citations, not navigation.
REFERENCES_HEADING = re.compile(
    r"(?:sources?|references|citations|bibliography|(?:foot|end)?notes|further reading):?",
    re.I,
)
# Link text that typically ends an advert.
CALL_TO_ACTION = re.compile(
    r"(?:(?:(?:learn|read|see|find out) )?more|(?:buy|shop|order|try it|book) now|sign up|subscribe|get started)\W*",
    re.IGNORECASE,
)
# A container's first line is a caption if it is a question, sentence or step number, or if it or its container has a
# descriptive name. It is a comment byline if its text or name matches a byline pattern. NEUTRAL_WORDS could be either.
CAPTION = re.compile(r"(?:step |q)?\d+[.)]?|.*[.?!:。？]", re.IGNORECASE)
BYLINE = re.compile(r".* (?:says|wrote):")
BYLINE_NAME = re.compile(r"\b(?:author|commenter|nick|poster|user|username)\b")
NEUTRAL_WORDS = re.compile(
    r"..?|cmt|date|feedback|head|info|message|meta|msg|name|review|row|time|who"
)

_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    rf"|<(?P<unshown>{'|'.join(NON_TEXT_TAGS)})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=unshown)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Generated identifiers such as x4ad2 contain words only by coincidence.
_GENERATED_ID = re.compile(r"(?<![a-zA-Z\d])[a-zA-Z\d]*?\d[a-zA-Z][a-zA-Z\d]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integer strings with thousands of digits, and no valid code point is that large.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|id|role|style|hidden)\b", re.IGNORECASE)
_HREF_HOST = re.compile(
    r"""href\s*=\s*["']?(?:https?:)?//([^/"'\s?#]+)""", re.IGNORECASE
)
_WORD = re.compile(r"[^\W_]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Element:
    """A block element, or a text block at index ``block`` in its page.

    ``label`` is the alignment key: the tag plus its first class or its id. ``role`` is inferred from the markup:
    "article", "main", "header" (of an article), "furniture" (boilerplate), "hidden", empty, or "suspect" if a name
    only suggests boilerplate. ``call`` is the text's trailing call to action. ``anchor`` is the element's id if that
    alone marks it as boilerplate. ``announces`` classifies what follows it as "furniture", "sources" or "content".
    ``caption`` is 1 for a likely caption and -1 for a likely comment byline.
    """

    tag: str
    label: str
    role: str = ""
    children: list["Element"] = field(default_factory=list)
    block: int = -1
    chars: int = 0
    link_chars: int = 0
    has_title: bool = False
    caption: int = 0
    cites: bool = False
    call: str = ""
    anchor: str = ""
    announces: str = ""


def parse_page(markup: str | None, host: str = "") -> tuple[Element, list[str]]:
    """Return the tree of elements containing text, and the decoded text blocks with whitespace collapsed."""
    markup = markup or ""
    parser = _PageParser(host)
    position = 0
    for token in _MARKUP.finditer(markup):
        if token.start() > position:
            parser.add_text(markup[position : token.start()])
        position = token.end()
        _, is_end, tag, attributes = token.groups()
        if tag:
            parser.add_tag(tag.lower(), bool(is_end), attributes)
    parser.add_text(markup[position:])
    return parser.finish(), parser.blocks


class _PageParser:
    def __init__(self, host: str) -> None:
        self.host = host
        self.open = [Element("body", "body")]
        # Track each tag's depths in the open-element stack, and the number of open articles.
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.articles = 0
        self.blocks: list[str] = []
        self.link_depth, self.is_citation = 0, False
        self._start_block()

    def add_text(self, raw_text: str) -> None:
        if self.muted:
            return
        self.pieces.append(
            html.unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", raw_text))
        )
        if text := self.pieces[-1].strip():
            self.closing_link = text if self.link_depth else ""
            self.link_chars += len(self.closing_link)
            is_nav_link = self.link_depth and not self.is_citation
            self.has_own_word = (
                self.has_own_word or not is_nav_link and bool(_WORD.search(text))
            )

    def add_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag in BREAK_TAGS:
            self.pieces.append(" ")
        elif tag not in BLOCK_TAGS:
            self._inline(tag, is_end, attributes)
        else:
            self._end_block()
            if is_end:
                self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, ())
            else:
                self._start(tag, attributes)

    def finish(self) -> Element:
        self._end_block()
        self._close_to(1)
        root = element = self.open[0]
        # A form or "sidebar-wrapper" containing the title and most of the text is a layout wrapper, not boilerplate.
        while element.children:
            element = max(
                element.children,
                key=lambda child: (child.has_title, child.chars - child.link_chars),
            )
            has_most_text = (
                2 * (element.chars - element.link_chars) > root.chars - root.link_chars
            )
            if element.role == "furniture" and element.tag not in BOILERPLATE_TAGS - {
                "form"
            }:
                element.role = (
                    "" if element.has_title and has_most_text else element.role
                )
        return root

    def _inline(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag == "a":
            self.link_depth = (
                len(self.open) if not is_end and "href" in attributes.lower() else 0
            )
            host_match = self.open[-1].tag == "li" and _HREF_HOST.search(attributes)
            self.is_citation = (
                self.open[-1].cites
                or bool(host_match)
                and host_match[1].lower() != self.host
            )
        if self.muted[:1] == [tag]:
            self.muted = self.muted[1:] if is_end else [*self.muted, tag]
        elif (
            not self.muted
            and tag not in VOID_TAGS | DOCUMENT_TAGS
            and _RELEVANT_ATTRIBUTE.search(attributes)
            and attributes[-1] != "/"
        ):
            # In prose or a code listing, a name like "comment" describes the text rather than a page section.
            role = _build_element(tag, attributes).role
            is_outside_prose = self.open[-1].tag not in PROSE_TAGS
            if role == "hidden" or role == "furniture" and is_outside_prose:
                self.muted = [tag]

    def _start(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "p" or self.open[-1].tag in HEADING_TAGS:
            self._close_to(len(self.open) - 1)
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        parent = self.open[-1]
        element = _build_element(tag, attributes)
        if parent.children and tag not in PROSE_TAGS and tag != "section":
            sibling = parent.children[-1]
            continues_section = (
                sibling.tag in HEADING_TAGS
                or sibling.label == element.label
                or sibling.announces == "furniture"
            )
            element.announces = sibling.announces if continues_section else ""
        element.cites |= parent.cites or element.announces == "sources"
        if element.announces == "furniture" and element.role not in ("article", "main"):
            element.role = "furniture"
        elif element.role == "furniture" and self.articles and "head" in element.label:
            element.role = "header"
        self.articles += element.role in ("article", "main")
        self.depths[tag].append(len(self.open))
        self.open.append(element)

    def _close(self, tags, boundary_tags) -> None:
        if (depth := self._innermost(tags)) > self._innermost(boundary_tags):
            self._close_to(depth)

    def _innermost(self, tags) -> int:
        return max(
            [self.depths[tag][-1] for tag in tags if self.depths[tag]], default=0
        )

    def _close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            self.depths[element.tag].pop()
            self.articles -= element.role in ("article", "main")
            if element.children or element.role in ("article", "main"):
                self._append(element)
        if self.link_depth > depth:
            self.link_depth = 0

    def _start_block(self) -> None:
        self.pieces: list[str] = []
        self.link_chars, self.closing_link, self.has_own_word = 0, "", False
        # Tag stack for the inline boilerplate being skipped (e.g. a hidden span); each nested same tag adds an entry.
        self.muted: list[str] = []

    def _end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            tag = self.open[-1].tag
            block_type = (
                LINKS
                if self.link_chars and not self.has_own_word and tag not in PROSE_TAGS
                else TEXT
            )
            block = Element(
                block_type, block_type, block=len(self.blocks), chars=len(text)
            )
            block.link_chars = min(self.link_chars, len(text))
            block.caption = (
                0 if tag in PROSE_TAGS - HEADING_TAGS else self._caption(text)
            )
            if (
                tag == "div"
                and CALL_TO_ACTION.fullmatch(self.closing_link)
                and self._follows_text()
            ):
                block.call = self.closing_link
            self._append(block)
            self.blocks.append(text)
            if tag in HEADING_TAGS and tag != "h1":
                self._heed_heading(text)
        self._start_block()

    def _heed_heading(self, text: str) -> None:
        parent, heading = self.open[-2:]
        if boilerplate_match := BOILERPLATE_HEADING.fullmatch(text):
            applies_to_parent = (
                not parent.children
                and parent.role in ("", "suspect")
                and parent.tag != "body"
            )
            (parent if applies_to_parent else heading).role = "furniture"
            heading.announces = "furniture" if boilerplate_match["comments"] else ""
        elif REFERENCES_HEADING.fullmatch(text):
            heading.announces = "sources"
        elif (
            parent.anchor
            and not parent.children
            and _WORD.findall(parent.anchor.lower()) == _WORD.findall(text.lower())
        ):
            parent.role = "suspect"
        else:
            heading.announces = "content"

    def _caption(self, text: str) -> int:
        ancestors = self.open[-2:]
        if BYLINE.fullmatch(text) or BYLINE_NAME.search(ancestors[-1].label):
            return -1
        words = (
            word
            for node in ancestors
            for word in _tokenize_name(node.label.partition(".")[2])
            if node.role != "suspect"
        )
        has_descriptive_name = not all(
            LAYOUT_WORDS.fullmatch(word) or NEUTRAL_WORDS.fullmatch(word)
            for word in words
        )
        in_content_section = any(node.announces == "content" for node in self.open[-3:])
        is_plain_item = (
            ancestors[-1].label == "li"
            and not ancestors[-1].children
            and ancestors[0].label == ancestors[0].tag
        )
        return int(
            has_descriptive_name
            or in_content_section
            or is_plain_item
            or bool(CAPTION.fullmatch(text))
        )

    def _follows_text(self) -> bool:
        return any(
            element.tag != "h1" and not element.has_title
            for element in self.open[-2].children
        )

    def _append(self, child: Element) -> None:
        parent = self.open[-1]
        parent.children.append(child)
        parent.chars += child.chars
        parent.link_chars += child.link_chars
        parent.has_title |= child.has_title or child.tag == "h1" or child.role == "main"


def _build_element(tag: str, attributes: str) -> Element:
    role = (
        "furniture"
        if tag in BOILERPLATE_TAGS
        else tag if tag in ("article", "main") else ""
    )
    if not attributes:
        return Element(tag, tag, role)

    attrs = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    classes, element_id, aria_role = (
        attrs.get(key, "") for key in ("class", "id", "role")
    )
    class_roles = (
        {_infer_role(name) for name in f"{classes} {aria_role}".split()}
        if tag not in HEADING_TAGS
        else set()
    )
    id_role = _infer_role(element_id) if tag not in HEADING_TAGS else ""
    anchor = ""
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        role = "hidden"
    elif "main" in (tag, aria_role):
        role = "main"
    elif "furniture" in (*class_roles, role):
        role = "furniture"
    elif id_role == "furniture":
        role, anchor = "furniture", element_id
    elif aria_role == "article" or attrs.get("itemprop") == "articleBody":
        role = "article"
    elif "suspect" in (*class_roles, id_role):
        role = role or "suspect"

    # Strip serial numbers, as in post-1234, because they differ between instances of the same component.
    names = (
        re.sub(r"[-_]\d{3,}", "", classes).split()
        or re.sub(r"\d+", "", element_id).split()
    )
    is_reference_list = any(
        map(REFERENCES_HEADING.fullmatch, f"{classes} {element_id}".split())
    )
    return Element(
        tag,
        f"{tag}.{names[0]}" if names else tag,
        role,
        cites=is_reference_list,
        anchor=anchor,
    )


def _infer_role(name: str) -> str:
    """Return "furniture" if a whole class, id or role denotes boilerplate, or "suspect" if it only suggests it."""
    words = _tokenize_name(name)
    boilerplate_flags = [
        bool(BOILERPLATE_WORDS.fullmatch(word))
        for word in words
        if not LAYOUT_WORDS.fullmatch(word)
    ]
    if (
        boilerplate_flags
        and all(boilerplate_flags)
        or BOILERPLATE_NAME.fullmatch(" ".join(words))
    ):
        return "furniture"
    return "suspect" if any(boilerplate_flags) or "discussion" in words else ""


def _tokenize_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(_GENERATED_ID.sub("", name))]
