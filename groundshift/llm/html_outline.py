"""Parse possibly malformed HTML into a tree of layout elements and their text blocks."""

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

from xxhash import xxh64_intdigest

# HTML tags grouped by their role in a page.
LAYOUT_TAGS = frozenset(
    "address article aside blockquote center details dialog div dl fieldset figure footer form "
    "header main menu nav ol section table td th tr ul".split()
)
TEXT_BLOCK_TAGS = frozenset(
    "caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg template".split()
)

# Tokens in a class, id or role that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu nav navbar navigation "
    "newsletter notice popup promo related share sidebar social sponsor sponsored".split()
)

# Tokens that only describe position or layout, as in "comment-list" or "site-footer".
LAYOUT_NAMES = frozenset(
    "area articles bar block body bottom box button buttons container form icons item left links "
    "list main page posts primary right section site slot text top widget wrap wrapper".split()
)

# Importance multipliers. The first applies when the tag or a whole name indicates boilerplate,
# the second when a name merely contains a boilerplate token, as "share-price" does.
BOILERPLATE_WEIGHT = 0.1
AMBIGUOUS_WEIGHT = 0.5

# Open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | [!?][^>]*>?
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)

# Classes that describe an element's state or topic rather than its role, like "has-sidebar".
_INCIDENTAL_CLASS = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*")
_ANY_NAME = "|".join(sorted(BOILERPLATE_NAMES | LAYOUT_NAMES))
_COMPOUND_NAME = re.compile(f"(?<![a-z])({_ANY_NAME})({_ANY_NAME})(?![a-z])")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


@dataclass(eq=False, slots=True)
class Element:
    """A layout element, or consecutive text blocks of the same kind, such as paragraphs.

    ``key`` is stable across pages that have the element at the same path. ``credit`` is the
    importance multiplier derived from its markup. ``plain_chars`` is the length of its direct
    non-link text, and ``has_title`` indicates whether it is or contains an ``h1``.
    """

    key: int
    tag: str = ""
    parent: "Element | None" = None
    depth: int = 0
    credit: float = 1.0
    is_article: bool = False
    in_article: bool = False
    has_title: bool = False
    plain_chars: int = 0
    style: list[str] = field(default_factory=list)
    children_by_label: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Outline:
    """A parsed page: its elements (parents first) and its text blocks in document order."""

    elements: list[Element]
    blocks: list[tuple[Element, str]]


def _name_weight(name: str) -> float:
    tokens = set(re.findall("[a-z]+", _COMPOUND_NAME.sub(r"\1 \2", name)))
    if tokens.isdisjoint(BOILERPLATE_NAMES):
        return 1.0
    return (
        AMBIGUOUS_WEIGHT
        if tokens - BOILERPLATE_NAMES - LAYOUT_NAMES
        else BOILERPLATE_WEIGHT
    )


def _names(attributes: str) -> tuple[list[str], float]:
    """Return an element's class, id and role tokens, and the weight implied by its attributes."""
    values = {
        name: a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    names = _INCIDENTAL_CLASS.sub("", names)
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    weight = 0.0 if is_hidden else min(map(_name_weight, names.split()), default=1.0)
    return re.findall("[a-z]+", names), weight


class _OutlineParser:
    def __init__(self):
        self.outline = Outline([Element(key=0)], [])
        self.text: list[str] = []
        # Stack of open tags: (tag name, element receiving its text, depth of the nearest block).
        self._open = [("", self.outline.elements[0], 0)]
        self._depths = defaultdict(list)
        self._last_child = {}

    def end_block(self) -> None:
        if words := "".join(self.text).split():
            self.outline.blocks.append((self._open[-1][1], " ".join(words)))
        self.text.clear()

    def add_text(self, text: str) -> None:
        _, element, block_depth = self._open[-1]
        if element is self._open[block_depth][1]:
            self.text.append(html.unescape(text))
            element.plain_chars += 0 if self._depths["a"] else len(text.strip())

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()

    def _leave_block(self) -> None:
        self._close_from(self._open[-1][2] + 1)
        self.end_block()

    def end_tag(self, tag: str) -> None:
        depths = self._depths[tag]
        if tag in LAYOUT_TAGS or tag in TEXT_BLOCK_TAGS:
            self._leave_block()
            if depths:
                self._close_from(depths[-1])
        elif depths and depths[-1] > self._open[-1][2]:
            self._close_from(depths[-1])

    def start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag in LAYOUT_TAGS or tag in TEXT_BLOCK_TAGS
        if is_block:
            self._leave_block()
            for implied_tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                if self._open[-1][0] == implied_tag:
                    self._close_from(len(self._open) - 1)
        if tag == "br":
            self.text.append(" ")
        if tag in VOID_TAGS or (not is_block and attributes.endswith("/")):
            return
        _, element, block_depth = self._open[-1]
        names, weight = _names(attributes) if attributes else ([], 1.0)
        if tag in BOILERPLATE_TAGS and not (tag == "header" and element.in_article):
            weight = min(weight, BOILERPLATE_WEIGHT)
        if is_block or weight <= BOILERPLATE_WEIGHT:
            element = self._child(element, tag, names, weight)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element, len(self._open) if is_block else block_depth))

    def _child(
        self, parent: Element, tag: str, names: list[str], weight: float
    ) -> Element:
        label = ".".join([tag, *names])
        last = self._last_child.get(parent)
        parent.style.append(label)
        if (
            tag in TEXT_BLOCK_TAGS
            and last
            and (parent.style[-2], last.credit) == (label, weight)
        ):
            return last
        parent.children_by_label[label] = count = (
            parent.children_by_label.get(label, 0) + 1
        )
        has_article_markup = tag in ("article", "main") or names == ["article"]
        is_article = has_article_markup and weight > BOILERPLATE_WEIGHT
        self._last_child[parent] = element = Element(
            key=xxh64_intdigest(f"{label} {count}".encode(), parent.key) >> 1,
            tag=tag,
            parent=parent,
            depth=parent.depth + 1,
            credit=weight,
            is_article=is_article,
            in_article=is_article or parent.in_article,
            has_title=tag == "h1",
        )
        self.outline.elements.append(element)
        return element


def _reset_wrapper_weights(elements: list[Element]) -> None:
    """Restore full weight to ``div`` and ``form`` wrappers misclassified as boilerplate.

    A wrapper contains the page's only article or, if there is none, its title and most of its text.
    """
    top_articles = [e for e in elements if e.is_article and not e.parent.in_article]
    subtree_chars = Counter()
    article_path = set(top_articles if len(top_articles) == 1 else ())
    total = sum(element.plain_chars for element in elements)
    for element in reversed(elements[1:]):
        subtree_chars[element] += element.plain_chars
        subtree_chars[element.parent] += subtree_chars[element]
        wraps_body = (
            not top_articles
            and element.has_title
            and 2 * subtree_chars[element] > total
        )
        if element.tag in ("div", "form") and (wraps_body or element in article_path):
            element.credit = 1.0
        if element in article_path:
            article_path.add(element.parent)
        element.parent.has_title |= (
            element.has_title and element.credit > BOILERPLATE_WEIGHT
        )


def parse_outline(page: str) -> Outline:
    """Parse a page, decoding character references and collapsing whitespace within each block.

    Text in scripts, styles, the title, comments and inline boilerplate is ignored.
    """
    parser = _OutlineParser()
    parts = _MARKUP.split(page.removeprefix("﻿"))
    parser.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_tag("p")
    _reset_wrapper_weights(parser.outline.elements)
    return parser.outline
