"""Prune boilerplate subtrees from a page using its site's style tree.

A subtree is noise if it repeats across pages, or if it has a fixed layout and little text relative
to its siblings, like a rotating advert. That importance score is scaled by the element's markup
weight (``credit``). Pruning stops at the article body, where repeated content is legitimate.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from groundshift.llm.html_outline import (
    BOILERPLATE_WEIGHT,
    TEXT_BLOCK_TAGS,
    Element,
    Outline,
    parse_outline,
)

NOISE_THRESHOLD = 0.4

# An element is an article body if its own paragraphs hold over this fraction of its information.
_BODY_SHARE = 0.3

# An untitled article is a teaser if the text outside it exceeds twice its length plus this margin.
_TEASER_MARGIN = 20


class NodeWeights(NamedTuple):
    """Weights of a style tree node; see ``style_tree.build_style_trees``."""

    branch_importance: float
    variety: float
    information: float


def weighted_char_counts(outline: Outline) -> dict[Element, float]:
    """Return each element's direct non-link text length, scaled by its cumulative markup weight."""
    path_weights = {None: 1.0}
    for element in outline.elements:
        path_weights[element] = path_weights[element.parent] * element.credit**2
    return {
        element: path_weights[element] * element.plain_chars
        for element in outline.elements
    }


class _WeightedPage:
    """A page's elements and their weights. Elements missing from the style tree count as unique."""

    def __init__(
        self, outline: Outline, tree: Mapping[int, NodeWeights], noise_threshold: float
    ):
        self._elements = outline.elements
        self._noise_below = noise_threshold
        self._own = weighted_char_counts(outline)
        self._weights = {}
        self._children = defaultdict(list)
        child_info = Counter()
        for element in reversed(self._elements):
            weights = tree.get(element.key) or NodeWeights(
                1, 1, self._own[element] + child_info[element]
            )
            self._weights[element] = weights
            self._own[element] *= weights.branch_importance
            child_info[element.parent] += weights.information
            self._children[element.parent].append(element)

    def trusts_its_articles(self) -> bool:
        """Return whether article markup is present and marks the main content, not just teasers."""
        non_boilerplate = {None}
        for element in self._elements:
            if (
                element.parent in non_boilerplate
                and element.credit > BOILERPLATE_WEIGHT
            ):
                non_boilerplate.add(element)
        articles = [e for e in self._elements if e.is_article and e in non_boilerplate]
        if not articles or any(e.has_title or e.tag == "main" for e in articles):
            return bool(articles)
        article_chars = sum(
            chars for element, chars in self._own.items() if element.in_article
        )
        return (
            sum(self._own.values()) - article_chars
            <= 2 * article_chars + _TEASER_MARGIN
        )

    def _repeats(self, element: Element) -> bool:
        return self._weights[element].branch_importance < self._noise_below

    def _is_body(self, element: Element) -> bool:
        blocks = [
            child for child in self._children[element] if child.tag in TEXT_BLOCK_TAGS
        ]
        text_info = self._own[element] + sum(
            self._weights[block].information for block in blocks
        )
        has_title = any(
            block.tag == "h1" and not self._repeats(block) for block in blocks
        )
        is_article = element.is_article and element.tag != "main"
        return (
            is_article
            or has_title
            or text_info > _BODY_SHARE * self._weights[element].information
        )

    def _noisy_children(self, element: Element, is_body: bool) -> set[Element]:
        """Return repeated or low-content children, using a looser rule between content siblings."""
        children = self._children[element]
        max_info = max(
            self._own[element],
            *(self._weights[child].information for child in children),
        )

        def is_low_content(child: Element) -> bool:
            _, variety, information = self._weights[child]
            score = max(variety, child.has_title) + 2 * (
                information / max_info if max_info else 1
            )
            return not is_body and child.credit * score < self._noise_below

        content_idx = [
            i
            for i, c in enumerate(children)
            if not (self._repeats(c) or is_low_content(c))
        ]
        content_span = (
            children[content_idx[0] : content_idx[-1] + 1] if content_idx else []
        )
        return set(children) - {
            child for child in content_span if is_body or not self._repeats(child)
        }

    def noise(self, spare_articles: bool) -> set[Element]:
        """Return the elements to prune, traversing from the root down to the article body."""
        pruned = set()
        in_template = set()
        in_body = set()
        protected = set()
        for element in reversed(self._elements):
            if element in protected or (spare_articles and element.is_article):
                protected |= {element, element.parent}
        for element in self._elements:
            if (
                element in pruned
                or element.parent in pruned
                or element.credit <= BOILERPLATE_WEIGHT
            ):
                pruned.add(element)
            elif element.parent in in_body:
                in_body.add(element)
            elif self._children[element]:
                # A body with no surrounding template may itself contain the template.
                is_body = self._is_body(element)
                if is_body and (element.in_article or element.parent in in_template):
                    in_body.add(element)
                elif (
                    noisy := self._noisy_children(element, is_body)
                ) or element.parent in in_template:
                    pruned |= noisy - protected
                    in_template.add(element)
        return pruned


def main_text(
    page: str, tree: Mapping[int, NodeWeights], noise_threshold: float = NOISE_THRESHOLD
) -> str:
    """Extract a page's main content, one text block per line."""
    outline = parse_outline(page)
    # If the root scores as noise, the site's pages are duplicates and no template can be inferred.
    root = tree.get(outline.elements[0].key)
    tree = {} if root and root.branch_importance < noise_threshold else tree
    weighted_page = _WeightedPage(outline, tree, noise_threshold)
    use_articles = weighted_page.trusts_its_articles()
    noise = weighted_page.noise(spare_articles=use_articles)
    lines = (
        text
        for e, text in outline.blocks
        if e not in noise and e.in_article == use_articles
    )
    return "\n".join(lines)
