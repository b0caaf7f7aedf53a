"""Main content extraction: select the slots of a filled wrapper that contain the article.

Slots are classified using statistics from across the host: text shared by different articles is
template boilerplate, slots with high link density are menus, and repeated records are comments or
teasers. The article is the region with most of the remaining text. Names such as `nav` or
`sidebar` decide cases where the statistics are inconclusive, especially on hosts with few pages.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from footfall.llm.copies import MIN_TEMPLATE_ARTICLES
from footfall.llm.markup import (
    CONTAINER_TAGS,
    BOILERPLATE_MARKER,
    MENU_LINK_DENSITY,
    tag_of,
    text_fingerprint,
)
from footfall.llm.wrappers import Term

# Once a slot appears on this many pages, text common to all of them no longer counts as evidence
# of the article. Inside the article, such text is dropped only if enough distinct articles share it.
_MIN_BOILERPLATE_PAGES = 2
# If less than this fraction of a host's text varies, its pages are duplicates of one article.
_MIN_VARYING_RATIO = 0.1
# Score multiplier, applied once for text next to the title and again for text in a landmark.
_PREFERENCE_FACTOR = 4
_TITLE = "h1"
_LANDMARKS = frozenset({"article", "main"})
_HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Element names that indicate article content.
_CONTENT_NAME_PATTERN = re.compile(
    "(?i)abstract|body|chapter|content|intro|lead|para|part|quote|text|title"
)
_RECORD_TAGS = frozenset({"article", "div"})


def extract_article_text(wrapper: Term, blocks: Sequence[str]) -> str:
    """Return the article's text blocks from a filled wrapper, in page order, one per line."""
    page = _Page(
        blocks, sum(map(len, blocks)), _count_articles_per_block(wrapper, blocks)
    )
    root = _ContentNode(wrapper, page)
    if root.weight < _MIN_VARYING_RATIO * root.gross_weight:
        root = _ContentNode(wrapper, page._replace(showings=Counter()))
    elif root.tags.isdisjoint(_HEADINGS) and not root.copied_tags.isdisjoint(_HEADINGS):
        # Near duplicates also share headings, so the text that varies around them is not the article.
        shared_counts = Counter(
            {idx: count for idx, count in page.showings.items() if count > 1}
        )
        root = _ContentNode(wrapper, page._replace(showings=shared_counts))
    return "\n".join([blocks[idx] for idx in sorted(set(_find_content_blocks([root])))])


class _Page(NamedTuple):
    blocks: Sequence[str]
    chars: int
    showings: Counter[int]


def _count_articles_per_block(wrapper: Term, blocks: Sequence[str]) -> Counter[int]:
    """Count distinct articles for each block that is common to all pages of an enclosing element."""
    article_counts = Counter()
    for term in wrapper.walk():
        if term.common and term.pages >= _MIN_BOILERPLATE_PAGES:
            for idx in (idx for descendant in term.walk() for idx in descendant.blocks):
                if text_fingerprint(blocks[idx]) in term.common:
                    article_counts[idx] = max(article_counts[idx], term.articles)
    return article_counts


class _ContentNode:
    """A page element with its boilerplate descendants removed.

    `weight` is the element's average amount of varying text across the host, and `gross_weight`
    also includes template text. `tags` holds the tags on the paths to its varying text, and
    `copied_tags` those on the paths to text shared only by duplicates of one article.
    """

    def __init__(self, term: Term, page: _Page, parents_per_page: float = 1):
        self.label = term.label
        self.tag = tag_of(term)
        uses_per_page = term.uses / term.pages
        all_children = [
            _ContentNode(child, page, uses_per_page) for child in _elements(term)
        ]
        self.children = [child for child in all_children if not child.is_frame]
        self.headers = [
            child for child in all_children if child.is_frame and _TITLE in child.tags
        ]
        self.repeats = max(1, uses_per_page / parents_per_page)
        # Treat a repeated text-only container as a paragraph.
        self.is_box = self.tag in CONTAINER_TAGS and (
            bool(all_children) or self.repeats == 1
        )

        is_menu = (
            term.link_chars > MENU_LINK_DENSITY * term.chars
            and self.tag not in _HEADINGS
        )
        content_blocks = [
            idx for idx in term.blocks if page.showings[idx] < MIN_TEMPLATE_ARTICLES
        ]
        self.blocks = [] if is_menu else content_blocks
        self.tags = set().union(*[child.tags for child in self.children])
        if self.tags or not all(map(page.showings.get, self.blocks)):
            self.tags.add(self.tag)
        self.copied_tags = set().union(*[child.copied_tags for child in self.children])
        if self.copied_tags or 1 in map(page.showings.get, self.blocks):
            self.copied_tags.add(self.tag)
        if self.tag in _LANDMARKS:
            self.copied_tags.update(*[header.copied_tags for header in self.headers])

        self.chars = sum([len(page.blocks[idx]) for idx in term.blocks])
        static_chars = sum(
            [len(page.blocks[idx]) for idx in term.blocks if page.showings[idx]]
        )
        self.gross_weight = max(0, term.chars - term.link_chars) / term.uses
        self.weight = max(0, self.gross_weight - static_chars / uses_per_page)
        for child in self.children:
            # Sum repeated paragraphs. Repeated containers are separate records, so count them once.
            multiplier = 1 if child.is_box else child.repeats
            self.chars += child.chars
            self.weight += multiplier * child.weight
            self.gross_weight += multiplier * child.gross_weight

        self.is_frame = self.label.endswith(BOILERPLATE_MARKER) and not self._holds(
            page
        )

    def is_heading(self) -> bool:
        return set() < self.tags - CONTAINER_TAGS <= _HEADINGS

    def appeal(self, follows_title: bool) -> float:
        boosts = (follows_title or _TITLE in self.tags) + (
            not _LANDMARKS.isdisjoint(self.tags)
        )
        return self.weight * _PREFERENCE_FACTOR**boosts

    def is_insert(self) -> bool:
        """Check if this is a text-only div with a non-content name, such as an ad or a byline."""
        is_named_div = self.tag == "div" and self.label != "div."
        return (
            is_named_div
            and not self.children
            and not _CONTENT_NAME_PATTERN.search(self.label)
        )

    def is_thread(self) -> bool:
        """Check if the text is in repeated multi-field records without headings, like comments."""
        if self.is_box and self.repeats > 1:
            has_fields = len(self.children) + bool(self.blocks) > 1
            return (
                has_fields
                and self.tag in _RECORD_TAGS
                and self.tags.isdisjoint(("h2", "h3"))
            )
        heaviest_child = max(
            self.children, key=lambda child: child.weight, default=None
        )
        return self.is_box and heaviest_child is not None and heaviest_child.is_thread()

    def everything(self) -> Iterator[int]:
        yield from self.blocks
        yield from self.own_title()
        for child in self.children:
            yield from child.everything()

    def own_title(self) -> Iterator[int]:
        """Yield title block indices from an article's header, as opposed to the site header."""
        if self.tag in _LANDMARKS and _TITLE not in self.tags:
            for header in self.headers:
                yield from header.title()

    def title(self) -> Iterator[int]:
        if self.tag == _TITLE:
            yield from self.blocks
        for child in self.children:
            yield from child.title()

    def _holds(self, page: _Page) -> bool:
        """Check if this element contains the page's main content, despite a boilerplate label.

        Some sites wrap everything in a form, or name their outer element after its sidebar.
        """
        title_chars = sum(len(page.blocks[idx]) for idx in self.title())
        has_most_text = 2 * self.chars > page.chars and self.chars > 2 * title_chars
        return has_most_text and not (self.tags | self.copied_tags).isdisjoint(
            (_TITLE, "main")
        )


def _elements(term: Term) -> Iterator[Term]:
    for child in term.body:
        yield from _elements(child) if child.is_group else (child,)


def _find_content_blocks(nodes: list[_ContentNode]) -> Iterator[int]:
    """Yield the indices of the main content blocks.

    Recurse into the containers with the top-scoring label if their score exceeds the weight of the
    text outside any child container.
    """
    children = [child for node in nodes for child in node.children]
    containers = [child for child in children if child.is_box]
    scores = Counter()
    for previous, child in zip([None, *children], children):
        if child.is_box:
            follows_title = bool(
                previous and previous.is_heading() and _TITLE in previous.tags
            )
            scores[child.label] += child.appeal(follows_title)
    best_label = max(scores, key=scores.get, default=None)
    direct_weight = sum(node.weight for node in nodes) - sum(
        child.weight for child in containers
    )
    if (
        best_label is None
        or scores[best_label] <= direct_weight
        or all(node.tag == "article" for node in nodes)
    ):
        for node in nodes:
            yield from _article_blocks(node)
        return

    selected = [
        child
        for child in containers
        if _normalize_numbered_label(child.label)
        == _normalize_numbered_label(best_label)
    ]
    yield from _find_content_blocks(selected)
    if not any(_TITLE in child.tags or list(child.own_title()) for child in selected):
        related_siblings = _select_related_siblings(children, selected)
        for node in nodes:
            yield from node.own_title()
            yield from node.blocks if related_siblings else ()
        for sibling in related_siblings:
            yield from sibling.everything()


def _normalize_numbered_label(label: str) -> str:
    """Strip digits from content labels so that, for example, part1 and part2 match.

    Other labels are left unchanged because their digits may be significant.
    """
    return re.sub(r"\d", "", label) if _CONTENT_NAME_PATTERN.search(label) else label


def _article_blocks(article: _ContentNode) -> Iterator[int]:
    """Yield an article's block indices, skipping inline ads or bylines and trailing comments."""
    children = list(article.children)
    div_weight = sum(
        child.weight * child.repeats for child in children if child.tag == "div"
    )
    if any(child.tag == "p" for child in children) and 3 * div_weight < article.weight:
        children = [child for child in children if not child.is_insert()]
    while children and children[-1].is_box and 2 * children[-1].weight < article.weight:
        if (children[-1].tags or children[-1].copied_tags) and not children[
            -1
        ].is_thread():
            break
        children.pop()
    yield from article.blocks
    yield from article.own_title()
    for child in children:
        yield from child.everything()


def _select_related_siblings(
    siblings: list[_ContentNode], body: list[_ContentNode]
) -> set[_ContentNode]:
    """Select the siblings that belong with an article body that does not contain its title.

    These are the nodes from the title to the end of the body, plus the text that follows it.
    """
    first = siblings.index(body[0])
    last = siblings.index(body[-1])
    title_indices = [idx for idx in range(last) if _TITLE in siblings[idx].tags]
    if first and siblings[first - 1].is_heading():
        title_indices.append(first - 1)
    if not title_indices:
        return set()
    trailing = [
        node
        for node in siblings[last + 1 :]
        if not node.is_box or node.tag == "section"
    ]
    between = set(siblings[title_indices[0] : last]).difference(body)
    return between.union(node for node in trailing if not node.is_thread())
