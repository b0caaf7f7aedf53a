"""Wrapper induction: infer union-free regular expressions over tags and text by aligning pages.

An expression is a sequence of terms. A term is either an element, with a text slot and child
terms, or a group of elements. Any term can be optional or repeated, but there is no alternation.
A page starts as an expression that matches only itself. Adjacent repeats are collapsed into
repeated terms, and aligning two pages makes the terms found in only one of them optional
(based on Crescenzi, Mecca and Merialdo, "RoadRunner", 2001).
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

from footfall.llm.copies import count_articles

# Maximum number of terms in a repeated group.
_MAX_GROUP_LENGTH = 4

_label = attrgetter("label")


class Term(NamedTuple):
    """An element or group, with text slot statistics from the pages it was inferred from.

    `common` holds the (checksum, length) of each text shared by all those pages, in the slot or
    in the paragraphs directly below it. `blocks` holds the indices of the slot's text blocks on
    the current page and has no meaning in a wrapper. `articles` counts the distinct articles
    containing the common texts, and `sketches` deduplicates them until the count is final.
    """

    label: str
    body: tuple["Term", ...] = ()
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    uses: int = 1
    chars: int = 0
    link_chars: int = 0
    common: frozenset[tuple[int, int]] = frozenset()
    blocks: tuple[int, ...] = ()
    articles: int = 1
    sketches: frozenset[str] = frozenset()

    @property
    def is_group(self) -> bool:
        return self.label.startswith("(")

    def __str__(self) -> str:
        """Format the term in regular expression notation, with `#` for a text slot."""
        content = "#" * bool(self.chars) + "".join(map(str, self.body))
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return (
            f"({content}){quantifier}"
            if self.is_group
            else f"<{self.label}>{content}</>{quantifier}"
        )

    def size(self) -> int:
        return 1 + sum(map(Term.size, self.body))

    def walk(self) -> Iterator["Term"]:
        yield self
        for term in self.body:
            yield from term.walk()


def collapse_repeats(terms: Sequence[Term]) -> tuple[Term, ...]:
    """Collapse adjacent repeats among an element's children into repeated terms."""
    terms = [_collapse_run(list(run)) for _, run in groupby(terms, _label)]
    for size in range(2, min(_MAX_GROUP_LENGTH, len(terms) // 2) + 1):
        labels = list(map(_label, terms))
        collapsed = []
        pos = 0
        while pos < len(terms):
            end = pos + size
            while labels[end : end + size] == labels[pos : pos + size]:
                end += size
            if end > pos + size:
                starts = range(pos, end, size)
                collapsed.append(
                    _collapse_run(
                        [_make_group(terms[start : start + size]) for start in starts]
                    )
                )
                pos = end
            else:
                collapsed.append(terms[pos])
                pos += 1
        terms = collapsed
    return tuple(terms)


def generalise(
    terms: Sequence[Term], same_page: bool = False, optional: bool = False
) -> Term:
    """Merge terms with the same label into one that matches everything any of them matches."""
    if len(terms) == 1:
        return terms[0]._replace(optional=True) if optional else terms[0]
    labels, bodies, optionals, repeats, pages, uses, chars, link_chars, *text_fields = (
        zip(*terms)
    )
    common_sets, blocks, articles, sketches = text_fields
    common = (
        frozenset.union(*common_sets)
        if same_page
        else frozenset.intersection(*common_sets)
    )
    columns = _align(bodies) if any(bodies) else ()
    return Term(
        labels[0],
        tuple(
            [
                generalise(column, same_page, len(column) < len(terms))
                for column in columns
            ]
        ),
        optional or any(optionals),
        any(repeats),
        1 if same_page else sum(pages),
        sum(uses),
        sum(chars),
        sum(link_chars),
        common,
        tuple(chain.from_iterable(blocks)) if same_page else (),
        *(count_articles(zip(articles, sketches)) if common and not same_page else ()),
    )


def with_sketches(term: Term, sketches: frozenset[str]) -> Term:
    """Recursively set `sketches` on terms that have common texts, and clear it on the rest."""
    body = tuple([with_sketches(child, sketches) for child in term.body])
    return term._replace(body=body, sketches=sketches if term.common else frozenset())


def fill(wrapper: Term, page: Term) -> Term:
    """Return the wrapper terms that match a page, with the page's blocks in their slots.

    Parts of the page with no match in the wrapper are kept as they are.
    """
    body = list(page.body)
    if list(map(_label, body)) == list(map(_label, wrapper.body)):
        body = list(map(fill, wrapper.body, body))
    elif body:
        body = _regroup(body, _group_labels([wrapper.body]))
        for i, j in _matching_indices(
            list(map(_label, wrapper.body)), list(map(_label, body))
        ):
            body[j] = fill(wrapper.body[i], body[j])
    return wrapper._replace(body=tuple(body), blocks=page.blocks)


def to_json(wrapper: Term) -> str:
    return json.dumps(wrapper, default=sorted, separators=(",", ":"))


def from_json(text: str) -> Term:
    def build_term(fields: list) -> Term:
        term = Term(*fields)
        common = frozenset(map(tuple, term.common))
        body = tuple(map(build_term, term.body))
        sketches = frozenset(term.sketches)
        return term._replace(body=body, common=common, blocks=(), sketches=sketches)

    return build_term(json.loads(text))


def _collapse_run(run: list[Term]) -> Term:
    return (
        run[0]
        if len(run) == 1
        else generalise(run, same_page=True)._replace(repeated=True)
    )


def _make_group(terms: Sequence[Term]) -> Term:
    return Term(f"({' '.join(map(_label, terms))})", tuple(terms))


def _group_labels(bodies: Iterable[Sequence[Term]]) -> set[str]:
    return {term.label for body in bodies for term in body if term.is_group}


def _regroup(body: Sequence[Term], group_labels: set[str]) -> list[Term]:
    """Group single occurrences of term sequences that are known to repeat elsewhere."""
    if not group_labels:
        return list(body)
    terms, pos = [], 0
    while pos < len(body):
        candidates = (
            _make_group(body[pos : pos + size])
            for size in range(_MAX_GROUP_LENGTH, 1, -1)
        )
        group = next(
            (candidate for candidate in candidates if candidate.label in group_labels),
            None,
        )
        terms.append(group._replace(pages=body[pos].pages) if group else body[pos])
        pos += len(group.body) if group else 1
    return terms


def _align(bodies: Sequence[Sequence[Term]]) -> list[list[Term]]:
    """Progressively align sequences, returning one column of matching terms per position."""
    group_labels = _group_labels(bodies)
    columns: list[list[Term]] = []
    for body in bodies:
        body = _regroup(body, group_labels)
        column_labels = [column[0].label for column in columns]
        labels = list(map(_label, body))
        merged, next_left, next_right = [], 0, 0
        for left, right in _matching_indices(column_labels, labels):
            if (left, right) != (next_left, next_right):
                merged += columns[next_left:left] + [
                    [term] for term in body[next_right:right]
                ]
            columns[left].append(body[right])
            merged.append(columns[left])
            next_left, next_right = left + 1, right + 1
        columns = merged + columns[next_left:] + [[term] for term in body[next_right:]]
    return columns


def _matching_indices(left: list[str], right: list[str]) -> Iterable[tuple[int, int]]:
    """Return the index pairs at which two label sequences match, in order."""
    if left == right or not left or not right:
        return zip(range(len(left)), range(len(right)))
    matches = SequenceMatcher(None, left, right, autojunk=False).get_matching_blocks()
    return [(match.a + i, match.b + i) for match in matches for i in range(match.size)]
