"""Lenient parsing of possibly malformed HTML as a stream of block tags and text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from zlib import crc32

from footfall.llm.wrappers import Term, collapse_repeats

# Label suffix for elements whose tag or attributes identify them as boilerplate.
BOILERPLATE_MARKER = "!"
# Text with a link density above this threshold is treated as navigation.
MENU_LINK_DENSITY = 0.7

# Tag categories: layout containers, boilerplate and text content.
CONTAINER_TAGS = frozenset("article center div main section table tbody td tr".split())
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header iframe label menu nav noscript object
    select svg template video""".split()
)
_TEXT_TAGS = frozenset(
    """address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
    hgroup li ol p pre summary tfoot th thead ul""".split()
)
_BLOCK_TAGS = (
    CONTAINER_TAGS | _TEXT_TAGS | {"aside", "dialog", "footer", "form", "header", "nav"}
)
# Without a class or id, these are labelled by their leading content: an element, a link or plain
# text. Table cell labels also include the column index.
_GENERIC_TAGS = frozenset({"div", "li", "td"})
# Void elements and document-level tags, which are not tracked as open elements.
_UNPAIRED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li", "p"},
    "dd": {"dd", "dt", "p"},
    "dt": {"dd", "dt", "p"},
    "td": {"td", "th", "p"},
    "th": {"td", "th", "p"},
    "tr": {"tr", "td", "th", "p"},
}
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus foot footer header masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    share sidebar social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Containers beyond the depth limit still delimit text and match their closing tags, but are
# flattened into their parent. Text elements get extra levels and boilerplate twice as many, so
# boilerplate is only ever flattened into other boilerplate.
_MAX_DEPTH, _SPARE_LEVELS = 64, 8

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >?
           | [!?][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
# Python rejects integers with thousands of digits, and no reference this long is a valid character.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Classes and name fragments that describe a specific page or record rather than the element.
_IGNORED_CLASS = re.compile(
    r"(?:has|with|no|tag|category)[-_A-Z]|(?:odd|even|first|last)$"
)
_SERIAL_NUMBER = re.compile(rf"[-_]\d{{3,}}|{BOILERPLATE_MARKER}")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def parse_page(html: str) -> tuple[Term, list[str]]:
    """Parse HTML into an expression matching the page and the text blocks its slots refer to.

    Comments, scripts and styles are skipped. A block is the text between two block tags or line
    breaks, with character references decoded and whitespace collapsed to single spaces.
    """
    parser = _PageParser()
    tokens = iter(_MARKUP.split(_OVERLONG_REFERENCE.sub("\ufffd", html)))
    parser.add_text(next(tokens))
    for _, closing_slash, tag, attributes, text in zip(*[tokens] * 5):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish(), parser.blocks


def text_fingerprint(text: str) -> tuple[int, int]:
    return crc32(text.encode()), len(text)


def tag_of(term: Term) -> str:
    return term.label.partition(".")[0]


@dataclass(slots=True)
class _Element:
    tag: str
    name: str = ""
    is_frame: bool = False
    level: int = 1
    first_tag: str = ""
    link_chars: int = 0
    children: list[Term] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[str] = []
        self._open = [_Element("html")]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._in_link = False
        # Tag of the inline boilerplate element, such as a button, whose text is being skipped.
        self._skipping: str | None = None

    def add_text(self, text: str) -> None:
        if not self._skipping:
            self._texts.append(unescape(text))
            if self._in_link:
                self._open[-1].link_chars += len(self._texts[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag not in _UNPAIRED_TAGS:
            # Ignore attributes on subheadings (topic names) and inside <pre> (syntax highlighting).
            use_attributes = (
                attributes and tag not in ("h2", "h3") and self._open[-1].tag != "pre"
            )
            name, is_boilerplate = (
                _parse_attributes(attributes) if use_attributes else ("", False)
            )
            is_boilerplate = is_boilerplate or tag in _BOILERPLATE_TAGS
            if tag in _BLOCK_TAGS:
                self._end_block()
                while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                    self._end_element()
                self._start_element(tag, name, is_boilerplate)
            elif is_boilerplate and not self._skipping and not attributes.endswith("/"):
                if any(map(str.strip, self._texts)):
                    self._skipping = tag
                else:
                    self._start_element(tag, name, is_boilerplate)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag == self._skipping:
            self._skipping = None
        elif tag not in _UNPAIRED_TAGS:
            if self._open_tags[tag]:
                depth = len(self._open) - 1
                while self._open[depth].tag != tag:
                    depth -= 1
                self._close_to(depth)
            elif tag in _BLOCK_TAGS:
                self._end_block()

    def finish(self) -> Term:
        self._close_to(1)
        return self._term(self._open[0])

    def _start_element(self, tag: str, name: str, is_boilerplate: bool) -> None:
        parent = self._open[-1]
        element = _Element(tag, name, is_boilerplate, parent.level + 1)
        if element.level > _MAX_DEPTH + _SPARE_LEVELS * (
            2 if is_boilerplate else tag in _TEXT_TAGS
        ):
            element.level = parent.level
            element.children, element.blocks = parent.children, parent.blocks
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close_to(self, depth: int) -> None:
        self._end_block()
        while len(self._open) > depth:
            self._end_element()

    def _end_block(self) -> None:
        self._skipping = None
        if self._texts:
            if block := " ".join("".join(self._texts).split()):
                self._open[-1].blocks.append(len(self.blocks))
                self.blocks.append(block)
            self._texts.clear()

    def _end_element(self) -> None:
        element = self._open.pop()
        self._in_link = False
        self._open_tags[element.tag] -= 1
        parent = self._open[-1]
        if element.level == parent.level:
            parent.link_chars += element.link_chars
        elif element.blocks or element.children:
            if not (parent.blocks or parent.children):
                parent.first_tag = element.tag
            parent.children.append(self._term(element))

    def _term(self, element: _Element) -> Term:
        fingerprints = [
            text_fingerprint(self.blocks[index]) for index in element.blocks
        ]
        chars = sum([length for _, length in fingerprints])
        child_fingerprints = [
            term.common
            for term in element.children
            if tag_of(term) not in CONTAINER_TAGS
        ]
        name = element.name
        if not name and element.tag in _GENERIC_TAGS:
            name = element.first_tag or "a" * (
                element.link_chars > MENU_LINK_DENSITY * chars
            )
            if element.tag == "td":
                name += f"-{len(self._open[-1].children)}"
        return Term(
            f"{element.tag}.{name}{BOILERPLATE_MARKER * element.is_frame}",
            collapse_repeats(element.children) if element.children else (),
            chars=chars,
            link_chars=element.link_chars,
            common=frozenset(fingerprints).union(*child_fingerprints),
            blocks=tuple(element.blocks),
        )


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's name (its classes, else its id) and whether it is hidden or boilerplate."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = [
        name
        for name in values.get("class", "").split()
        if not _IGNORED_CLASS.match(name)
    ]
    words = _NAME_WORD.findall(
        " ".join([*classes, values.get("id", ""), values.get("role", "")])
    )
    is_boilerplate = (
        not _BOILERPLATE_WORDS.isdisjoint(map(str.lower, words))
        or "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "")
    )
    return (
        _SERIAL_NUMBER.sub("", ".".join(classes or values.get("id", "").split())),
        is_boilerplate,
    )
