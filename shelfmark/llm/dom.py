"""Single-pass parser for the block structure of an HTML page. Tolerates malformed markup as a browser does."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Prose elements, and the other elements that start a new block.
PROSE_TAGS = HEADINGS | frozenset(
    "p ul ol li dl dt dd blockquote pre figure figcaption section details summary".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "div main article header footer nav aside form fieldset address dialog menu center table caption tr td th".split()
)
# Void elements and document-level wrappers.
IGNORED_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr html head body".split()
)
# Open elements that a start tag implicitly closes, in addition to a paragraph.
_TERMS, _CELLS = {"dt", "dd"}, {"td", "th"}
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": _CELLS | {"tr"},
}

# Boilerplate is detected by tag, by ARIA role, and by the first or last word of a class or id.
BOILERPLATE_TAGS = frozenset(
    """nav header footer aside form dialog menu noscript template svg canvas object audio video button select
    label""".split()
)
BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search form dialog alertdialog alert".split()
)
BOILERPLATE_NAMES = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead footer sidebar widget related
    share sharing social cookie cookies consent notice banner popup modal newsletter subscribe ad ads advert adverts
    advertisement sponsor sponsored promo comment comments replies""".split()
)
# Class name prefixes that describe an element's state or topic rather than its purpose.
QUALIFIERS = frozenset("has with without no is tag category".split())
ARTICLE_NAMES = frozenset("article post entry story content".split())

# Text in more deeply nested elements is assigned to the ancestor at this depth.
MAX_DEPTH = 100

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|iframe|noembed|noframes)(?=[\s>])[^>]*(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|id|role|hidden|style)\b", re.IGNORECASE)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """The text between two block boundaries. ``nth`` is its index in document order."""

    nth: int
    text: str
    link_chars: int


class Element:
    """A block element. Its ``label`` is its tag and its first class or its id, without digits."""

    __slots__ = ("label", "children", "blocks", "shape")

    def __init__(self, label: str):
        self.label = label
        self.children: list[Element] = []
        self.blocks: list[Block] = []
        self.shape = 0


class _OpenTag(NamedTuple):
    tag: str
    element: Element
    furniture: str


def _is_boilerplate_name(
    words: list[str], in_article: bool, by_compounds: bool
) -> bool:
    """Return whether the words of a class or id indicate boilerplate. An article's own header is exempt."""
    if words[0] in QUALIFIERS or (len(words) > 1 and not by_compounds):
        return False
    exempt_names = {"header"} if in_article or words[0] in ARTICLE_NAMES else set()
    return not BOILERPLATE_NAMES.isdisjoint({words[0], words[-1]} - exempt_names)


def _describe(
    tag: str, raw_attributes: str, in_article: bool, by_compounds: bool
) -> tuple[str, bool]:
    """Return an element's label and whether it is boilerplate."""
    is_boilerplate = tag in BOILERPLATE_TAGS and not (tag == "header" and in_article)
    if not raw_attributes or not _RELEVANT_ATTRIBUTE.search(raw_attributes):
        return tag, is_boilerplate
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(raw_attributes)
    }
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    tokenized_names = [
        words
        for name in names
        if (words := [word.lower() for word in _NAME_WORD.findall(name)])
    ]
    check_names = tag != "main" and tag not in HEADINGS
    is_boilerplate = (
        is_boilerplate
        or (
            check_names
            and any(
                _is_boilerplate_name(words, in_article, by_compounds)
                for words in tokenized_names
            )
        )
        or attributes.get("role") in BOILERPLATE_ROLES
        or "hidden" in attributes
        or bool(_INVISIBLE.search(attributes.get("style", "")))
    )
    return (
        f"{tag}.{'-'.join(tokenized_names[0])}" if tokenized_names else tag
    ), is_boilerplate


class _TreeBuilder:
    """Builds the element tree. A stack entry's ``furniture`` is the innermost boilerplate tag suppressing its text."""

    def __init__(self, by_compounds: bool):
        self.by_compounds = by_compounds
        self.hid_article = False
        self.stack = [_OpenTag("body", Element("body"), "")]
        self.n_open = defaultdict(int)
        self.pieces: list[str] = []
        self.link_chars = self.n_blocks = 0
        self.in_link = False

    def read(self, html: str) -> Element:
        leading_text, *rest = _MARKUP.split(html.removeprefix("\ufeff"))
        self.text(leading_text)
        for _, slash, tag, attributes, text in zip(*[iter(rest)] * 5):
            if slash:
                self.end(tag.lower())
            elif tag:
                self.start(tag.lower(), attributes)
            if text:
                self.text(text)
        self.end_block()
        return self.stack[0].element

    def text(self, raw_text: str) -> None:
        if not self.stack[-1].furniture:
            self.pieces.append(unescape(raw_text))
            self.link_chars += len(raw_text.strip()) if self.in_link else 0

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.stack[-1].element.blocks.append(
                    Block(self.n_blocks, text, min(self.link_chars, len(text)))
                )
                self.n_blocks += 1
            self.pieces, self.link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag == "br":
            self.pieces.append(" ")
        elif tag == "hr":
            self.end_block()
        elif tag not in IGNORED_TAGS and not attributes.endswith("/"):
            self.in_link = self.in_link or (tag == "a" and "href" in attributes.lower())
            _, element, boilerplate_tag = self.stack[-1]
            # Track an inline element only if it suppresses text, or if its end tag could wrongly close one that does.
            if (
                not boilerplate_tag
                and not self.n_open["pre"]
                and self._describe(tag, attributes)[1]
            ):
                self._push(tag, element, tag)
            elif self.n_open[tag]:
                self._push(tag, element, boilerplate_tag)

    def end(self, tag: str) -> None:
        if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            tag = self.stack[-1].tag
        if tag in BLOCK_TAGS:
            self.end_block()
        self.in_link = self.in_link and tag != "a" and tag not in BLOCK_TAGS
        if self.n_open[tag]:
            while self._pop() != tag:
                pass

    def _start_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        while self.n_open["p"] or self.stack[-1].tag in IMPLIED_END_TAGS.get(
            tag, HEADINGS if tag in PROSE_TAGS else ()
        ):
            self._pop()
        label, is_boilerplate = self._describe(tag, attributes)
        _, element, boilerplate_tag = self.stack[-1]
        # Some sites wrap the whole page in a form, or in a container that is named after its sidebar.
        if tag == "main" or (tag == "article" and boilerplate_tag == "form"):
            boilerplate_tag = ""
        if len(self.stack) < MAX_DEPTH:
            element.children.append(Element(label))
            element = element.children[-1]
        self._push(tag, element, tag if is_boilerplate else boilerplate_tag)
        self.hid_article |= tag in ("article", "h1") and self.stack[-1].furniture in (
            "article",
            "div",
            "section",
        )

    def _describe(self, tag: str, attributes: str) -> tuple[str, bool]:
        return _describe(
            tag,
            attributes,
            self.n_open["article"] + self.n_open["main"] > 0,
            self.by_compounds,
        )

    def _push(self, tag: str, element: Element, boilerplate_tag: str) -> None:
        self.stack.append(_OpenTag(tag, element, boilerplate_tag))
        self.n_open[tag] += 1

    def _pop(self) -> str:
        tag = self.stack.pop().tag
        self.n_open[tag] -= 1
        return tag


def parse(html: str) -> Element:
    """Parse a page into a tree of block elements containing all visible, non-boilerplate text.

    Character references are decoded, and whitespace and line breaks within a block collapse to one space. A compound
    class such as ``sidebar-left`` may describe the layout around the article, so if such names would suppress the
    article and leave no text, the page is reparsed with them ignored.
    """
    builder = _TreeBuilder(by_compounds=True)
    root = builder.read(html)
    return (
        _TreeBuilder(by_compounds=False).read(html)
        if builder.hid_article and not builder.n_blocks
        else root
    )
