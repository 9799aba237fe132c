"""Parse HTML into an element tree, inferring omitted optional tags."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("tbody tfoot thead")
TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("caption colgroup tr")
BLOCKS = (HEADINGS | LISTS) | _tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption"
    " figure footer form header hgroup hr legend li listing main nav p plaintext pre search"
    " section summary table xmp"
)
_VOID_TAGS = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_FORMATTING_TAGS = _tag_set("a b big code em font i nobr s small strike strong tt u")
_STRUCTURAL_TAGS = BLOCKS | TABLE_PARTS
_TABLE_SCOPE = _tag_set("table template")
_DEFAULT_SCOPE = _TABLE_SCOPE | CELLS | _tag_set("applet caption marquee object")
_LIST_ITEM_SCOPE = _STRUCTURAL_TAGS - _tag_set("address div p") | _DEFAULT_SCOPE

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": (_tag_set("a"), _STRUCTURAL_TAGS),
    "li": (_tag_set("li"), _LIST_ITEM_SCOPE),
    "tr": (_tag_set("tr caption colgroup"), _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), (_tag_set("dd dt"), _LIST_ITEM_SCOPE)),
    **dict.fromkeys(("optgroup", "option"), (_tag_set("option"), _STRUCTURAL_TAGS)),
    **dict.fromkeys(("rp", "rt"), (_tag_set("rp rt"), _STRUCTURAL_TAGS)),
    **dict.fromkeys(HEADINGS, (HEADINGS, _STRUCTURAL_TAGS)),
    **dict.fromkeys(CELLS, (CELLS | _tag_set("caption colgroup"), _TABLE_SCOPE)),
    **dict.fromkeys(
        ROW_GROUPS, (ROW_GROUPS | _tag_set("caption colgroup"), _TABLE_SCOPE)
    ),
}

# As in browsers, elements nested beyond this depth become siblings. Their text is preserved.
MAX_DEPTH = 128

# Matches a tag, comment or declaration. As in browsers, unclosed markup extends to the end of the
# input, so the same text is never rescanned.
_MARKUP = re.compile(
    r"""<(?P<closing>/?)(?P<tag>[A-Za-z][^\s/>]*+)"""
    r"""(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"""|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
# End patterns for raw text elements, whose content is never parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in _tag_set(
        "iframe noembed noframes noscript script style textarea title xmp"
    )
} | {"plaintext": re.compile(r"\Z")}
# References this long are not valid code points and can exceed Python's int conversion limit.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")


@dataclass
class Element:
    """An HTML element with its attributes, children (elements and text nodes) and own style."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    style: dict[str, str] = field(default_factory=dict)


def parse_html(html: str) -> Element:
    """Parse any string as HTML and return the body element. Unmatched end tags are ignored.

    Head content is also added to the body, where it is not rendered.
    """
    html = (
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .lstrip("\ufeff")
    )
    html = _OVERLONG_CHAR_REFERENCE.sub("\ufffd", html)
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        builder.text(unescape(html[pos : markup.start()]))
        tag = (markup["tag"] or "").lower()
        pos = markup.end()
        if markup["closing"]:
            builder.end_tag(tag)
        elif tag:
            attrs = reversed(_ATTRIBUTE.findall(markup["attributes"]))
            builder.start_tag(
                tag, {name.lower(): "".join(value) for name, *value in attrs}
            )
            if (
                markup["attributes"].endswith("/")
                and tag not in _VOID_TAGS
                and tag not in _STRUCTURAL_TAGS
            ):
                builder.end_tag(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                text = html[pos : _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()]
                builder.text(unescape(text) if tag in ("textarea", "title") else text)
                pos += len(text)
    builder.text(unescape(html[pos:]))
    return builder.body


class _TreeBuilder:
    def __init__(self) -> None:
        self.body = Element("body")
        self._open = [self.body]

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("html", "head", "body"):
            self.body.attributes |= attributes
            return
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._end(("p",), _DEFAULT_SCOPE)
        if tag in CELLS or tag == "tr":
            self._enter_row_group(with_row=tag != "tr")
        self._start(Element(tag, attributes))

    def end_tag(self, tag: str) -> None:
        if tag == "br" or tag == "p" and not self._find(("p",), _DEFAULT_SCOPE):
            self._open[-1].children.append(Element(tag))
        elif tag == "template":
            self._end((tag,), ())
        elif tag == "table" or tag in TABLE_PARTS:
            self._end((tag,), _TABLE_SCOPE)
        elif tag not in _FORMATTING_TAGS:
            self._end(HEADINGS if tag in HEADINGS else (tag,), _DEFAULT_SCOPE)
        elif depth := self._find((tag,), _DEFAULT_SCOPE):
            # Handle misnested tags: in <b><p>one</b> two</p>, the paragraph stays open after </b>.
            self._open[depth:] = [
                inner for inner in self._open[depth:] if inner.tag in BLOCKS
            ]

    def text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(text)

    def _start(self, element: Element) -> None:
        del self._open[MAX_DEPTH:]
        self._open[-1].children.append(element)
        if element.tag not in _VOID_TAGS:
            self._open.append(element)

    def _enter_row_group(self, with_row: bool) -> None:
        if depth := self._find(("table", "tr", *ROW_GROUPS), _TABLE_SCOPE):
            del self._open[depth + 1 :]
            if self._open[-1].tag == "table":
                self._start(Element("tbody"))
            if with_row and self._open[-1].tag != "tr":
                self._start(Element("tr"))

    def _find(self, tags: Collection[str], scope: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in scope:
                break
        return 0

    def _end(self, tags: Collection[str], scope: Collection[str]) -> None:
        if depth := self._find(tags, scope):
            del self._open[depth:]
