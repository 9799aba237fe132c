"""Resolve the CSS properties that control the visibility and layout of an element's text.

Supports tag, class and id selectors with descendant and child combinators. Rules that depend on
anything else, such as media type, viewport width or pointer state, are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from basketlab.llm.html_tree import Element

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|<!--|-->|"[^"\n]*+"?|'[^'\n]*+'?""", re.DOTALL
)
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|text-align|visibility|white-space)\s*+:\s*+([a-z-]++)\s*+(!\s*important)?"
)
_SELECTOR_STEP = re.compile(r"(>?)\s*+((?:\*|[.#]?[\w-]++)(?:[.#][\w-]++)*+)\s*+")
_SELECTOR = re.compile(f"(?:{_SELECTOR_STEP.pattern})++")
_SIMPLE_SELECTOR = re.compile(r"\*|[.#]?[\w-]+")

# The simple selectors ("*", tag, ".class" and "#id") matching each element, from the root down.
_AncestorPath = list[frozenset[str]]


def apply_styles(body: Element) -> None:
    """Set each element's ``style`` from the page's ``<style>`` rules and its inline style.

    Precedence is ``!important`` first, then inline style, then specificity, then source order.
    """
    rule_index: dict[str, list[_CssRule]] = {}
    for rule in _parse_css_rules(body):
        rule_index.setdefault(min(rule.steps[-1][1]), []).append(rule)

    def visit(element: Element, ancestors: _AncestorPath) -> None:
        matched_rules, path = [], ancestors
        if rule_index:
            path = [*ancestors, _get_element_selectors(element)]
            candidates = (
                rule for selector in path[-1] for rule in rule_index.get(selector, ())
            )
            matched_rules = sorted(rule for rule in candidates if rule.fits(path))
        if matched_rules or "style" in element.attributes:
            declarations = [
                declaration
                for rule in matched_rules
                for declaration in rule.declarations
            ]
            declarations += _DECLARATION.findall(
                element.attributes.get("style", "").lower()
            )
            declarations.sort(key=lambda declaration: bool(declaration[2]))
            element.style = {name: value for name, value, _ in declarations}
        for child in element.children:
            if isinstance(child, Element):
                visit(child, path)

    visit(body, [_get_element_selectors(Element("html"))])


@dataclass(frozen=True, order=True)
class _CssRule:
    """A CSS selector and its declarations.

    Each step is a pair: whether it follows a child combinator, and its required simple selectors.
    """

    specificity: tuple[int, int, int]
    place: int
    steps: list[tuple[bool, frozenset[str]]]
    declarations: list[tuple[str, str, str]]

    def fits(self, path: _AncestorPath) -> bool:
        depths = [len(path) - 1]
        for is_child, selectors in reversed(self.steps):
            matched_depths = [depth for depth in depths if selectors <= path[depth]]
            if not matched_depths:
                return False
            depths = (
                [depth - 1 for depth in matched_depths if depth]
                if is_child
                else range(matched_depths[-1])
            )
        return True


def _parse_css_rules(body: Element) -> Iterator[_CssRule]:
    blocks = (
        block
        for stylesheet in _iter_stylesheets(body)
        for block in _iter_top_level_blocks(stylesheet)
    )
    for source_order, (prelude, content) in enumerate(blocks):
        declarations = _DECLARATION.findall(content.partition("{")[0].lower())
        if not declarations or "@" in prelude:
            continue
        # A comma inside :not(a, b) does not start another selector.
        prefix, _, rest = prelude.partition("(")
        for selector in map(str.strip, (prefix + rest.rpartition(")")[2]).split(",")):
            if _SELECTOR.fullmatch(selector):
                steps = [
                    (bool(combinator), _parse_simple_selectors(compound))
                    for combinator, compound in _SELECTOR_STEP.findall(selector)
                ]
                first_chars = [name[0] for _, names in steps for name in names]
                specificity = (
                    first_chars.count("#"),
                    first_chars.count("."),
                    sum(map(str.isalpha, first_chars)),
                )
                yield _CssRule(specificity, source_order, steps, declarations)


def _iter_stylesheets(element: Element) -> Iterator[str]:
    if element.tag == "style":
        media = (element.attributes.get("media") or "all").lower().split(",")
        if {"all", "screen"} & set(map(str.strip, media)):
            yield from (_COMMENT_OR_STRING.sub("", text) for text in element.children)
    elif element.tag != "template":
        for child in element.children:
            if isinstance(child, Element):
                yield from _iter_stylesheets(child)


def _iter_top_level_blocks(stylesheet: str) -> Iterator[tuple[str, str]]:
    """Yield the prelude and content of each top-level ``{...}`` block."""
    prelude, start, depth = "", 0, 0
    for match in re.finditer("[{};]", stylesheet):
        if not depth:
            prelude = stylesheet[start : match.start()]
            start = match.end()
            depth = int(match[0] == "{")
        elif not (depth := depth + (match[0] == "{") - (match[0] == "}")):
            yield prelude, stylesheet[start : match.start()]
            start = match.end()


def _parse_simple_selectors(compound: str) -> frozenset[str]:
    return frozenset(
        name if name[0] in ".#" else name.lower()
        for name in _SIMPLE_SELECTOR.findall(compound)
    )


def _get_element_selectors(element: Element) -> frozenset[str]:
    classes = (f".{name}" for name in element.attributes.get("class", "").split())
    return frozenset(
        ["*", element.tag, f"#{element.attributes.get('id', '')}", *classes]
    )
