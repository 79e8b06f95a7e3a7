"""Single-page heuristics for detecting boilerplate and ranking candidate article containers."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import accumulate

import xxhash

from moodmill.llm.html_tree import HEADINGS, Block, Element, parse

# Tags that may contain an article. Text in other elements is scored on the nearest such ancestor.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
# Tags, ARIA roles and class name keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts aside banner breadcrumb breadcrumbs
    comment commentlist comments consent cookie cookies copyright disqus foot footer gdpr login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply respond share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
# The extra keywords apply only outside an article, since inside one they could name real content.
_OUTER_BOILERPLATE_WORDS = _BOILERPLATE_WORDS | frozenset(
    """alert disclaimer discussion feedback legal popular privacy rail recommended responses
    teaser teasers thread trending""".split()
)
_HEADER_WORDS = frozenset("head header".split())
_CONTENT_WORDS = frozenset("article content entry main post story text".split())

# Classes that describe a page's state or topic, such as "has-sidebar" or "tag-cookies".
_STATE_CLASS = re.compile(r"(?:category|format|has|is|no|status|tag|type|with)[-_]")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+|\d{3,}")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Fraction of each child container's score that propagates to its parent.
_INHERITED_WEIGHT = 0.6


@dataclass(eq=False)
class Container:
    """A candidate article container, covering the non-boilerplate blocks in ``[first, end)``."""

    name: str
    parent: Container | None = field(repr=False)
    first: int
    end: int
    named_as_content: bool
    score: float = 0.0
    has_headline: bool = False
    only_wraps: bool = False
    article: Container | None = field(default=None, repr=False)
    filled: list[Container] = field(default_factory=list, repr=False)

    def __post_init__(self) -> None:
        self.step = _SERIAL_NUMBER.sub("", self.name)
        seed = self.parent.path_hash if self.parent else 0
        self.path_hash = xxhash.xxh3_64_intdigest(self.step.encode(), seed) >> 1

    @property
    def path(self) -> str:
        """The normalised CSS selector path from the body to this container."""
        selectors, container = [], self
        while container:
            selectors.append(container.step)
            container = container.parent
        return " > ".join(reversed(selectors))

    @property
    def merit(self) -> float:
        """The content score, boosted by markup signals that suggest an article."""
        boosts = [
            (self.article, 4),
            (self.has_headline, 2),
            (self.named_as_content, 1.5),
        ]
        boosted_score = self.score
        for present, factor in boosts:
            boosted_score *= factor if present else 1
        return boosted_score


def read_page(html: str) -> tuple[list[str], list[Container], Container]:
    """Return non-boilerplate block texts, the best container per path, and the best overall."""
    blocks, elements = parse(html.removeprefix("\ufeff"))
    boilerplate = _find_boilerplate(blocks, elements)
    content_blocks = [block for block in blocks if block.element not in boilerplate]
    offsets = list(
        accumulate((block.element not in boilerplate for block in blocks), initial=0)
    )

    containers, enclosing = [], {None: None}
    for element in (element for element in elements if element not in boilerplate):
        enclosing[element] = parent = enclosing[element.parent]
        if element.tag in _CONTAINER_TAGS:
            span = offsets[element.first], offsets[element.end]
            has_content_name = element.tag == "main" or bool(
                _words(element) & _CONTENT_WORDS
            )
            enclosing[element] = container = Container(
                _element_selector(element), parent, *span, has_content_name
            )
            container.article = (
                container if element.tag == "article" else parent and parent.article
            )
            containers.append(container)
    for block in content_blocks:
        enclosing[block.element].score += max(len(block.text) - 2 * block.link_chars, 1)
        enclosing[block.element].has_headline |= block.element.tag in ("h1", "h2")
    for container in reversed(containers):
        _merge_sibling_sections(container.filled)
        container.only_wraps = len(container.filled) == 1 and not container.score
        child_score = sum(child.score for child in container.filled)
        container.score += (
            child_score if container.only_wraps else _INHERITED_WEIGHT * child_score
        )
        if container.score and container.parent:
            container.parent.filled.append(container)

    ranked = sorted(containers, key=lambda container: container.merit)
    best = _expand_to_article(ranked[-1])
    best_by_path = {container.path_hash: container for container in [*ranked, best]}
    return [block.text for block in content_blocks], list(best_by_path.values()), best


def _merge_sibling_sections(siblings: list[Container]) -> None:
    """Extend siblings with the same tag and classes, or plain sections, to their combined span."""
    by_selector = defaultdict(list)
    for sibling in siblings:
        if sibling.article is not sibling and (
            "." in sibling.name or sibling.name == "section"
        ):
            by_selector[sibling.name].append(sibling)
    for sections in by_selector.values():
        first = min(s.first for s in sections)
        end = max(s.end for s in sections)
        for section in sections:
            section.first, section.end = first, end


def _expand_to_article(container: Container) -> Container:
    """Expand to the full article, as the top container may be only its body or one section."""
    if container.article:
        return container.article
    outermost = container
    while (parent := container.parent) and parent.parent:
        if parent.has_headline and not outermost.has_headline:
            return parent
        if not parent.only_wraps:
            break
        if parent.name == "section":
            outermost = parent
        container = parent
    return outermost


def _find_boilerplate(blocks: list[Block], elements: list[Element]) -> set[Element]:
    """Find boilerplate (menus, notices, adverts, forms, comments, etc.), including descendants."""
    metrics = {
        "chars": [len(block.text) for block in blocks],
        "links": [block.links for block in blocks],
        "link_chars": [block.link_chars for block in blocks],
        "titles": [block.element.tag == "h1" for block in blocks],
        "headings": [block.element.tag in HEADINGS for block in blocks],
    }
    prefix_sums = {
        name: list(accumulate(values, initial=0)) for name, values in metrics.items()
    }

    def count(element: Element, metric: str) -> int:
        return prefix_sums[metric][element.end] - prefix_sums[metric][element.first]

    main_and_ancestors = set()
    for element in reversed(elements):
        if _is_main(element) or element in main_and_ancestors:
            main_and_ancestors.update((element, element.parent))

    boilerplate = set()
    in_main = set()
    in_article = set()
    for element in elements[1:]:
        words = _words(element)
        inside_article = element.parent in in_article
        if element.parent in boilerplate or element.tag in _BOILERPLATE_TAGS:
            is_boilerplate = True
        elif element.attributes.get("role") in _BOILERPLATE_ROLES:
            is_boilerplate = True
        elif element.tag == "article" and inside_article:
            # HTML uses nested <article> elements for user comments.
            is_boilerplate = not count(element, "titles")
        elif element.tag == "form" or words & (
            _BOILERPLATE_WORDS if inside_article else _OUTER_BOILERPLATE_WORDS
        ):
            # A form or an element with a boilerplate keyword may also wrap the whole layout.
            has_most_text = 2 * count(element, "chars") > prefix_sums["chars"][-1]
            is_boilerplate = not (
                element in main_and_ancestors
                or (has_most_text and count(element, "titles"))
            )
        elif element.tag == "header" or (
            words & _HEADER_WORDS and element.tag in _CONTAINER_TAGS
        ):
            is_article_header = element.parent in in_main or words & _CONTENT_WORDS - {
                "main"
            }
            is_boilerplate = not (is_article_header and count(element, "headings"))
        else:
            is_boilerplate = (
                not inside_article
                and element.tag not in ("p", "article")
                and count(element, "links") >= 3
                and count(element, "link_chars") >= 0.7 * count(element, "chars")
                and not (element in main_and_ancestors or count(element, "titles"))
            )
        if is_boilerplate:
            boilerplate.add(element)
        if element.tag == "article" or inside_article:
            in_article.add(element)
        if _is_main(element) or element in in_article or element.parent in in_main:
            in_main.add(element)
    return boilerplate


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _layout_selectors(element: Element) -> list[str]:
    """Return CSS selectors for the element's sorted layout classes, followed by its id."""
    classes = sorted(set(element.attributes.get("class", "").split()))
    selectors = [f".{name}" for name in classes if not _STATE_CLASS.match(name)]
    # Skip heading ids, which just repeat the heading text.
    if element.attributes.get("id") and element.tag not in HEADINGS:
        selectors.append(f"#{element.attributes['id']}")
    return selectors


def _words(element: Element) -> set[str]:
    if not element.attributes:
        return set()
    return {
        word.lower() for word in _NAME_WORD.findall("".join(_layout_selectors(element)))
    }


def _element_selector(element: Element) -> str:
    """Build a CSS selector from the element's tag and classes, falling back to its tag and id."""
    selectors = _layout_selectors(element)
    return element.tag + "".join(
        [s for s in selectors if s.startswith(".")] or selectors
    )
