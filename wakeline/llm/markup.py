"""Lenient HTML parser that represents a page as ordered text runs and elements as index ranges."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from enum import Enum, auto
from html import unescape
from operator import attrgetter
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Block-level elements start a new block of text; void elements never have content.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Generic grouping elements, and elements that embed non-paragraph content in an article.
CONTAINER_TAGS = frozenset(["div", "section"])
EMBEDDED_CONTENT_TAGS = frozenset(["blockquote", "figure", "pre", "table"])

# Tags and class, id or role keywords that indicate boilerplate around the article.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe widget""".split()
)

# Maps a start tag to the open elements it implicitly closes (their end tags are optional).
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Class names that are boilerplate false positives, e.g. "has-sidebar", "tag-social", "post-header".
_MODIFIER = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]|(?:article|entry|post)[-_]+header"
)
# Never flagged as boilerplate by class or id. A heading's id is often derived from its text.
_NON_BOILERPLATE_TAGS = frozenset("html body main h1 h2 h3 h4 h5 h6".split())


class Zone(Enum):
    """Position of an element relative to the article."""

    # The headline and body text, with their ancestors and related content.
    ARTICLE = auto()
    # A short container with no paragraphs inside the article body, such as a note or a slogan.
    INSET = auto()
    # A container before the headline or after the body text that may still be article content.
    FRINGE = auto()
    OUTSIDE = auto()


class BlockSignature(NamedTuple):
    """Grouping key for blocks that have the same structural role in a page."""

    depth: int
    tag: str
    classes: frozenset[str]


@dataclass(slots=True)
class Element:
    """An HTML element whose text is ``parts[start:end]`` of its page.

    ``digest`` hashes the whole subtree; ``shape`` hashes only its tags and classes, ignoring
    repeats. ``size``, ``linked`` and ``prose`` count total, link and paragraph characters, and
    ``links`` counts links. All four exclude nested boilerplate (flagged by ``is_furniture``).
    ``paragraphs`` lists the sizes of direct child paragraphs; the last one ends at ``prose_end``.
    """

    tag: str
    start: int
    marks: set[str]
    is_furniture: bool = False
    is_landmark: bool = False
    kind: BlockSignature | None = None
    zone: Zone = Zone.OUTSIDE
    end: int = 0
    digest: int = 0
    shape: int = 0
    size: int = 0
    linked: int = 0
    links: int = 0
    prose: int = 0
    prose_end: int = 0
    has_text: bool = False
    has_headline: bool = False
    has_article: bool = False
    has_exhibit: bool = False
    has_subheading: bool = False
    paragraphs: list[int] = field(default_factory=list)
    contents: list[str] = field(default_factory=list)

    def holds(self, other: "Element") -> bool:
        return self.start <= other.start and other.end <= self.end


class Page:
    """A parsed HTML page. Tolerates missing and unmatched end tags at any nesting depth.

    ``parts`` holds the text runs, with None separating blocks. ``elements`` holds the block and
    boilerplate elements that contain text, in post-order. ``main`` contains the article.
    """

    def __init__(self, html: str):
        self.parts: list[str | None] = []
        self.elements: list[Element] = []
        self._open = [Element("html", 0, set())]
        self._open_tags = Counter()
        tokens = _MARKUP.split(html)
        for text, slash, tag, attributes in zip(*(tokens[i::5] for i in (0, 2, 3, 4))):
            if text:
                self._add_text(text)
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._add_text(tokens[-1])
        while len(self._open) > 1:
            self._close()
        self.root = self._finish(self._open.pop())
        content_elements = list(
            _prune_subtrees(reversed(self.elements), attrgetter("is_furniture"))
        )
        self.main = self._find_main(content_elements)
        self._assign_zones(content_elements)

    def delete(self, should_delete: Callable[[Element], bool]) -> int:
        """Delete matching subtrees and return the number of outermost matches."""
        num_deleted, deleted_start = 0, len(self.parts)
        for element in reversed(self.elements):
            if element.end <= deleted_start and should_delete(element):
                filler = None if element.tag in BLOCK_TAGS else ""
                self.parts[element.start : element.end] = [filler] * (
                    element.end - element.start
                )
                num_deleted = num_deleted + 1
                deleted_start = element.start
        return num_deleted

    def text(self, element: Element) -> str:
        """Return the element's remaining text, one block per line."""
        runs = (
            "\n" if part is None else _decode_entities(part).replace("\n", " ")
            for part in self.parts[element.start : element.end]
        )
        blocks = (" ".join(block.split()) for block in "".join(runs).split("\n"))
        return "\n".join(filter(None, blocks))

    def _add_text(self, text: str) -> None:
        self.parts.append(text)
        if trimmed := text.strip():
            element = self._open[-1]
            element.contents.append(trimmed)
            element.size += len(trimmed)
            element.has_text = True

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_tag("p")
            while self._open[-1].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close()
        if tag in VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        words = _extract_attribute_words(attributes) if attributes else set()
        boilerplate_hints = (
            words & BOILERPLATE_WORDS | {tag} & BOILERPLATE_TAGS | words & {"hidden"}
        )
        if self._open_tags["article"] or self._open_tags["main"]:
            boilerplate_hints.discard("header")
        is_landmark = tag in ("article", "main") or "articlebody" in words
        is_boilerplate = (
            bool(boilerplate_hints)
            and tag not in _NON_BOILERPLATE_TAGS
            and not self._open_tags["pre"]
        )
        signature = (
            BlockSignature(len(self._open), tag, frozenset(words))
            if tag in BLOCK_TAGS
            else None
        )
        self._open.append(
            Element(tag, len(self.parts), words, is_boilerplate, is_landmark, signature)
        )
        self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close().tag != tag:
                pass
        if tag in BLOCK_TAGS:
            self.parts.append(None)

    def _close(self) -> Element:
        element = self._finish(self._open.pop())
        self._open_tags[element.tag] -= 1
        if element.has_text:
            parent = self._open[-1]
            parent.has_text = True
            parent.contents.append(f"<{element.digest}>")
            parent.marks.add(str(element.shape))
            if element.tag in BLOCK_TAGS or element.is_furniture:
                self.elements.append(element)
            if not element.is_furniture:
                parent.size += element.size
                parent.linked += element.size if element.tag == "a" else element.linked
                parent.links += element.links + (element.tag == "a")
                parent.prose += element.size if element.tag == "p" else element.prose
                parent.has_headline |= element.has_headline
                parent.has_article |= element.has_article
                parent.has_exhibit |= (
                    element.has_exhibit or element.tag in EMBEDDED_CONTENT_TAGS
                )
                parent.has_subheading |= element.tag == "h2"
                if element.tag == "p":
                    parent.paragraphs.append(element.size)
                    parent.prose_end = element.end
        return element

    def _finish(self, element: Element) -> Element:
        element.end = len(self.parts)
        element.digest = _hash(element.tag, *element.contents)
        element.shape = _hash("", element.tag, *sorted(element.marks))
        element.has_headline |= element.tag == "h1"
        element.has_article |= element.is_landmark and element.has_headline
        is_menu = (
            element.links >= 3
            and element.linked > 0.8 * element.size
            and element.tag != "p"
        )
        # A form or unclosed menu that wraps the whole article is not boilerplate.
        element.is_furniture = (
            element.is_furniture or is_menu
        ) and not element.has_article
        return element

    def _find_main(self, content_elements: list[Element]) -> Element:
        """Find the article by markup, then headline, then text density; fall back to the root."""
        strategies = (
            _find_article_by_markup,
            _find_article_by_headline,
            _find_article_by_text_density,
        )
        return next(
            filter(
                None, (find(content_elements, self.root.size) for find in strategies)
            ),
            self.root,
        )

    def _assign_zones(self, content_elements: list[Element]) -> None:
        """Assign zones that separate the article from other containers inside ``main``."""
        for element in self.elements:
            if element.start < self.main.end and self.main.start < element.end:
                element.zone = Zone.ARTICLE
        main_elements = [
            element for element in content_elements if self.main.holds(element)
        ]
        if not (body_blocks := _find_body_blocks([self.main, *main_elements])):
            return
        primary_block = body_blocks[0]
        end = max(element.prose_end for element in body_blocks)
        headline_starts = (
            el.start
            for el in main_elements
            if el.tag == "h1" and el.start < primary_block.end
        )
        section_starts = (el.start for el in body_blocks if not el.has_headline)
        start = min([min(headline_starts, default=0), *section_starts])

        def is_embedded_content(element: Element) -> bool:
            return element.tag in EMBEDDED_CONTENT_TAGS and not element.holds(
                primary_block
            )

        containers = [
            element
            for element in _prune_subtrees(main_elements, is_embedded_content)
            if element.tag in CONTAINER_TAGS
            and not (
                element.has_exhibit
                or element.has_headline
                or element.holds(primary_block)
            )
        ]
        # If containers sharing a signature hold at least as much text as the body paragraphs,
        # the page uses them in place of <p> tags, so they stay in the article.
        body_size = sum(sum(element.paragraphs) for element in body_blocks)
        size_by_signature = Counter()
        for element in containers:
            size_by_signature[element.kind] += 0 if element.prose else element.size
        for element in containers:
            if element.prose or size_by_signature[element.kind] < body_size:
                element.zone = self._zone_of(
                    element, element.end <= start or element.start >= end
                )

    def _zone_of(self, container: Element, is_outside_body: bool) -> Zone:
        if not container.prose and 2 * container.linked > container.size:
            return Zone.OUTSIDE
        is_fringe_candidate = is_outside_body and bool(container.kind.classes)
        if not container.prose:
            return Zone.FRINGE if is_fringe_candidate else Zone.INSET
        # Comments and teasers appear as nested paragraphs interleaved with names or titles.
        if (
            is_outside_body
            and not container.paragraphs
            and container.size > container.prose
        ):
            return Zone.OUTSIDE
        return (
            Zone.FRINGE
            if is_fringe_candidate and self.main.tag != "article"
            else Zone.ARTICLE
        )


def _prune_subtrees(
    elements: Iterable[Element], should_prune: Callable[[Element], bool]
) -> Iterator[Element]:
    """Yield the elements outside pruned subtrees. The input must be in reverse post-order."""
    pruned_start = float("inf")
    for element in elements:
        if element.end <= pruned_start and should_prune(element):
            pruned_start = element.start
        elif element.end <= pruned_start:
            yield element


def _find_body_blocks(elements: list[Element]) -> list[Element]:
    """Return the block with the most paragraph text, followed by the body's other sections."""
    candidates = [element for element in elements if element.paragraphs]
    candidates.sort(key=lambda element: -sum(element.paragraphs))
    return [
        element
        for element in candidates
        if element.kind == candidates[0].kind
        or element.has_subheading
        or (element.tag == "section" and not element.kind.classes)
    ]


def _find_article_by_markup(elements: list[Element], page_size: int) -> Element | None:
    landmarks = [element for element in elements if element.is_landmark]
    with_headline = [element for element in landmarks if element.has_headline]
    large_enough = [element for element in landmarks if 4 * element.size >= page_size]
    return max(
        with_headline or large_enough,
        key=lambda el: (el.tag != "main", el.size),
        default=None,
    )


def _find_article_by_headline(
    elements: list[Element], page_size: int
) -> Element | None:
    """Return the smallest block with a headline plus at least a quarter of the page's text."""
    with_headline = [
        el for el in elements if el.has_headline and el.tag not in ("html", "body")
    ]
    headline_size = max(
        (element.size for element in with_headline if element.tag == "h1"), default=0
    )
    large_enough = (
        element
        for element in with_headline
        if 4 * (element.size - headline_size) >= page_size
    )
    return min(large_enough, key=attrgetter("size"), default=None)


def _find_article_by_text_density(
    elements: list[Element], page_size: int
) -> Element | None:
    """Find the block whose paragraphs make up at least half of the page's text.

    Return the smallest element that contains it and all blocks with the same structure.
    """
    primary_block = max(
        elements, key=lambda element: sum(element.paragraphs), default=None
    )
    if (
        primary_block is None
        or len(primary_block.paragraphs) < 2
        or 2 * sum(primary_block.paragraphs) < page_size
    ):
        return None
    similar_blocks = [
        element for element in elements if element.shape == primary_block.shape
    ]
    start = min(el.start for el in similar_blocks)
    end = max(el.end for el in similar_blocks)
    ancestors = (
        element for element in elements if element.start <= start and end <= element.end
    )
    return min(ancestors, key=lambda element: element.end - element.start, default=None)


def _hash(*parts: str) -> int:
    return xxh3_64_intdigest(" ".join(parts).encode()) >> 1


def _extract_attribute_words(attributes: str) -> set[str]:
    """Return the words in class, id, role and itemprop, plus ``hidden`` for hidden elements."""
    words = set()
    for name, value in _ATTRIBUTE.findall(attributes.lower()):
        if name in ("class", "id", "role", "itemprop"):
            tokens = (token for token in value.split() if not _MODIFIER.search(token))
            words.update(re.findall("[a-z0-9]+", " ".join(tokens)))
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            words.add("hidden")
    return words


def _decode_entities(text: str) -> str:
    """Decode HTML character references, treating overlong numeric references as invalid."""
    return unescape(re.sub(r"&#[0-9]{100,};?", "�", text)) if "&" in text else text
