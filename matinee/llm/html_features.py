"""Extract CRF features for each block from its ancestors, its position on the page and its text."""

import re
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

from matinee.llm.html_blocks import HEADINGS, TextBlock, Element, parse_page

# Keywords that commonly identify page sections in tags, roles, classes and ids.
SECTION_KEYWORDS = {
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip toolbar",
    "header": "banner header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay popup",
    "advert": "ad ads advert advertisement adverts promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "sharing": "share sharing social tags",
    "comment": "comment comments discussion replies reply respond responses",
    "article": "article content entry main post story",
}
_KEYWORD_TO_SECTION = {
    word: section
    for section, words in SECTION_KEYWORDS.items()
    for word in words.split()
}

# Phrases that are typical of notices, adverts, forms and comments.
_BOILERPLATE_PATTERN = re.compile(
    r"©|advertis|all rights|comments?\b|cookies|log in|newsletter|privacy|read more|related"
    r"|repl(y|ies)|said:|says:|share|sign (in|up)|sponsor|subscribe|wrote:"
)
_SHORT_TEXT_LENGTH = 200
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_MODIFIER_PATTERN = re.compile(r"\b(category|has|no|tag|with|without)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Elements that appear within an article's body and so do not count as containers.
_INNER_TAGS = frozenset(
    "blockquote dd dl dt figure li ol p pre table tbody thead tr ul".split()
)


@dataclass(frozen=True)
class Chain:
    """The texts and features of a page's blocks, in document order.

    `continues` marks blocks with the same container and sections as the previous block.
    """

    texts: list[str]
    features: list[list[str]]
    continues: list[bool]


@dataclass(frozen=True)
class _Ancestry:
    tags: frozenset[str]
    parts: frozenset[str]
    container: Element

    @property
    def is_furniture(self) -> bool:
        """Whether the element is inside a boilerplate (non-article) section."""
        return bool(self.parts - {"article", "article header"})


def build_chain(html: str | None) -> Chain:
    """Parse a page and compute the features of each block."""
    elements, blocks = parse_page(html)
    ancestries = _compute_ancestries(elements, blocks)
    block_ancestries = [ancestries[block.element] for block in blocks]
    containers = [
        ancestries[block.element.box.parent or elements[0]].container
        for block in blocks
    ]
    content_indices = [
        i for i, ancestry in enumerate(block_ancestries) if not ancestry.is_furniture
    ]
    title_index = next(
        (i for i in content_indices if blocks[i].element.box.tag == "h1"), None
    )

    non_link_chars: Counter[Element] = Counter()
    for i in content_indices:
        non_link_chars[containers[i]] += len(blocks[i].text) * (
            1 - blocks[i].link_share
        )
    in_densest = _subtree_elements(
        elements, max(non_link_chars, key=non_link_chars.get, default=None)
    )
    in_title_container = _subtree_elements(
        elements, None if title_index is None else containers[title_index]
    )
    in_either = in_densest | in_title_container
    in_both = in_densest & in_title_container
    has_article = any("article" in block_ancestries[i].tags for i in content_indices)
    has_named_article = any(
        "article" in block_ancestries[i].parts for i in content_indices
    )

    features = []
    for i, (block, ancestry) in enumerate(zip(blocks, block_ancestries, strict=True)):
        indicators = {
            "furniture": ancestry.is_furniture,
            "outside article tag": has_article and "article" not in ancestry.tags,
            "outside named article": has_named_article
            and "article" not in ancestry.parts,
            "open in article tag": "article" in ancestry.tags
            and not ancestry.is_furniture,
            "open in named article": "article" in ancestry.parts
            and not ancestry.is_furniture,
            "in densest container": block.element in in_densest,
            "in title's container": block.element in in_title_container,
            "open in both containers": block.element in in_both
            and not ancestry.is_furniture,
            "in neither container": block.element not in in_either,
            "last": i + 1 == len(blocks),
            "before title": title_index is not None and i < title_index,
            "title": i == title_index,
            "always": True,
        }
        features.append(
            [
                f"box {block.element.box.tag}",
                *(f"in {tag}" for tag in ancestry.tags),
                *(f"part {section}" for section in ancestry.parts),
                *(name for name, is_active in indicators.items() if is_active),
                *_text_features(block),
            ]
        )
    locations = [
        (container, ancestry.parts)
        for container, ancestry in zip(containers, block_ancestries, strict=True)
    ]
    continues = [
        current == previous for previous, current in pairwise([None, *locations])
    ]
    return Chain([block.text for block in blocks], features, continues)


def _text_features(block: TextBlock) -> list[str]:
    text = block.text
    features = [
        f"words {min((text.count(' ') + 1).bit_length(), 7)}",
        f"links {round(3 * block.link_share)}",
    ]
    if text[-1] in ".!?":
        features.append("ends a sentence")
    if len(text) < _SHORT_TEXT_LENGTH and (
        match := _BOILERPLATE_PATTERN.search(text.lower())
    ):
        features.append(
            "stock heading" if block.element.box.tag in HEADINGS else "stock phrase"
        )
        if not match.start():
            features.append("stock opening")
    return features


def _subtree_elements(elements: list[Element], root: Element | None) -> set[Element]:
    subtree = set() if root is None else {root}
    for element in elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _find_wrappers(elements: list[Element], blocks: list[TextBlock]) -> set[Element]:
    """Find the elements that wrap a title and most of the text.

    Their class names and ids describe the whole layout rather than a single section.
    """
    text_lengths = Counter()
    for block in blocks:
        text_lengths[block.element] += len(block.text)
    title_ancestors = set()
    for element in reversed(elements):
        text_lengths[element.parent] += text_lengths[element]
        if element.tag in ("h1", "main") or element in title_ancestors:
            title_ancestors.add(element.parent)
    return {
        element
        for element in title_ancestors.intersection(elements)
        if element.tag in ("article", "main")
        or 2 * text_lengths[element] > text_lengths[elements[0]]
        if "header" not in _infer_sections(element)
        and element.tag not in ("aside", "footer", "nav")
    }


def _compute_ancestries(
    elements: list[Element], blocks: list[TextBlock]
) -> dict[Element, _Ancestry]:
    wrappers = _find_wrappers(elements, blocks)
    ancestries = {elements[0]: _Ancestry(frozenset(), frozenset(), elements[0])}
    for element in elements[1:]:
        inherited = ancestries[element.parent]
        sections = _infer_sections(element)
        if element in wrappers or element.tag in ("html", "body"):
            sections &= {"article"}
        if "header" in sections and "article" in inherited.parts | sections:
            sections = sections - {"header"} | {"article header"}
        is_block_level = element.box is element
        ancestries[element] = _Ancestry(
            inherited.tags | {element.tag} if is_block_level else inherited.tags,
            inherited.parts | sections,
            (
                element
                if is_block_level and element.tag not in _INNER_TAGS
                else inherited.container
            ),
        )
    return ancestries


def _infer_sections(element: Element) -> set[str]:
    sections = {_KEYWORD_TO_SECTION.get(element.tag)}
    attributes = element.attributes
    if attributes:
        names = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        words = _NAME_WORD_PATTERN.findall(_LAYOUT_MODIFIER_PATTERN.sub("", names))
        sections.update(_KEYWORD_TO_SECTION.get(word.lower()) for word in words)
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        ):
            sections.add("hidden")
    return sections - {None}
