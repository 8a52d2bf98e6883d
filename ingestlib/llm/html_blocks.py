"""Flatten an HTML page into text blocks with shallow features for separating article content from boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

FEATURES = {
    "words": "words in the block",
    "link_density": "share of its characters that lie in links",
    "prev_words": "words in the block before; 0 for the first",
    "prev_link_density": "link density of the block before",
    "next_words": "words in the block after; 0 for the last",
    "next_link_density": "link density of the block after",
    "heading": "2 in a headline, 1 in a lesser heading, else 0",
    "set_apart": "1 in a list item, table cell, quotation, caption or listing",
    "furniture": "1 if a tag, role or class around it names a menu, advert, comment or the like",
    "in_article": "1 inside what the markup calls the article, -1 outside, 0 if it names none",
    "in_core": "1 inside the element where the prose gathers, -1 outside, 0 if that is the whole page",
    "nesting": "how many more div elements lie around it than around most of that prose",
}

# Names from the HTML and ARIA standards, and words that sites commonly use in classes and ids.
_BLOCK_TAGS = set(
    """address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas dialog iframe noscript object select svg template video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": _BLOCK_TAGS}
_HEADINGS = {"h1": 2, "h2": 1, "h3": 1, "h4": 1, "h5": 1, "h6": 1}
_STRUCTURED_TEXT_TAGS = set("blockquote caption dd dt figcaption li pre td th".split())
_COMMENT_WORDS = set(
    "comment commentlist comments discussion disqus replies reply respond".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | set(
    """ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs complementary
    consent contentinfo cookie cookies copyright dialog disclaimer foot footer form gdpr legal login masthead menu modal
    nav navbar navigation newsletter notice pager pagination paywall popup promo recommended related search share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_MAIN_WORDS = {"content", "main"}

# Unterminated tokens consume the rest of the page, so unlike ``html.parser`` this takes linear time on any input.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(?P<raw>script|style|textarea|title)(?=[\s>])[^>]*+(?:\Z|(?<!/)>.*?(?:</(?P=raw)[^>]*+>?|\Z))
    | <(?P<closing>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | (?P<text>.[^<]*+)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_STATE_NAME = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element with subtree totals. ``prose`` counts words outside links and boilerplate (``furniture``)."""

    tag: str
    parent: _Element | None = None
    block: _Element | None = None
    names: frozenset[str] = frozenset()
    unseen: bool = False
    linked: bool = False
    furniture: bool = False
    in_content: bool = False
    has_headline: bool = False
    divs: int = 0
    blocks: int = 0
    words: float = 0
    prose: float = 0


class _BlockParser:
    """Parses a page into ``elements`` in document order and ``blocks`` of (text, link density, element)."""

    def __init__(self, html: str) -> None:
        root = _Element("")
        root.block = self._current = root
        self.elements, self.blocks = [root], []
        self._open = Counter()
        self._parts = []
        self._linked_parts = []
        self._after_break = False
        for token in _TOKEN.finditer(html):
            if token["text"]:
                self._text(token["text"])
            elif token["closing"]:
                self._end_tag(token["tag"].lower())
            elif token["tag"]:
                self._start_tag(token["tag"].lower(), token["attributes"])
        self._current = self._current.block
        self._end_block()

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self._end_block()
        while (
            tag in _IMPLICITLY_CLOSED_BY.get(self._current.block.tag, ())
            and not self._in_unseen_inline()
        ):
            self._leave(self._current.block.tag)
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS and not _SELF_CLOSING.search(raw_attributes[-2:]):
            attributes = {
                name.lower(): value
                for name, value in _ATTRIBUTE.findall(raw_attributes)
            }
            self._current = self._element(tag, attributes)
            self.elements.append(self._current)
            self._open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        in_inline_element = self._current is not self._current.block
        if self._open[tag] and (
            in_inline_element or tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS
        ):
            self._leave(tag)

    def _text(self, raw: str) -> None:
        if not self._current.unseen:
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", raw))
            self._parts.append(text)
            self._after_break &= text.isspace()
            if self._current.linked:
                self._linked_parts.append(text)

    def _in_unseen_inline(self) -> bool:
        return self._current.unseen and not self._current.block.unseen

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._current
        names = frozenset([tag])
        is_hidden = parent.unseen or tag in _NON_TEXT_TAGS
        if attributes and tag not in ("html", "body"):
            # Heading ids are generated from the heading text, so they do not indicate a role.
            label_attributes = ["class", "role", "itemprop"] + ["id"] * (
                tag not in _HEADINGS
            )
            labels = " ".join(attributes.get(name, "") for name in label_attributes)
            names |= {
                word.lower() for word in _NAME_WORD.findall(_STATE_NAME.sub("", labels))
            }
            is_hidden = (
                is_hidden
                or "hidden" in attributes
                or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
            )
        # A header inside the content contains the headline, and a nested article is a comment on the outer one.
        is_boilerplate = (
            not names.isdisjoint(_BOILERPLATE_WORDS)
            or (
                "header" in names
                and not parent.in_content
                and names.isdisjoint(_ARTICLE_WORDS)
            )
            or (tag == "article" and self._open[tag] > 0)
        )
        in_link = (
            parent.linked
            or (tag == "a" and "href" in attributes)
            or (is_boilerplate and tag not in _BLOCK_TAGS)
        )
        in_content = (
            parent.in_content
            or not names.isdisjoint(_ARTICLE_WORDS)
            or not names.isdisjoint(_MAIN_WORDS)
        )
        element = _Element(
            tag,
            parent,
            parent.block,
            names,
            is_hidden,
            in_link,
            is_boilerplate,
            in_content,
            tag == "h1",
        )
        element.divs = parent.divs + (tag == "div")
        if tag in _BLOCK_TAGS and not parent.unseen:
            element.block = element
        return element

    def _leave(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1

    def _end_block(self) -> None:
        if self._parts and not self._in_unseen_inline():
            if words := "".join(self._parts).split():
                link_chars = sum(map(len, "".join(self._linked_parts).split()))
                text = " ".join(words)
                self.blocks.append(
                    (
                        text,
                        link_chars / (len(text) - len(words) + 1),
                        self._current.block,
                    )
                )
            self._parts, self._linked_parts = [], []


def extract_blocks(html: str) -> list[dict]:
    """Return a page's blocks in document order, each with its ``text`` and ``FEATURES``.

    Block tags and double line breaks end a block. Character references are decoded, whitespace is collapsed,
    and hidden content is dropped. Malformed markup is parsed on a best-effort basis.
    """
    page = _BlockParser(html)
    block_stats = [
        (text.count(" ") + 1, link_density) for text, link_density, _ in page.blocks
    ]
    block_elements = [element for *_, element in page.blocks]
    _propagate_counts(page.elements, block_elements, block_stats)
    _unflag_page_wrapper(page.elements)

    boilerplate = _with_descendants(
        page.elements, {node for node in page.elements if node.furniture}
    )
    candidates = [
        node for node in page.elements if node.blocks and node not in boilerplate
    ]
    article = _with_descendants(page.elements, _find_article_elements(candidates))
    content_elements = [node for node in block_elements if node not in boilerplate]
    core = _with_descendants(
        page.elements, _find_content_core(page.elements[0], content_elements)
    )
    if article:
        core = {node for node in core if node in article or node.tag == "h1"} or article
    dominant_depth = _dominant_div_depth(
        [node for node in content_elements if node in core] or content_elements
    )
    return [
        dict(
            zip(FEATURES, (*stats, *prev_stats, *next_stats)),
            text=text,
            heading=_HEADINGS.get(element.tag, 0),
            set_apart=int(element.tag in _STRUCTURED_TEXT_TAGS),
            furniture=int(element in boilerplate),
            in_article=_region_membership(element, article, boilerplate),
            in_core=_region_membership(element, core, boilerplate),
            nesting=element.divs - dominant_depth,
        )
        for (text, _, element), stats, prev_stats, next_stats in zip(
            page.blocks, block_stats, [(0, 0), *block_stats], [*block_stats[1:], (0, 0)]
        )
    ]


def _propagate_counts(
    elements: list[_Element],
    block_elements: list[_Element],
    block_stats: list[tuple[int, float]],
) -> None:
    """Propagate counts to ancestors.

    An element with a headline and most of the page's words is a page wrapper, not boilerplate, regardless of its name.
    """
    for element, (word_count, link_density) in zip(block_elements, block_stats):
        element.blocks += 1
        element.words += word_count
        element.prose += word_count * (1 - link_density)
    total_words = sum(word_count for word_count, _ in block_stats)
    for element in reversed(elements[1:]):
        element.furniture &= not (
            element.has_headline and 2 * element.words > total_words
        )
        element.parent.blocks += element.blocks
        element.parent.words += element.words
        if not element.furniture:
            element.parent.prose += element.prose
            element.parent.has_headline |= element.has_headline


def _unflag_page_wrapper(elements: list[_Element]) -> None:
    """Clear the boilerplate flag on a container of most of the page (e.g. "sidebar-wrap") if little prose remains."""
    root = elements[0]
    containers = (
        node
        for node in elements
        if node.furniture and node.tag in ("div", "form") and node.blocks > 2
    )
    wrapper = next(
        (
            node
            for node in containers
            if 2 * node.words > root.words and node.prose > 10 * root.prose
        ),
        None,
    )
    if wrapper and not root.has_headline and wrapper.names.isdisjoint(_COMMENT_WORDS):
        wrapper.furniture, ancestor = False, wrapper
        while ancestor := ancestor.parent:
            ancestor.prose += wrapper.prose


def _dominant_div_depth(block_elements: list[_Element]) -> int:
    prose_by_depth = Counter()
    for element in block_elements:
        prose_by_depth[element.divs] += element.prose / element.blocks
    return max(prose_by_depth, key=prose_by_depth.get, default=0)


def _find_article_elements(candidates: list[_Element]) -> set[_Element]:
    """Find elements marked up as an article, falling back to main content, unless they contain too little prose."""
    for keywords in (_ARTICLE_WORDS, _MAIN_WORDS):
        matches = [node for node in candidates if not node.names.isdisjoint(keywords)]
        with_headline = [
            node
            for node in matches
            if node.has_headline and node.tag in ("article", "main")
        ]
        if (
            with_headline
            or matches
            and 3 * max(node.prose for node in matches) >= candidates[0].prose
        ):
            return set(with_headline or matches)
    return set()


def _find_content_core(root: _Element, block_elements: list[_Element]) -> set[_Element]:
    """Find the smallest element with enough prose around a headline, or else around the group with the most prose."""
    prose_by_group = Counter()
    for element in dict.fromkeys(block_elements):
        prose_by_group[_find_ancestor_with_prose(element, 0)] += (
            element.prose if element.blocks == 1 else 0
        )
    headlines = [node for node in block_elements if node.tag == "h1"]
    candidates = [
        _find_ancestor_with_prose(node, root.prose / 5)
        for node in headlines[:1] + headlines[-1:]
    ]
    candidates += [
        _find_ancestor_with_prose(group, root.prose / 2)
        for group, _ in prose_by_group.most_common(1)
    ]
    return set([node for node in candidates if node.blocks < root.blocks][:1])


def _find_ancestor_with_prose(element: _Element, min_prose: float) -> _Element:
    while element.parent and (element.blocks < 2 or element.prose < min_prose):
        element = element.parent
    return element


def _with_descendants(
    elements: list[_Element], selected: set[_Element]
) -> set[_Element]:
    for element in elements:
        if element.parent in selected:
            selected.add(element)
    return selected


def _region_membership(
    element: _Element, region: set[_Element], boilerplate: set[_Element]
) -> int:
    """Return 1 inside the region, -1 outside, or 0 if the region is empty. Boilerplate always counts as outside."""
    if element in boilerplate:
        return -1
    return 1 if element in region else -1 if region else 0
