"""Parse a web page into a tree of containers and text blocks, and score each container for content extraction.

The parser is lenient, like a browser: it closes unclosed elements and ignores unmatched end tags.
It runs in linear time and uses no recursion, regardless of nesting depth.

Class names and ids such as "sidebar" are only hints. They lower the score of everything inside the element and exclude
it from the text of the enclosing container, but its contents can still be selected as the article.
"""

import html
import re
import zlib
from collections import Counter
from collections.abc import Sequence

# HTML tags, grouped by their role in text extraction.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _CONTAINER_TAGS
    | frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup hr "
        "legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
}

# ARIA roles, and words in class names and ids, that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs consent "
    "cookie cookies foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# A class name or id is classified by its last word ("work" in "related-work"), skipping these generic words.
_GENERIC_WORDS = frozenset(
    "area articles bar block body bottom box btn button buttons container content form holder icons inner item items "
    "left link links list main media outer panel posts right section slot stories text thread top unit wrap wrapper "
    "zone".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Class names starting with these words describe a layout or a topic, as in "has-sidebar".
_QUALIFIER_WORDS = frozenset("category has no tag with without".split())

_MARKUP_RE = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.S,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_RES = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
# Python rejects integers with thousands of digits, and eight digits already exceed the Unicode range.
_NUMERIC_CHAR_REF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SERIAL_NUMBER_RE = re.compile(r"\d{3,}|(?<=[-_])\d\d$")

# Distinguishes block fingerprints from container paths in the output of ``Page.ballot``.
BLOCK_FINGERPRINT_PREFIX = "#"

# A path keeps this many trailing segments and replaces the earlier ones with a checksum.
_MAX_PATH_DEPTH = 8
# Score multipliers under suspected boilerplate. The second applies in comments or if the page title is elsewhere.
_SUSPECT, _UNLIKELY = 0.2, 0.001
# Decay applied to text for each container between it and the container being scored.
_SCORE_DECAY = 0.6
_TITLE_BONUS = 2.0
_TAG_BONUS = {"article": 2.0, "main": 1.5}
_MENU_LINK_DENSITY = 0.8
# Under suspected boilerplate, a container with fewer characters is dropped as a notice, even on an otherwise empty page.
_MIN_SUSPECT_LENGTH = 200


class Element:
    """An HTML element with aggregate statistics for the non-boilerplate text in its subtree."""

    def __init__(self, tag: str, attributes: str, parent: "Element | None"):
        self.tag, self.parent = tag, parent
        self.block = self if parent is None or tag in _BLOCK_TAGS else parent.block
        self.in_article = tag in _TAG_BONUS or (
            parent is not None and parent.in_article
        )
        self.in_link = parent is not None and parent.in_link
        self.classes: list[str] = []
        self.in_code = tag in ("code", "pre") or (parent is not None and parent.in_code)
        self.in_comments = parent is not None and parent.in_comments
        # ``furniture`` marks definite boilerplate, which is never content. ``suspect`` marks suspected boilerplate,
        # which is excluded from the enclosing container unless it wraps the article.
        self.furniture = tag in _BOILERPLATE_TAGS
        self.suspect = tag == "form" or (tag == "header" and not self.in_article)
        self.has_title = False
        self.has_main = tag == "main"
        self.length = self.link_length = self.links = self.weight = 0
        if attributes:
            self._read_attributes(attributes)
        is_inline_boilerplate = self.block is not self and (
            self.furniture or self.suspect
        )
        self.muted = is_inline_boilerplate or (parent is not None and parent.muted)
        self.under_suspect = False
        if self.block is self:
            self.step = ".".join(
                [tag, *(_SERIAL_NUMBER_RE.sub("#", name) for name in self.classes)]
            )
            self.checksum = zlib.crc32(
                f"{self.step}>".encode(), parent.block.checksum if parent else 0
            )

    def _read_attributes(self, text: str) -> None:
        attrs = {
            name.lower(): "".join(value) for name, *value in _ATTRIBUTE_RE.findall(text)
        }
        if self.tag == "a" and "href" in attrs:
            self.in_link = True
            self.block.links += 1
        self.classes = sorted(set(attrs.get("class", "").split()))
        self.has_main |= attrs.get("role") == "main"
        hidden = (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
        )
        self.furniture |= bool(hidden) or attrs.get("role") in _BOILERPLATE_ROLES
        # Ignore heading ids, which are usually generated from the heading text and do not indicate a role.
        names = self.classes + (
            [attrs["id"]] if "id" in attrs and self.tag not in _HEADING_TAGS else []
        )
        keywords = set()
        for name in [] if self.in_code else names:
            words = [word.lower() for word in _NAME_WORD_RE.findall(name)]
            significant_words = [
                word
                for word in words
                if word not in _GENERIC_WORDS and not word.isdigit()
            ]
            if significant_words and words[0] not in _QUALIFIER_WORDS:
                is_page_header = (
                    "header" in words
                    and not self.in_article
                    and words[0] not in _ARTICLE_WORDS
                )
                keywords.add("masthead" if is_page_header else significant_words[-1])
        self.in_comments |= not _COMMENT_WORDS.isdisjoint(
            keywords
        ) and _ARTICLE_WORDS.isdisjoint(keywords)
        self.suspect |= not _BOILERPLATE_WORDS.isdisjoint(
            keywords
        ) and _ARTICLE_WORDS.isdisjoint(keywords)

    def score(self) -> float:
        """Return the content score: depth-weighted non-link text length, boosted for a title and a semantic tag."""
        title_bonus = _TITLE_BONUS if self.has_title and self.parent is not None else 1
        return self.weight * title_bonus * _TAG_BONUS.get(self.tag, 1)

    def path(self) -> str:
        """Return the tag and class path to this element, without page-specific positions, ids and numbers."""
        segments, element = [], self
        while element is not None and len(segments) < _MAX_PATH_DEPTH:
            segments.append(element.step)
            element = element.parent and element.parent.block
        return ">".join(
            reversed(
                segments if element is None else [*segments, f"{element.checksum:08x}"]
            )
        )


class Page:
    """A parsed page. ``containers`` holds the candidate article elements in document order."""

    def __init__(self, source: str):
        self._elements = [Element("body", "", None)]
        self._current = self._elements[0]
        self._open = Counter()
        self._blocks: list[tuple[Element, str]] = []
        self._parts: list[str] = []
        self._link_length = 0
        self._read(source)
        self._add_up()
        for element in self._elements[1:]:
            element.furniture |= element.parent.block.furniture
            element.under_suspect = (
                element.suspect or element.parent.block.under_suspect
            )
        self.containers = [
            element
            for element in self._elements
            if element.weight > 0
            and not element.furniture
            and (element.tag in _CONTAINER_TAGS or element.parent is None)
            if not element.under_suspect
            or element.tag in _TAG_BONUS
            or element.length >= _MIN_SUSPECT_LENGTH
        ]

    def ballot(self) -> list[str]:
        """Return container paths by descending score, with ties in document order, followed by block fingerprints."""
        paths = list(self._by_path())
        return paths and paths + sorted(
            {_block_fingerprint(element, text) for element, text in self._blocks}
            - {None}
        )

    def extract(self, template: Sequence[str]) -> tuple[str, str | None]:
        """Return the article text and the path it was extracted from.

        Uses the first path in ``template`` that has content on this page, falling back to the top-scoring path. If the
        page marks its article with a semantic tag and a title, only a path that includes the title can override it.
        Blocks fingerprinted in ``template`` are removed unless they are most of the text, as in versions of one article.
        """
        if not (by_path := self._by_path()):
            return "", None
        best_path, (best_container, *_) = next(iter(by_path.items()))
        is_explicit_article = (
            best_container.has_title and best_container.tag in _TAG_BONUS
        )
        eligible_paths = (
            path
            for path in template
            if path in by_path
            and (by_path[path][0].has_title or not is_explicit_article)
        )
        path = next(eligible_paths, best_path)
        selected = self._article(by_path[path])
        template_entries = set(template)
        blocks = [
            (element, text) for element, text in self._blocks if element in selected
        ]
        full_text = "\n\n".join(text for _, text in blocks)
        filtered_text = (
            "\n\n".join(
                text
                for element, text in blocks
                if _block_fingerprint(element, text) not in template_entries
            )
            if template
            else full_text
        )
        return (
            filtered_text if 3 * len(filtered_text) > len(full_text) else full_text
        ), path

    def _article(self, candidates: list[Element]) -> set[Element]:
        """Return the article's elements, given the containers that share its path in descending score order."""
        best = candidates[0]
        # Merge containers with identical classes into one article, and likewise classless siblings without a title.
        selected = {
            other
            for other in candidates
            if other is best
            or (other.classes == best.classes and not other.suspect)
            and (
                best.classes
                or other.parent is best.parent
                and (best.tag == "section" or not best.has_title)
            )
        }
        for element in self._elements[1:]:
            is_sibling_title = (
                element.tag == "h1"
                and element.parent is best.parent
                and not best.has_title
            )
            if (element.parent.block in selected or is_sibling_title) and not (
                element.furniture or element.suspect
            ):
                selected.add(element)
        return selected

    def _by_path(self) -> dict[str, list[Element]]:
        def adjusted_score(container: Element) -> float:
            is_unlikely = container.in_comments or (
                self._elements[0].has_title and not container.has_title
            )
            return container.score() * (
                1
                if not container.under_suspect
                else _UNLIKELY if is_unlikely else _SUSPECT
            )

        by_path = {}
        for container in sorted(self.containers, key=adjusted_score, reverse=True):
            by_path.setdefault(container.path(), []).append(container)
        return by_path

    def _read(self, source: str) -> None:
        position, after_break = 0, False
        while markup := _MARKUP_RE.search(source, position):
            text = source[position : markup.start()]
            position = markup.end()
            self._add_text(text)
            closing, tag, attributes = markup.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if tag == "br":
                self._add_text(" ")
                if after_break and not text.strip():
                    self._end_block()
            elif closing:
                self._close(tag)
            elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
                position = _RAW_TEXT_END_RES[tag].search(source, position).end()
            elif tag not in _DOCUMENT_TAGS:
                self._start(tag, attributes)
            after_break = tag == "br"
        self._add_text(source[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._current.muted:
            self._parts.append(
                html.unescape(_NUMERIC_CHAR_REF_RE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if self._current.in_link:
                self._link_length += len(self._parts[-1].strip())

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            block = self._current.block
            link_length = min(self._link_length, len(text))
            self._blocks.append((block, text))
            block.length += len(text)
            block.link_length += link_length
            block.weight += len(text) - link_length
            block.has_title |= block.tag == "h1" and link_length < len(text)
        self._parts, self._link_length = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._current.block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            self._current = Element(tag, attributes, self._current)
            self._open[tag] += 1
            if tag in _BLOCK_TAGS:
                self._elements.append(self._current)

    def _close(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            if self._current.block is self._current:
                self._end_block()
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def _add_up(self) -> None:
        """Flag boilerplate and aggregate the statistics of all other elements bottom-up."""
        page_length = sum(len(text) for _, text in self._blocks)
        for element in reversed(self._elements[1:]):
            element.has_main |= element.tag == "article" and element.has_title
            wraps_article = element.has_main or (
                element.has_title and 2 * element.length > page_length
            )
            is_menu = (
                element.links > 1
                and element.link_length >= _MENU_LINK_DENSITY * element.length
            )
            element.furniture |= is_menu and element.tag != "p"
            element.suspect &= not wraps_article
            if not (element.furniture or element.suspect):
                parent = element.parent.block
                is_part_of_parent = element.tag not in _CONTAINER_TAGS or (
                    element.tag == "section" and parent.parent is not None
                )
                parent.length += element.length
                parent.link_length += element.link_length
                parent.links += element.links
                parent.weight += element.weight * (
                    1 if is_part_of_parent else _SCORE_DECAY
                )
                parent.has_title |= element.has_title
                parent.has_main |= element.has_main


def _block_fingerprint(element: Element, text: str) -> str | None:
    """Fingerprint a text block by its path and content, so that repeated blocks can be detected across pages.

    Returns None for boilerplate, the root, and classless paragraphs and headings directly in ``article`` or ``main``.
    """
    is_body_text = element.tag not in _CONTAINER_TAGS and not element.classes
    if element.furniture or element.suspect or element.parent is None:
        return None
    if is_body_text and element.parent.block.tag in _TAG_BONUS:
        return None
    return f"{BLOCK_FINGERPRINT_PREFIX}{element.checksum:08x}{zlib.crc32(text.encode()):08x}"
