"""Lenient HTML parser that splits a page into text blocks and scores their containers."""

import re
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Tags grouped by role: article containers, other block-level elements, void elements, and
# elements that are never part of an article.
_CONTAINER_TAGS = frozenset("article body center div main section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "tr": ("td", "th", "tr"),
}
_IMPLIED_END_TAGS |= {"td": ("td", "th"), "th": ("td", "th")}

# Keywords in classes, ids and roles that indicate adverts, other boilerplate, headers and articles.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies copyright dialog disclaimer discussion foot footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup recommended related replies reply
    respond share sharing side sidebar signup social subscribe toolbar topbar widget""".split()
)
_HEADER_WORDS = frozenset("head header".split())
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())

_ATTRIBUTES = r"""[^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*"""
_MARKUP = re.compile(
    rf"""<(?:(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}
              (?:(?<=/)>|>?(?P<content>.*?)(?:</(?P=raw)\s*>|\Z))
          |(?P<end>/)?(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>?
          |!--(?:-?>|.*?(?:-->|\Z))
          |[!?][^>]*>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" or "tag-menu" describe a state or a topic, not the element's role.
_MODIFIER_CLASS = re.compile(
    r"(^|[-_])(has|is|no|with|without|tag|category|author)[-_]"
)
_GENERATED_ID = re.compile(r"(?<![a-z\d])(?=[a-f]*\d)[a-f\d]{6,}|\d+")

_MAX_PATH_DEPTH = 12
_NESTED_WEIGHT = 0.5
_BOILERPLATE_WEIGHT = 0.1
_HEADLINE_BONUS = 2.5
_MENU_TEXT_THRESHOLD = 80


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning the text blocks in ``[first_block, end_block)``."""

    tag: str
    parent: "Element | None"
    steps: tuple[str, ...]
    first_block: int
    end_block: int = 0
    weight: float = 1.0
    is_furniture: bool = False
    is_header: bool = False
    has_headline: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    prose: float = 0.0
    score: float = 0.0

    @property
    def path(self) -> str:
        """The DOM path of tags and classes leading to this element, with numbers normalized."""
        return ">".join(self.steps)

    @property
    def is_menu(self) -> bool:
        """Whether this is a list or ``div`` with multiple links and little other text."""
        mostly_links = self.links > 1 and self.link_chars > 0.7 * self.chars
        return (
            mostly_links
            and self.tag in ("ul", "ol", "div")
            and self.prose < _MENU_TEXT_THRESHOLD
        )


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    in_link: bool
    muted: bool


class Page:
    """A parsed page. ``containers`` lists the candidate article containers by descending score."""

    def __init__(self, html: str):
        root = Element("body", None, ("page",), 0)
        self._elements = [root]
        self._open = [_OpenElement("", root, False, False)]
        self._depths: dict[str, list[int]] = {}
        self._blocks: list[tuple[str, Element]] = []
        self._pending: list[str] = []
        self._title = ""
        offset = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > offset:
                self._add_text(html[offset : markup.start()])
            offset = markup.end()
            raw_tag, content, is_end, tag, attributes = markup.groups()
            if is_end:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            elif content and not self._title and raw_tag.lower() == "title":
                self._title = " ".join(unescape(content).split())
        self._add_text(html[offset:])
        self._close_from(1)
        self._end_block()
        root.end_block = len(self._blocks)
        self._add_up()
        self.containers = self._ranked_containers()

    def text_at(self, path: str) -> str:
        """Return the article text of the containers at ``path``, or an empty string if none match.

        Classless ``div`` or ``td`` matches may be unrelated, so only the top-scoring one is used.
        """
        matches = [container for container in self.containers if container.path == path]
        if matches and matches[0].steps[-1] in ("div", "td"):
            return self.text_of(matches[:1])
        return self.text_of(matches)

    def text_of(self, containers: list[Element]) -> str:
        """Join the containers' text in page order, skipping boilerplate and non-heading headers."""
        included, headers = set(containers), set()
        for element in self._elements:
            parent = element.parent
            if element.is_furniture:
                continue
            if parent in included and not element.is_header:
                included.add(element)
            elif parent in headers or (parent in included and parent.tag != "body"):
                (included if element.tag in _HEADING_TAGS else headers).add(element)
        return " ".join(text for text, owner in self._blocks if owner in included)

    def _start_tag(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            while (
                open_tag := self._open[-1].element.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(self._depths[open_tag][-1])
            self._end_block()
        elif tag == "br":
            self._pending.append(" ")
        if tag in _VOID_TAGS or (
            raw_attrs.endswith("/") and not is_block and tag != "a"
        ):
            return
        names, words, is_hidden = (
            _parse_attributes(raw_attrs) if raw_attrs else ((), frozenset(), False)
        )
        _, element, in_link, skip_text = self._open[-1]
        if is_block:
            element = self._new_element(tag, element, names, words)
        elif tag == "a" and "href" in raw_attrs.lower():
            in_link = True
            element.links += 1
        is_inline_ad = (
            not is_block and tag != "html" and not words.isdisjoint(_ADVERT_WORDS)
        )
        skip_text = skip_text or is_hidden or is_inline_ad or tag in _CONTROL_TAGS
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(_OpenElement(tag, element, in_link, skip_text))

    def _new_element(
        self, tag: str, parent: Element, names: tuple, words: frozenset
    ) -> Element:
        if tag == "body":
            names, words = (), frozenset()
        steps = (*parent.steps[1 - _MAX_PATH_DEPTH :], ".".join((tag, *names)))
        element = Element(tag, parent, steps, len(self._blocks))
        element.is_furniture = tag in _BOILERPLATE_TAGS or not words.isdisjoint(
            _BOILERPLATE_WORDS
        )
        element.is_header = tag == "header" or not words.isdisjoint(_HEADER_WORDS)
        if tag == "article":
            element.weight = 3.0
        elif tag == "main" or not words.isdisjoint(_ARTICLE_WORDS):
            element.weight = 1.2
        self._elements.append(element)
        return element

    def _end_tag(self, tag: str) -> None:
        if depths := self._depths.get(tag):
            stack_entry = self._open[depths[-1]]
            # A misnested formatting end tag such as </b> must not close blocks opened inside it.
            is_formatting = not (tag in _BLOCK_TAGS or tag == "a" or stack_entry.muted)
            if not is_formatting or stack_entry.element is self._open[-1].element:
                self._close_from(depths[-1])
        elif tag == "p":
            self._end_block()

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, element, _, _ = self._open[-1]
            if tag in _BLOCK_TAGS:
                self._end_block()
                element.end_block = len(self._blocks)
            self._open.pop()
            self._depths[tag].pop()

    def _add_text(self, text: str) -> None:
        _, element, in_link, skip_text = self._open[-1]
        if not skip_text:
            self._pending.append(text := unescape(text))
            if in_link:
                element.link_chars += len(" ".join(text.split()))

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            owner = self._open[-1].element
            self._blocks.append((text, owner))
            owner.chars += len(text)
            if owner.tag in _HEADING_TAGS:
                self._mark_headline(owner, text)
        self._pending.clear()

    def _mark_headline(self, heading: Element, text: str) -> None:
        """Flag the heading's container if the heading is the page's headline.

        An ``h1`` in a non-article header may be the site name, so it must also prefix the title.
        """
        matches_title = self._title.startswith(text)
        container = heading.parent
        if container.is_header:
            container, is_main = container.parent, container.parent.tag == "article"
        else:
            is_main = heading.tag == "h1"
        container.has_headline |= (matches_title or is_main) and container.tag != "body"

    def _add_up(self) -> None:
        """Aggregate text and link counts bottom-up, halving non-link text per nested container."""
        for element in self._elements:
            element.prose = max(element.chars - element.link_chars, 0)
        for element in reversed(self._elements):
            element.is_furniture |= element.is_menu
            if (parent := element.parent) and not (
                element.is_furniture or element.is_header
            ):
                parent.prose += element.prose * (
                    _NESTED_WEIGHT if element.tag in _CONTAINER_TAGS else 1
                )
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.links += element.links

    def _ranked_containers(self) -> list[Element]:
        """Score the containers and return them by descending score.

        Inside boilerplate, such as a page-wide form, they need a headline or an ``article`` tag.
        """
        boilerplate = set()
        for element in self._elements:
            has_headline = element.has_headline
            if (
                element.is_furniture
                or element.is_header
                or element.parent in boilerplate
            ):
                if element.tag != "main" and not (
                    has_headline and element.tag == "article"
                ):
                    boilerplate.add(element)
            if element.tag in _CONTAINER_TAGS and element.prose:
                score = (
                    element.prose
                    * element.weight
                    * (_HEADLINE_BONUS if has_headline else 1)
                )
                if element not in boilerplate:
                    element.score = score
                elif has_headline:
                    element.score = score * _BOILERPLATE_WEIGHT
                elif element.tag == "article":
                    element.score = score * _BOILERPLATE_WEIGHT**3
        scored = (element for element in self._elements if element.score)
        return sorted(scored, key=lambda element: -element.score)


def _parse_attributes(raw_attrs: str) -> tuple[tuple[str, ...], frozenset[str], bool]:
    """Parse a tag's attributes into normalized class or id names, keywords and a hidden flag."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }
    classes = [
        name
        for name in attrs.get("class", "").split()
        if not _MODIFIER_CLASS.search(name)
    ]
    ids = attrs.get("id", "").split()
    words = _WORD.findall(" ".join([*classes, *ids, attrs.get("role", "")]))
    names = sorted({_GENERATED_ID.sub("0", name.lower()) for name in classes or ids})
    is_hidden = "hidden" in attrs or bool(_INVISIBLE.search(attrs.get("style", "")))
    return tuple(names), frozenset(map(str.lower, words)), is_hidden
