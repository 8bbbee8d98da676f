"""Parse HTML into lines of text, one per block, annotated with markup metadata."""

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass, replace
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
_CONTAINER_TAGS = set(
    """article aside center details dialog div fieldset footer form header main menu nav section
    td""".split()
)
_LINE_BREAK_TAGS = _CONTAINER_TAGS | set(
    """address blockquote body br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr
    html legend li ol p pre summary table th tr ul""".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "a": ("a",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class/id keywords that identify the boilerplate around an article.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement alert alertdialog banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    search share sidebar social sponsor sponsored subscribe toolbar""".split()
)

# Tags that may wrap a whole page, and the boilerplate markers allowed on such a wrapper.
_WRAPPER_TAGS = set("article div form section td".split())
_LAYOUT_WORDS = set("footer form header menu nav navbar navigation sidebar".split())

# Class names with these prefixes (e.g. "has-sidebar") are modifiers, not boilerplate markers.
_QUALIFIERS = set("category has no tag with without".split())

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Line(NamedTuple):
    """The text of one block, with its ``class`` attribute and other markup metadata.

    ``container`` identifies the innermost enclosing layout element, or is 0 if there is none.
    ``joint_depth`` is the depth of the lowest common ancestor of this line and the previous one.
    ``is_furniture`` flags boilerplate.
    """

    text: str
    block_class: str
    container: int
    joint_depth: int
    is_link: bool
    is_headline: bool
    is_furniture: bool
    in_article: bool


@dataclass(slots=True)
class _Element:
    tag: str = ""
    block_class: str = ""
    container: int = 0
    depth: int = 0
    is_link: bool = False
    is_headline: bool = False
    is_furniture: bool = False
    in_article: bool = False
    is_hidden: bool = False


def extract_visible_lines(html: str | None) -> list[Line]:
    """Return the visible lines in document order, with entities decoded and whitespace collapsed.

    Malformed HTML is parsed leniently: an end tag closes any elements still open inside it, and
    unmatched end tags are ignored. A form, or an element named like "content-sidebar-wrap", that
    contains a headline and most of the body text is treated as a page wrapper, not as boilerplate.
    """
    parser = _LineParser()
    lines = parser.read(html or "")
    wrappers = _wrappers(lines, parser.suspects)
    return _LineParser(wrappers).read(html) if wrappers else lines


def _wrappers(
    lines: list[Line], candidate_spans: dict[int, tuple[int, int]]
) -> set[int]:
    if not any(line.is_headline and line.is_furniture for line in lines):
        return set()
    body_lengths = (
        0 if line.is_link or line.is_headline else len(line.text) for line in lines
    )
    cum_chars = list(accumulate(body_lengths, initial=0))
    cum_headlines = list(accumulate((line.is_headline for line in lines), initial=0))
    return {
        container
        for container, (start, end) in candidate_spans.items()
        if cum_headlines[end] > cum_headlines[start]
        and 2 * (cum_chars[end] - cum_chars[start]) > cum_chars[-1]
    }


class _LineParser(HTMLParser):
    """Split HTML into lines. ``suspects`` maps candidate wrappers to [start, end) line ranges."""

    def __init__(self, wrappers: Container[int] = ()):
        super().__init__()
        self.lines: list[Line] = []
        self.suspects: dict[int, tuple[int, int]] = {}
        self._wrappers = wrappers
        self._open = [_Element()]
        self._open_tags = Counter()
        self._containers = 0
        self._least_depth = 0
        self._parts: list[tuple[str, _Element]] = []

    def read(self, html: str) -> list[Line]:
        self.feed(html)
        self.close()
        self.end_line()
        return self.lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _LINE_BREAK_TAGS:
            self.end_line()
        if tag in _VOID_TAGS:
            return
        if tag in _LINE_BREAK_TAGS:
            self._close("p")
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open[-1].tag)
        self._open.append(self._element(tag, dict(attrs)))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _LINE_BREAK_TAGS:
            self.end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._parts.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...`` as a comment, as browsers do; the base class would fail on it."""
        return self.parse_bogus_comment(i)

    def end_line(self) -> None:
        parts, self._parts = self._parts, []
        if any(data.strip() and not element.is_furniture for data, element in parts):
            parts = [
                (data, element) for data, element in parts if not element.is_furniture
            ]
        text = " ".join("".join(data for data, _ in parts).split())
        if text:
            first_element = next(element for data, element in parts if data.strip())
            link_chars = sum(
                len(data.strip()) for data, element in parts if element.is_link
            )
            line = Line(
                text=text,
                block_class=first_element.block_class,
                container=first_element.container,
                joint_depth=self._least_depth,
                is_link=2 * link_chars > len(text),
                is_headline=first_element.is_headline,
                is_furniture=first_element.is_furniture,
                in_article=first_element.in_article,
            )
            self.lines.append(line)
            self._least_depth = first_element.depth

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            element = self._open.pop()
            closed_tag = element.tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in _CONTAINER_TAGS and (
                span := self.suspects.get(element.container)
            ):
                self.suspects[element.container] = span[0], len(self.lines)
        self._least_depth = min(self._least_depth, self._open[-1].depth)

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        element = replace(self._open[-1], tag=tag)
        if tag in _LINE_BREAK_TAGS:
            element.block_class = attributes.get("class") or ""
        if tag in _CONTAINER_TAGS:
            self._containers += 1
            element.container = self._containers
        # Sections subdivide a single text, so they keep their parent's depth.
        element.depth += tag in _LINE_BREAK_TAGS and tag != "section"
        element.is_link |= tag == "a"
        element.is_headline |= tag == "h1"
        element.is_hidden |= tag in _HIDDEN_TAGS or _is_hidden(attributes)
        if tag == "main" or attributes.get("role") == "main":
            element.is_furniture = False
        elif tag not in ("html", "body"):
            markers = _boilerplate_markers(tag, attributes)
            if markers and markers <= _LAYOUT_WORDS and tag in _WRAPPER_TAGS:
                self.suspects[element.container] = len(self.lines), -1
                if element.container in self._wrappers:
                    markers = set()
            # A header inside an article contains its title, so it is not boilerplate.
            element.is_furniture |= bool(
                markers - {"header"} if element.in_article else markers
            )
        element.in_article |= (
            tag == "article" or attributes.get("itemprop") == "articleBody"
        )
        return element


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _boilerplate_markers(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Return the boilerplate keywords found in an element's tag, class, id and role."""
    markers = {tag} & _BOILERPLATE_TAGS
    for key in attributes.keys() & {"class", "id", "role"}:
        for name in (attributes[key] or "").split():
            words = [
                word.lower() for word in re.findall(r"[A-Z]?[a-z0-9]+|[A-Z]+", name)
            ]
            if words and words[0] not in _QUALIFIERS:
                markers |= _BOILERPLATE_WORDS.intersection(words)
    return markers
