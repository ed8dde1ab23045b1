"""A lenient HTML parser that extracts text blocks and their enclosing containers.

Elements marked as boilerplate by their tag, role, class or id produce no blocks. A boilerplate-like name is ignored
if the element wraps the main content, as ``content-sidebar-wrap`` does.
"""

import html
import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

import xxhash

CONTAINER_TAGS = frozenset(
    "article main section div form center table td ul ol dl".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """p h1 h2 h3 h4 h5 h6 li dt dd tr th caption blockquote pre figure figcaption address details summary
    fieldset header footer nav aside menu dialog br hr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noframes".split()
)
BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select label template svg object canvas video audio".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Keywords in a class, id or role that indicate boilerplate or main content.
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar masthead footer contentinfo sidebar
    complementary ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies
    consent notice alert popup modal dialog newsletter subscribe signup login share sharing social related
    recommended comment comments replies reply discussion""".split()
)
STORY_WORDS = frozenset("article post entry story".split())
CONTENT_WORDS = STORY_WORDS | frozenset("content main body text".split())

# Classes with these prefixes describe the page's state or topic rather than the element's purpose.
STATE_PREFIXES = tuple(
    f"{word}-" for word in "has is with without no js category tag author".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?][^>]*+>?
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_PART_PATTERN = re.compile(
    r"(?<![0-9])(?:[A-Z]|(?<![A-Za-z]))(?:[a-z]++|[A-Z]++)(?![0-9]++[A-Za-z])"
)

# Matches page-specific serial numbers (post-17), but not numbers that distinguish elements (col-8).
_SERIAL_NUMBER_PATTERN = re.compile(
    r"((?:article|entry|item|node|page|post|story)[-_]?|[-_](?=\d{3})|(?=\d{5}))\d+"
)

# Keep at most eight digits: that already exceeds the Unicode range, and Python's int() rejects thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Container:
    """An element that groups blocks. ``path`` is a hash of its normalised ``label`` and those of its ancestors."""

    parent: int
    tag: str
    label: str
    path: int
    claims_content: bool = False
    has_headline: bool = False
    links: int = 0


class Block(NamedTuple):
    container: int
    text: str
    link_chars: int
    tag: str


class _OpenElement(NamedTuple):
    """An entry in the open-element stack, with the depth of the innermost ``block`` and flags for its text.

    Text is ``excluded`` if hidden or inside a boilerplate tag, and ``suspect`` if a name suggests boilerplate.
    """

    tag: str = ""
    number: int = 0
    block: int = 0
    container: int = 0
    excluded: bool = False
    suspect: bool = False
    in_form: bool = False
    in_story: bool = False


def parse_page(page: str) -> tuple[list[Container], list[Block]]:
    """Return the page's containers (root first, parents before children) and its blocks in document order."""
    reader = _parse_markup(page)
    if reader.wrappers and not reader.content_seen:
        reader = _parse_markup(page, reader.wrappers)
    return reader.containers, reader.blocks


def _parse_markup(page: str, allowlist: Collection[int] = ()) -> "_Reader":
    reader, position = _Reader(allowlist), 0
    while match := _MARKUP_PATTERN.search(page, position):
        if match.start() > position:
            reader.add_text(page[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if closing_slash:
            reader.end(tag)
        elif tag in RAW_TEXT_TAGS:
            if not _is_self_closing(attributes):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(page, position)
                position = end_match.start() if end_match else len(page)
        elif tag not in ("", "html", "head", "body"):
            reader.start(tag, attributes)
    reader.add_text(page[position:])
    reader.end_block()
    return reader


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash (as in XHTML and SVG) that is not part of an unquoted value."""
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


class _Reader:
    """Builds containers and blocks from a stream of tags and text.

    Elements are identified by sequence number. Those in ``allowlist`` skip name-based boilerplate detection.
    ``wrappers`` holds the elements enclosing the first main-content marker suppressed by a boilerplate-like name,
    and ``content_seen`` records whether a marker was found outside boilerplate.
    """

    def __init__(self, allowlist: Collection[int]) -> None:
        self.containers = [Container(0, "", "", 0)]
        self.blocks: list[Block] = []
        self.wrappers: set[int] = set()
        self.content_seen = False
        self._cleared = allowlist
        self._elements = 0
        self._open = [_OpenElement()]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        parent = self._open[-1]
        if not (parent.excluded or parent.suspect or parent.in_form):
            self._pieces.append(
                html.unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if self._depths["a"]:
                self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                parent = self._open[-1]
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(
                    Block(
                        parent.container, text, link_chars, self._open[parent.block].tag
                    )
                )
            self._pieces, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if is_block := tag in BLOCK_TAGS:
            self.end_block()
        if tag in VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            return
        for implied_end_tag in (
            ("p", *_IMPLIED_END_TAGS.get(tag, ())) if is_block else ()
        ):
            if self._open[self._open[-1].block].tag == implied_end_tag:
                self.end(implied_end_tag)
        self._elements += 1
        _, _, block, container, excluded, suspect, in_form, in_story = self._open[-1]
        names, words, hidden = (
            _describe_element(tag, attributes)
            if attributes
            else ((), frozenset(), False)
        )
        has_content_hint = tag in ("article", "main") or not words.isdisjoint(
            CONTENT_WORDS
        )
        # Inside <pre>, inline class names such as 'comment' are only used for syntax highlighting.
        has_boilerplate_name = not (
            words.isdisjoint(BOILERPLATE_WORDS)
            or tag == "main"
            or self._depths["pre"]
            and not is_block
        )
        in_story |= tag in ("article", "main") or not (
            has_boilerplate_name or words.isdisjoint(STORY_WORDS)
        )
        has_boilerplate_name |= "header" in words and not in_story
        suspect |= has_boilerplate_name and self._elements not in self._cleared
        excluded |= (
            hidden or tag in BOILERPLATE_TAGS or tag == "header" and not in_story
        )
        is_boilerplate = excluded or suspect
        # Some frameworks wrap the whole page in a form.
        in_form = (
            tag == "form"
            or in_form
            and not (has_content_hint and tag in CONTAINER_TAGS)
        )
        self.containers[container].has_headline |= tag == "h1" and not is_boilerplate
        self.containers[container].links += tag == "a" and not is_boilerplate
        if tag in CONTAINER_TAGS and not is_boilerplate:
            label = ".".join([tag, *names])
            path_hash = (
                xxhash.xxh64_intdigest(label, self.containers[container].path) >> 1
            )
            self.containers.append(
                Container(container, tag, label, path_hash, has_content_hint)
            )
            container = len(self.containers) - 1
        self._depths[tag].append(len(self._open))
        block = len(self._open) if is_block else block
        self._open.append(
            _OpenElement(
                tag,
                self._elements,
                block,
                container,
                excluded,
                suspect,
                in_form,
                in_story,
            )
        )
        if not is_boilerplate:
            self.content_seen |= (
                tag in ("main", "article", "h1") or in_story and tag == "p"
            )
        elif (tag == "main" or tag == "h1" and in_story) and not (
            excluded or self.wrappers
        ):
            self.wrappers = {element.number for element in self._open}

    def end(self, tag: str) -> None:
        """Close an element and its unclosed descendants. Inline end tags other than ``</a>`` do not close a block."""
        if tag in BLOCK_TAGS:
            self.end_block()
        if depths := self._depths[tag]:
            depth = depths[-1]
            while len(self._open) > depth and (
                tag in BLOCK_TAGS or tag == "a" or depth > self._open[-1].block
            ):
                self._depths[self._open.pop().tag].pop()


def _describe_element(
    tag: str, attributes: str
) -> tuple[list[str], frozenset[str], bool]:
    """Return an element's classes (or else its id) with serial numbers masked, its keywords, and a hidden flag."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = [
        name
        for name in attrs.get("class", "").split()
        if not name.startswith(STATE_PREFIXES)
    ]
    names = sorted(
        {
            _SERIAL_NUMBER_PATTERN.sub(r"\1#", name)
            for name in classes or attrs.get("id", "").split()
        }
    )
    # Ignore a heading's id, which is a slug of its text, e.g. 'related-work'.
    semantic_attrs = (
        ("role", "itemprop") if tag in HEADING_TAGS else ("id", "role", "itemprop")
    )
    parts = _NAME_PART_PATTERN.findall(
        " ".join([*classes, *(attrs.get(name, "") for name in semantic_attrs)])
    )
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    return names, frozenset(map(str.lower, parts)), bool(hidden)
