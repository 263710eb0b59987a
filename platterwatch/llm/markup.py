"""Extract lines of text from HTML, with blank lines marking layout boundaries."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript)(?![^\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?][^>]*+>?
      | (?P<text>.[^<]*+)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Keep at most eight digits: that already exceeds every code point, and int() rejects thousands.
_CODE_POINT = re.compile("&#0*([0-9]{1,8})[0-9]*")

# HTML elements grouped by their role in the page layout.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTAINER_TAGS = set(
    "article aside div footer form header main menu nav section td".split()
)
_PROSE_TAGS = set("h1 h2 h3 h4 h5 h6 p".split())
_BLOCK_TAGS = _CONTAINER_TAGS | _PROSE_TAGS
_BLOCK_TAGS |= set(
    """address blockquote body br caption dd details dl dt fieldset figcaption figure hr li ol pre
    summary table th tr ul""".split()
)
_CONTROL_TAGS = set("button dialog iframe select svg template".split())
_BOILERPLATE_TAGS = set("aside footer menu nav".split())
# Usually boilerplate, but some sites wrap whole pages in them.
_LIKELY_BOILERPLATE_TAGS = {"form", "header"}
# A class, id or role describes layout only on these tags. On headings or spans it describes text.
_CLASS_HINT_TAGS = _CONTAINER_TAGS - {"main"} | set("dl li ol p table ul".split())

# Class, id and role keywords that mark boilerplate, and those that mark a wrapper ("has-sidebar").
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu nav navbar
    navigation newsletter notice popup promo related replies share sidebar social sponsor sponsored
    subscribe""".split()
)
_WRAPPER_KEYWORDS = {"has", "no", "with", "without"}

# A block with a higher fraction of its characters in links is treated as a menu entry.
_MAX_LINK_DENSITY = 0.7

# An element holding most of a page's non-link text is a content wrapper, regardless of its name, if
# it also contains the title or fewer than this many characters lie outside all boilerplate.
_MIN_ARTICLE_LENGTH = 160


class Line(NamedTuple):
    """A text block or a blank line. A menu entry's characters do not count towards ``length``.

    ``standing`` is 2 inside ``<article>``, 1 inside ``<main>`` and 0 elsewhere.
    ``is_furniture`` marks boilerplate.
    """

    text: str = ""
    length: int = 0
    standing: int = 0
    is_furniture: bool = False


@dataclass
class _Hint:
    """An element flagged as possible boilerplate by its tag or keywords, and its text length."""

    outer: "_Hint | None"
    is_sure: bool
    has_title: bool
    length: int = 0
    holds_true: bool = True


class _Element(NamedTuple):
    """An open element and the state it inherits from its ancestors.

    ``region`` is a hash of the tags and keywords of its enclosing containers, and ``depth`` is
    their count. ``is_named`` indicates whether the innermost one has class, id or role keywords.
    """

    tag: str = ""
    depth: int = 0
    region: int = 0
    is_named: bool = False
    standing: int = 0
    hint: _Hint | None = None
    is_hidden: bool = False
    in_link: bool = False

    def child(self, tag: str, attributes: str, hints: list[_Hint]) -> "_Element":
        """Create a child element, appending to ``hints`` if it looks like boilerplate."""
        keywords, is_hidden = (
            _parse_attributes(attributes) if attributes else (frozenset(), False)
        )
        markers = {tag} & (_BOILERPLATE_TAGS | _LIKELY_BOILERPLATE_TAGS)
        hint = self.hint
        if tag in _CLASS_HINT_TAGS:
            markers |= keywords & _BOILERPLATE_KEYWORDS
        if markers - {"header"} if self.standing else markers:
            hint = _Hint(
                hint, tag in _BOILERPLATE_TAGS, tag == "article" and self.standing < 2
            )
            hints.append(hint)
        elif hint and tag in ("h1", "main"):
            hint.has_title = True
        starts_region = tag in _CONTAINER_TAGS and (
            self.standing < 2 or tag == "article"
        )
        is_prose = self.tag in (_PROSE_TAGS if self.standing else ("h1", "h2"))
        return _Element(
            tag,
            self.depth + starts_region,
            hash((self.region, tag, keywords)) if starts_region else self.region,
            bool(keywords) if starts_region else self.is_named,
            max(self.standing, {"main": 1, "article": 2}.get(tag, 0)),
            hint,
            (self.is_hidden or is_hidden or tag in _CONTROL_TAGS)
            and tag not in ("html", "body"),
            self.in_link or (tag == "a" and not is_prose),
        )


class _Block(NamedTuple):
    """A block's line and element, and the minimum depth reached since the previous block."""

    line: Line
    element: _Element
    shared_depth: int


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the keywords in an element's class, id and role, and whether it is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    word_sets = (
        {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        for name in names
    )
    keywords = frozenset().union(
        *(words for words in word_sets if not words & _WRAPPER_KEYWORDS)
    )
    return keywords, "hidden" in values or bool(
        _NOT_DISPLAYED.search(values.get("style", ""))
    )


def _iter_fragments(
    page: str, hints: list[_Hint]
) -> Iterator[tuple[str | None, _Element]]:
    """Yield (text, element) for each visible fragment, and (None, element) at block boundaries."""
    stack, open_counts = [_Element()], Counter()

    def close_tag(tag: str) -> None:
        target_count = max(open_counts[tag] - 1, 0)
        while open_counts[tag] > target_count:
            open_counts[stack.pop().tag] -= 1

    for _, is_end_tag, tag, attributes, text in _TOKEN.findall(page):
        if text and not stack[-1].is_hidden:
            yield html.unescape(_CODE_POINT.sub(r"&#\1", text)), stack[-1]
        if (tag := tag.lower()) in _BLOCK_TAGS and tag != "br":
            close_tag("p")
        if is_end_tag or tag == stack[-1].tag == "li":
            close_tag(tag)
        if tag in _BLOCK_TAGS:
            yield None, stack[-1]
        if (
            tag
            and not is_end_tag
            and tag not in _VOID_TAGS
            and not attributes.endswith("/")
        ):
            stack.append(stack[-1].child(tag, attributes, hints))
            open_counts[tag] += 1


def _blocks(page: str) -> list[_Block]:
    """Parse the page into text blocks and resolve their boilerplate hints."""
    blocks, hints, shared_depth = [], [], 0
    for is_boundary, group in groupby(
        _iter_fragments(page, hints), lambda pair: pair[0] is None
    ):
        parts, elements = zip(*group, strict=True)
        shared_depth = min(shared_depth, *(element.depth for element in elements))
        if is_boundary or not (words := "".join(parts).split()):
            continue
        element, text = elements[0], " ".join(words)
        link_text = "".join(
            part for part, el in zip(parts, elements, strict=True) if el.in_link
        )
        is_menu = sum(map(len, link_text.split())) > _MAX_LINK_DENSITY * sum(
            map(len, words)
        )
        line = Line(text, 0 if is_menu else len(text), element.standing)
        blocks.append(_Block(line, element, shared_depth))
        shared_depth = element.depth
        if element.hint:
            element.hint.length += line.length
    _override_wrapper_hints(hints, blocks)
    return blocks


def _override_wrapper_hints(hints: list[_Hint], blocks: list[_Block]) -> None:
    """Disable boilerplate hints on elements that wrap the page's main content."""
    page_length = sum(line.length for line, *_ in blocks)
    has_content = any(line.standing and not element.hint for line, element, _ in blocks)
    unflagged_length = page_length - sum(hint.length for hint in hints)
    for hint in reversed(hints):
        if hint.outer:
            hint.outer.length += hint.length
            hint.outer.has_title |= hint.has_title
    for hint in hints:
        is_only_text = (
            unflagged_length < _MIN_ARTICLE_LENGTH <= hint.length and not has_content
        )
        is_wrapper = 2 * hint.length > page_length and (hint.has_title or is_only_text)
        in_boilerplate = hint.outer is not None and hint.outer.holds_true
        hint.holds_true = hint.is_sure or in_boilerplate or not is_wrapper


def _count_blank_lines(
    previous: _Element, element: _Element, shared_depth: int, wide_gap: int
) -> int:
    n_closed = previous.depth - shared_depth
    n_opened = element.depth - shared_depth
    if element.region != previous.region:
        return wide_gap if n_closed and n_opened else min(n_closed + n_opened, wide_gap)
    return 0 if element.is_named else min(n_closed + n_opened, wide_gap - 1)


def extract_text_lines(page: str, wide_gap: int) -> list[Line]:
    """Return one line per text block, with HTML entities decoded and whitespace collapsed.

    Scripts, styles, controls and hidden elements are dropped. Each container boundary between two
    blocks adds a blank line, except that containers of different kinds are ``wide_gap`` lines apart
    and identically named ones are not separated. Boilerplate, and menus inside ``<main>`` or
    ``<article>``, are ``wide_gap`` lines from everything else. Where they interrupt a run of text,
    the boilerplate is dropped instead and the menus are kept as text.
    """
    gap, lines, deferred = [Line()] * wide_gap, [], []
    previous, shared_depth = _Element(), 0
    for line, element, depth in _blocks(page):
        shared_depth = min(shared_depth, depth)
        if element.hint and element.hint.holds_true:
            deferred.append(line._replace(is_furniture=True))
        elif line.standing and not line.length:
            deferred.append(line)
        else:
            n_blanks = (
                _count_blank_lines(previous, element, shared_depth, wide_gap)
                if lines
                else wide_gap
            )
            lines += gap[:n_blanks]
            if n_blanks < wide_gap:
                lines += [
                    entry._replace(length=1)
                    for entry in deferred
                    if not entry.is_furniture
                ]
            elif deferred:
                lines += deferred + gap
            lines.append(line)
            previous, shared_depth, deferred = element, element.depth, []
    return lines + gap + deferred
