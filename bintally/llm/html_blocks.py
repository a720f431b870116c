"""Segment an HTML page into text blocks and compute the features used to classify them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Page zones implied by the markup: boilerplate such as navigation; an article; a container within
# the main area, which may or may not hold the article; or no particular zone.
FURNITURE = "furniture"
ARTICLE = "article"
MAIN = "main"
UNMARKED = "unmarked"

HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# HTML tags grouped by their role in a page.
_PROSE_TAGS = {
    *HEADING_TAGS,
    *"p blockquote pre ul ol li dl dt dd figure figcaption".split(),
}
_CONTAINER_TAGS = set(
    """html body main article section div center table caption tr td th details summary fieldset
    address nav aside header footer form menu dialog hr""".split()
)
_LANDMARK_TAGS = set("nav aside header footer menu dialog".split())
_BOILERPLATE_TAGS = {*_LANDMARK_TAGS, "form"}
_INVISIBLE_TAGS = set(
    "title script style noscript template svg canvas iframe object select textarea button".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Keywords in class, id and role attributes that indicate boilerplate: links and controls,
# user comments, and other non-article text.
_CONTROL_WORDS = set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination search share social
    related""".split()
)
_COMMENT_WORDS = {"comment", "comments", "reply", "replies"}
_BOILERPLATE_WORDS = {
    *_CONTROL_WORDS,
    *_COMMENT_WORDS,
    *"""ad ads advert adverts advertisement advertising sponsor sponsored promo banner header
    masthead footer contentinfo sidebar complementary cookie cookies consent notice alert popup
    modal dialog newsletter subscribe signup""".split(),
}
# Generic words that carry no signal in a class or id name.
_FILLER_WORDS = set(
    """area articles bar block bottom box container form inner item items left links list outer
    panel posts right section site slot stories top widget wrap wrapper""".split()
)
# Prefixes and suffixes often attached to a keyword, as in "topnav" and "commentlist".
_AFFIX_PATTERN = re.compile(
    "^(?:top|main|site|sub|left|right)|(?:bar|box|list|area|form|slot|links|wrap)$"
)
# Keywords that indicate the article itself or the content area around it.
_POST_WORDS = {"article", "post", "entry", "story"}
_ARTICLE_WORDS = {*_POST_WORDS, "content", "main"}
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Names such as "has-sidebar" or "tag-social" describe a property of an element, not its role.
_MODIFIER_WORDS = {"has", "with", "no", "tag", "category"}
# Matches the heading of a comments section, with or without a comment count.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ |reader )?(?:comments?|replies|leave a (?:reply|comment)"
    r"|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?",
    re.IGNORECASE,
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Kana, Han and Hangul characters, each carrying about as much information as three letters.
_CJK_PATTERN = re.compile("[\u3040-\u9fff\uac00-\ud7af]")
_EDGE_PUNCTUATION = ".,;:!?()\"'“”‘’«»"
# Python rejects integers with thousands of digits, and no valid code point has more than seven.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Minimum size for a block to count as prose rather than a tagline.
_MIN_PROSE_SIZE = 100
# A layout wrapper must hold over this many times the text outside all boilerplate candidates.
_LAYOUT_DOMINANCE_RATIO = 3


class Block(NamedTuple):
    text: str
    # Text length, with each CJK character counted as three letters.
    size: int
    n_words: int
    n_stop_words: int
    link_chars: int
    tag: str
    zone: str
    # Id of the enclosing container; None for text directly in a container, outside any prose tag.
    container: int | None
    # Id of the innermost enclosing article element, if any.
    article: int | None
    # Whether the block is a title, or follows one within that title's container.
    under_title: bool

    @property
    def unlinked_size(self) -> int:
        return self.size if 2 * self.link_chars < len(self.text) else 0


@dataclass(eq=False)
class _BoilerplateCandidate:
    """An element whose tag or name marks it as boilerplate, unless its text suggests otherwise.

    Attributes:
        is_certain: It is an explicitly closed landmark, or is part of a comments section.
        is_control: Its names indicate only links or controls, so it should not contain prose.
        is_doubtful: Its names include other words, as in "binary-search", and are ambiguous.
    """

    outer: _BoilerplateCandidate | None
    is_certain: bool = False
    is_control: bool = False
    is_doubtful: bool = False


class _ElementHints(NamedTuple):
    """Classification hints extracted from an element's tag and attributes."""

    # All boilerplate roles found, and the subset found with no unrelated words in the same name.
    roles: set[str]
    plain_roles: set[str]
    # Keywords that mark the element as the article or its content area.
    article_words: set[str]


class _Element(NamedTuple):
    """An open element and the state that its descendants inherit."""

    tag: str = ""
    block_tag: str = "body"
    # The content's zone, unless the innermost candidate (``fixture``) is confirmed as boilerplate.
    zone: str = UNMARKED
    fixture: _BoilerplateCandidate | None = None
    # Whether this is inside an actual article, not just a content area.
    in_post: bool = False
    container: int = 0
    article: int | None = None
    in_link: bool = False
    unseen: bool = False


def parse_blocks(html: str, stop_words: Collection[str]) -> list[Block]:
    """Return a page's visible text in order, split at block elements and consecutive ``<br>``s."""
    parser = _BlockParser(stop_words)
    # HTML treats "<![" as the start of a comment, but Python's parser may raise an error on it.
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html).replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    non_boilerplate = {None, *_find_layout_wrappers(parser.blocks)}
    non_boilerplate |= _find_false_boilerplate(parser.blocks, non_boilerplate)
    blocks = [
        block if candidate in non_boilerplate else block._replace(zone=FURNITURE)
        for block, candidate in parser.blocks
    ]
    # A link in a page's only title is a permalink, whereas multiple linked titles indicate teasers.
    title_indices = [
        i
        for i, block in enumerate(blocks)
        if block.tag == "h1" and block.zone != FURNITURE
    ]
    if len(title_indices) == 1 and (title := blocks[title_indices[0]]).zone == ARTICLE:
        blocks[title_indices[0]] = title._replace(link_chars=0)
    return blocks


class _BlockParser(HTMLParser):
    def __init__(self, stop_words: Collection[str]) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[Block, _BoilerplateCandidate | None]] = []
        self._stop_words = stop_words
        self._open = [_Element()]
        self._open_tags = Counter()
        self._containers = 0
        self._titled: set[int] = set()
        # Heading of the current comments section, or None outside of one.
        self._comments: _Element | None = None
        self._parts: list[str] = []
        self._link_chars, self._after_break = 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _PROSE_TAGS or tag in _CONTAINER_TAGS
        if not self._open[-1].unseen and (
            is_block or (tag == "br" and self._after_break)
        ):
            self.end_block()
        if is_block and self._open[-1].block_tag == "p":
            self.handle_endtag("p")
        if tag in ("li", "dt", "dd", "td", "th") and self._open[-1].block_tag == tag:
            self.handle_endtag(tag)
        if tag == "a" == self._open[-1].tag:
            self.handle_endtag(tag)
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs), is_block)

    def handle_endtag(self, tag: str) -> None:
        """Close the element and any unclosed descendants. Unmatched end tags are ignored."""
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            if (
                self._open[-1].tag == self._open[-1].block_tag
                and not self._open[-1].unseen
            ):
                self.end_block()
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag in _CONTAINER_TAGS:
                self._titled.discard(closed.container)
                if self._comments and self._comments.container == closed.container:
                    self._comments = None
            if closed.fixture not in (None, self._open[-1].fixture):
                closed.fixture.is_certain = closed.tag == tag and tag in _LANDMARK_TAGS

    def handle_data(self, data: str) -> None:
        if self._open[-1].unseen:
            return
        self._parts.append(data)
        self._after_break &= data.isspace()
        if self._open[-1].in_link:
            self._link_chars += len(" ".join(data.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            words = [word.strip(_EDGE_PUNCTUATION) for word in text.lower().split(" ")]
            n_stop_words = sum(map(self._stop_words.__contains__, words))
            _, tag, zone, candidate, _, container, article, _, _ = self._open[-1]
            if tag in HEADING_TAGS:
                self._begin_section(self._open[-1], text)
            is_boilerplate_label = (
                tag in ("p", "div") and text.lower() in _BOILERPLATE_WORDS
            )
            if self._comments or is_boilerplate_label:
                candidate = _BoilerplateCandidate(candidate, is_certain=True)
            dom_context = (
                tag,
                zone,
                container if tag in _PROSE_TAGS else None,
                article,
                bool(self._titled),
            )
            size = len(text) + (
                0 if text.isascii() else 2 * len(_CJK_PATTERN.findall(text))
            )
            text_stats = (size, len(words), n_stop_words, self._link_chars)
            self.blocks.append((Block(text, *text_stats, *dom_context), candidate))
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _begin_section(self, heading: _Element, text: str) -> None:
        """Track whether a heading starts or ends a comments section.

        A section lasts until its container closes or has a heading of the same or a higher level.
        """
        previous = self._comments
        if not previous or (
            heading.container == previous.container and heading.tag <= previous.tag
        ):
            is_comments_heading = (
                heading.tag != "h1" and _COMMENTS_HEADING_PATTERN.fullmatch(text)
            )
            self._comments = heading if is_comments_heading else None

    def _enter(
        self, tag: str, attributes: dict[str, str | None], is_block: bool
    ) -> None:
        parent = self._open[-1]
        self._containers += tag in _CONTAINER_TAGS
        if tag == "h1":
            self._titled.add(parent.container)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        # Inline boilerplate outside of prose tags counts towards its block's link density.
        is_bare_inline = not is_block and parent.block_tag in _CONTAINER_TAGS
        is_link = tag == "a" and "href" in attributes
        is_link = is_link or (is_bare_inline and _extract_hints(tag, attributes).roles)
        inherited = parent.zone, parent.fixture, parent.in_post
        element = _Element(
            tag,
            tag if is_block or tag in _INVISIBLE_TAGS else parent.block_tag,
            *(_classify_element(tag, attributes, parent) if is_block else inherited),
            self._containers if tag in _CONTAINER_TAGS else parent.container,
            self._containers if tag == "article" else parent.article,
            parent.in_link or bool(is_link),
            parent.unseen or tag in _INVISIBLE_TAGS or bool(is_hidden),
        )
        self._open.append(element)
        self._open_tags[tag] += 1


def _classify_element(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> tuple[str, _BoilerplateCandidate | None, bool]:
    """Return the ``zone``, ``fixture`` and ``in_post`` fields for a block element."""
    if tag in ("html", "body"):
        return parent.zone, parent.fixture, parent.in_post
    if tag == "main" or attributes.get("role") == "main":
        return ARTICLE, None, parent.in_post
    roles, plain_roles, article_words = _extract_hints(tag, attributes)
    is_post = not article_words.isdisjoint(_POST_WORDS)
    # A header inside an article contains its title, so it is not boilerplate.
    if parent.zone != UNMARKED:
        roles.discard("header")
    candidate = parent.fixture
    if roles:
        is_control = roles <= {"form", *_CONTROL_WORDS}
        is_content_section = tag == "section" and roles.isdisjoint(_COMMENT_WORDS)
        is_ambiguous = roles.isdisjoint(plain_roles) and (
            is_control or is_post or is_content_section
        )
        candidate = _BoilerplateCandidate(
            candidate, is_control=is_control, is_doubtful=is_ambiguous
        )
    is_main_area_div = tag == "div" and parent.zone == ARTICLE and not parent.in_post
    zone = ARTICLE if article_words else MAIN if is_main_area_div else parent.zone
    return zone, candidate, parent.in_post or is_post


def _extract_hints(tag: str, attributes: dict[str, str | None]) -> _ElementHints:
    plain_roles = {tag} & _BOILERPLATE_TAGS | (
        {"hidden"} if attributes.get("aria-hidden") == "true" else set()
    )
    hints = _ElementHints(set(plain_roles), plain_roles, {tag} & {"article"})
    if not attributes:
        return hints
    # Ignore a heading's id, which only repeats its text.
    keys = (
        ("class", "role", "itemprop")
        if tag in HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    for name in " ".join(attributes.get(key) or "" for key in keys).split():
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} - {
            "body",
            "text",
        }
        if words & _POST_WORDS:
            words.discard("header")
        if tag in _CONTAINER_TAGS and words <= _ARTICLE_WORDS:
            hints.article_words.update(words)
        if not words & _MODIFIER_WORDS:
            keywords = words - _FILLER_WORDS - _ARTICLE_WORDS
            stems = {
                word if word in _BOILERPLATE_WORDS else _AFFIX_PATTERN.sub("", word)
                for word in keywords
            }
            hints.roles.update(stems & _BOILERPLATE_WORDS)
            hints.plain_roles.update(stems if stems <= _BOILERPLATE_WORDS else ())
    return hints


def _find_layout_wrappers(
    blocks: list[tuple[Block, _BoilerplateCandidate | None]],
) -> set[_BoilerplateCandidate]:
    """Return the boilerplate candidates that are actually layout wrappers around the article.

    Some pages are wrapped in a form, a "content-sidebar-wrap" or an unclosed menu. This is detected
    when there is no titled text outside the candidates, and most of the text is in a candidate that
    either has its own title or should not contain prose at all.
    """
    titled_candidates = {candidate for block, candidate in blocks if block.tag == "h1"}
    text_sizes, content_candidates = Counter(), []
    for block, candidate in blocks:
        text_sizes[candidate] += block.unlinked_size
        is_prose = block.unlinked_size >= _MIN_PROSE_SIZE
        is_titled = (
            (is_prose or block.zone != UNMARKED)
            and block.under_title
            and candidate in titled_candidates
        )
        if is_titled or (is_prose and candidate and candidate.is_control):
            content_candidates.append(candidate)
    wrapper = max(content_candidates, key=text_sizes.__getitem__, default=None)
    wrappers = set()
    if (
        None in content_candidates
        or text_sizes[wrapper] <= _LAYOUT_DOMINANCE_RATIO * text_sizes[None]
    ):
        return set()
    while wrapper:
        wrappers.add(wrapper)
        wrapper = wrapper.outer
    return set() if any(candidate.is_certain for candidate in wrappers) else wrappers


def _find_false_boilerplate(
    blocks: list[tuple[Block, _BoilerplateCandidate | None]],
    non_boilerplate: set[_BoilerplateCandidate | None],
) -> set[_BoilerplateCandidate]:
    """Return the ambiguous candidates that are in the content area and contain mostly prose."""
    prose_scores: Counter[_BoilerplateCandidate] = Counter()
    for block, candidate in blocks:
        if candidate and candidate.is_doubtful:
            in_content_area = block.under_title or block.zone != UNMARKED
            is_prose = in_content_area and block.unlinked_size >= _MIN_PROSE_SIZE
            prose_scores[candidate] += block.size if is_prose else -block.size
            prose_scores[candidate] -= _LAYOUT_DOMINANCE_RATIO * block.link_chars
    false_positives = set()
    for candidate in +prose_scores:
        if candidate.outer in non_boilerplate or candidate.outer in false_positives:
            false_positives.add(candidate)
    return false_positives
