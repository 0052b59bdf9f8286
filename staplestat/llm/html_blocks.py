"""Parse an HTML page into blocks of visible text, each annotated with structural metadata from the markup."""

import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple

# Bit flags set in a block's zone when it is inside a main or article element. The higher bits distinguish articles
# in different containers, such as a story and a teaser.
MAIN, ARTICLE = 1, 2

# Block kinds: bare text in a container, a paragraph-like element, an h1 or h2 heading, or mostly link text.
LOOSE, PROSE, HEADLINE, LINKS = range(4)

# Confidence that a container is boilerplate, from weakest to strongest evidence: an ambiguous keyword ('related-work'),
# a keyword among other words ('comments-open'), its whole class or id ('share-buttons'), or its tag or role.
VAGUE, HINTED, NAMED, DECLARED = range(1, 5)

# HTML elements by category.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre table tbody td tfoot th thead tr ul".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.I)
    for tag in "iframe script style textarea title".split()
}
_NON_CONTENT_TAGS = {
    *"audio button canvas datalist noscript object select svg template video".split(),
    *_RAW_TEXT_END_PATTERNS,
}
_BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer label menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "banner complementary contentinfo dialog menu navigation search toolbar".split()
)

# Maps each element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Class and id keywords: those that indicate boilerplate, the subset that can also describe real content, and those
# that only describe layout or position.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sidebar social sponsor sponsored subscribe toolbar".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "consent header menu navigation notice related share social".split()
)
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container form global icons inner item items left link "
    "links list main page panel posts primary reader right secondary section signup site slot stories text thread top "
    "unit user widget wrap wrapper".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" describe a property of an element, not its role.
_MODIFIER_PREFIX_PATTERN = re.compile(r"(?:has|with|no|tag|category)[-_]")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Matches a tag, comment or declaration. As in browsers, an unterminated one extends to the end of the page.
_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.S | re.X,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|hidden|id|role|style", re.I)
_SELF_CLOSING_PATTERN = re.compile(r"""(?:^|[\s"'])/\Z""")
# Python rejects integers with thousands of digits. Truncating to eight is safe, as that still exceeds any code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A block of visible text and its location in the page structure.

    `slot` identifies the container, and is shared by the paragraphs, headings and lists of equivalent containers.
    `outer_slot` is the parent container's slot, and `mark` indexes the innermost suspected boilerplate container.
    """

    text: str
    kind: int
    zone: int
    mark: int
    slot: int
    outer_slot: int


class Page(NamedTuple):
    """A parsed page.

    `marks` holds a [parent mark, confidence] pair per suspected boilerplate container. Mark 0 is the page root.
    """

    blocks: list[Block]
    marks: list[list[int]]


class _Element(NamedTuple):
    tag: str
    is_hidden: bool
    kind: int
    zone: int
    mark: int
    slot: int
    outer_slot: int


def _name_boilerplate_confidence(name: str, zone: int, is_title: bool) -> int:
    """Return the boilerplate confidence of a class or id. "header" is not a keyword inside main or article elements."""
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
    keywords = words & _BOILERPLATE_WORDS - ({"header"} if zone else set())
    if not keywords or _MODIFIER_PREFIX_PATTERN.match(name):
        return 0
    if words <= keywords | _LAYOUT_WORDS:
        return NAMED
    return VAGUE if is_title or keywords <= _AMBIGUOUS_WORDS else HINTED


def _element_boilerplate_confidence(
    parent: _Element, tag: str, attributes: dict[str, str]
) -> int:
    if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return DECLARED
    if tag in ("html", "body"):
        return 0
    # Heading ids, and often section ids, are generated from the title text, so they are unreliable signals.
    names = f"{attributes.get('class', '')} {'' if tag in _HEADING_TAGS else attributes.get('id', '')}".split()
    section_id = attributes.get("id") if "section" in (tag, *names) else None
    if parent.tag in ("", "html", "body") and "header" in (tag, *names):
        return DECLARED
    if tag == "form" or (tag == "header" and not parent.zone):
        return NAMED
    confidence = max(
        (
            _name_boilerplate_confidence(name, parent.zone, name == section_id)
            for name in names
        ),
        default=0,
    )
    return 0 if confidence < NAMED and tag in _INLINE_TAGS else confidence


def _collapse_whitespace(text: str) -> str:
    """Trim and collapse whitespace. Only the plain space is printable whitespace, so most text can skip the split."""
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


class _PageParser:
    def __init__(self) -> None:
        self.page = Page([], [[0, 0]])
        self.open = [_Element("", False, LOOSE, 0, 0, 0, 0)]
        self.open_tags = Counter()
        self.parts, self.link_chars, self.holder = [], 0, self.open[0]
        self.headline_mark: int | None = None
        self.has_unmarked_article = False
        self.marks_outside_articles = []

    def child(self, tag: str, raw_attributes: str) -> _Element:
        parent, attributes = self.open[-1], {}
        if raw_attributes and _RELEVANT_ATTRIBUTE_PATTERN.search(raw_attributes):
            attributes = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
            }
        is_hidden = attributes and (
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        if parent.is_hidden or tag in _NON_CONTENT_TAGS or is_hidden:
            return _Element(tag, True, *parent[2:])
        kind = (
            parent.kind
            if tag in _INLINE_TAGS
            else (
                HEADLINE
                if tag in ("h1", "h2")
                else PROSE if tag in _PROSE_TAGS else LOOSE
            )
        )
        is_prose = tag in _PROSE_TAGS or (tag == "section" and parent.zone)
        inherits_slot = tag in _INLINE_TAGS or (is_prose and "class" not in attributes)
        if inherits_slot and not attributes:
            return _Element(tag, False, kind, *parent[3:])

        zone, mark = parent.zone, parent.mark
        if tag == "article" and not zone & ARTICLE:
            zone |= ARTICLE | parent.slot << 2
        if tag == "main" or attributes.get("role") == "main":
            zone, mark = zone | MAIN, 0
        elif confidence := _element_boilerplate_confidence(parent, tag, attributes):
            self.page.marks.append([mark, confidence])
            mark = len(self.page.marks) - 1
            if not parent.zone & ARTICLE:
                self.marks_outside_articles.append(self.page.marks[mark])
        self.has_unmarked_article |= tag == "article" and not mark
        signature = f"{tag} {attributes.get('class')} {tag != 'section' and attributes.get('id')}"
        slots = (
            parent[5:]
            if inherits_slot
            else (zlib.crc32(signature.encode(), parent.slot), parent.slot)
        )
        return _Element(tag, False, kind, zone, mark, *slots)

    def start(self, tag: str, raw_attributes: str) -> None:
        if (
            tag not in _INLINE_TAGS
            and tag not in _NON_CONTENT_TAGS
            and not self.open[-1].is_hidden
        ):
            self.end_block()
            if tag not in _VOID_TAGS:
                self.end("p")
            while tag in _IMPLICITLY_CLOSED_BY.get(self.open[-1].tag, ()):
                self.end(self.open[-1].tag)
        if tag not in _VOID_TAGS:
            self.open.append(self.child(tag, raw_attributes))
            self.open_tags[tag] += 1
        if (
            tag == "h1"
            and self.headline_mark is None
            and self.page.marks[self.open[-1].mark][1] != DECLARED
        ):
            self.headline_mark = self.open[-1].mark

    def end(self, tag: str) -> None:
        while self.open_tags.get(tag):
            closed = self.open.pop()
            self.open_tags[closed.tag] -= 1
            if closed.tag not in _INLINE_TAGS and not closed.is_hidden:
                self.end_block()
            if closed.tag == tag:
                return

    def text(self, raw_text: str) -> None:
        element = self.open[-1]
        if element.is_hidden or (self.parts and element.mark > self.holder.mark):
            return
        if not self.parts or element.mark < self.holder.mark:
            self.end_block()
            self.holder = element
        self.parts.append(
            unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self.link_chars += len(self.parts[-1].strip()) if self.open_tags.get("a") else 0

    def end_block(self) -> None:
        if not self.parts:
            return
        if text := _collapse_whitespace("".join(self.parts)):
            is_link_block = 2 * self.link_chars > len(text) and not (
                self.holder.kind == HEADLINE and self.holder.zone
            )
            self.page.blocks.append(
                Block(
                    text, LINKS if is_link_block else self.holder.kind, *self.holder[3:]
                )
            )
        self.parts, self.link_chars = [], 0

    def finish(self) -> Page:
        """Flush the last block, adjust mark confidences and return the page.

        NAMED marks enclosing the headline are downgraded to HINTED. If the page has an unmarked article, the
        remaining NAMED marks outside articles are upgraded to DECLARED.
        """
        self.end_block()
        mark = self.headline_mark
        while mark:
            entry = self.page.marks[mark]
            mark, entry[1] = entry[0], HINTED if entry[1] == NAMED else entry[1]
        for entry in self.marks_outside_articles if self.has_unmarked_article else ():
            entry[1] = DECLARED if entry[1] == NAMED else entry[1]
        return self.page


def parse_page(html: str | None) -> Page:
    """Parse HTML into blocks in document order, decoding character references and collapsing whitespace.

    Malformed markup is tolerated.
    """
    html = html or ""
    parser = _PageParser()
    position = 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        (is_end_tag, tag, attributes), position = markup.groups(""), markup.end()
        if is_end_tag:
            parser.end(tag.lower())
        elif tag := tag.lower():
            parser.start(tag, attributes)
            if attributes.endswith("/") and _SELF_CLOSING_PATTERN.search(
                attributes[-2:]
            ):
                parser.end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    parser.text(html[position:])
    return parser.finish()
