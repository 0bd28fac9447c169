"""Parse HTML into leaf blocks and extract features that separate main content from boilerplate.

A leaf block is a run of text and inline markup between two block-level tags or line breaks.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Boilerplate role -> (tags that indicate it, keywords that indicate it in a class, id or role attribute).
BOILERPLATE_ROLES = {
    "menu": (
        "nav menu",
        "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar",
    ),
    "header": ("header", "header masthead topbar banner logo"),
    "footer": ("footer", "footer foot contentinfo copyright colophon legal"),
    "sidebar": (
        "aside",
        "sidebar side aside complementary related recommended teaser widget rail share social tags",
    ),
    "notice": (
        "dialog",
        "notice cookie cookies consent gdpr popup modal dialog alert overlay disclaimer paywall",
    ),
    "advert": (
        "",
        "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion",
    ),
    "form": ("form", "form search login signup subscribe newsletter"),
    "comments": ("", "comment comments reply replies respond responses discussion"),
}
CONTENT_WORDS = ("article", "content", "entry", "main", "post", "prose", "story")

# How strongly the markup identifies an element as main content, from weakest to strongest.
UNMARKED, NAMED, MAIN, ARTICLE = range(4)

_ROLE_BY_TAG = {
    tag: role for role, (tags, _) in BOILERPLATE_ROLES.items() for tag in tags.split()
}
_ROLE_BY_WORD = {
    word: role
    for role, (_, words) in BOILERPLATE_ROLES.items()
    for word in words.split()
}

# HTML tags grouped by their effect on text layout.
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p pre summary "
    "table tbody td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header html main menu nav section".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_TOKEN = re.compile(
    r"""([^<]++)
    | <!--.*?(?:-->|\Z)
    | <(script|style|title|textarea)(?=[\s/>]).*?(?:</\2(?=[\s/>])[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?/][^>]*+>?
    | (<)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_NAMES = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*+([0-9]{1,8})[0-9]*+|&#0++")
_BOILERPLATE_KEYWORDS = re.compile(
    "©|copyright|rights reserved|cookie|privacy|subscribe|newsletter|advert|sponsor|(?:sign|log) in|share|reply|comment"
)
_NOTICE_CHARS = 250
_HEADLINE_CHARS = 200
_WRAPPED_RATIO = 5


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and its inherited state. `box` is the nearest container, which may be the element itself."""

    tag: str
    parent: Element | None = None
    roles: frozenset[str] = frozenset()
    tags: frozenset[str] = frozenset()
    mark: int = UNMARKED
    invisible: bool = False
    box: Element | None = None
    first_block: int = 0
    end_block: int = 0


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    element: Element


def parse_blocks(html: str | None) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed.

    Text in malformed markup is handled as in a browser: end tags may be missing or unmatched, and an
    unclosed comment or script extends to the end of the input. Runs in time linear in the page length.
    """
    parser = _PageParser()
    for text, _, closing, tag, attributes, bracket in _TOKEN.findall(html or ""):
        if text or bracket:
            parser.write(text or bracket)
        elif closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    while parser.current.parent:
        parser.pop()
    parser.end_block()
    parser.current.end_block = len(parser.blocks)
    return parser.blocks


def extract_features(blocks: list[Block]) -> list[list[str]]:
    """Return the ancestor, position and text features of each block.

    Text features are crossed with the block's zone, so the model can penalise a short line or a link
    in unmarked regions without penalising it inside an article.
    """
    wrapper_roles = _find_wrapper_roles(blocks)
    candidates = [block for block in blocks if block.element.roles <= wrapper_roles]
    max_mark = max((block.element.mark for block in candidates), default=UNMARKED)
    prose_chars = Counter()
    link_chars = Counter()
    starts_with_link = {}
    for block in candidates:
        container = block.element.box
        non_link_chars = max(len(block.text) - block.link_chars, 0)
        prose_chars[container] += non_link_chars + _HEADLINE_CHARS * (
            block.element.tag == "h1" and not block.link_chars
        )
        link_chars[container] += block.link_chars
        starts_with_link.setdefault(container, block.link_chars > non_link_chars)
    candidate_containers = (
        block.element.box for block in candidates if block.element.mark == max_mark
    )
    densest = max(candidate_containers, key=prose_chars.get, default=Element(""))

    features = []
    for index, block in enumerate(blocks):
        element, text = block.element, block.text
        if roles := element.roles - wrapper_roles:
            role_features = (
                f"{element.tag} in {role} under {element.mark}" for role in roles
            )
            features.append(
                ["furniture", *(f"in {role}" for role in roles), *role_features]
            )
            continue
        zone = (
            "outside"
            if element.mark < max_mark
            else "article" if element.mark == ARTICLE else "open"
        )
        position = _relative_position(index, element, densest)
        block_features = (
            *element.tags,
            f"mark {element.mark} of {max_mark}",
            position,
            f"{position} as {element.tag}",
            f"box share {min(4 * prose_chars[element.box] // max(prose_chars[densest], 1), 8)}",
            f"box of links {link_chars[element.box] > prose_chars[element.box]}",
            f"box opens with link {starts_with_link[element.box] and element.box is not densest}",
            f"length {min(len(text).bit_length(), 9)}",
            f"links {min(-(-3 * block.link_chars // len(text)), 3)}",
            f"sentence {text[-1] in '.!?'}",
            f"cue {len(text) < _NOTICE_CHARS and bool(_BOILERPLATE_KEYWORDS.search(text.lower()))}",
        )
        features.append([zone, *(f"{zone}: {feature}" for feature in block_features)])
    return features


def _relative_position(index: int, element: Element, densest: Element) -> str:
    """Return a block's position relative to the container with the most non-link text."""
    if densest.first_block <= index < densest.end_block:
        return "in densest" if element.box is densest else "below densest"
    parent = densest.parent
    is_near = (
        parent
        and parent.tag not in ("", "html", "body")
        and parent.first_block <= index < parent.end_block
    )
    is_sibling_section = (
        element.box.parent is parent and element.box.tag == densest.tag == "section"
    )
    side = "before" if index < densest.first_block else "after"
    return f"{'like' if is_sibling_section else 'near' if is_near else 'far'} {side}"


def _find_wrapper_roles(blocks: list[Block]) -> frozenset[str]:
    """Return the roles to ignore because they come from a page wrapper such as `<div class="sidebar-left">`.

    These are the roles shared by all blocks, or those of an `h1` marked as content if very little text has no role.
    """
    chars_by_roles = Counter()
    for block in blocks:
        chars_by_roles[block.element.roles] += len(block.text)
    for block in blocks:
        if block.element.tag == "h1" and block.element.mark:
            roles = block.element.roles - {"header"}
            if chars_by_roles[roles] > _WRAPPED_RATIO * chars_by_roles[frozenset()]:
                return roles
    return (
        frozenset.intersection(*chars_by_roles)
        if len(chars_by_roles) > 1
        else frozenset()
    )


class _PageParser:
    """Tracks the stack of open elements and accumulates text into blocks."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.current = Element("")
        self.current.box = self.current
        self._open = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._link_within: Element | None = None

    def write(self, text: str) -> None:
        if not self.current.invisible:
            if "&#" in text:
                text = _NUMERIC_CHAR_REF.sub(lambda match: f"&#{match[1] or 0}", text)
            self._parts.append(unescape(text))
            if self._link_within:
                self._link_chars += len(self._parts[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
            return
        if tag == "a":
            self._link_within = self.current
            return
        is_block = tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        roles, mark, invisible = _classify_tag(tag, attributes)
        if not is_block and (
            attributes.endswith("/")
            or not (invisible or "advert" in roles or self._open[tag])
        ):
            return
        if is_block:
            while self.current.tag == "p" or self.current.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.pop()
        if is_block or not invisible:
            self.end_block()
        parent = self.current
        self.current = Element(
            tag,
            parent,
            roles if tag == "main" else parent.roles | roles,
            parent.tags | {tag} if is_block else parent.tags,
            max(parent.mark, mark),
            parent.invisible or invisible,
            first_block=len(self.blocks),
        )
        self.current.box = (
            self.current if tag in _CONTAINER_TAGS or tag == "td" else parent.box
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_within = None
        elif self._open[tag]:
            while self.pop() != tag:
                pass
        elif tag in ("p", "br"):
            self.end_block()

    def pop(self) -> str:
        self.end_block()
        closed, self.current = self.current, self.current.parent
        closed.end_block = len(self.blocks)
        if (
            closed.tag == "div"
            and closed.end_block == closed.first_block + 1
            and closed.mark == self.current.mark
        ):
            # Treat a div with a single block as a paragraph rather than a container.
            closed.box = self.current.box
        self._open[closed.tag] -= 1
        if closed is self._link_within:
            self._link_within = None
        return closed.tag

    def end_block(self) -> None:
        if self._parts and not self.current.invisible:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(Block(text, self._link_chars, self.current))
            self._parts, self._link_chars = [], 0


def _classify_tag(tag: str, attributes: str) -> tuple[frozenset[str], int, bool]:
    """Return a start tag's boilerplate roles, its main-content mark, and whether it is invisible."""
    roles = {_ROLE_BY_TAG[tag]} if tag in _ROLE_BY_TAG else set()
    mark = ARTICLE if tag == "article" else MAIN if tag == "main" else UNMARKED
    if not attributes or tag in ("html", "body"):
        return frozenset(roles), mark, tag in _INVISIBLE_TAGS
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = _STATE_NAMES.sub(
        "",
        " ".join(values.get(name, "") for name in ("class", "id", "role", "itemprop")),
    )
    words = {word.lower() for word in _NAME_WORDS.findall(names)}
    if tag != "main":
        roles.update(_ROLE_BY_WORD[word] for word in words & _ROLE_BY_WORD.keys())
    if (
        not roles
        and tag not in ("p", "h1", "h2", "h3")
        and not words.isdisjoint(CONTENT_WORDS)
    ):
        mark = max(mark, MAIN if values.get("role") == "main" else NAMED)
    hidden = "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    return frozenset(roles), mark, hidden or tag in _INVISIBLE_TAGS
