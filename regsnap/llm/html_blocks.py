"""Parse possibly malformed HTML into text blocks labeled with root-to-leaf tag paths."""

import html
import re
import string
from collections import Counter
from dataclasses import dataclass, field

# Inline elements continue the current block. Every other element starts a new one.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)

# Elements without content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is not parsed as markup, and elements skipped because they are not prose.
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|noframes|noembed"
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)

# Maps a start tag to the elements it implicitly closes when they are on top of the stack.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

# Each occurrence of these elements gets its own path, as does an unnamed div with nested blocks.
_DISTINCT_TAGS = frozenset({"article", "td"})

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|({_RAW_TEXT_TAG_PATTERN})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|>?(.*?)(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class TagPath:
    """A path from the root to an element. Elements with the same path share one instance.

    Attributes:
        parent: The path without its last element; None for the root.
        tag: The last element's tag.
        names: The tokens in its class, id, role and itemprop attributes.
    """

    parent: "TagPath | None"
    tag: str
    names: frozenset[str]
    children: dict[tuple, "TagPath"] = field(default_factory=dict)


@dataclass(frozen=True)
class Block:
    """Text between two block boundaries, with the ids of its element and that element's parent."""

    text: str
    link_chars: int
    path: TagPath
    element: int
    container: int


@dataclass
class _Element:
    tag: str
    path: TagPath
    number: int
    container: int
    unread: bool


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's identifiers and hidden flag, ignoring trailing counters in ids."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    values["id"] = values.get("id", "").rstrip(string.digits)
    identifiers = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    hidden = "hidden" in values or values.get("aria-hidden") == "true"
    return (
        identifiers.strip(),
        hidden or _HIDDEN_STYLE.search(values.get("style", "")) is not None,
    )


def _decode_entities(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits, which are invalid code points anyway.
        return html.unescape(re.sub(r"&#\d{99,};?", "\N{REPLACEMENT CHARACTER}", text))


def _collapse_whitespace(text: str) -> str:
    """Collapse whitespace runs. Splitting bytes matches only ASCII whitespace, as HTML does."""
    return b" ".join(text.encode().split()).decode()


class Page:
    """A parsed page: its ``title``, ``blocks`` in document order, and ``paths``, parents first."""

    def __init__(self, source: str) -> None:
        self.title = ""
        self.blocks: list[Block] = []
        self.paths = [TagPath(None, "", frozenset())]
        self._open = [_Element("", self.paths[0], 0, 0, False)]
        self._open_tags: Counter = Counter()
        self._parts: list[str] = []
        self._link_chars, self._in_link = 0, False
        position = 0
        for element_id, match in enumerate(_MARKUP.finditer(source), 1):
            self._text(source[position : match.start()])
            position = match.end()
            raw_tag, content, closing, tag, attributes = match.groups()
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes, element_id)
            elif content and raw_tag.lower() == "title":
                self.title = self.title or _collapse_whitespace(
                    _decode_entities(content)
                )
        self._text(source[position:])
        self._end_block()

    def _text(self, text: str) -> None:
        if text and not self._open[-1].unread:
            self._parts.append(_decode_entities(text))
            if self._in_link:
                self._link_chars += len(" ".join(self._parts[-1].split()))

    def _end_block(self) -> None:
        text = _collapse_whitespace("".join(self._parts))
        if text and not text.isspace():
            element = self._open[-1]
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(
                Block(text, link_chars, element.path, element.number, element.container)
            )
        self._parts, self._link_chars = [], 0

    def _step(
        self, parent: TagPath, tag: str, identifiers: str, element_id: int
    ) -> TagPath:
        if (tag, identifiers, element_id) not in parent.children:
            names = frozenset(map(str.lower, _NAME_PART.findall(identifiers)))
            self.paths.append(TagPath(parent, tag, names))
            parent.children[tag, identifiers, element_id] = self.paths[-1]
        return parent.children[tag, identifiers, element_id]

    def _break_block(self, tag: str) -> None:
        """End the current block and close any open elements that cannot contain ``tag``."""
        while tag != "br" and self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, set()
        ) | {"p"}:
            self._end(self._open[-1].tag)
        parent = self._open[-1]
        if parent.tag == "div" and not parent.path.names:
            parent.path = self._step(parent.path.parent, "div", "", parent.number)
        if not parent.unread:
            self._end_block()

    def _start(self, tag: str, attributes: str, element_id: int) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
            return
        identifiers, hidden = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        if tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS:
            self._break_block(tag)
        parent = self._open[-1]
        skipped = hidden or tag in _SKIPPED_TAGS or parent.unread
        if tag in _VOID_TAGS or (
            attributes.endswith("/") if skipped else tag in _INLINE_TAGS
        ):
            return
        path = self._step(
            parent.path, tag, identifiers, element_id if tag in _DISTINCT_TAGS else 0
        )
        self._open.append(_Element(tag, path, element_id, parent.number, skipped))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in ("a", "li", "ul", "td", "nav"):
            self._in_link = False
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            if not self._open[-1].unread:
                self._end_block()
            self._open_tags[self._open.pop().tag] -= 1
