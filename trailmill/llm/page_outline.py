"""Parse HTML into an outline: a tree of layout boxes with their text blocks and markup roles.

Paragraphs, headings and list items without a class or id do not get their own box. Their text is
assigned to a single leaf of the enclosing box. Unclosed, misnested or truncated markup is accepted.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

TEXT_LABEL = "#text"
FURNITURE = "furniture"
CONTENT = "content"
UNSEEN = "unseen"

# HTML tags by layout type. All other tags are treated as inline unless their name has a hyphen.
_TEXT_BLOCK_TAGS = set(
    "blockquote dd dl dt h1 h2 h3 h4 h5 h6 hr li ol p pre th tr ul".split()
)
_CONTAINER_TAGS = set(
    "address article aside caption center details dialog div fieldset figcaption figure footer form"
    " header hgroup legend main menu nav section summary table td".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IGNORED_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tag names, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer form header masthead menu"
    " modal nav navbar navigation newsletter notice pagination popup promo related share sidebar"
    " social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_NAMES = {"article", "main"}

_ROLE_OF_TAG = {
    **dict.fromkeys(_BOILERPLATE_WORDS, FURNITURE),
    **dict.fromkeys(_CONTENT_NAMES, CONTENT),
    **dict.fromkeys(_IGNORED_TAGS, UNSEEN),
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<!(?=--).*?(?:-->|\Z)|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Python rejects integer strings with thousands of digits; eight already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


@dataclass(eq=False, slots=True)
class Box:
    """An element node or its text leaf. ``tags`` lists the tag of each text block in a leaf."""

    label: str
    parent: "Box | None" = None
    role: str | None = None
    children: list["Box"] = field(default_factory=list)
    leaf: "Box | None" = None
    tags: list[str] = field(default_factory=list)
    n_chars: int = 0
    n_link_chars: int = 0
    has_title: bool = False


class Outline:
    """A parsed page: non-empty ``boxes``, parents first, and ``blocks`` as (leaf, text) pairs."""

    def __init__(self, html: str):
        self.boxes, self.blocks = [Box("page")], []
        # Stack of open elements as (tag, box that receives its text). The box is None if hidden.
        self._open = [("", self.boxes[0])]
        self._n_open = Counter()
        self._pieces = []
        self._n_link_chars = 0
        self._in_link = False
        for text, is_end_tag, tag, attributes in _tokenise_html(html):
            if text and self._open[-1][1]:
                self._pieces.append(unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)))
                self._n_link_chars += self._in_link * len(text)
            if tag == "a":
                self._in_link = not is_end_tag and "href" in attributes.lower()
            if tag == "br":
                self._pieces.append(" ")
            elif is_end_tag:
                self._end(tag)
            else:
                self._start(tag, attributes)
        self._end_block()

        for box in reversed(self.boxes[1:]):
            box.parent.n_chars += box.n_chars
            box.parent.has_title |= box.has_title
        self.boxes = [box for box in self.boxes if box.n_chars]
        for box in self.boxes[1:]:
            box.parent.children.append(box)

    def _start(self, tag: str, attributes: str) -> None:
        label, role = (
            _get_label_and_role(tag, attributes)
            if attributes
            else (tag, _ROLE_OF_TAG.get(tag))
        )
        if _is_block(tag):
            self._end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close()
        elif role != UNSEEN:
            return
        if tag in _VOID_TAGS or attributes.endswith("/"):
            return
        box = self._open[-1][1] if role != UNSEEN else None
        if box and (label not in _TEXT_BLOCK_TAGS or role):
            self.boxes.append(box := Box(label, box, role))
        self._open.append((tag, box))
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if _is_block(tag):
            self._end_block()
        while self._n_open[tag] and self._close() != tag:
            continue

    def _close(self) -> str:
        tag, _ = self._open.pop()
        self._n_open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            tag, box = next(element for element in reversed(self._open) if element[1])
            if not box.leaf:
                box.leaf = Box(TEXT_LABEL, box)
                self.boxes.append(box.leaf)
            box.leaf.tags.append(tag)
            box.leaf.n_chars += len(text)
            box.leaf.n_link_chars += min(self._n_link_chars, len(text))
            box.leaf.has_title |= tag == "h1"
            self.blocks.append((box.leaf, text))
        self._pieces, self._n_link_chars = [], 0


def _tokenise_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, tag name, attributes) for each tag."""
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    while match := _MARKUP_PATTERN.search(html, position):
        slash, tag, attributes = match.groups("")
        yield html[position : match.start()], bool(slash), (
            tag := tag.lower()
        ), attributes
        position = match.end()
        if tag in _RAW_TEXT_END_PATTERNS and not slash and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    yield html[position:], True, "", ""


def _is_block(tag: str) -> bool:
    return tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS or "-" in tag


def _get_label_and_role(tag: str, attributes: str) -> tuple[str, str | None]:
    """Return an element's label (its tag, plus id and classes with digits removed) and role."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = re.sub(
        r"\d+", "", f"{values.get('id', '')} {values.get('class', '')}"
    ).split()
    label = ".".join([tag, *sorted(names)])
    tag_and_role = {tag, values.get("role")}
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    if tag in _IGNORED_TAGS or (is_hidden and tag not in ("html", "body")):
        return label, UNSEEN
    if tag_and_role & _CONTENT_NAMES:
        return label, CONTENT
    return label, (
        FURNITURE
        if _BOILERPLATE_WORDS & {*tag_and_role, *re.split("[._-]", label)}
        else None
    )
