"""Extract text lines from an HTML page and classify each one by its markup."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Line roles: main content, boilerplate, or undecided until the line is compared with other pages.
PROSE = "prose"
FURNITURE = "furniture"
UNDECIDED = "undecided"

# HTML tags by category, and the keywords that indicate boilerplate in class, id and role attributes.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PARAGRAPH_CLOSING_TAGS = frozenset(
    "address article aside blockquote dialog div dl figure footer form h1 h2 h3 h4 h5 h6 header main menu nav ol p "
    "pre section table ul".split()
)
_PROSE_TAGS = frozenset(
    "article blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li main p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav noscript select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo related "
    "share sidebar social sponsor sponsored subscribe".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+)(?:>|\Z)
    | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_PAGE_STATE = re.compile(r"\b(?:has|no|with)-\S+")
_LETTERS = re.compile(r"[a-z]+")
_WHOLE_NAME = re.compile(r"[\w-]+")


class _Element(NamedTuple):
    """An open element and the state its children inherit. ``depth`` is 2 in <article>, 1 in <main> only, else 0."""

    tag: str = ""
    depth: int = 0
    is_furniture: bool = False
    is_prose: bool = False
    is_link: bool = False

    def child(self, tag: str, attributes: str) -> "_Element":
        depth = max(self.depth, {"article": 2, "main": 1}.get(tag, 0))
        is_boilerplate = tag not in ("html", "body", "main") and (
            self.is_furniture
            or tag in _BOILERPLATE_TAGS
            or (tag == "header" and depth < 2)
            or (
                tag != "a"
                and bool(attributes)
                and _has_boilerplate_name(tag, attributes.lower(), depth)
            )
        )
        is_prose = self.is_prose if tag in _INLINE_TAGS else tag in _PROSE_TAGS
        return self._make(
            (
                tag,
                depth,
                is_boilerplate,
                is_prose,
                tag == "a" or (self.is_link and tag in _INLINE_TAGS),
            )
        )


def _has_boilerplate_name(tag: str, attributes: str, depth: int) -> bool:
    """Return whether the attributes mark an element as hidden or boilerplate.

    Classes on <article> often list topics, such as "tag-social", so only whole names are matched for that tag.
    """
    attrs = dict(_ATTRIBUTE.findall(attributes))
    names = _PAGE_STATE.sub(
        "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    )
    tokens = (_WHOLE_NAME if tag == "article" else _LETTERS).findall(names)
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return (
        is_hidden
        or not _BOILERPLATE_KEYWORDS.isdisjoint(tokens)
        or ("header" in tokens and not depth)
    )


def _iter_blocks(html: str) -> Iterator[list[tuple[str, _Element]]]:
    """Yield the text nodes between consecutive block boundaries. An end tag also closes any unclosed descendants."""
    stack, open_tags = [_Element()], Counter()
    text_nodes, position = [], 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            text_nodes.append((html[position : markup.start()], stack[-1]))
        position = markup.end()
        if not (tag := (markup["tag"] or "").lower()):
            continue
        if text_nodes and tag not in _INLINE_TAGS:
            yield text_nodes
            text_nodes = []
        if markup["closing"] or tag in _PARAGRAPH_CLOSING_TAGS:
            tag_to_close = tag if markup["closing"] else "p"
            remaining = max(open_tags[tag_to_close] - 1, 0)
            while open_tags[tag_to_close] > remaining:
                open_tags[stack.pop().tag] -= 1
        if not (
            markup["closing"] or tag in _VOID_TAGS or markup["attributes"].endswith("/")
        ):
            stack.append(stack[-1].child(tag, markup["attributes"]))
            open_tags[tag] += 1
    yield [*text_nodes, (html[position:], stack[-1])]


def extract_text_lines(html: str) -> list[tuple[str, str]]:
    """Return ``(text, role)`` for each non-empty block, with HTML entities decoded and whitespace collapsed.

    If the page has an <article> or <main> element, everything outside it is boilerplate, and its paragraphs,
    headings, list items and table cells are prose. On pages with neither, link-only lines also count as boilerplate.
    """
    lines = []
    for text_nodes in _iter_blocks(html):
        decoded = [(unescape(text), element) for text, element in text_nodes]
        has_content = any(
            text.strip() and not element.is_furniture for text, element in decoded
        )
        filtered = [
            (text, element)
            for text, element in decoded
            if not (has_content and element.is_furniture)
        ]
        if elements := [element for text, element in filtered if text.strip()]:
            only_links = elements[0].is_link and all(
                element.is_link for text, element in filtered if text.strip(" \n|·")
            )
            lines.append(
                (
                    " ".join("".join(text for text, _ in filtered).split()),
                    elements[0],
                    only_links,
                )
            )
    content_depth = max(
        (element.depth for _, element, _ in lines if not element.is_furniture),
        default=0,
    )

    def classify_line(element: _Element, only_links: bool) -> str:
        if (
            element.is_furniture
            or element.depth < content_depth
            or (only_links and not content_depth)
        ):
            return FURNITURE
        return PROSE if content_depth and element.is_prose else UNDECIDED

    return [
        (text, classify_line(element, only_links))
        for text, element, only_links in lines
    ]
