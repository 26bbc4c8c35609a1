"""Parse an HTML page into a tree of block elements and text nodes, with a hash for every subtree."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

# HTML tags grouped by their role in text extraction: paragraphs, containers and boilerplate.
_PARAGRAPH_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(
    """address article blockquote body caption center dd details div dl dt fieldset figcaption figure hgroup
    html legend li main ol pre section summary table tbody td tfoot th thead tr ul""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_WIDGET_TAGS = frozenset("audio button canvas object select svg template video".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS

# Open elements that each start tag implicitly closes, in addition to any open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social sponsor
    sponsored subscribe toolbar""".split()
)
# Modifier classes that describe an element's topic or context, such as `tag-social` or `has-sidebar`.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
           | [!?][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


@dataclass(slots=True, eq=False)
class Node:
    """An element, or a text node if `tag` is empty. `prose` is the number of non-link characters."""

    parent: "Node | None"
    tag: str = ""
    text: str = ""
    prose: int = 0
    is_furniture: bool = False
    has_title: bool = False
    digest: int | None = None
    parts: list[int] = field(default_factory=list)

    def lineage(self) -> list["Node"]:
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes


def hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def parse(html: str) -> list[Node]:
    """Return the nodes that contain text, in document order from the root. Missing end tags are inferred."""
    nodes = _parse_nodes(html)
    for node in reversed(nodes):
        if node.text:
            node.digest = hash_text(f"{node.parent.tag} {node.text}")
        elif node.parts:
            node.digest = (
                node.parts[0]
                if len(node.parts) == 1
                else hash_text(f"{node.tag}{node.parts}")
            )
        if node.parent and node.digest is not None:
            node.parent.parts.append(node.digest)
            node.parent.prose += 0 if node.is_furniture else node.prose
            node.parent.has_title |= node.has_title or node.tag == "h1"
    return [node for node in nodes if node.digest is not None]


def _parse_nodes(html: str) -> list[Node]:
    current = Node(None, "html")
    nodes, open_counts, text_buffer, link_chars, in_link = (
        [current],
        Counter(),
        [],
        0,
        False,
    )

    def flush_text() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_buffer).split()):
            nodes.append(Node(current, text=text, prose=max(len(text) - link_chars, 0)))
        text_buffer.clear()
        link_chars = 0

    def close_element() -> str:
        nonlocal current
        tag, current = current.tag, current.parent
        open_counts[tag] -= 1
        return tag

    # Inline boilerplate elements are skipped without ending the enclosing block.
    skip_stack: list[str] = []
    tokens = iter(
        [
            *_MARKUP_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}")),
            None,
            None,
            None,
            None,
        ]
    )
    for text, _, slash, tag, attributes in zip(*[tokens] * 5):
        if text and not skip_stack:
            text_buffer.append(unescape(text))
            link_chars += len(text_buffer[-1]) if in_link else 0
        if not tag:
            continue
        tag = tag.lower()
        has_content = (
            not slash
            and tag not in _VOID_TAGS
            and not (attributes.endswith("/") and tag not in _BLOCK_TAGS)
        )
        if skip_stack and not _closes_enclosing_block(
            skip_stack, tag, bool(slash), has_content, open_counts
        ):
            continue
        if tag in _BLOCK_TAGS or tag == "hr":
            if text_buffer:
                flush_text()
            if slash:
                in_link = False
                while open_counts[tag] and close_element() != tag:
                    pass
            elif has_content:
                while (
                    current.tag in _IMPLIED_END_TAGS.get(tag, ())
                    or current.tag in _PARAGRAPH_TAGS
                ):
                    close_element()
                current = Node(
                    current, tag, is_furniture=_is_boilerplate(tag, attributes)
                )
                nodes.append(current)
                open_counts[tag] += 1
        elif tag == "br":
            text_buffer.append(" ")
        elif has_content and _is_boilerplate(tag, attributes):
            skip_stack.append(tag)
        elif tag == "a":
            in_link = not slash
    flush_text()
    return nodes


def _closes_enclosing_block(
    stack: list[str], tag: str, is_end: bool, has_content: bool, open_counts: Counter
) -> bool:
    """Update the tag stack of a skipped element. Return True if the tag closes an enclosing block instead."""
    if has_content:
        stack.append(tag)
    elif is_end and tag in stack:
        while stack.pop() != tag:
            pass
    elif is_end and open_counts[tag]:
        stack.clear()
        return True
    return False


def _is_boilerplate(tag: str, attributes: str) -> bool:
    if tag in _BOILERPLATE_TAGS or tag in _WIDGET_TAGS:
        return True
    if not attributes or tag in ("html", "body", "main", "h1"):
        return False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            return True
        if (
            name in ("class", "id", "role")
            and tag in _BLOCK_TAGS
            and not (name == "id" and tag[0] == "h")
        ):
            if not _BOILERPLATE_KEYWORDS.isdisjoint(
                re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", value))
            ):
                return True
    return False
