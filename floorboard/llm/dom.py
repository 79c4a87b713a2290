"""Parse possibly malformed HTML into a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from html.parser import HTMLParser

# Block-level tags by node kind. Any other tag is inline and does not end a text block.
NODE_KIND_TAGS = {
    "text": "",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup summary legend",
    "list": "ul ol dl menu dir",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "quote": "blockquote pre",
    "figure": "figure figcaption",
    "box": "div section center details fieldset address hr",
    "article": "article main",
    "header": "header",
    "form": "form",
    "margin": "nav aside footer dialog search",
}
# Keywords in class, id, role and itemprop attributes, grouped by hint. Every hint except
# "content" suggests that the element is boilerplate.
HINT_KEYWORDS = {
    "content": "article articlebody body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip toc toolbar",
    "masthead": "banner branding header logo masthead topbar",
    "footer": "colophon contentinfo copyright footer legal",
    "sidebar": "aside complementary popular rail recommended related sidebar trending widget",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "comment": "comment commentlist comments discussion disqus replies reply respond responses",
    "action": "login newsletter search share sharing signup social subscribe tags",
}
KIND_IDS = {name: kind_id for kind_id, name in enumerate(NODE_KIND_TAGS)}
HINT_FLAGS = {name: 1 << bit for bit, name in enumerate(HINT_KEYWORDS)}

# Synthetic pages label their main text with this attribute (1 or 0). It is never used as a feature.
LABEL_ATTRIBUTE = "data-main-text"

_TAG_TO_KIND = {
    tag: KIND_IDS[name] for name, tags in NODE_KIND_TAGS.items() for tag in tags.split()
}
_KEYWORD_TO_HINT = {
    word: HINT_FLAGS[name]
    for name, words in HINT_KEYWORDS.items()
    for word in words.split()
}
_HINT_ATTRIBUTES = {"class", "id", "role", "itemprop"}
_SKIPPED_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_ROOT_TAGS = {"html", "head", "body"}
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}
_ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# int() rejects strings with thousands of digits. Eight digits already exceed every code point.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node:
    """A block element or text block. Its subtree spans from its own index to ``end``, exclusive."""

    def __init__(self, parent: int, kind: int, hints: int, label: bool):
        self.parent = parent
        self.kind = kind
        self.hints = hints
        self.answer = label
        self.end = self.link_chars = self.inline_tags = 0
        self.text = ""


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, root first, skipping non-rendered content."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHAR_REFERENCE.sub(r"&#\1", html))
    # Feed a newline to flush trailing text. close() would also reparse unterminated tags and
    # comments, which browsers drop, and takes quadratic time when there are many of them.
    builder.feed("\n")
    return builder.finished()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._nodes = [Node(0, KIND_IDS["box"], 0, False)]
        # Stack of open elements: (tag, nearest node index, is skipped, inline hints).
        self._open = [("", 0, False, 0)]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._tally: Counter[str] = Counter()
        self._shared_hints = -1

    def finished(self) -> list[Node]:
        self._end_text()
        self._close_from(1)
        self._nodes[0].end = len(self._nodes)
        return self._nodes

    def handle_starttag(self, tag, attrs):
        kind = _TAG_TO_KIND.get(tag)
        if kind is not None:
            self._close_implied(("p",), ("button", "object", "template", "noscript"))
        if tag in _IMPLIED_END_TAGS:
            self._close_implied(*_IMPLIED_END_TAGS[tag])
        _, node_index, is_skipped, inline_hints = self._open[-1]
        hints, is_hidden, label = _read_attributes(
            attrs, self._nodes[node_index].answer
        )
        is_skipped = is_skipped or is_hidden or tag in _SKIPPED_TAGS
        if kind is not None and not is_skipped:
            self._end_text()
        if tag == "br":
            self.handle_data(" ")
        if tag == "body":
            self._nodes[0].answer = label
        if tag in _VOID_TAGS or tag in _ROOT_TAGS:
            return

        if kind is None or is_skipped:
            inline_hints |= hints
            self._tally["tags"] += not is_skipped
        else:
            self._nodes.append(Node(node_index, kind, hints | inline_hints, label))
            node_index, inline_hints = len(self._nodes) - 1, 0
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, node_index, is_skipped, inline_hints))

    def handle_endtag(self, tag):
        depth = self._depth_of(tag)
        if not depth:
            if tag == "p" and not self._open[-1][2]:
                self._end_text()
        elif tag in _TAG_TO_KIND or self._open[depth][1] == self._open[-1][1]:
            self._close_from(depth)
        else:
            # Misnested tags: an inline element closes inside a child block. Keep the block open.
            self._depths[tag].pop()
            self._open[depth] = ("", *self._open[depth - 1][1:])

    def handle_data(self, data):
        _, _, is_skipped, inline_hints = self._open[-1]
        if is_skipped:
            return
        self._pieces.append(data)
        if not data.isspace():
            self._shared_hints &= inline_hints
            if self._depth_of("a"):
                self._tally["link_chars"] += len(data.strip())

    def parse_marked_section(self, i, report=True):
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def _depth_of(self, tag: str) -> int:
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _close_implied(
        self, tags: tuple[str, ...], boundary_tags: tuple[str, ...]
    ) -> None:
        depth = max(map(self._depth_of, tags))
        if depth and depth > max(map(self._depth_of, boundary_tags), default=0):
            self.handle_endtag(self._open[depth][0])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, node_index, _, _ = self._open[-1]
            if node_index != self._open[-2][1]:
                self._end_text()
                self._nodes[node_index].end = len(self._nodes)
            if tag:
                self._depths[tag].pop()
            self._open.pop()

    def _end_text(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            parent = self._open[-1][1]
            leaf = Node(
                parent, KIND_IDS["text"], self._shared_hints, self._nodes[parent].answer
            )
            leaf.text, leaf.end = text, len(self._nodes) + 1
            leaf.link_chars = min(self._tally["link_chars"], len(text))
            leaf.inline_tags = self._tally["tags"]
            self._nodes.append(leaf)
        self._pieces.clear()
        self._tally.clear()
        self._shared_hints = -1


def _read_attributes(attributes: list[tuple], label: bool) -> tuple[int, bool, bool]:
    """Return an element's hint flags, whether it is hidden, and its own or inherited label."""
    hints, is_hidden = 0, False
    for name, value in attributes:
        if name in _HINT_ATTRIBUTES:
            for word in _ATTRIBUTE_WORD.findall(value or ""):
                hints |= _KEYWORD_TO_HINT.get(word.lower(), 0)
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value or ""):
            is_hidden = True
        elif name == LABEL_ATTRIBUTE:
            label = value == "1"
    return hints, is_hidden, label
