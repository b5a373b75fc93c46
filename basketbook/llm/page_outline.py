"""Flatten an HTML page into layout nodes and their text blocks.

Like a browser, the parser tolerates unclosed, unmatched and misnested tags. It is non-recursive
and runs in linear time, so it handles pages of any size and nesting depth.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html import unescape
from string import digits

OUTLINE_SCHEMA = (
    "nodes array<struct<path: string, style: string, above: array<int>>>,"
    "blocks array<struct<node: int, text: string, prior: double>>"
)

# Deeper elements are merged into their ancestor at this depth. Their text is preserved.
_MAX_DEPTH = 32
# Prior for text outside the element that the page marks as its article.
_NON_ARTICLE_PRIOR = 0.15
# If no article is marked, use the smallest element containing the title and this share of the text.
_ARTICLE_SHARE = 0.3
# A nested article with this share of the main article's text is its body rather than a comment.
_BODY_SHARE = 0.8

# HTML tags grouped by layout behaviour.
_CONTAINER_TAGS = set(
    """address article aside center details dialog div dl fieldset figure footer form header main
    menu nav ol section table td ul""".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPH_TAGS = set(
    "blockquote caption dd dt figcaption legend li p pre summary th tr".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _HEADING_TAGS | _PARAGRAPH_TAGS
_IGNORED_TAGS = set(
    "area base body col embed head html img input link meta source track wbr".split()
)
_HIDDEN_TAGS = set("audio button canvas label object select svg template video".split())
_CLOSED_BY = dict(
    li="li", dd="dd dt", dt="dd dt", td="td th tr", th="td th tr", tr="tr"
)

# Attributes, tags and name tokens used to detect boilerplate.
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer form header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe toolbar widget""".split()
)

_TAG_END = r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+){_TAG_END}|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Eight digits already exceed the maximum code point, and Python's int() rejects thousands of them.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")
# Modifier classes, which describe an element's contents or topic rather than its role.
_MODIFIER = re.compile(r"(?<![\w-])(?:category|has|no|tag|with|without)[-_][\w-]*+")
# Tokens keep their digits so that generated names don't accidentally match a keyword.
_NAME_PART = re.compile(r"[A-Z]?[a-z][a-z0-9]*+|[A-Z][A-Z0-9]*+|[0-9][a-z0-9]*+")


@dataclass
class _Node:
    tag: str
    path: str
    above: list[int]
    furniture: bool = False
    children: Counter = field(default_factory=Counter)


@dataclass
class _OpenElement:
    """An open element, with the node that receives its text and its innermost block's depth."""

    tag: str
    node: int
    block_depth: int
    unseen: bool


def parse_outline(html: str) -> dict:
    """Parse a page into layout `nodes` and ordered text `blocks`, matching `OUTLINE_SCHEMA`.

    Each node has a `path` of tags and names from the root, its ancestors (`above`), and a `style`
    listing its children. A block's `prior` is a content score from 0 to 1 based only on markup:
    lower for links, and 0 inside boilerplate such as menus, ads and comments.
    """
    parser, position = _PageParser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if tag and (tag := tag.lower()) in ("br", "hr"):
            parser.end_block()
        elif tag and closing:
            parser.close(tag)
        elif tag and tag not in _IGNORED_TAGS:
            parser.open(tag, attributes)
    parser.add_text(html[position:])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self._nodes = [_Node("", "", [])]
        self._blocks = []
        self._open = [_OpenElement("", 0, 0, False)]
        self._depths = defaultdict(list)
        self._parts = []
        self._linked = 0
        self._titles = []

    def add_text(self, text: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(_unescape_html(text))
            if self._depths["a"] and not self._depths["h1"]:
                self._linked += len(self._parts[-1].strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self._blocks.append(
                (self._open[-1].node, text, max(1 - self._linked / len(text), 0.0))
            )
        self._parts, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        names, has_hidden_attr = (
            _parse_names_and_hidden(tag, attributes) if attributes else ([], False)
        )
        is_boilerplate = not _BOILERPLATE_WORDS.isdisjoint(
            [tag, *(name.rstrip(digits) for name in names)]
        )
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close_implied(tag)
            parent = self._open[-1]
            node_id = self._node_for(
                tag, names, is_boilerplate or tag in _BOILERPLATE_TAGS, parent.node
            )
            element = _OpenElement(
                tag, node_id, len(self._open), parent.unseen or has_hidden_attr
            )
        elif attributes.endswith("/") and tag != "a":
            return
        else:
            parent = self._open[-1]
            skip_text = (
                has_hidden_attr
                or tag in _HIDDEN_TAGS
                or is_boilerplate
                and not self._depths["code"]
            )
            element = _OpenElement(
                tag, parent.node, parent.block_depth, parent.unseen or skip_text
            )
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        if tag == "h1":
            self._titles.append(element.node)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        depths = self._depths[tag]
        if depths and (
            tag in _BLOCK_TAGS
            or tag in _HIDDEN_TAGS
            or depths[-1] > self._open[-1].block_depth
        ):
            for _ in range(len(self._open) - depths[-1]):
                self._depths[self._open.pop().tag].pop()

    def finish(self) -> dict:
        self.end_block()
        priors = _node_priors(self._nodes, self._blocks, self._titles)
        return {
            "nodes": [
                (node.path, str(dict(node.children)), node.above)
                for node in self._nodes
            ],
            "blocks": [
                (node, text, priors[node] * non_link_ratio)
                for node, text, non_link_ratio in self._blocks
            ],
        }

    def _close_implied(self, tag: str) -> None:
        while True:
            block_tag = self._open[self._open[-1].block_depth].tag
            if block_tag != "p" and tag not in _CLOSED_BY.get(block_tag, "").split():
                return
            self.close(block_tag)

    def _node_for(
        self, tag: str, names: list[str], is_boilerplate: bool, parent_id: int
    ) -> int:
        """Create a node for a container or named block. Plain paragraphs reuse the parent node."""
        parent = self._nodes[parent_id]
        segment = ".".join([tag, *names])[:80]
        parent.children[segment] += 1
        too_deep = len(parent.above) >= _MAX_DEPTH and (
            parent.furniture or not is_boilerplate
        )
        if too_deep or not (names or tag in _CONTAINER_TAGS):
            return parent_id
        # Unnamed siblings can only be distinguished by position.
        path = f"{parent.path}/{segment}" + (
            "" if names else f"[{parent.children[segment]}]"
        )
        self._nodes.append(_Node(tag, path, [*parent.above, parent_id], is_boilerplate))
        return len(self._nodes) - 1


def _unescape_html(text: str) -> str:
    """Decode HTML character references, replacing invalid code points with U+FFFD."""
    return unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _node_priors(
    nodes: list[_Node], blocks: list[tuple], titles: list[int]
) -> list[float]:
    """Return each node's prior: 1 for the article, 0 for boilerplate, and a low value otherwise."""
    paths = [[*node.above, node_id] for node_id, node in enumerate(nodes)]
    tags = [{nodes[i].tag for i in path} for path in paths]
    title_candidates = [
        node_id for node_id in titles if tags[node_id].isdisjoint(_BOILERPLATE_TAGS)
    ]
    flagged = {node_id for node_id, node in enumerate(nodes) if node.furniture}
    title = max(
        title_candidates,
        key=lambda i: ("article" in tags[i], flagged.isdisjoint(paths[i])),
        default=0,
    )
    direct_sizes = Counter()
    for node_id, text, non_link_ratio in blocks:
        direct_sizes[node_id] += len(text) * non_link_ratio

    def compute_subtree_sizes(excluded: set[int]) -> Counter:
        sizes = Counter()
        for node_id, size in direct_sizes.items():
            if excluded.isdisjoint(paths[node_id]):
                sizes.update(dict.fromkeys(paths[node_id], size))
        return sizes

    # Wrappers of <main>, or of both title and article, are not boilerplate regardless of name.
    sizes = compute_subtree_sizes(set())
    wrappers = {
        i for i in paths[title] if "article" in tags[title] or 2 * sizes[i] > sizes[0]
    }
    wrappers.update(*(path for path, node in zip(paths, nodes) if node.tag == "main"))
    boilerplate = flagged - wrappers

    sizes = compute_subtree_sizes(boilerplate)
    title_container = max(
        i for i in paths[title] if sizes[i] >= _ARTICLE_SHARE * sizes[0]
    )
    content_nodes = [
        node_id for node_id, path in enumerate(paths) if boilerplate.isdisjoint(path)
    ]
    articles = [node_id for node_id in content_nodes if nodes[node_id].tag == "article"]
    main_articles = _find_main_articles(articles, paths, sizes, title, title_container)
    other_articles = set(articles) - main_articles

    def score_node(node_id: int) -> int:
        path = paths[node_id]
        if not other_articles.isdisjoint(path):
            return -1
        return (
            ("main" in tags[node_id]) + (title_container in path)
            if main_articles.isdisjoint(path)
            else 3
        )

    scores = {node_id: score_node(node_id) for node_id in content_nodes}
    best_score = max(scores.values())
    priors = {
        node_id: 1.0 if score == best_score else _NON_ARTICLE_PRIOR
        for node_id, score in scores.items()
    }
    return [priors.get(node_id, 0.0) for node_id in range(len(nodes))]


def _find_main_articles(
    articles: list[int],
    paths: list[list[int]],
    sizes: Counter,
    title: int,
    title_container: int,
) -> set[int]:
    """Return the article elements that hold the main content, excluding comments and teasers.

    The primary article is the one containing the title, or else the longest, unless the title's
    container has more text. Articles enclosing it are included, as is any nested article that
    holds nearly all of its text.
    """
    if not articles:
        return set()
    primary = max(
        articles, key=lambda node_id: (node_id in paths[title], sizes[node_id])
    )
    is_separate_from_title = (
        primary not in paths[title] and title_container not in paths[primary]
    )
    if is_separate_from_title and sizes[title_container] > sizes[primary]:
        return set()
    bodies = (
        i
        for i in articles
        if primary in paths[i] and sizes[i] >= _BODY_SHARE * sizes[primary]
    )
    return {*paths[primary], *paths[title], *bodies}.intersection(articles)


def _parse_names_and_hidden(tag: str, attributes: str) -> tuple[list[str], bool]:
    """Return an element's name tokens, excluding long numbers, and whether it is hidden.

    Heading IDs and multi-word ARIA labels are ignored because they tend to repeat the text.
    """
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    if tag in _HEADING_TAGS:
        values.pop("id", None)
    if " " in values.get("aria-label", ""):
        del values["aria-label"]
    name_text = _MODIFIER.sub(
        "", " ".join(values.get(name, "") for name in _NAMING_ATTRIBUTES)
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    names = {part.lower() for part in _NAME_PART.findall(name_text)}
    if tag in _HEADING_TAGS:
        names.discard("header")
    return (
        sorted(name for name in names if len(name) < 3 or not name.isdigit()),
        is_hidden,
    )
