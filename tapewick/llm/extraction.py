"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Each block is scored by its text density: characters per tag, penalized for links. The subtree
with the highest sum of child densities is the article. The minimum density on the path from that
subtree to the body is the threshold for including additional content elsewhere on the page.
"""

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from tapewick.llm import arrays

# HTML element categories: non-text, boilerplate, void and block-level.
_NON_TEXT_TAGS = set(
    "audio button canvas iframe math noscript object script select style svg template textarea "
    "title video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | {"p", "pre"}
_CONTAINER_TAGS = set(
    "address article blockquote caption center dd details div dl dt fieldset figcaption figure "
    "form hgroup hr li main ol section summary table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS

# Maps a start tag to the elements it implicitly closes (their end tags are optional).
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Matches a comment, tag or declaration. Unclosed markup extends to the end of the page, as in a
# browser, so no input causes backtracking.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?|[^>=]++)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,}+;?")

# Boilerplate keywords in a class, id or role, with an optional location prefix and layout suffix.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(left|main|page|reader|right|side|site|sub|top|user)?"
    r"(ads?|ad(sby|vert)[a-z]*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|"
    r"cookies?|footer|gdpr|masthead|menu|modal|nav|navigation|newsletter|notice|pagination|"
    r"popup|promo|related|replies|share|sidebar|social|sponsor[a-z]*|subscribe|toolbar|widget)"
    r"(area|articles|banner|bar|block|box|container|links|list|notice|posts|section|slot|stories|"
    r"wrap|wrapper)?(?![a-z])"
)
_HEADER_NAME = re.compile(r"(?<![a-z])header(?![a-z])")
_BOILERPLATE_ROLES = set("alert alertdialog dialog search".split())
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Modifier classes such as "has-sidebar" describe an element's contents or topic, not its role.
_QUALIFIER = re.compile(r"(?<!\S)(category|has|no|tag|with|without)[-_A-Z]\S*")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z]{2})(?=[A-Z])")

# Minimum fraction of the article's density sum for additional content, and the link text ratio
# above which a node counts as a link list.
_MIN_PART_SHARE = 0.5
_LINK_LIST_SHARE = 0.7

# Maximum length of a comment byline (author name and date).
_MAX_BYLINE_CHARS = 60


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column by applying ``main_text`` to ``html``. Null HTML yields empty text.

    Each row is parsed independently and in full. An existing ``text`` column is overwritten, and
    an empty input returns an empty DataFrame.
    """
    extract_udf = arrays.make_sliced_udf(
        lambda batch: pa.array(map(main_text, batch.to_pylist()), pa.string()), "string"
    )
    return pages.withColumn("text", extract_udf("html"))


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Malformed markup
    is parsed on a best-effort basis. Density ties resolve to the outer or earlier subtree. The
    result is empty if no article is found.
    """
    parser = _PageParser(html)
    nodes = _drop_comment_threads(_drop_boilerplate(parser.nodes))
    _compute_text_density(nodes, link_share=parser.link_chars / max(parser.chars, 1))
    _mark_main_content(nodes)
    return "\n\n".join(node.text for node in nodes if node.text and node.is_content)


@dataclass(eq=False)
class _Node:
    """A block element or a text run within one. Counts are later aggregated over its subtree."""

    tag: str
    parent: "_Node | None"
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    anchor: str = ""
    is_furniture: bool = False
    is_content: bool = False
    density: float = 0.0
    density_sum: float = 0.0


class _PageParser:
    """Parses HTML into nodes in document order. Inline elements count as tags of their text run."""

    def __init__(self, html: str) -> None:
        self.nodes = [_Node("body", None)]
        self.chars = 0
        self.link_chars = 0
        self._open = [("", self.nodes[0], False)]
        self._depth = Counter()
        self._run, self._parts = _Node("", None), []
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._text(html[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            raw_attrs = markup["rest"]
            if markup["end"] and tag != "br":
                self._end(tag)
            elif tag:
                attrs = _ATTRIBUTE.findall(raw_attrs)
                self._start(
                    tag, {name.lower(): value.strip("\"'") for name, value in attrs}
                )
                if f" {raw_attrs}".endswith((" /", '"/', "'/")):
                    self._end(tag)
                elif tag in _RAW_TEXT_ENDS:
                    pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
        self._text(html[pos:])
        self._end_run()

    def _start(self, tag: str, attrs: dict[str, str]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self._end_run()
            to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while (
                self._open[-1][1].tag in to_close
                and self._open[-1][0] not in _NON_TEXT_TAGS
            ):
                self._end(self._open[-1][1].tag)
        elif tag == "a" and self._open[-1][0] == "a":
            self._end("a")
        _, block, is_hidden = self._open[-1]
        is_hidden |= tag in _NON_TEXT_TAGS or "hidden" in attrs
        is_hidden |= bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
        if tag in _BLOCK_TAGS or (
            self._is_between_blocks() and self._is_furniture(tag, attrs)
        ):
            self._end_run()
            block = _Node(tag, block, is_furniture=self._is_furniture(tag, attrs))
            if block.is_furniture and not self._is_furniture(tag, attrs | {"id": ""}):
                block.anchor = _lowercase_letters(attrs["id"])
            self.nodes.append(block)
        elif not is_hidden:
            self._run.tags += 1
            self._run.links += tag == "a"
            self._parts.append(" " * (tag == "br"))
        if tag not in _VOID_TAGS:
            self._open.append((tag, block, is_hidden))
            self._depth[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_run()
        while self._depth[tag]:
            innermost_tag, block, _ = self._open[-1]
            if block is not self._open[-2][1]:
                self._end_run()
            self._open.pop()
            self._depth[innermost_tag] -= 1
            if innermost_tag == tag:
                return

    def _text(self, data: str) -> None:
        if data and not self._open[-1][2]:
            data = unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", data))
            self._parts.append(data)
            self._run.chars += len(data.strip())
            self._run.link_chars += len(data.strip()) if self._depth["a"] else 0

    def _is_between_blocks(self) -> bool:
        """Return whether an inline element can start a block without splitting prose or code."""
        return not (
            self._run.chars
            or self._open[-1][1].tag in _PROSE_TAGS
            or self._depth["code"]
        )

    def _is_furniture(self, tag: str, attrs: dict[str, str]) -> bool:
        attr_values = [attrs[name] for name in ("class", "id", "role") if name in attrs]
        if names := " ".join(attr_values + [tag] * ("-" in tag)):
            names = _QUALIFIER.sub("", names)
            names = f"{names} {_CAMEL_CASE_BOUNDARY.sub(' ', names)}".lower()
        if tag == "header" or _HEADER_NAME.search(names):
            return not self._depth["article"] and tag not in _PROSE_TAGS
        has_keyword = attrs.get("role") in _BOILERPLATE_ROLES or bool(
            _BOILERPLATE_NAME.search(names)
        )
        return tag in _BOILERPLATE_TAGS or tag == "form" or has_keyword

    def _end_run(self) -> None:
        if not self._parts:
            return
        text_run = self._run
        text_run.parent = self._open[-1][1]
        text_run.text = " ".join("".join(self._parts).split())
        text_run.chars = len(text_run.text)
        text_run.link_chars = min(text_run.link_chars, text_run.chars)
        self.chars += text_run.chars
        self.link_chars += text_run.link_chars
        self.nodes.append(text_run)
        self._run, self._parts = _Node("", None), []
        if text_run.parent.tag in _HEADING_TAGS:
            _exempt_heading_anchor(text_run)


def _lowercase_letters(text: str) -> str:
    return "".join(filter(str.isalpha, text.lower()))


def _exempt_heading_anchor(heading_run: _Node) -> None:
    """Clear the boilerplate flag when an id is the slug of its heading, e.g. ``related-work``.

    The flag is kept if the entire slug is a boilerplate name.
    """
    for node in (heading_run.parent, heading_run.parent.parent):
        if node.anchor and node.anchor == _lowercase_letters(heading_run.text):
            node.is_furniture = bool(_BOILERPLATE_NAME.fullmatch(node.anchor))


def _drop_boilerplate(nodes: list[_Node]) -> list[_Node]:
    """Drop boilerplate subtrees, except the headline's article or a wrapper of most of the text.

    A wrapper must contain the headline or be a form enclosing the page's first paragraphs.
    """
    char_counts = Counter()
    paragraph_counts = Counter()
    main_ancestors = set()
    for node in reversed(nodes):
        char_counts[node.parent] += char_counts[node] + node.chars
        paragraph_counts[node.parent] += paragraph_counts[node] + (node.tag == "p")
        if node.tag in ("h1", "main") or node in main_ancestors:
            main_ancestors.update((node, node.parent))
    retained_nodes = {nodes[0]: None}
    seen_tags = set()
    for node in nodes[1:]:
        is_main_article = node.tag == "main" or (
            node.tag == "article" and "h1" not in seen_tags
        )
        is_wrapper = (
            2 * char_counts[node] > char_counts[None]
            and node.tag not in _BOILERPLATE_TAGS
        )
        is_page_form = (
            node.tag == "form"
            and paragraph_counts[node] > 1
            and not seen_tags & {"h1", "p"}
        )
        is_exempt = (node in main_ancestors or is_page_form) and (
            is_main_article or is_wrapper
        )
        if node.parent in retained_nodes and (is_exempt or not node.is_furniture):
            retained_nodes[node] = None
            seen_tags.add(node.tag)
    return list(retained_nodes)


def _drop_comment_threads(nodes: list[_Node]) -> list[_Node]:
    """Drop unlabelled comment threads, which can have a higher text density than the article.

    A thread is two or more siblings that each start with a byline and follow a container holding
    both the headline and paragraphs.
    """
    headline = _find_headline(nodes)
    article_nodes = _collect_subtrees(nodes, {headline.parent}) if headline else []
    if sum(node.tag == "p" for node in article_nodes) < 2:
        return nodes
    first_runs = {}
    run_counts = Counter()
    candidates = defaultdict(list)
    for node in reversed(nodes[nodes.index(article_nodes[-1]) + 1 :]):
        if first_run := node if node.text else first_runs.get(node):
            first_runs[node.parent] = first_run
            run_counts[node.parent] += max(run_counts[node], 1)
            if (
                node.tag in ("article", "div", "li")
                and run_counts[node] > 1
                and _is_byline(first_run)
            ):
                candidates[node.parent].append(node)
    comments = {
        entry for thread in candidates.values() if len(thread) > 1 for entry in thread
    }
    comment_nodes = set(_collect_subtrees(nodes, comments))
    return [node for node in nodes if node not in comment_nodes]


def _is_byline(text_run: _Node) -> bool:
    """Return whether a text run is a short standalone line other than a heading or caption."""
    tag = text_run.parent.tag
    is_standalone = tag in ("article", "div", "header", "li") or (
        tag == "p" and text_run.tags > 0
    )
    return is_standalone and text_run.chars <= _MAX_BYLINE_CHARS


def _find_headline(nodes: list[_Node]) -> _Node | None:
    return next((node for node in nodes if node.tag == "h1"), None)


def _collect_subtrees(nodes: list[_Node], roots: set[_Node]) -> list[_Node]:
    """Return ``roots`` and all their descendants in document order."""
    subtree_nodes = {}
    for node in nodes:
        if node in roots or node.parent in subtree_nodes:
            subtree_nodes[node] = None
    return list(subtree_nodes)


def _path_to_body(node: _Node | None) -> list[_Node]:
    path = []
    while node:
        path.append(node)
        node = node.parent
    return path


def _compute_text_density(nodes: list[_Node], link_share: float) -> None:
    """Set each node's composite text density and the sum of its child densities, bottom-up."""
    for node in reversed(nodes):
        if node.chars:
            tag_count = max(node.tags, 1)
            link_chars = max(node.link_chars, 1)
            link_penalty = (
                node.chars / max(node.chars - node.link_chars, 1) * link_chars
            )
            log_base = math.log(link_penalty + link_share * node.chars + math.e)
            inverse_link_ratio = (
                node.chars / link_chars * tag_count / max(node.links, 1)
            )
            node.density = (
                node.chars / tag_count * math.log(inverse_link_ratio, log_base)
            )
        if parent := node.parent:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + bool(node.tag)
            parent.links += node.links
            parent.density_sum += node.density


def _find_article_candidates(nodes: list[_Node]) -> list[_Node]:
    """Return candidate containers from the headline's article, else ``main``, else the whole page.

    A headline that is a link or has no body text is treated as a teaser and ignored.
    """
    headline = _find_headline(nodes)
    roots = {
        node
        for node in _path_to_body(headline)
        if node.tag == "article"
        and node.chars > headline.chars
        and not headline.link_chars
    } or {node for node in nodes if node.tag == "main" and node.chars}
    return [
        node
        for node in _collect_subtrees(nodes, roots) or nodes
        if node.tag not in _PROSE_TAGS
    ]


def _mark_main_content(nodes: list[_Node]) -> None:
    """Mark the article, its additional sections and headline as content, excluding link lists."""
    best = max(_find_article_candidates(nodes), key=lambda node: node.density_sum)
    path = _path_to_body(best)
    threshold = min(node.density for node in path)
    article = next((node for node in path if node.tag == "article"), best)
    article.is_content = True
    # An enclosing article or main element limits the search for additional content.
    scope_root = next(
        (node for node in path if node.tag in ("article", "main")), path[-1]
    )
    path_nodes = set(path)
    dense_nodes = set(path)
    scope_nodes = {scope_root}
    for node in nodes:
        if node.parent in scope_nodes:
            scope_nodes.add(node)
        if node in path_nodes:
            node.is_content |= bool(node.parent and node.parent.is_content)
            continue
        if node.parent in dense_nodes and node.density >= threshold:
            dense_nodes.add(node)
        is_section = (
            node in dense_nodes
            and node.density_sum >= _MIN_PART_SHARE * best.density_sum
        )
        is_prose_sibling = node.tag in _PROSE_TAGS and node.parent is best.parent
        is_headline = node.tag == "h1" and node.parent in path_nodes
        is_link_list = (
            node.links > 1
            and node.link_chars > _LINK_LIST_SHARE * node.chars
            and (node.tag or node.parent.tag) not in _PROSE_TAGS
        )
        is_included = is_headline or (
            (is_section or is_prose_sibling) and node.parent in scope_nodes
        )
        node.is_content = (node.parent.is_content or is_included) and not is_link_list
