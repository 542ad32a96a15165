"""Extract the main text of web pages by tag-path ratios.

Every text block has a tag path from the root, such as ``body/div.post/p``. An article's paragraphs
share one path, which concentrates text and punctuation under few parents, while menus and comments
spread theirs over many. For each page, these features are aggregated by path and combined into a
score, with a boost near the headline. Scores are smoothed over neighbouring paths so that headings
and lists inherit the score of adjacent paragraphs, and paths close to the highest score are kept.
Based on Wu et al., "Web News Extraction via Path Ratios" (2013).

Boilerplate keywords in tags and attributes, such as ``nav`` or ``sidebar``, also affect the score.
Each applies a keyword-specific penalty, which the text and punctuation in the subtree can offset.
Pages are processed independently, so no shuffle is needed.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# HTML tags grouped by their role in the text flow.
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADING_TAGS | set(
    "p li dt dd pre blockquote caption figcaption summary".split()
)
GROUPING_TAGS = set(
    "ul ol dl table thead tbody tfoot tr td th figure details hgroup hr".split()
)
BOILERPLATE_TAGS = set(
    "nav menu header footer aside form fieldset dialog search address".split()
)
LAYOUT_TAGS = set("html body main article section div center".split())
# Never treated as boilerplate. The root node has an empty tag.
PAGE_TAGS = {"", "html", "body", "main"}
BLOCK_TAGS = TEXT_TAGS | GROUPING_TAGS | BOILERPLATE_TAGS | LAYOUT_TAGS
IGNORED_TAGS = set(
    "title script style noscript template iframe object svg canvas audio video "
    "button select textarea label".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open block elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Score multipliers for boilerplate keywords in a tag, class, id or role. The first group describes
# a container's content. The second describes its position and also appears on full-page wrappers.
# The third is ambiguous: these words are also ordinary topics and parts of articles.
KIND_WEIGHT = 1e-4
PLACE_WEIGHT = 1 / 40
VAGUE_WEIGHT = 1 / 8
BOILERPLATE_KEYWORDS = (
    "nav navbar navigation menu breadcrumb breadcrumbs pagination footer contentinfo copyright "
    "address aside complementary teaser notice cookie cookies consent popup modal dialog ad ads "
    "advert adverts advertisement advertising adsbygoogle sponsor sponsored promo newsletter "
    "subscribe signup login comment comments reply replies"
)
LAYOUT_KEYWORDS = "header masthead topbar banner sidebar form fieldset search"
AMBIGUOUS_KEYWORDS = "side widget related recommended alert share social discussion"
KEYWORD_WEIGHTS = (
    dict.fromkeys(BOILERPLATE_KEYWORDS.split(), KIND_WEIGHT)
    | dict.fromkeys(LAYOUT_KEYWORDS.split(), PLACE_WEIGHT)
    | dict.fromkeys(AMBIGUOUS_KEYWORDS.split(), VAGUE_WEIGHT)
)
# Matched only as tags because they are too common in attribute values.
TAG_ONLY_KEYWORDS = {"address", "form", "fieldset", "search"}
ARTICLE_NAME_PATTERN = re.compile("article|entry|post|story", re.I)
# Classes such as "has-sidebar" or "tag-cookies" describe a state or topic, not the element's role.
STATE_NAME_PATTERN = re.compile(
    r"(has|with|without|no|tag|category)[-_].*|.*[-_](open|closed|enabled)"
)
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
COMMENTS_HEADING_PATTERN = re.compile(
    r"(?i)[\W\d]{,9}((reader |leave a |add a )?(comments?|reply|replies)|\d responses?"
    r"|kommentare?|commentaires?|comentarios?)[\W\d]{,9}"
)
# The suffix in a class such as "post-1234" or "element-4f2a1b" identifies an instance, not a type.
SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])(?=[a-f]*\d)[0-9a-f]{3,}\b")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# A numeric reference too long to be a code point, which may exceed Python's int conversion limit.
OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{16,};?")
PUNCTUATION = ".,;:!?。，、；：！？"
SENTENCE_ENDS = tuple(".!?。！？")

# Maximum boosts that offset a keyword penalty: for prose, for holding most of the page's text, and
# for being a section. An id matching the section's heading is likely just a link anchor.
PROSE_RELIEF = 8.0
BULK_RELIEF = 4.0
CHAPTER_RELIEF = 2.0
ANCHOR_POWER = 0.25
# Minimum product of length and punctuation count, and maximum link density, for text to qualify
# as prose.
LEAST_PROSE, LINK_SHARE = 25, 1 / 3
TAGLINE_CHARS = 100

# Score multipliers for paths inside <article> or <main>, inside the headline's container, and
# inside records (repeated containers that each start with a byline).
DECLARED_WEIGHT = 8.0
HEADLINE_WEIGHT = 4.0
RECORD_WEIGHT = 0.05
# Fraction of a score that propagates across a layout container's boundary.
BORDER_DECAY = 0.25

BLOCK_TYPE = pa.struct({"text": pa.string(), "tag": pa.string(), "score": pa.float64()})


class _Block(NamedTuple):
    """A contiguous run of text between block element boundaries."""

    node: "_Node"
    text: str
    n_link_chars: int
    is_byline: bool


@dataclass(eq=False)
class _Node:
    """A block element with its boilerplate keywords (``marks``) and first text block (``opening``).

    ``anchor`` holds the tokens of a section's id, unless its class contains boilerplate keywords.
    """

    parent: "_Node | None"
    tag: str
    name: str = ""
    marks: frozenset[str] = frozenset()
    anchor: frozenset[str] = frozenset()
    place: int = 0
    child_tags: list[str] = field(default_factory=list)
    opening: _Block | None = None


@dataclass(eq=False)
class _Path:
    """A tag path within a page, with its elements and aggregate statistics for their own blocks."""

    parent: "_Path | None"
    tag: str
    is_box: bool
    marks: frozenset[str]
    nodes: list[_Node] = field(default_factory=list)
    n_blocks: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_marks: int = 0


class _Element(NamedTuple):
    """An open element. Inline elements share the node of their enclosing block element."""

    tag: str
    node: _Node
    is_unread: bool
    is_link: bool


def _tokenize_name(name: str) -> frozenset[str]:
    return frozenset(word.lower() for word in NAME_WORD_PATTERN.findall(name))


class _BlockParser(HTMLParser):
    """Parse a page into text ``blocks`` and their ``nodes``, listing parents before children."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [_Node(None, "")]
        self.blocks = []
        self.title = ""
        self._open = [_Element("", self.nodes[0], False, False)]
        self._n_open = Counter()
        self._pieces = []
        self._n_link_chars = 0
        self._n_credit_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._open[-1].node.tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                if self._open[-1].tag in IGNORED_TAGS:
                    break
                self.handle_endtag(open_tag)
        if tag in VOID_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        # Ignore heading ids, which serve as link targets.
        name_attrs = (
            ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
        )
        names = " ".join(attributes.get(name, "") for name in name_attrs).split()
        roles = " ".join(
            name for name in names if not STATE_NAME_PATTERN.fullmatch(name)
        )
        keywords = (_tokenize_name(roles) & KEYWORD_WEIGHTS.keys()) - TAG_ONLY_KEYWORDS
        _, node, is_ignored, is_link = self._open[-1]
        is_ignored |= tag in IGNORED_TAGS or "hidden" in attributes
        is_ignored |= bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        # Headings often link to themselves.
        is_anchor = node.tag in HEADING_TAGS and attributes.get("href", "").startswith(
            "#"
        )
        is_link |= "href" in attributes and not is_anchor
        # Treat an inline ad or button between paragraphs as a separate block.
        is_standalone = keywords and node.tag not in TEXT_TAGS and not self._pieces
        if tag in BLOCK_TAGS or is_standalone:
            node = self._add_node(
                node, tag, attributes, keywords | {tag} & BOILERPLATE_TAGS
            )
        self._open.append(_Element(tag, node, is_ignored, is_link))
        self._n_open[tag] += 1

    def _add_node(
        self, parent: _Node, tag: str, attributes: dict, keywords: set[str]
    ) -> _Node:
        name = SERIAL_NUMBER_PATTERN.sub(
            "", attributes.get("class") or attributes.get("id", "")
        )
        if tag in LAYOUT_TAGS and attributes.get("role") in ("main", "article"):
            tag = attributes["role"]
        # An article's own header holds its headline, so keep it. Treat nested articles as comments.
        parent_name = "" if parent.tag == "body" else parent.name
        in_content = any(
            self._n_open[outer] or parent.tag == outer for outer in ("main", "article")
        )
        if keywords == {"header"} and (
            in_content or ARTICLE_NAME_PATTERN.search(f"{name} {parent_name}")
        ):
            tag = tag if tag in TEXT_TAGS else "hgroup"
            keywords = set()
        if tag == "article" and self._n_open["article"]:
            keywords = {"comment"}
        if tag in PAGE_TAGS:
            keywords = set()
        parent.child_tags.append(tag)
        is_anchored = tag == "section" and not keywords & _tokenize_name(
            attributes.get("class", "")
        )
        anchor = (
            _tokenize_name(attributes.get("id", "")) if is_anchored else frozenset()
        )
        self.nodes.append(
            _Node(parent, tag, name, frozenset(keywords), anchor, len(self.nodes))
        )
        return self.nodes[-1]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            if self._open[-1].node is not self._open[-2].node:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title":
            self.title = self.title or " ".join(data.split())
        if not element.is_unread and (self._pieces or data.strip()):
            self._pieces.append(data)
            if element.is_link or self._n_open["time"] or self._n_open["cite"]:
                n_chars = len(" ".join(data.split()))
                self._n_credit_chars += n_chars
                self._n_link_chars += n_chars * element.is_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a browser does; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            node = self._open[-1].node
            # A byline contains a link, timestamp or citation that is not embedded in a sentence.
            is_sentence = text.endswith(
                SENTENCE_ENDS
            ) and 2 * self._n_credit_chars < len(text)
            is_byline = self._n_credit_chars > 0 and not is_sentence
            self.blocks.append(_Block(node, text, self._n_link_chars, is_byline))
            while node and not node.opening:
                node.opening, node = self.blocks[-1], node.parent
        self._pieces, self._n_link_chars, self._n_credit_chars = [], 0, 0


def _mark_comments(nodes: list[_Node], blocks: list[_Block]) -> None:
    """Flag a comments heading's container, or its siblings up to an equal or higher heading."""
    n_blocks = Counter(block.node for block in blocks)
    for node in reversed(nodes):
        n_blocks[node.parent] += n_blocks[node]
    active_headings = {}
    for node in filter(lambda node: node.opening and node.tag not in PAGE_TAGS, nodes):
        tag = node.opening.node.tag
        text = node.opening.text
        starts_comments = tag in HEADING_TAGS - {
            "h1"
        } and COMMENTS_HEADING_PATTERN.fullmatch(text)
        if tag in HEADING_TAGS and tag <= active_headings.get(node.parent, ""):
            del active_headings[node.parent]
        if starts_comments and n_blocks[node] == 1:
            active_headings[node.parent] = tag
        if starts_comments or node.parent in active_headings:
            node.marks, node.anchor = node.marks | {"comments"}, frozenset()


def _build_tag_paths(nodes: list[_Node], blocks: list[_Block]) -> dict[_Node, _Path]:
    """Map each element with text to its tag path, and aggregate length and punctuation by path."""
    paths, path_by_node = {}, {}
    for node in filter(lambda node: node.opening, nodes):
        parent = path_by_node.get(node.parent)
        is_layout_cell = node.tag == "td" and node.child_tags not in ([], ["p"])
        is_container = (
            is_layout_cell
            or node.tag not in TEXT_TAGS
            and node.tag not in GROUPING_TAGS
        )
        # Distinguish containers with no class or id by their child tags.
        is_unnamed = not node.name and node.tag != "section"
        child_tags = frozenset(
            tag for tag in node.child_tags if is_unnamed or tag == "h1"
        )
        key = (parent, node.tag, node.marks, is_container and (node.name, child_tags))
        path_by_node[node] = paths.setdefault(
            key, _Path(parent, node.tag, is_container, node.marks)
        )
        path_by_node[node].nodes.append(node)
    for block in blocks:
        path = path_by_node[block.node]
        path.n_blocks += 1
        path.n_chars += len(block.text) - block.n_link_chars
        path.n_link_chars += block.n_link_chars
        path.n_marks += sum(map(block.text.count, PUNCTUATION))
    return path_by_node


def _compute_name_weights(paths: list[_Path]) -> dict[_Path, float]:
    """Compute each path's score multiplier from its own keywords and the text in its subtree.

    Siblings with the same keywords are grouped as instances of one template. A container that
    holds the headline and most of the content is not penalized, regardless of its keywords.
    """
    n_chars = Counter()
    n_link_chars = Counter()
    n_punct = Counter()
    content_ancestors = set()
    for path in reversed(paths):
        if path in content_ancestors or path.tag in ("h1", "main"):
            content_ancestors.add(path.parent)
        is_boilerplate = path not in content_ancestors and KIND_WEIGHT in map(
            KEYWORD_WEIGHTS.get, path.marks
        )
        counts = (path.n_chars, path.n_link_chars, path.n_marks)
        for totals, count in zip((n_chars, n_link_chars, n_punct), counts):
            totals[path] += count
            totals[path.parent, path.marks] += totals[path]
            totals[path.parent] += 0 if is_boilerplate else totals[path]

    # A wrapper holds most of the page's text, or exceeds both a tagline's length and half of the
    # non-boilerplate text.
    n_baseline_chars = min(
        sum(path.n_chars for path in paths), max(n_chars[None], 2 * TAGLINE_CHARS)
    )
    n_heading_chars = sum(path.n_chars for path in paths if path.tag == "h1")
    weights = dict.fromkeys(paths, 1.0)
    for path in filter(lambda path: path.marks, paths):
        if path in content_ancestors and 2 * n_chars[path] > n_baseline_chars:
            continue
        # Don't penalize an ambiguous keyword again if the parent already has it.
        inherited = {
            word for word in path.parent.marks if KEYWORD_WEIGHTS[word] == VAGUE_WEIGHT
        }
        weight = min(
            (KEYWORD_WEIGHTS[word] for word in path.marks - inherited), default=1.0
        )
        node = path.nodes[0]
        group_key = (path.parent, path.marks)
        if path.tag == "section":
            first = node.opening.node
            has_heading = first.tag in HEADING_TAGS and node in (
                first.parent,
                first.parent.parent,
            )
            is_anchor = (
                has_heading
                and node.anchor
                and node.anchor <= _tokenize_name(node.opening.text)
            )
            weight = CHAPTER_RELIEF * weight ** (ANCHOR_POWER if is_anchor else 1)

        length = n_chars[group_key]
        prose_boost = min(
            math.sqrt(length * n_punct[group_key] / LEAST_PROSE), PROSE_RELIEF
        )
        prose_boost *= (
            1
            - n_link_chars[group_key]
            / max(length + n_link_chars[group_key], 1)
            / LINK_SHARE
        )
        # Give text outside the container more weight if the headline is also outside it.
        outside_length = max(n_chars[None] - n_heading_chars - length, 0)
        outside_length *= (
            HEADLINE_WEIGHT
            if None in content_ancestors and path not in content_ancestors
            else 1
        )
        dominance = (length - outside_length) / max(length + outside_length, 1)
        weights[path] = min(
            weight * max(prose_boost, 1) * BULK_RELIEF ** max(dominance, 0), 1.0
        )
    return weights


def _cumulative_path_weights(
    paths: list[_Path], weights: dict[_Path, float]
) -> dict[_Path, float]:
    """Return the cumulative product of the weights from the root to each path."""
    products = {None: 1.0}
    for path in paths:
        products[path] = products[path.parent] * weights[path]
    return products


def _find_subtree_paths(paths: list[_Path], roots: set[_Path]) -> set[_Path]:
    """Return ``roots`` and all their descendants."""
    subtree_paths = set(roots)
    for path in paths:
        if path.parent in subtree_paths:
            subtree_paths.add(path)
    return subtree_paths


def _text_density_score(path: _Path) -> float:
    """Return the geometric mean of a path's total and per-container length and punctuation."""
    n_containers = len({node.parent for node in path.nodes})
    length, n_punct = path.n_chars, path.n_marks
    return (
        length * (length / n_containers) * (1 + n_punct) * (1 + n_punct / n_containers)
    ) ** 0.25


def _max_subtree_scores(paths: list[_Path], scores: dict[_Path, float]) -> Counter:
    """Return the maximum score in each path's subtree, excluding headings."""
    max_scores = Counter()
    for path in reversed(paths):
        max_scores[path] = max(
            max_scores[path], scores[path] * (path.tag not in HEADING_TAGS)
        )
        max_scores[path.parent] = max(max_scores[path.parent], max_scores[path])
    return max_scores


def _find_repeated_paths(paths: list[_Path]) -> tuple[set[_Path], set[_Path]]:
    """Return the paths that repeat within one container, and the subset that are records."""
    repeated = set()
    records = set()
    n_blocks = Counter()
    for path in reversed(paths):
        n_blocks[path] += path.n_blocks
        n_blocks[path.parent] += n_blocks[path]
        if len(path.nodes) > len({node.parent for node in path.nodes}):
            repeated.add(path)
            has_bodies = n_blocks[path] >= 2 * len(path.nodes) and (
                path.is_box or path.tag == "li"
            )
            if has_bodies and all(node.opening.is_byline for node in path.nodes):
                records.add(path)
    return repeated, records


def _score_paths(
    paths: list[_Path], name_weights: dict[_Path, float], headline: _Path | None
) -> dict[_Path, float]:
    """Score paths by text density, keywords and position, then smooth scores across the tree."""
    path_weights = _cumulative_path_weights(paths, name_weights)
    base_scores = {
        path: _text_density_score(path) * path_weights[path] for path in paths
    }
    repeated, records = _find_repeated_paths(paths)

    def apply_record_penalty() -> dict[_Path, float]:
        in_record = _find_subtree_paths(paths, records)
        return {
            path: base_scores[path] * RECORD_WEIGHT ** (path in in_record)
            for path in paths
        }

    # The content root is the headline's nearest container whose prose scores highest once boosted.
    content_root, max_scores = headline or paths[0], _max_subtree_scores(
        paths, apply_record_penalty()
    )
    while content_root.parent and content_root.tag != "article":
        if (
            content_root.is_box
            and HEADLINE_WEIGHT * max_scores[content_root] >= max_scores[None]
        ):
            break
        content_root = content_root.parent
    in_content = _find_subtree_paths(paths, {content_root})
    content_ancestors = {content_root}
    for path in reversed(paths):
        if path in content_ancestors:
            content_ancestors.add(path.parent)

    # Treat records that start with a heading as list items in the main content if they are inside
    # its article, or below its headline with no shared section heading.
    articles = {path for path in paths if path.tag == "article"}
    in_any_article = _find_subtree_paths(paths, articles)
    for path in records & in_content - articles:
        has_heading = all(node.opening.node.tag in HEADING_TAGS for node in path.nodes)
        first_block = path.parent.nodes[0].opening
        has_group_heading = (
            first_block.node.tag in HEADING_TAGS and not first_block.is_byline
        )
        is_content = (
            path in in_any_article
            or headline
            and (path.parent in content_ancestors or not has_group_heading)
        )
        if has_heading and is_content and not path.marks | path.parent.marks:
            records.remove(path)

    scores = apply_record_penalty()
    in_article = _find_subtree_paths(
        paths,
        articles
        & (in_content - _find_subtree_paths(paths, records) | content_ancestors),
    )
    in_main = _find_subtree_paths(paths, {path for path in paths if path.tag == "main"})
    for path in paths:
        scores[path] *= HEADLINE_WEIGHT ** (path in in_content)
        scores[path] *= DECLARED_WEIGHT ** ((path in in_article) + (path in in_main))

    max_scores = _max_subtree_scores(paths, scores)
    link_excess = Counter()
    n_children = Counter()
    paragraphs = {}
    repeated_ancestors = set()
    for path in reversed(paths):
        link_excess[path] += 2 * path.n_link_chars - path.n_chars
        link_excess[path.parent] += link_excess[path]
        n_children[path.parent] += 1
        if path.tag == "p" and not path.marks:
            paragraphs[path.parent] = path
        if path in repeated_ancestors or path.is_box and path in repeated:
            repeated_ancestors.add(path.parent)

    def is_embedded(path: _Path) -> bool:
        """Check if a container is between high-scoring paragraphs, or beside them with no repeats."""
        paragraph = paragraphs.get(path.parent)
        if (
            paragraph is None
            or max_scores[paragraph] <= BORDER_DECAY * max_scores[path]
        ):
            return False
        first = path.nodes[0].place
        last = path.nodes[-1].place
        is_between = (
            paragraph.nodes[0].place < first and last < paragraph.nodes[-1].place
        )
        return (
            is_between
            or path not in repeated_ancestors
            and path.parent.tag not in ("", "html", "body")
        )

    def get_propagation_factor(path: _Path) -> float:
        """Return the fraction of a score that propagates between a path and its parent."""
        if path in records:
            return 0.0
        is_content_section = (
            path.tag == "section" and headline and path.parent is headline.parent
        )
        is_only_child = n_children[path.parent] == 1 and not path.parent.n_blocks
        is_in_flow = (
            is_content_section
            or is_only_child
            or path.parent in in_article
            or is_embedded(path)
        )
        return (
            1.0
            if not path.is_box or is_in_flow and link_excess[path] <= 0
            else BORDER_DECAY
        )

    for path in reversed(paths[1:]):
        # Repeated containers that are not records act as their parent's paragraphs or sections.
        propagated = scores[path] * (
            1.0
            if path in repeated and path not in records
            else get_propagation_factor(path)
        )
        scores[path.parent] = max(scores[path.parent], propagated)
    for path in paths[1:]:
        scores[path] = max(
            scores[path],
            scores[path.parent] * get_propagation_factor(path) * name_weights[path],
        )
    return scores


def _find_lead_blocks(blocks: list[_Block], title: str) -> list[_Block]:
    """Return the headline and any lead paragraph, which often sit outside the article body.

    A headline is an unlinked h1, or a heading that makes up most of the title. A site name can
    also match, so a candidate is skipped if another has more than twice as much text under it.
    """
    section_lengths, n_chars = {}, 0
    for index, (node, text, n_link_chars, _) in reversed(list(enumerate(blocks))):
        is_title = (
            node.tag in HEADING_TAGS and 2 * len(text) > len(title) and text in title
        )
        if is_title or node.tag == "h1" and not n_link_chars:
            section_lengths[index], n_chars = n_chars, 0
        else:
            n_chars += len(text) - n_link_chars
    if not section_lengths:
        return []
    max_chars = max(section_lengths.values())
    index = min(
        index for index, n_chars in section_lengths.items() if 2 * n_chars >= max_chars
    )
    headline, *following = blocks[index : index + 2]
    return [
        headline,
        *(lead for lead in following if lead.node.tag == "p" and not lead.is_byline),
    ]


def _score_html_blocks(html: str) -> list[tuple[str, str, float]]:
    parser = _BlockParser()
    parser.feed(OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html))
    # Unparsed input is either trailing text or a truncated tag, which must not be flushed as text.
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_block()
    if not parser.blocks:
        return []
    _mark_comments(parser.nodes, parser.blocks)
    path_by_node = _build_tag_paths(parser.nodes, parser.blocks)
    paths = list(dict.fromkeys(path_by_node.values()))
    name_weights = _compute_name_weights(paths)
    path_weights = _cumulative_path_weights(paths, name_weights)
    candidates = [
        block
        for block in parser.blocks
        if path_weights[path_by_node[block.node]] >= BORDER_DECAY
    ]
    lead_blocks = _find_lead_blocks(candidates, parser.title)
    scores = _score_paths(
        paths, name_weights, path_by_node[lead_blocks[0].node] if lead_blocks else None
    )
    # Any unpenalized text reaches this floor, so boilerplate-only pages still score low.
    max_score = max(HEADLINE_WEIGHT, *scores.values())

    scored_blocks, next_score = [], 0.0
    for block in reversed(parser.blocks):
        path = path_by_node[block.node]
        score = scores[path] / max_score
        # Exclude link-heavy blocks, and let headings inherit the score of the following text.
        if path.n_link_chars > path.n_chars and path.tag not in ("p", "h1"):
            score = min(score, next_score) if path.tag in HEADING_TAGS else 0.0
        elif path.tag in HEADING_TAGS and path_weights[path] >= BORDER_DECAY:
            score = max(score, next_score)
        scored_blocks.append(
            (block.text, path.tag, 1.0 if block in lead_blocks else score)
        )
        next_score = 0.0 if path.tag in HEADING_TAGS else score
    return scored_blocks[::-1]


def score_blocks(pages: DataFrame, output_column: str = "blocks") -> DataFrame:
    """Add an array of the visible blocks in ``html``, each with ``text``, ``tag`` and ``score``.

    Blocks are in document order and scored by tag path, from near 0 for boilerplate to 1 for the
    page's top path. Null or empty pages produce no blocks. All other columns are preserved.
    """

    @F.arrow_udf("array<struct<text: string, tag: string, score: double>>")
    def score_blocks_udf(documents: pa.Array) -> pa.Array:
        blocks = (_score_html_blocks(html.as_py() or "") for html in documents)
        return pa.array(blocks, pa.list_(BLOCK_TYPE), size=len(documents))

    return pages.withColumn(output_column, score_blocks_udf("html"))


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add a ``text`` column from ``html`` blocks scoring at least ``threshold`` times the maximum.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Repeated containers that each start with a linked line are
    treated as comments or teasers, unless that line is a heading and they are below the headline.

    Tied paths are all kept. Malformed HTML is parsed on a best-effort basis, and long pages are
    not truncated. Null, empty and boilerplate-only pages produce an empty string. All rows,
    including duplicates, keep their other columns; an existing ``text`` column is overwritten.
    Empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    content = F.filter("text", lambda block: block.score >= threshold)
    return score_blocks(pages, "text").withColumn(
        "text", F.array_join(content.text, "\n\n")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's id, URL, main text and text length in code points."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
