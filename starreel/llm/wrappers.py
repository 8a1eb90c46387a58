"""Main text extraction from web pages, using wrapper induction per host.

Each host's pages are partitioned into *cohorts* of bounded size, so every page is used and large
hosts are distributed across the cluster. A cohort's trees are aligned into one template by simple
tree matching (Yang, "Identifying syntactic differences between two programs", 1991; Zhai and Liu,
"Web data extraction based on partial tree alignment", 2005). Text that is constant at a template
node is boilerplate. The node with the most variable text is the article.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    length,
    lit,
    lower,
    regexp_extract,
    xxhash64,
)

from starreel.llm.page_tree import HEADING_TAGS, Block, Node, Page, parse_page
from starreel.llm.tasks import Batches, Columns, map_batches, iter_text_blocks
from starreel.operators.joins import lookup
from starreel.sources.scratch import materialize

COHORT_PAGES = 32

# Longer child lists are matched in chunks of this size to keep matching linear.
MATCHED_CHILDREN = 64

# Text is boilerplate if this fraction of the distinct articles has it in the same slot. Body
# paragraphs need a higher minimum support, since articles can share lines by chance.
TEMPLATE_TEXT_THRESHOLD = 0.8
MIN_SUPPORT = 2
MIN_SUPPORT_IN_BODY = 5
MAX_LINK_DENSITY = 0.8

# Weights for scoring candidate article nodes: the minimum for text repeated on other pages, the
# fraction propagated to a node's parent, and the boosts for title and article markup.
REPEATED_WEIGHT = 0.1
PARENT_WEIGHT = 0.5
TITLE_WEIGHT = 1.5
ARTICLE_WEIGHT = 3.0

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"

NodeAlignment = Mapping[Node, Node]


def extract_main_text(pages: DataFrame, cohort_size: int = COHORT_PAGES) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and ``n_chars`` for each row of ``pages``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined by a blank line. Ads and comments vary between pages just as articles do, so elements
    that the ``html`` marks as such are also removed.

    Null html yields empty text, and html of any length or depth is parsed in full. Pages without a
    url are grouped as one host. A page with no peers, or only duplicates, is scored on markup and
    text length alone. Ids may be null or duplicated. Other columns are ignored, and empty input
    yields an empty result.
    """
    host = lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1))
    keyed_pages = pages.select(
        col("page_id").cast("long"),
        "url",
        col("html").cast("binary").alias("text"),
        xxhash64(host).alias("host"),
        F.hash("page_id", "url").alias("page"),
    )
    counts = keyed_pages.groupBy("host").agg(
        floor(F.count("*") / cohort_size).alias("cohorts")
    )
    cohorts = (
        lookup(
            keyed_pages,
            materialize(counts.filter("cohorts > 1")),
            "host",
            row_id="page",
        )
        .selectExpr(
            "page_id",
            "url",
            "text",
            "host",
            "coalesce(pmod(page, cohorts), 0) AS cohort",
        )
        .repartition("host", "cohort")
        .sortWithinPartitions("host", "cohort", "page_id", "url", "text")
    )
    extract = partial(_extract_cohorts, 4 * cohort_size)
    extracted = map_batches(cohorts, extract, "page_id long, url string, text string")
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _extract_cohorts(max_pages: int, batches: Batches) -> Iterator[Columns]:
    rows = (row for block in iter_text_blocks(batches) for row in block.to_pylist())
    for _, cohort in groupby(rows, lambda row: (row["host"], row["cohort"])):
        for chunk in batched(cohort, max_pages):
            pages = [
                parse_page((row["text"] or b"").decode(errors="replace"))
                for row in chunk
            ]
            yield {
                "page_id": [row["page_id"] for row in chunk],
                "url": [row["url"] for row in chunk],
                "text": extract_articles(pages),
            }


def match_trees(left: Node, right: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Return the weight and node pairs of the best top-down matching that preserves sibling order.

    Nodes match if their tags are equal, and count double if their labels are also equal.
    """
    if left.tag != right.tag:
        return 0, []
    total = 1 + (left.label == right.label)
    pairs = [(left, right)]
    child_chunks = (batched(node.children, MATCHED_CHILDREN) for node in (left, right))
    for left_chunk, right_chunk in zip(*child_chunks):
        row = [(0, [])] * (len(right_chunk) + 1)
        for left_child in left_chunk:
            prev_row, row = row, [(0, [])]
            for column, right_child in enumerate(right_chunk):
                weight, matched = match_trees(left_child, right_child)
                candidate = (
                    prev_row[column][0] + weight,
                    prev_row[column][1] + matched,
                )
                row.append(
                    max(prev_row[column + 1], row[column], candidate, key=itemgetter(0))
                )
        total += row[-1][0]
        pairs += row[-1][1]
    return total, pairs


def align_pages(pages: Sequence[Page]) -> NodeAlignment:
    """Map each page node to a template node, extending the template with any unmatched nodes."""
    template, alignment = Node("body"), {}
    for page in pages:
        alignment.update(match_trees(page.nodes[0], template)[1])
        for node in page.nodes:
            siblings, position = alignment[node].children, 0
            for child in node.children:
                if child not in alignment:
                    alignment[child] = Node(child.tag, child.label)
                    siblings.insert(position, alignment[child])
                position = siblings.index(alignment[child], position) + 1
    return alignment


def extract_articles(pages: Sequence[Page]) -> list[str]:
    """Induce a wrapper from pages of one host and use it to extract each page's article text."""
    alignment = align_pages(pages)

    def slot_key(block: Block) -> tuple:
        return alignment[block.node], block.tag, block.label

    doc_freq = Counter(
        slot_text
        for page in pages
        for slot_text in {(slot_key(b), b.text) for b in page.blocks}
    )
    weights = [
        [max(1 / doc_freq[slot_key(b), b.text], REPEATED_WEIGHT) for b in p.blocks]
        for p in pages
    ]
    regions = _find_article_nodes(pages, weights, alignment)
    articles = [
        _get_region_blocks(page, region) for page, region in zip(pages, regions)
    ]

    # Count duplicates of an article once, or all of its text would look like boilerplate.
    articles_by_region = defaultdict(set)
    articles_by_text = defaultdict(set)
    total_chars, link_chars = Counter(), Counter()
    for region, blocks in zip(regions, articles):
        article_key = _article_key(
            blocks, region, [doc_freq[slot_key(b), b.text] for b in blocks]
        )
        for block in blocks:
            articles_by_region[alignment[region]].add(article_key)
            articles_by_text[slot_key(block), block.text].add(article_key)
            total_chars[slot_key(block)] += len(block.text)
            link_chars[slot_key(block)] += block.linked

    def is_boilerplate(block: Block, region: Node) -> bool:
        is_plain = block.tag == "h1" or (block.tag == "p" and not block.label)
        in_body = is_plain and block.node is region
        cutoff = MIN_SUPPORT_IN_BODY if in_body else MIN_SUPPORT
        cutoff = max(
            cutoff, TEMPLATE_TEXT_THRESHOLD * len(articles_by_region[alignment[region]])
        )
        link_heavy = (
            link_chars[slot_key(block)]
            > MAX_LINK_DENSITY * total_chars[slot_key(block)]
        )
        is_menu = link_heavy and not in_body and block.tag not in HEADING_TAGS
        return is_menu or len(articles_by_text[slot_key(block), block.text]) >= cutoff

    return [
        "\n\n".join(block.text for block in blocks if not is_boilerplate(block, region))
        for region, blocks in zip(regions, articles)
    ]


def _find_article_nodes(
    pages: Sequence[Page], weights: Sequence[Sequence[float]], alignment: NodeAlignment
) -> list[Node]:
    """Pick each page's article node by the mean variable, non-link text at its template node."""
    totals, counts = Counter(), Counter()
    for page, block_weights in zip(pages, weights):
        scores = Counter()
        for block, weight in zip(page.blocks, block_weights):
            scores[block.node] += weight * (len(block.text) - block.linked)
        title_nodes = {block.node for block in page.blocks if block.tag == "h1"}
        for node in reversed(page.nodes):
            scores[node.parent] += PARENT_WEIGHT * scores[node]
            boost = TITLE_WEIGHT ** (node in title_nodes) * ARTICLE_WEIGHT ** (
                node.tag == "article"
            )
            totals[alignment[node]] += boost * scores[node]
            counts[alignment[node]] += 1
    means = {
        template_node: totals[template_node] / n for template_node, n in counts.items()
    }
    return [
        _expand_to_article(max(page.nodes, key=lambda n: means[alignment[n]]))
        for page in pages
    ]


def _expand_to_article(node: Node) -> Node:
    """Expand a section, list or blockquote node to its enclosing article."""
    for ancestor in node.lineage():
        if ancestor.tag == "article":
            return ancestor
    while node.parent:
        repeats = sum(
            (n.tag, n.label) == (node.tag, node.label) for n in node.parent.children
        )
        is_section = (
            repeats > 1
            and not node.holds_title
            and (node.label or node.tag == "section")
        )
        if not is_section and node.tag not in ("ul", "ol", "dl", "blockquote"):
            break
        node = node.parent
    return node


def _get_region_blocks(page: Page, region: Node) -> list[Block]:
    """Return the blocks under ``region``, prepending the nearest earlier title if it has none."""
    subtree = {region}
    for node in page.nodes:
        if node.parent in subtree:
            subtree.add(node)
    blocks = [block for block in page.blocks if block.node in subtree]
    if not blocks or any(block.tag == "h1" for block in blocks):
        return blocks
    preceding = page.blocks[: page.blocks.index(blocks[0])]
    return [block for block in preceding if block.tag == "h1"][-1:] + blocks


def _article_key(
    blocks: Sequence[Block], region: Node, doc_freqs: Sequence[int]
) -> str:
    """Return an article's deduplication key: its own title, or else its rarest, longest block."""
    sort_keys = (
        (
            not (block.tag == "h1" and region in block.node.lineage()),
            count,
            -len(block.text),
            i,
        )
        for i, (block, count) in enumerate(zip(blocks, doc_freqs))
    )
    return blocks[min(sort_keys)[-1]].text if blocks else ""
