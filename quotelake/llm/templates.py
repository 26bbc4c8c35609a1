"""Extract the main text of web pages by removing boilerplate shared across a host's pages.

The first pass hashes every subtree of every page, and Spark counts the pages per host that contain
each hash. The second pass removes the recurring subtrees. Only hashes are counted and shuffled.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.frames import Workspace, lookup_join, pack_columns, salted_join
from quotelake.llm.markup import Node, hash_text, parse
from quotelake.llm.urls import extract_host
from quotelake.operators.ranking import top_per_key

_PAGE_BATCH_SIZE = 256
_SECTION_TAGS = ("html", "body", "div", "section", "td")


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum number (`pages`) and fraction (`share`) of a host's pages for a subtree to count as recurring."""

    pages: int
    share: float

    def is_met(self) -> Column:
        return (F.col("count") >= self.pages) & (
            F.col("count") >= self.share * F.col("pages")
        )


# Sites rotate menus and adverts, so a low threshold is enough outside the article. Articles quote each
# other, so inside one, a subtree only counts as template if it appears on nearly every page.
AROUND_ARTICLE = RecurrenceThreshold(pages=3, share=0.01)
WITHIN_ARTICLE = RecurrenceThreshold(pages=8, share=0.9)


def find_site_templates(
    pages: DataFrame,
    around: RecurrenceThreshold = AROUND_ARTICLE,
    within: RecurrenceThreshold = WITHIN_ARTICLE,
) -> DataFrame:
    """Return, per `host`, the subtree hashes that count as template `around` and `within` an article.

    Pages are deduplicated by article, so a copied article isn't mistaken for template. Regardless of
    a host's page count, each list is bounded by its mean subtrees per page divided by the threshold's `share`.
    """

    @F.arrow_udf("article long, subtrees array<long>")
    def fingerprint_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct(
            {"article": pa.int64(), "subtrees": pa.list_(pa.int64())}
        )
        for batch in batches:
            for start in range(0, len(batch), _PAGE_BATCH_SIZE):
                yield pa.array(
                    map(
                        _fingerprint_page,
                        batch[start : start + _PAGE_BATCH_SIZE].to_pylist(),
                    ),
                    result_type,
                )

    spark = pages.sparkSession
    with_host = pages.select(
        extract_host(F.col("url")).alias("host"), _valid_utf8_html()
    ).filter("host != ''")
    fingerprints = with_host.select(
        "host", F.inline(F.array(fingerprint_pages("html")))
    ).filter("size(subtrees) > 0")
    with Workspace(spark, "subtrees") as workspace:
        distinct_pages = workspace.keep(
            top_per_key(fingerprints, ["host", "article"], [F.xxhash64("subtrees")], 1)
        )
        subtrees = distinct_pages.select("host", F.explode("subtrees").alias("subtree"))
        subtree_counts = subtrees.groupBy("host", "subtree").count()
        subtree_counts = workspace.keep(
            subtree_counts.filter(F.col("count") >= min(around.pages, within.pages))
        )
        page_counts = distinct_pages.groupBy("host").agg(F.count("*").alias("pages"))
        recurring = salted_join(
            subtree_counts, page_counts, ["host"], "subtree"
        ).filter(around.is_met() | within.is_met())
        templates = recurring.groupBy("host").agg(
            F.collect_list(F.when(around.is_met(), F.col("subtree"))).alias("around"),
            F.collect_list(F.when(within.is_met(), F.col("subtree"))).alias("within"),
        )
        return Workspace(spark, "templates").keep(templates)


def extract_text(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Add the main `text` of each page's full `html`, minus its host's template (see `find_site_templates`).

    Frequency counts can't detect reader comments, or the menus of a host with only a page or two, so
    elements marked up as boilerplate and content outside a tagged article are removed too. The blocks
    removed by the two steps are counted in `n_template_blocks` and `n_marked_blocks`.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are separated by a blank line. Null or empty HTML produces empty text. A page whose `url` is null or
    has no host has no template. Duplicate rows are preserved.
    """

    @F.arrow_udf("text string, n_template_blocks int, n_marked_blocks int")
    def extract_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        result_type = pa.struct(
            {
                "text": pa.string(),
                "n_template_blocks": pa.int32(),
                "n_marked_blocks": pa.int32(),
            }
        )
        for columns in batches:
            for start in range(0, len(columns[0]), _PAGE_BATCH_SIZE):
                slices = (
                    column[start : start + _PAGE_BATCH_SIZE].to_numpy(False)
                    for column in columns
                )
                yield pa.array(map(_extract_page_text, *slices), result_type)

    output_cols = ["text", "n_template_blocks", "n_marked_blocks"]
    with_host = pages.select(
        pack_columns(pages, *output_cols),
        "url",
        extract_host(F.col("url")).alias("host"),
        _valid_utf8_html(),
    )
    templates = find_site_templates(pages) if templates is None else templates
    with_templates = lookup_join(
        with_host, templates, ["host"], F.struct("url", "html"), "left"
    )
    return with_templates.select(
        "row", F.inline(F.array(extract_batches("html", "around", "within")))
    ).select("row.*", *output_cols)


def _valid_utf8_html() -> Column:
    return F.make_valid_utf8(F.coalesce("html", F.lit(""))).alias("html")


def _fingerprint_page(html: str) -> tuple[int, list[int]]:
    nodes = parse(html)
    return hash_text(_extract_main_text(nodes, (), ())[0]), sorted(
        {node.digest for node in nodes}
    )


def _extract_page_text(
    html: str, around: np.ndarray | None, within: np.ndarray | None
) -> tuple[str, int, int]:
    if around is None:
        return _extract_main_text(parse(html), (), ())
    return _extract_main_text(parse(html), set(around.tolist()), set(within.tolist()))


def _find_article_nodes(nodes: list[Node]) -> tuple[list[Node], bool]:
    """Return the article's container elements, and whether they were found by tag rather than prose length."""
    boilerplate_nodes = set()
    for node in nodes:
        if node.is_furniture or node.parent in boilerplate_nodes:
            boilerplate_nodes.add(node)
    for tag in ("article", "main"):
        candidates = [
            node for node in nodes if node.tag == tag and not node.is_furniture
        ]
        content_nodes = [node for node in candidates if node not in boilerplate_nodes]
        # A boilerplate element enclosing the only article is a page-level wrapper or an unclosed tag.
        if selected := content_nodes or [node for node in candidates if node.has_title]:
            return selected, True
    sections = [
        node
        for node in nodes
        if node.tag in _SECTION_TAGS
        and node not in boilerplate_nodes
        and len(node.parts) > 1
    ]
    return [node for node in sections if 3 * node.prose >= 2 * nodes[0].prose][
        -1:
    ] or nodes[:1], False


def _extract_main_text(
    nodes: list[Node], around: Collection[int], within: Collection[int]
) -> tuple[str, int, int]:
    article_roots, has_article_tag = _find_article_nodes(nodes)
    ancestors = {node for root in article_roots for node in root.lineage()}
    article_nodes = set(article_roots)
    template_nodes = set()
    boilerplate_nodes = set()
    text_blocks, n_template, n_marked = [], 0, 0
    for node in nodes:
        if node.parent in article_nodes:
            article_nodes.add(node)
        template_hashes = (
            within if node in article_nodes or node in ancestors else around
        )
        if node.parent in template_nodes or node.digest in template_hashes:
            template_nodes.add(node)
        is_article_title = (
            node.has_title
            and node in article_nodes
            and has_article_tag
            and not text_blocks
        )
        if node.parent in boilerplate_nodes or (
            node.is_furniture and node not in ancestors and not is_article_title
        ):
            boilerplate_nodes.add(node)
        if not node.text:
            continue
        is_mostly_links = 2 * node.prose < len(node.text)
        if node in template_nodes:
            n_template += 1
        elif node in boilerplate_nodes or (
            node not in article_nodes and (has_article_tag or is_mostly_links)
        ):
            n_marked += 1
        else:
            text_blocks.append(node.text)
    return "\n\n".join(text_blocks), n_template, n_marked
