"""Main-text extraction from web pages using wrapper induction.

1. Spark counts each text by host, layout and tag path across the deduplicated pages. Texts that
   appear at the same position on most pages of a layout form its template. So do texts that appear
   in the same container (``box``) on most of the host's pages that have it, regardless of layout.
2. A layout's skeleton is its most common outline. Every page is aligned to it with simple tree
   matching, and Spark sums the amount of variable text per node.
3. The resulting wrapper is applied to every page: the article is the slot that holds most of the
   layout's variable prose. Menus and ads can vary too, so slots that are marked up as such, or
   that are mostly links, do not count as prose.

Pages are never grouped by host. Wrappers are joined to them instead, so Spark broadcasts the
wrappers when their measured size allows it and otherwise splits the pages of a skewed layout.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from stocktrace.llm.core.batches import Columns, map_partitions
from stocktrace.llm.core.documents import keep_first_per_key
from stocktrace.llm.core.dom import Node, parse_html
from stocktrace.llm.core.steps import steps_on
from stocktrace.llm.wrappers import (
    MIN_TEMPLATE_SHARE,
    PageStructure,
    Skeleton,
    NodeUsage,
    extract_article_text,
)
from stocktrace.operators.core.joins import join
from stocktrace.sources.scratch import ScratchTable, materialize

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_WRAPPER_CACHE_SIZE = 256
_LAYOUT_KEY = ("host", "layout")

# If a host has other pages, two matching pages may just be two versions of the same article.
_MIN_RECURRING_PAGES = 3


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url``, article ``text`` and text length ``n_chars``.

    Character references are decoded, and block boundaries and whitespace collapse to single
    spaces. The template and article location are inferred from all pages with the same host and
    layout, counting duplicates once. A page whose layout does not recur is aligned to the host's
    most common layout.

    A null or empty page, or one without an article, yields an empty text. Pages are parsed in full
    regardless of length or malformed markup. A page is extracted without a wrapper if its URL is
    null or has no host, or if all pages of its host have the same content. Each row is processed
    separately, regardless of its id. Empty input returns no rows.
    """
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    with_host = pages.select(
        "page_id", "url", host.alias("host"), col("html").cast("binary")
    )
    with steps_on(pages):
        wrappers = _induce_wrappers(
            with_host.select("host", "html").dropna()
        ).outlive_scope()
    with_layout = map_partitions(
        with_host, _add_layouts, f"{with_host.schema.toDDL()}, layout long"
    )
    texts = map_partitions(
        join(with_layout, wrappers.rows, _LAYOUT_KEY, "left").drop(*_LAYOUT_KEY),
        _extract_page_texts,
        f"page_id {with_host.schema['page_id'].dataType.simpleString()}, url string, text string",
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def _induce_wrappers(pages: DataFrame) -> ScratchTable:
    """Infer each layout's ``template``, ``skeleton`` and node ``usage``, serialized as JSON."""
    page_features = map_partitions(
        pages,
        _describe_pages,
        "host string, layout long, content long, outline string, boxes array<long>,"
        " texts array<struct<place: long, box: long, node: int, chars: long>>",
    )
    structures = materialize(
        keep_first_per_key(page_features, ("host", "content"), "content").drop(
            "content"
        )
    )
    layouts = materialize(_summarize_layouts(structures))
    skeletons = materialize(
        layouts.select(*_LAYOUT_KEY, "model", "skeleton")
        .join(_build_templates(structures, layouts), list(_LAYOUT_KEY), "left")
        .fillna({"template": "[]"})
    )
    node_counts = map_partitions(
        join(structures.drop("boxes"), skeletons, _LAYOUT_KEY),
        _count_nodes,
        "host string, model long, node long, pages long, chars long",
    )
    node_stats = sort_array(collect_list(array("node", "pages", "chars")))
    usage = (
        node_counts.groupBy("host", "model", "node")
        .agg(F.sum("pages").alias("pages"), F.sum("chars").alias("chars"))
        .groupBy("host", "model")
        .agg(to_json(node_stats).alias("usage"), (F.max("chars") > 0).alias("varies"))
    )
    wrappers = join(skeletons, usage.filter("varies"), ("host", "model"))
    return ScratchTable(wrappers.drop("model", "varies"))


def _summarize_layouts(structures: DataFrame) -> DataFrame:
    """Return each layout's page counts and the ``model`` layout whose ``skeleton`` it uses."""
    layouts = (
        structures.groupBy(*_LAYOUT_KEY, "outline")
        .count()
        .groupBy(*_LAYOUT_KEY)
        .agg(
            F.sum("count").alias("layout_pages"),
            F.max(struct("count", "outline"))["outline"].alias("outline"),
        )
        .withColumn("own", struct("layout_pages", "layout", "outline"))
    )
    hosts = layouts.groupBy("host").agg(
        F.sum("layout_pages").alias("host_pages"), F.max("own").alias("commonest")
    )
    is_recurring = col("layout_pages") >= _MIN_RECURRING_PAGES
    model = when(is_recurring, col("own")).otherwise(col("commonest"))
    return join(layouts, hosts, "host").select(
        *_LAYOUT_KEY,
        "layout_pages",
        "host_pages",
        model["layout"].alias("model"),
        model["outline"].alias("skeleton"),
    )


def _build_templates(structures: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build each layout's ``template``, if any: the position and share of each constant text."""
    container_key = ("host", "box")
    position_key = ("host", "box", "place")
    positions = array_distinct(
        transform("texts", lambda text: text.dropFields("node", "chars"))
    )
    counts_by_layout = materialize(
        structures.select(*_LAYOUT_KEY, inline(positions))
        .groupBy(*position_key, "layout")
        .agg(count("*").alias("in_layout"))
    )
    repeated_texts = materialize(
        counts_by_layout.groupBy(*position_key)
        .agg(F.sum("in_layout").alias("in_box"))
        .filter("in_box > 1")
    )
    container_counts = (
        structures.select("host", explode(array_distinct("boxes")).alias("box"))
        .groupBy(*container_key)
        .agg(count("*").alias("box_pages"))
    )
    min_pages = least("host_pages", lit(_MIN_RECURRING_PAGES))
    shares = (
        when(col(count_col) >= min_pages, col(count_col) / (col(total_col) + 1))
        for count_col, total_col in (
            ("in_layout", "layout_pages"),
            ("in_box", "box_pages"),
        )
    )
    return (
        join(
            join(
                counts_by_layout,
                join(repeated_texts, container_counts, container_key),
                position_key,
            ),
            layouts,
            _LAYOUT_KEY,
        )
        .withColumn("share", greatest(*shares))
        .filter(col("share") >= MIN_TEMPLATE_SHARE)
        .groupBy(*_LAYOUT_KEY)
        .agg(
            to_json(sort_array(collect_list(struct("place", "share")))).alias(
                "template"
            )
        )
    )


def _parse_pages(pages: pa.Array) -> Iterator[Node]:
    return (
        parse_html((page.as_py() or b"").decode(errors="replace")) for page in pages
    )


def _make_cached_loader(factory: Callable[[list], object]) -> Callable[[str], object]:
    return lru_cache(_WRAPPER_CACHE_SIZE)(
        lambda serialized: factory(json.loads(serialized))
    )


def _describe_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def to_row(structure: PageStructure) -> tuple:
        texts = list(structure.texts.values())
        return (
            structure.layout,
            structure.content(),
            json.dumps(structure.outline),
            structure.boxes,
            texts,
        )

    for batch in filter(len, batches):
        rows = (to_row(PageStructure(page)) for page in _parse_pages(batch["html"]))
        yield [batch["host"], *map(list, zip(*rows))]


def _add_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        yield [
            *batch.columns,
            [PageStructure(page).layout for page in _parse_pages(batch["html"])],
        ]


def _count_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    load_skeleton = _make_cached_loader(Skeleton)
    load_shares = _make_cached_loader(_index_shares_by_position)
    for batch in filter(len, batches):
        page_counts, char_counts = Counter(), Counter()
        for page in (row.as_py() for row in batch.to_struct_array()):
            page_skeleton = load_skeleton(page["outline"])
            template = load_shares(page["template"])
            variable_chars = Counter()
            for text in page["texts"]:
                if text["place"] not in template:
                    variable_chars[text["node"]] += text["chars"]
            subtree_chars = page_skeleton.totals(variable_chars)
            for page_node, model_node in (
                load_skeleton(page["skeleton"]).align(page_skeleton).items()
            ):
                page_counts[page["host"], page["model"], model_node] += 1
                char_counts[page["host"], page["model"], model_node] += subtree_chars[
                    page_node
                ]
        yield [
            *map(list, zip(*page_counts)),
            list(page_counts.values()),
            list(char_counts.values()),
        ]


def _index_shares_by_position(texts: list[dict]) -> dict[int, float]:
    return {text["place"]: text["share"] for text in texts}


def _compute_node_usage(counts: list[list[int]]) -> dict[int, NodeUsage]:
    total_pages = counts[0][1]
    return {
        node: NodeUsage(pages / (total_pages + 1), chars / pages)
        for node, pages, chars in counts
    }


def _extract_page_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    load_skeleton = _make_cached_loader(Skeleton)
    load_usage = _make_cached_loader(_compute_node_usage)
    load_shares = _make_cached_loader(_index_shares_by_position)

    def extract_text(
        page: Node, skeleton: pa.Scalar, counts: pa.Scalar, template: pa.Scalar
    ) -> str:
        if not skeleton.is_valid:
            return extract_article_text(page, {})
        structure = PageStructure(page)
        model_usage = load_usage(counts.as_py())
        shares = load_shares(template.as_py())
        usage = {
            node: NodeUsage(shares[text.place], 0)
            for node, text in structure.texts.items()
            if text.place in shares
        }
        for page_node, model_node in (
            load_skeleton(skeleton.as_py()).align(Skeleton(structure.outline)).items()
        ):
            # Repeated siblings share one aggregate, so only their content can distinguish them.
            if len(structure.members[page_node]) == 1:
                usage[structure.members[page_node][0]] = model_usage[model_node]
        return extract_article_text(page, usage)

    for batch in batches:
        wrappers = batch["skeleton"], batch["usage"], batch["template"]
        yield [
            batch["page_id"],
            batch["url"],
            list(map(extract_text, _parse_pages(batch["html"]), *wrappers)),
        ]
