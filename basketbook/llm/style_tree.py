"""Main-text extraction using site style trees (Yi, Liu and Li, 2003).

A host's pages are merged into one tree, where each node represents the same layout element across
pages. A node is important if its presentation and content vary between pages, both measured by
entropy. Importance is weighted by a markup-based prior, since rotating ads and user comments also
vary, and a host may have only one page. Low-importance branches are pruned from each page.

The merge is a series of aggregations by node, so a host's pages are never collected in one task,
and only hashes and counts are shuffled. Pages with the same layout share one mask of nodes to
keep; Spark broadcasts the masks if they are small enough and uses a shuffle join otherwise.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from basketbook.functions.columns import coalesce_zero, unique_column_name
from basketbook.llm.expressions import bind, coalesce_empty
from basketbook.llm.page_outline import OUTLINE_SCHEMA, parse_outline
from basketbook.llm.words import make_text_udf
from basketbook.operators.joins import lookup
from basketbook.sources.workspace import materialize

# Weight of content in a node's importance; the remainder goes to presentation.
_CONTENT_SHARE = 0.9


def extract_main_text(pages: DataFrame, min_importance: float = 0.5) -> DataFrame:
    """Replace `html` with `text`, the page's main content blocks in order, one per line.

    A node is dropped if its importance is below `min_importance` times that of the page's main
    node, or if an ancestor branch is below that threshold and does not contain the main node.
    Character references are decoded, and whitespace within a block is collapsed to one space.

    Null or empty HTML yields an empty string. Pages whose `url` has no host are treated as one
    site. Duplicate pages count once, so a repeated article is not mistaken for boilerplate.
    """
    page_features = materialize(_extract_page_features(pages))
    layouts = materialize(_explode_layout_nodes(page_features))
    masks = materialize(
        _flag_content_nodes(
            layouts, _build_style_tree(page_features, layouts), min_importance
        )
    )

    outline_col, layout_col, mask_col = (
        unique_column_name(pages, name) for name in ("own", "layout", "kept")
    )
    parsed = pages.withColumn(outline_col, _parse_html("html")).drop("html")
    parsed = parsed.withColumn(
        layout_col, _layout_hash(_extract_host(), F.col(outline_col)["nodes"])
    )
    blocks = F.filter(
        F.col(outline_col)["blocks"],
        lambda block: F.get(F.col(mask_col), block["node"]),
    )
    return (
        lookup(parsed, masks.toDF(layout_col, mask_col), layout_col)
        .withColumn("text", F.array_join(blocks["text"], "\n"))
        .drop(outline_col, layout_col, mask_col)
    )


def _parse_html(html_col: str) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(OUTLINE_SCHEMA))

    def parse_outlines(pages: pa.Array) -> pa.Array:
        return pa.array([parse_outline(page) for page in pages.to_pylist()], arrow_type)

    return make_text_udf(parse_outlines, OUTLINE_SCHEMA)(html_col)


def _extract_host() -> Column:
    return F.lower(
        F.regexp_extract(
            coalesce_empty("url"), r"^(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)", 1
        )
    )


def _layout_hash(host: Column, nodes: Column) -> Column:
    return F.xxhash64(host, nodes["path"])


def _extract_page_features(pages: DataFrame) -> DataFrame:
    """Return the hashed `layout`, `nodes` and content `features` of each distinct page."""

    def hash_node(node: Column) -> Column:
        return F.struct(
            F.xxhash64("host", node["path"]).alias("node"),
            F.xxhash64(node["style"]).alias("style"),
            node["above"].alias("above"),
        )

    def extract_feature(block: Column) -> Column:
        # Strip digits, because dates and counters vary within boilerplate.
        return F.struct(
            F.get("nodes", block["node"])["node"].alias("node"),
            F.xxhash64(F.regexp_replace(block["text"], "[0-9]+", "")).alias("feature"),
            F.octet_length(block["text"]).alias("size"),
            block["prior"].alias("prior"),
        )

    likely_content = F.filter("page.blocks", lambda block: block["prior"] >= 0.5)
    return (
        pages.select(_extract_host().alias("host"), _parse_html("html").alias("page"))
        .withColumn("nodes", F.transform("page.nodes", hash_node))
        .select(
            _layout_hash(F.col("host"), F.col("page.nodes")).alias("layout"),
            F.xxhash64(likely_content["text"]).alias("content"),
            "nodes",
            F.array_distinct(F.transform("page.blocks", extract_feature)).alias(
                "features"
            ),
        )
        .groupBy("layout", "content")
        .agg(F.min(F.struct("nodes", "features")).alias("page"))
        .select("layout", "page.*")
    )


def _explode_layout_nodes(page_features: DataFrame) -> DataFrame:
    """Return one row per layout node, with its index (`place`) and its path from the root.

    The path is given both as indices (`places`) and as node hashes (`line`).
    """

    def with_path(node: Column, index: Column) -> Column:
        path_indices = F.array_append(node["above"], index)
        path_nodes = F.transform(path_indices, lambda i: F.get("nodes", i)["node"])
        return F.struct(
            node["node"].alias("node"),
            index.alias("place"),
            path_indices.alias("places"),
            path_nodes.alias("line"),
        )

    layouts = page_features.select("layout", "nodes").dropDuplicates(["layout"])
    return layouts.select("layout", F.inline(F.transform("nodes", with_path)))


def _build_style_tree(page_features: DataFrame, layouts: DataFrame) -> DataFrame:
    """Compute each node's `importance`, `branch` importance and mean text `size` per page."""
    count, num_pages = F.col("count"), F.col("pages")
    styles = page_features.select(F.inline("nodes")).groupBy("node", "style").count()
    presentation = styles.groupBy("node").agg(
        F.sum(count).alias("pages"), F.sum(count * F.log(count)).alias("same_styles")
    )
    features = (
        page_features.select(F.inline("features"))
        .groupBy("node", "feature")
        .agg(
            F.count("*").alias("count"),
            F.sum("size").alias("size"),
            F.sum(F.col("size") * F.col("prior")).alias("likely"),
        )
    )
    content = features.groupBy("node").agg(
        F.sum("size").alias("size"),
        (F.sum("likely") / F.sum("size")).alias("prior"),
        (F.sum(F.col("size") * F.log(count)) / F.sum("size")).alias("feature_entropy"),
    )
    # Entropies use log base (page count + 1) to smooth estimates for nodes seen on few pages.
    style_entropy = (F.log(num_pages) - F.col("same_styles") / num_pages) / F.log1p(
        num_pages
    )
    novelty = 1 - F.least(F.col("feature_entropy"), F.log(num_pages)) / F.log1p(
        num_pages
    )
    importance = F.col("prior") * (
        _CONTENT_SHARE * novelty + (1 - _CONTENT_SHARE) * style_entropy
    )
    paths = layouts.select("node", "line").dropDuplicates(["node"])
    nodes = materialize(
        presentation.join(paths, "node")
        .join(content, "node", "left")
        .select("node", "line", num_pages, "size", importance.alias("importance"))
        .fillna(0)
    )
    branch_importance = F.try_divide(
        F.sum(F.col("size") * F.col("importance")), F.sum("size")
    )
    branches = (
        nodes.select(F.explode("line").alias("node"), "size", "importance")
        .groupBy("node")
        .agg(coalesce_zero(branch_importance).alias("branch"))
    )
    return nodes.join(branches, "node").select(
        "node", "importance", "branch", (F.col("size") / num_pages).alias("size")
    )


def _flag_content_nodes(
    layouts: DataFrame, tree: DataFrame, min_importance: float
) -> DataFrame:
    """Return a boolean mask (`kept`) of the content nodes in each `layout`, in node order."""
    weight = (F.col("size") * F.col("importance")).alias("weight")
    scored_layouts = (
        lookup(layouts, tree, "node")
        .groupBy("layout")
        .agg(
            F.collect_list(F.struct("place", "places", "importance", "branch")).alias(
                "nodes"
            ),
            F.max(F.struct(weight, "importance", "places")).alias("main"),
        )
    )
    threshold = F.col("main.importance") * min_importance

    def build_mask(nodes: Column) -> Column:
        def is_content_branch(index: Column) -> Column:
            return F.array_contains("main.places", index) | (
                F.get(nodes, index)["branch"] >= threshold
            )

        def is_content_node(node: Column) -> Column:
            is_important = (node["importance"] > 0) & (node["importance"] >= threshold)
            return is_important & F.forall(node["places"], is_content_branch)

        return F.transform(nodes, is_content_node)

    return scored_layouts.select(
        "layout", bind(F.sort_array("nodes"), build_mask).alias("kept")
    )
