"""Extract the main text of web pages using per-site style trees.

The pages of a host are merged into one tree of layout elements and text blocks. Nodes are scored by
entropy, so those whose style and text repeat across pages get low importance (Yi, Liu and Li,
"Eliminating noisy information in web pages for data mining", 2003). The node weights are then
joined to each page, and ``page_pruning`` uses them to remove boilerplate branches.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from groundshift.llm.batches import slice_batches, sanitize_text
from groundshift.llm.html_outline import Element, Outline, parse_outline
from groundshift.llm.page_pruning import (
    NOISE_THRESHOLD,
    NodeWeights,
    weighted_char_counts,
    main_text,
)
from groundshift.workspace import checkpoint_to_parquet

# Minimum number of pages an element must appear on to be included in its site's style tree.
MIN_PAGES = 3

# Trees up to this size are joined whole to every page. Otherwise, a page gets only its own nodes.
_SHARED_NODES = 1000

# The more styles an element has, the more style entropy is weighted relative to subtree content.
_ATTENUATION = 0.9

_NODE_COLUMNS = ["host", "node", "parent", "depth"]
_WEIGHT_COLUMNS = [
    "importance",
    "branch_importance",
    "variety",
    "information",
    "branch_idle",
]
_FEATURE_COUNTS_SCHEMA = pa.schema(
    [("host", pa.string())]
    + [(name, pa.int64()) for name in ("node", "parent", "depth", "feature")]
    + [("is_style", pa.bool_())]
    + [(name, pa.int64()) for name in ("pages", "chars", "credited", "first_page")]
)


def _with_host(pages: DataFrame) -> DataFrame:
    host_pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
    return pages.select(
        "page_id",
        "url",
        sanitize_text("html").alias("html"),
        F.regexp_extract(F.lower(sanitize_text("url")), host_pattern, 1).alias("host"),
    )


def _extract_features(
    outline: Outline,
) -> Iterator[tuple[Element, str, bool, int, int]]:
    """Yield a feature for each distinct text block and for each element's style.

    Style features carry the raw and weighted character counts of the element's branch.
    """
    branch_chars = Counter()
    weighted_chars = Counter(weighted_char_counts(outline))
    for element, text in dict.fromkeys(outline.blocks):
        branch_chars[element] += len(text)
        yield element, text, False, len(text), 0
    for element in reversed(outline.elements):
        branch_chars[element.parent] += branch_chars[element]
        weighted_chars[element.parent] += weighted_chars[element]
        yield element, " ".join(element.style), True, branch_chars[element], int(
            weighted_chars[element]
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        totals, html_pages = {}, batch["html"].to_pylist()
        digests = (xxh64_intdigest(page.encode()) >> 1 for page in html_pages)
        for digest, host, page in sorted(
            zip(digests, batch["host"].to_pylist(), html_pages)
        ):
            for element, value, is_style, size, weighted_size in _extract_features(
                parse_outline(page)
            ):
                feature = xxh64_intdigest(value.encode()) >> 1
                parent = element.parent or element
                key = host, element.key, parent.key, element.depth, feature, is_style
                n_pages, chars, weighted_chars, first_page = totals.get(
                    key, (0, 0, 0, digest)
                )
                totals[key] = (
                    n_pages + 1,
                    chars + size,
                    weighted_chars + weighted_size,
                    first_page,
                )
        columns = [*zip(*totals), *zip(*totals.values())]
        yield pa.record_batch(
            [list(column) for column in columns], schema=_FEATURE_COUNTS_SCHEMA
        )


def _aggregate_elements(pages: DataFrame) -> DataFrame:
    """Aggregate the sums needed to compute each style tree element's style and text entropy.

    ``first_page`` is the minimum hash of the pages that contain the element.
    """
    feature_schema = """host string, node long, parent long, depth long, feature long,
        is_style boolean, pages long, chars long, credited long, first_page long"""
    first_page = F.min("first_page").alias("first_page")
    char_sums = (F.sum(name).alias(name) for name in ("chars", "credited"))
    return checkpoint_to_parquet(
        pages.filter("host != ''")
        .select("host", "html")
        .mapInArrow(_count_features, feature_schema)
        .groupBy(*_NODE_COLUMNS, "is_style", "feature")
        .agg(F.sum("pages").alias("seen"), *char_sums, first_page)
        .groupBy(*_NODE_COLUMNS)
        .agg(
            F.expr("sum(if(is_style, seen, 0)) AS pages"),
            F.expr("count_if(is_style) AS styles"),
            F.expr("sum(if(is_style, seen * ln(seen), 0)) AS style_repetition"),
            F.expr("sum(if(is_style, chars, 0)) AS branch_chars"),
            F.expr("sum(credited) AS credited"),
            F.expr("sum(if(is_style, 0, chars * ln(seen))) AS text_repetition"),
            first_page,
        )
        .filter(F.col("pages") >= MIN_PAGES)
    )


def _compute_ready_weights(elements: pa.Table) -> pa.Table:
    """Score a group of elements bottom-up, combining their entropies with their children's scores.

    An element that is still ``waiting`` for a child in another group gets null weights.
    """
    elements = elements.sort_by([("depth", "descending"), ("node", "ascending")])
    child_noise = defaultdict(float)
    child_max_importance = defaultdict(float)
    scored_children = Counter()
    rows = []
    for element in elements.to_pylist():
        node = element["node"]
        n_pages = element["pages"]
        chars = element["branch_chars"]
        if scored_children[node] < element["waiting"]:
            rows.append([None] * len(_WEIGHT_COLUMNS))
            continue
        # A block that appears on n of m pages has a base-m entropy of log n / log m.
        repeated_chars = element["text_repetition"] / math.log(n_pages)
        noise_chars = element["idle_below"] + child_noise[node] + repeated_chars
        content_ratio = 1 - noise_chars / chars if chars else 0.0
        style_entropy = 1 - element["style_repetition"] / (n_pages * math.log(n_pages))
        weight = _ATTENUATION ** element["styles"]
        variety = (1 - weight) * style_entropy
        information = content_ratio * element["credited"] / n_pages
        importance = max(variety + weight * content_ratio, 0.0)
        branch_importance = max(
            importance, element["peak_below"], child_max_importance[node]
        )
        branch_noise = (1 - max(importance, content_ratio)) * chars
        child_noise[element["parent"]] += branch_noise
        child_max_importance[element["parent"]] = max(
            child_max_importance[element["parent"]], branch_importance
        )
        scored_children[element["parent"]] += 1
        rows.append(
            (
                importance,
                branch_importance,
                variety,
                max(information, 0.0),
                branch_noise,
            )
        )
    for name, values in zip(_WEIGHT_COLUMNS, zip(*rows)):
        elements = elements.append_column(name, pa.array(values, pa.float64()))
    return elements


def _aggregate_by_parent(elements: DataFrame, *agg_exprs: str) -> DataFrame:
    children = elements.filter("depth > 0").groupBy("host", "parent")
    return children.agg(*map(F.expr, agg_exprs)).withColumnRenamed("parent", "node")


def _propagate_to_parents(scored: DataFrame, pending: DataFrame) -> DataFrame:
    """Update the ``pending`` elements with aggregates from their newly ``scored`` children."""
    agg_exprs = (
        "count(*) AS children",
        "sum(branch_idle) AS idle",
        "max(branch_importance) AS peak",
    )
    updates = {
        "waiting": F.expr("waiting - coalesce(children, 0)"),
        "idle_below": F.expr("idle_below + coalesce(idle, 0)"),
        "peak_below": F.greatest("peak_below", "peak"),
    }
    joined = pending.join(
        _aggregate_by_parent(scored, *agg_exprs), ["host", "node"], "left"
    )
    return joined.withColumns(updates).select(pending.columns)


def build_style_trees(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` and element (``node``) found on at least three of its pages.

    ``importance``, from 0 to 1, combines the ``variety`` of the element's styles with the fraction
    of its text that is not repeated. ``branch_importance`` is the maximum importance of the element
    and its descendants. ``information`` is the number of characters per page, excluding repeated
    text, links and suspected boilerplate.

    Elements are scored in groups keyed by ``first_page``, so no group is larger than one page. On
    a path from leaf to root, ``first_page`` changes about log(pages) times regardless of tree
    depth. Each change requires one more pass.
    """
    elements = _aggregate_elements(_with_host(pages))
    pending = elements.join(
        _aggregate_by_parent(elements, "count(*) AS waiting"), ["host", "node"], "left"
    )
    pending = pending.fillna({"waiting": 0}).selectExpr(
        "*", "0D AS idle_below", "0D AS peak_below"
    )
    columns = pending.dtypes + [(name, "double") for name in _WEIGHT_COLUMNS]
    schema = ", ".join(map(" ".join, columns))
    trees = []
    while True:
        result = checkpoint_to_parquet(
            pending.groupBy("host", "first_page").applyInArrow(
                _compute_ready_weights, schema
            )
        )
        scored = result.filter("importance IS NOT NULL")
        pending = result.filter("importance IS NULL")
        trees.append(
            scored.select(*_NODE_COLUMNS, "pages", "importance", *NodeWeights._fields)
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, trees)
        pending = _propagate_to_parents(scored, pending.drop(*_WEIGHT_COLUMNS))


def _with_tree_nodes(pages: DataFrame, trees: DataFrame) -> DataFrame:
    """Add a ``tree`` array covering the page's scored nodes, bounded regardless of host size."""
    tree_agg = F.collect_list(F.struct("node", *NodeWeights._fields)).alias("tree")
    node_counts = trees.groupBy("host").count()
    large_hosts = checkpoint_to_parquet(
        node_counts.filter(F.col("count") > _SHARED_NODES).select("host")
    )
    by_host = checkpoint_to_parquet(
        trees.join(large_hosts, "host", "left_anti").groupBy("host").agg(tree_agg)
    )
    pages_with_tree = pages.join(by_host, "host", "left")
    if large_hosts.isEmpty():
        return pages_with_tree

    @F.arrow_udf("array<long>")
    def extract_node_keys(html: pa.Array) -> pa.Array:
        nodes = [
            [element.key for element in parse_outline(p.as_py()).elements] for p in html
        ]
        return pa.array(nodes, pa.list_(pa.int64()))

    layout_keys = ["host", "layout"]
    large_host_pages = pages.join(large_hosts, "host", "left_semi").withColumn(
        "nodes", extract_node_keys("html")
    )
    large_host_pages = large_host_pages.withColumn("layout", F.xxhash64("nodes"))
    layout_nodes = large_host_pages.select(
        *layout_keys, F.explode_outer("nodes").alias("node")
    ).distinct()
    by_layout = checkpoint_to_parquet(
        layout_nodes.join(trees, ["host", "node"]).groupBy(*layout_keys).agg(tree_agg)
    )
    large_host_pages = large_host_pages.join(by_layout, layout_keys, "left").select(
        pages_with_tree.columns
    )
    return pages_with_tree.join(large_hosts, "host", "left_anti").unionByName(
        large_host_pages
    )


def extract_main_text(
    pages: DataFrame,
    trees: DataFrame | None = None,
    noise_threshold: float = NOISE_THRESHOLD,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each full ``html``, one block per line.

    ``trees`` may be the output of ``build_style_trees`` on other pages from the same sites; by
    default it is built from ``pages``. Text inside an article is kept even if other pages repeat it.

    Null or empty HTML and boilerplate-only pages produce empty text. Pages with no host, or whose
    host has fewer than three pages, are pruned based on markup alone. Each input row produces one
    output row, including duplicates and rows with a null id, and empty input returns no rows.
    Other columns are ignored.
    """
    trees = build_style_trees(pages) if trees is None else trees

    def extract_page_text(page: pa.Scalar, tree_nodes: pa.ListScalar) -> str:
        nodes, *weights = (column.to_pylist() for column in tree_nodes.values.flatten())
        return main_text(
            page.as_py(), dict(zip(nodes, map(NodeWeights, *weights))), noise_threshold
        )

    @F.arrow_udf("string")
    def extract(html: pa.Array, tree: pa.Array) -> pa.Array:
        return pa.array(map(extract_page_text, html, tree), pa.string())

    pages_with_tree = _with_tree_nodes(_with_host(pages), trees)
    tree = F.coalesce("tree", F.array())
    return pages_with_tree.select("page_id", "url", extract("html", tree).alias("text"))
