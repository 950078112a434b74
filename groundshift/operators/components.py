"""Connected components of a graph given as an edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundshift.shipping import register_pickle_by_value
from groundshift.workspace import checkpoint, checkpoint_to_parquet

register_pickle_by_value(__name__)

# Graphs with at most this many edges (about 16 MB) are solved in a single task.
LINKS_PER_TASK = 1_000_000


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets at indices ``a`` and ``b``, labelling each set with its lowest index."""
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _solve_components_locally(links: pa.Table) -> pa.Table:
    endpoints = np.stack([links["a"].to_numpy(), links["b"].to_numpy()])
    nodes, (a, b) = np.unique(endpoints, return_inverse=True)
    return pa.table(
        {"node": nodes, "component": nodes[merge_labels(np.arange(len(nodes)), a, b)]}
    )


def relabel(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component ID, leaving unmatched nodes unchanged.

    If ``components_df`` is materialized, this is a plain join whose skew Spark handles at runtime.
    """
    lookup_df = components_df.selectExpr(f"node AS {column}", "component AS _component")
    joined_df = df.join(lookup_df, column, "left")
    return joined_df.withColumn(column, F.coalesce("_component", column)).select(
        *df.columns
    )


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to a ``component``, identified by a member node.

    While the graph is too large for one task, each node is contracted into its first neighbour in
    a random order that changes every iteration. This shrinks even a long chain by a constant factor
    per iteration (Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local
    contractions", 2018).
    """
    contractions = []
    links = checkpoint(links.select("a", "b"))
    while links.count() > links_per_task:
        contraction_df = checkpoint_to_parquet(
            links.selectExpr("array(a, b) AS ends", "explode(array(a, b)) AS node")
            .selectExpr("node", "explode(ends) AS near")
            .groupBy("node")
            .agg(
                F.expr(
                    f"min_by(near, xxhash64(near, {len(contractions)})) AS component"
                )
            )
        )
        contractions.append(contraction_df)
        links = checkpoint_to_parquet(
            relabel(relabel(links, "a", contraction_df), "b", contraction_df)
            .filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
    local_components_df = links.groupBy(F.lit(True)).applyInArrow(
        _solve_components_locally, "node bigint, component bigint"
    )
    components_df = checkpoint(local_components_df)
    for contraction_df in reversed(contractions):
        components_df = checkpoint_to_parquet(
            relabel(contraction_df, "component", components_df)
        )
    return components_df
