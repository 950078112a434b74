"""Grouping of sites whose bounding boxes intersect, directly or transitively.

Intersecting pairs are never fully materialized, as their number is quadratic for overlapping sites.
Instead, space is recursively partitioned until each grid cell holds few boxes. Each cell links its
boxes to local representatives (hubs), and hubs that share a site are then merged across cells.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundshift.functions import outline
from groundshift.functions.sql import aggregate, append, literal, to_select_exprs
from groundshift.operators.components import connected_components, merge_labels, relabel
from groundshift.operators.outlines import COORDINATES, drop_empty_geometry
from groundshift.operators.zones import BOUND_COLUMNS
from groundshift.shipping import register_pickle_by_value
from groundshift.workspace import checkpoint, checkpoint_to_parquet

register_pickle_by_value(__name__)

BOXES_PER_CELL = 4096
MAX_CUTS_PER_AXIS = 1024

# Cells still over capacity at this depth are processed as is, which is slower but still correct.
MAX_DIVISIONS = 40

# Overlap between neighbouring cells, in degrees. Exceeds the rounding error at cell boundaries.
_OVERLAP = literal(1e-12)

_AXES = ("lon", "lat")
_TOUCHES_HUB = " AND ".join(
    f"min_{a} <= hub.max_{a} AND max_{a} >= hub.min_{a}" for a in _AXES
)
_INSIDE_HUB = " AND ".join(
    f"min_{a} >= hub.min_{a} AND max_{a} <= hub.max_{a}" for a in _AXES
)


def site_boxes(sites: DataFrame) -> DataFrame:
    """Return the bounding box of each site with non-empty geometry and valid lon/lat vertices."""
    valid_df = drop_empty_geometry(sites).filter(outline.in_degree_range(COORDINATES))
    vertices_df = append(valid_df, {"_points": outline.vertices(COORDINATES)})
    return vertices_df.selectExpr(
        "site_id", *to_select_exprs(outline.bounds("_points"))
    )


def _find_overfull_cells(
    cell_boxes_df: DataFrame, capacity: int, depth: int
) -> DataFrame:
    """Find the cells over capacity and choose a hub and a subdivision grid for each.

    The hub alternates by depth between the largest box, which prunes the boxes it contains, and a
    random box, which is likely to belong to a large set of duplicates. Grid cells are kept at least
    twice the mean box size so that few boxes span multiple cells.
    """
    area = "(max_lon - min_lon) * (max_lat - min_lat)"
    hub_priority = f"xxhash64(site_id, {depth})" if depth % 2 else area
    aggs = {
        "boxes": "count(*)",
        "hub": f"max_by(struct(site_id, {', '.join(BOUND_COLUMNS)}), {hub_priority})",
    }
    target_splits = f"least(ceil(4 * sqrt(boxes / {capacity})), {MAX_CUTS_PER_AXIS})"
    axis_splits = {}
    for axis in _AXES:
        aggs[f"from_{axis}"] = f"min(min_{axis})"
        aggs[f"span_{axis}"] = f"max(max_{axis}) - min(min_{axis}) + {_OVERLAP}"
        aggs[f"mean_{axis}"] = f"avg(max_{axis} - min_{axis}) + {_OVERLAP}"
        axis_splits[axis] = (
            f"floor(least({target_splits}, span_{axis} / mean_{axis} / 2))"
        )
    min_splits = f"if(greatest({', '.join(axis_splits.values())}) < 2, 2, 1)"
    step_exprs = {
        f"step_{a}": f"span_{a} / greatest({axis_splits[a]}, {min_splits})"
        for a in _AXES
    }
    return append(
        aggregate(cell_boxes_df, ["cell"], aggs).filter(f"boxes > {capacity}"),
        step_exprs,
    )


def _attach_root_cell(
    cell_boxes_df: DataFrame, overfull_cells_df: DataFrame
) -> DataFrame:
    """Add the root cell's columns via a scalar subquery to avoid a skewed, single-key join."""
    root_cell = overfull_cells_df.drop("cell").select(F.struct("*")).scalar()
    return cell_boxes_df.withColumn("_plane", root_cell).select(
        *cell_boxes_df.columns, "_plane.*"
    )


def _subdivide_cells(df: DataFrame) -> DataFrame:
    """Explode each box into one row per subcell it intersects, clipped to that subcell."""
    clipped_exprs = {"site_id": "site_id", "cell": "xxhash64(cell, at_lon, at_lat)"}
    for axis in _AXES:
        first_idx, last_idx = (
            f"floor(({bound}_{axis} - from_{axis}) / step_{axis})"
            for bound in ("min", "max")
        )
        df = df.selectExpr(
            "*", f"explode(sequence({first_idx}, {last_idx})) AS at_{axis}"
        )
        cell_min = f"from_{axis} + at_{axis} * step_{axis}"
        clipped_exprs[f"min_{axis}"] = f"greatest(min_{axis}, {cell_min} - {_OVERLAP})"
        clipped_exprs[f"max_{axis}"] = (
            f"least(max_{axis}, {cell_min} + step_{axis} + {_OVERLAP})"
        )
    return df.selectExpr(*to_select_exprs(clipped_exprs))


def _tie_within_cell(cell: pa.Table) -> pa.Table:
    """Link each box in a cell to the hub of its connected component, omitting isolated boxes.

    Uses a west-to-east sweep line, processing boxes in batches.
    """
    cell = cell.sort_by("min_lon")
    site_ids, west, south, east, north = (
        cell[c].to_numpy() for c in ("site_id", *BOUND_COLUMNS)
    )
    labels = np.arange(len(site_ids))
    candidate_counts = np.searchsorted(west, east, "right") - labels - 1
    for batch in np.array_split(np.arange(len(site_ids)), len(site_ids) // 256 + 1):
        a = np.repeat(batch, candidate_counts[batch])
        b = a + 1 + np.arange(len(a)) - np.searchsorted(a, a)
        intersects = (south[a] <= north[b]) & (south[b] <= north[a])
        labels = merge_labels(labels, a[intersects], b[intersects])
    is_linked = np.bincount(labels)[labels] > 1
    return pa.table(
        {"site_id": site_ids[is_linked], "hub": site_ids[labels[is_linked]]}
    )


def _build_hub_links(boxes: DataFrame, capacity: int) -> DataFrame:
    """Build (``site_id``, ``hub``) edges with the same connectivity as the adjacency graph."""
    cell_boxes_df = checkpoint(append(boxes, {"cell": "0L"}))
    leaf_dfs, link_dfs = [], []
    for depth in range(MAX_DIVISIONS):
        overfull_cells_df = checkpoint_to_parquet(
            _find_overfull_cells(cell_boxes_df, capacity, depth)
        )
        if overfull_cells_df.isEmpty():
            break
        if depth:
            leaf_dfs.append(cell_boxes_df.join(overfull_cells_df, "cell", "left_anti"))
        to_split_df = (
            cell_boxes_df.join(overfull_cells_df, "cell")
            if depth
            else _attach_root_cell(cell_boxes_df, overfull_cells_df)
        )
        link_dfs.append(
            to_split_df.filter(_TOUCHES_HUB).selectExpr("site_id", "hub.site_id AS hub")
        )
        # Prune boxes inside the hub: their neighbours also intersect the hub, so are already linked.
        cell_boxes_df = checkpoint_to_parquet(
            _subdivide_cells(to_split_df.filter(f"NOT ({_INSIDE_HUB})"))
        )
    grouped_by_cell = reduce(DataFrame.unionByName, leaf_dfs, cell_boxes_df).groupBy(
        "cell"
    )
    local_links_df = grouped_by_cell.applyInArrow(
        _tie_within_cell, "site_id bigint, hub bigint"
    )
    return reduce(DataFrame.unionByName, link_dfs, local_links_df)


def adjacent_groups(
    boxes: DataFrame, boxes_per_cell: int = BOXES_PER_CELL
) -> DataFrame:
    """Return the group ID (its smallest site ID) and group size for each row of ``site_boxes``."""
    links_df = checkpoint(_build_hub_links(boxes, boxes_per_cell))
    primary_hubs_df = aggregate(links_df, ["site_id"], {"home": "min(hub)"})
    hub_edges_df = (
        links_df.join(primary_hubs_df, "site_id")
        .filter("hub != home")
        .selectExpr("hub AS a", "home AS b")
    )
    members_df = checkpoint(
        relabel(primary_hubs_df, "home", connected_components(hub_edges_df.distinct()))
    )
    aggs = {"group_id": "min(site_id)", "group_size": "count(*)"}
    groups_df = checkpoint_to_parquet(aggregate(members_df, ["home"], aggs))
    return boxes.join(members_df.join(groups_df, "home"), "site_id", "left").selectExpr(
        "site_id",
        "coalesce(group_id, site_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
