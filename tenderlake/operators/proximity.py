"""Grid-based single-linkage clustering of points without pairwise comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    floor,
    inline,
    lit,
    struct,
    when,
)

from tenderlake.operators.components import with_component
from tenderlake.operators.joins import skew_join

_NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (1, 1), (1, -1))


def _grid_cell_id(
    cell_size: int, offset_x: Column | int = 0, offset_y: Column | int = 0
) -> Column:
    return concat_ws(
        ":",
        floor(col("x") / cell_size) + offset_x,
        floor(col("y") / cell_size) + offset_y,
    )


def _find_connected_cells(points: DataFrame, max_distance: int) -> DataFrame:
    """Return pairs of adjacent cells where a point in one is within ``max_distance`` of a point in the other.

    Each point is replicated to the near side of four cell borders and the far side of four. The axes are oriented
    towards the far cell and near points are shifted by ``max_distance``. Two cells are then connected if a far point
    does not exceed a near point on either axis, which a running minimum along one axis detects.
    """
    border_sides = [
        struct(lit(dx).alias("dx"), lit(dy).alias("dy"), lit(far).alias("far"))
        for dx, dy in _NEIGHBOUR_OFFSETS
        for far in (0, 1)
    ]
    dx = col("dx")
    dy = col("dy")
    far = col("far")
    near = 1 - far
    border_points = points.select("x", "y", inline(array(*border_sides))).select(
        _grid_cell_id(max_distance + 1, -far * dx, -far * dy).alias("near_cell"),
        _grid_cell_id(max_distance + 1, near * dx, near * dy).alias("far_cell"),
        (col("x") * dx + near * max_distance).alias("along"),
        (col("y") * dy + near * max_distance).alias("across"),
        "far",
    )
    border_window = Window.partitionBy("near_cell", "far_cell").orderBy("along")
    running_min = F.min(when(far == 1, col("across"))).over(border_window)
    connected = border_points.withColumn("closest", running_min).filter(
        (far == 0) & (col("closest") <= col("across"))
    )
    return connected.select("near_cell", "far_cell").distinct()


def with_cluster(points: DataFrame, max_distance: int, cluster_col: str) -> DataFrame:
    """Add a cluster id shared by points linked by steps of at most ``max_distance`` in both integer ``x`` and ``y``.

    Grid cells are sized so that all points in a cell are neighbours. The graph is therefore built on cells, with at
    most four outgoing edges each regardless of point density. ``points`` is read more than once.
    """
    points_with_cell = points.withColumn("cell", _grid_cell_id(max_distance + 1))
    cell_clusters = with_component(
        points_with_cell.select("cell").distinct(),
        "cell",
        _find_connected_cells(points, max_distance),
        cluster_col,
    )
    return skew_join(points_with_cell, cell_clusters, "cell").drop("cell")
