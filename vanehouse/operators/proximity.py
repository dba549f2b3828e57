"""Find groups of locations within a given distance without enumerating all location pairs.

Locations are converted to 3D Cartesian points, avoiding edge cases at the poles and the date line.
Space is divided into cubic grid *cells* small enough that any two points in a cell are within the
distance threshold. It then remains to check whether two neighbouring cells contain at least one
pair of points within the threshold.
"""

import itertools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    cos,
    exists,
    explode,
    expr,
    floor,
    greatest,
    lit,
    radians,
    row_number,
    shiftright,
    sin,
    size,
    struct,
    xxhash64,
)

from vanehouse.operators.rows import union_all
from vanehouse.schemas import DOUBLE
from vanehouse.session import checkpoint_dataframe, written

EARTH_RADIUS_KM = 6371.0
MAX_POINTS_PER_BOX = 32

# Distances are in units of cell side length; the threshold just exceeds the cell diagonal.
_DISTANCE_THRESHOLD = math.sqrt(3) * (1 + 1e-9)
_AXES = ("x", "y", "z")


def with_cell(df: DataFrame, distance_km: float) -> DataFrame:
    """Add the Cartesian ``point`` and grid ``cell`` for each ``latitude`` and ``longitude``.

    Euclidean distance increases with great-circle distance, so comparing it with the chord length
    of ``distance_km`` gives the same result.
    """
    radius = _DISTANCE_THRESHOLD / (2 * math.sin(distance_km / EARTH_RADIUS_KM / 2))
    lat, lon = (radians(col(name).cast(DOUBLE)) for name in ("latitude", "longitude"))
    point = struct(
        (radius * cos(lat) * cos(lon)).alias("x"),
        (radius * cos(lat) * sin(lon)).alias("y"),
        (radius * sin(lat)).alias("z"),
    )
    return df.withColumn("point", point).withColumn(
        "cell", _point_to_box(col("point"), depth=0)
    )


def find_neighbouring_cells(
    df: DataFrame, within: str, max_points: int = MAX_POINTS_PER_BOX
) -> DataFrame:
    """Return ``cell``, ``other_cell`` pairs containing nearby points that share a ``within`` value.

    A small sample from each cell usually resolves a pair. If it does not and either cell exceeds
    ``max_points``, both are split into eight boxes, and the check is repeated on box pairs that are
    still in range. The result is exact, and no task compares more than a few points at a time.
    """
    points = df.select(within, "point").distinct()
    boxes = _sample_boxes(points, within, 0, max_points)
    offsets = [
        offset
        for offset in itertools.product(range(-2, 3), repeat=3)
        if offset > (0, 0, 0)
    ]
    candidates = boxes.select(
        within, "box", _explode_offsets(offsets).alias("step")
    ).select(within, "box", _offset_box("box", scale=1).alias("other_box"))

    matches = []
    pair_keys = [within, "cell", "other_cell"]
    for depth in itertools.count():
        cells = {
            "cell": _box_to_cell("box", depth),
            "other_cell": _box_to_cell("other_box", depth),
        }
        compared = checkpoint_dataframe(
            _compare_box_pairs(candidates, boxes, within, max_points).withColumns(cells)
        )
        matches.append(compared.where("near").select(*pair_keys))
        if compared.where("not near").isEmpty():
            return union_all(matches)
        unresolved = written(
            compared.where("not near").join(matches[-1], pair_keys, "left_anti")
        )
        candidates = _find_nearby_child_pairs(unresolved, within, depth + 1)
        boxes = _sample_boxes(points, within, depth + 1, max_points)


def _sample_boxes(
    points: DataFrame, within: str, depth: int, max_points: int
) -> DataFrame:
    """Sample up to ``max_points + 1`` points per non-empty box; the extra one signals overflow."""
    box_window = Window.partitionBy(within, "box").orderBy(xxhash64("point"), "point")
    return checkpoint_dataframe(
        points.withColumn("box", _point_to_box(col("point"), depth))
        .withColumn("place", row_number().over(box_window))
        .where(col("place") <= max_points + 1)
        .groupBy(within, "box")
        .agg(collect_list("point").alias("points"))
    )


def _compare_box_pairs(
    pairs: DataFrame, boxes: DataFrame, within: str, max_points: int
) -> DataFrame:
    """Return box pairs that are ``near`` or have too many points to rule out from a sample."""
    other_boxes = boxes.withColumnsRenamed(
        {"box": "other_box", "points": "other_points"}
    )

    def is_near(left: Column, right: Column) -> Column:
        return (
            sum((left[axis] - right[axis]) ** 2 for axis in _AXES)
            <= _DISTANCE_THRESHOLD**2
        )

    has_near_pair = exists(
        "points", lambda a: exists("other_points", lambda b: is_near(a, b))
    )
    exceeds_limit = greatest(size("points"), size("other_points")) > max_points
    return (
        pairs.join(other_boxes, [within, "other_box"])
        .join(boxes, [within, "box"])
        .withColumn("near", has_near_pair)
        .where(exceeds_limit | col("near"))
        .select(within, "box", "other_box", "near")
    )


def _find_nearby_child_pairs(pairs: DataFrame, within: str, depth: int) -> DataFrame:
    """Return child box pairs at ``depth`` whose minimum distance is within the threshold."""
    octants = list(itertools.product((0, 1), repeat=3))
    for box in ("box", "other_box"):
        pairs = pairs.withColumn("step", _explode_offsets(octants)).withColumn(
            box, _offset_box(box, scale=2)
        )
    gaps = [
        greatest(F.abs(col("box")[a] - col("other_box")[a]) - 1, lit(0)) for a in _AXES
    ]
    is_in_range = sum(gap**2 for gap in gaps) <= (_DISTANCE_THRESHOLD * 2**depth) ** 2
    return pairs.where(is_in_range).select(within, "box", "other_box")


def _point_to_box(point: Column, depth: int) -> Column:
    return _build_xyz_struct(lambda axis: floor(point[axis] * 2.0**depth))


def _box_to_cell(box: str, depth: int) -> Column:
    return _build_xyz_struct(lambda axis: shiftright(f"{box}.{axis}", depth))


def _offset_box(box: str, scale: int) -> Column:
    return _build_xyz_struct(lambda axis: expr(f"{scale} * {box}.{axis} + step.{axis}"))


def _build_xyz_struct(coordinate_fn: Callable[[str], Column]) -> Column:
    return struct(*(coordinate_fn(axis).alias(axis) for axis in _AXES))


def _explode_offsets(offsets: list[tuple[int, int, int]]) -> Column:
    structs = ", ".join(
        f"named_struct('x', {x}, 'y', {y}, 'z', {z})" for x, y, z in offsets
    )
    return explode(expr(f"array({structs})"))
