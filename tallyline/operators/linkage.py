"""Exact single-linkage clustering on the sphere, without enumerating all pairs of nearby points."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tallyline.functions.geo import SPHERE_RADIUS, chord_length, to_cartesian
from tallyline.functions.values import literal_array
from tallyline.model import POINT
from tallyline.operators.graph import connected_components
from tallyline.operators.ordering import first_rows
from tallyline.operators.reshape import union_inputs
from tallyline.operators.skew import join_lookup
from tallyline.session import materialize

_AXES = ("x", "y", "z")
_ROOT_COLUMNS = ["a_root", "b_root"]
# A power of two, so that subcubes tile their parent exactly in floating point.
_SUBDIVISION_FACTOR = 4


def cluster_by_distance(
    points: DataFrame, max_distance: float, sample_size: int = 16
) -> DataFrame:
    """Add a ``cluster`` label shared by points connected through hops of at most ``max_distance``.

    ``points`` must have a valid ``latitude`` and ``longitude``; distances are in metres.

    Space is partitioned into cubes small enough that all points in a cube are linked, so only
    pairs of nearby cubes need checking. Sampling ``sample_size`` points per cube usually confirms
    a link, and comparing bounding boxes usually rules one out. Unresolved pairs are subdivided
    until they are resolved, at the latest when the samples include every point. The clusters are
    the connected components of the linked cubes.
    """
    if max_distance <= 0:
        raise ValueError(f"max_distance must be positive, not {max_distance}")
    max_chord = chord_length(max_distance)
    cube_size = 0.999 * max_chord / math.sqrt(3)
    positions = (
        points.select(*POINT).distinct().select(to_cartesian().alias("position"))
    )
    edges = _find_cube_edges(materialize(positions), cube_size, max_chord, sample_size)
    labels = connected_components(edges).toDF("_cube", "cluster")
    with_cube = points.withColumn("_cube", _cube_id(_cube(to_cartesian(), cube_size)))
    labelled = join_lookup(with_cube, labels, ["_cube"], "left")
    return labelled.withColumn("cluster", coalesce("cluster", "_cube")).drop("_cube")


def _find_cube_edges(
    positions: DataFrame, cube_size: float, max_chord: float, sample_size: int
) -> DataFrame:
    """Return the ids of all pairs of linked cubes."""
    pairs = _find_candidate_pairs(
        _summarize_cubes(positions, cube_size, sample_size), cube_size, max_chord
    )
    edge_dfs = []
    while True:
        evaluated = materialize(_evaluate_pairs(pairs, max_chord))
        edge_dfs.append(evaluated.filter("linked").select(*_ROOT_COLUMNS))
        unresolved = evaluated.filter("NOT linked")
        if unresolved.isEmpty():
            return union_inputs(edge_dfs)
        unresolved = unresolved.join(edge_dfs[-1], _ROOT_COLUMNS, "left_anti")
        cubes = unresolved.select(
            explode(array("a_cube", "b_cube")).alias("parent")
        ).distinct()
        with_parent = positions.select(
            "position", _cube(col("position"), cube_size).alias("parent")
        )
        positions = materialize(
            join_lookup(with_parent, cubes, ["parent"], "left_semi")
        )
        cube_size /= _SUBDIVISION_FACTOR
        pairs = _subdivide_pairs(
            unresolved, _summarize_cubes(positions, cube_size, sample_size)
        )


def _summarize_cubes(
    positions: DataFrame, cube_size: float, sample_size: int
) -> DataFrame:
    """Return a bounding box and sample of each cube's points, and whether the sample has all."""
    with_cube = positions.select(
        "position", _cube(col("position"), cube_size).alias("cube")
    )
    boxes = with_cube.groupBy("cube").agg(
        struct(*[F.min(f"position.{axis}").alias(axis) for axis in _AXES]).alias("low"),
        struct(*[F.max(f"position.{axis}").alias(axis) for axis in _AXES]).alias(
            "high"
        ),
        (count("*") <= sample_size).alias("complete"),
    )
    with_hash = with_cube.withColumn("lot", xxhash64("position"))
    grouped_samples = first_rows(
        with_hash, ["cube"], ["lot"], sample_size, "place"
    ).groupBy("cube")
    samples = grouped_samples.agg(collect_list("position").alias("witnesses"))
    return materialize(boxes.join(samples, "cube"))


def _find_candidate_pairs(
    cubes: DataFrame, cube_size: float, max_chord: float
) -> DataFrame:
    """Return unique cube pairs that may be within ``max_chord`` (at most two cells apart)."""
    forward_offsets = [
        offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
    ]
    offsets = literal_array(forward_offsets, "array<int>")
    neighbour_coords = [
        expr(f"a.cube.{axis} + step[{i}] AS {axis}") for i, axis in enumerate(_AXES)
    ]
    probes = cubes.select(struct("*").alias("a"), explode(offsets).alias("step"))

    def get_cube_point(fraction: float) -> dict[str, Column]:
        return {axis: (col("cube")[axis] + fraction) * cube_size for axis in _AXES}

    # Most neighbouring cubes are off the surface or too far away; prune them before the shuffle.
    radius = sqrt(sum(coord * coord for coord in get_cube_point(0.5).values()))
    bounds = {"low": get_cube_point(-0.001), "high": get_cube_point(1.001)}
    is_candidate = (
        F.abs(radius - SPHERE_RADIUS) <= cube_size
    ) & _boxes_within_distance(col("a"), bounds, max_chord)
    return (
        probes.select("a", struct(*neighbour_coords).alias("cube"))
        .filter(is_candidate)
        .join(cubes.select("cube", struct("*").alias("b")), "cube")
        .select(
            "a",
            "b",
            *[_cube_id(col(f"{side}.cube")).alias(f"{side}_root") for side in "ab"],
        )
    )


def _subdivide_pairs(pairs: DataFrame, subcubes: DataFrame) -> DataFrame:
    """Replace each pair of cubes with the pairs of their non-empty subcubes."""
    parent = struct(
        *[floor(col("cube")[axis] / _SUBDIVISION_FACTOR).alias(axis) for axis in _AXES]
    )
    for side in "ab":
        children = subcubes.select(
            parent.alias(f"{side}_cube"), struct("*").alias(side)
        )
        pairs = pairs.join(children, f"{side}_cube")
    return pairs.select("a", "b", *_ROOT_COLUMNS)


def _evaluate_pairs(pairs: DataFrame, max_chord: float) -> DataFrame:
    """Keep pairs whose samples confirm a link (``linked`` is true) and unresolved pairs (false)."""
    a, b = col("a"), col("b")
    is_linked = exists(
        a["witnesses"],
        lambda p: exists(
            b["witnesses"],
            lambda q: _is_within_distance(
                [p[axis] - q[axis] for axis in _AXES], max_chord
            ),
        ),
    )
    status = when(is_linked, True).when(~(a["complete"] & b["complete"]), False)
    cube_columns = [a["cube"].alias("a_cube"), b["cube"].alias("b_cube")]
    nearby_pairs = pairs.filter(_boxes_within_distance(a, b, max_chord))
    return nearby_pairs.select(
        *_ROOT_COLUMNS, *cube_columns, status.alias("linked")
    ).dropna(subset="linked")


def _boxes_within_distance(a: Column, b: Column | dict, max_chord: float) -> Column:
    gaps = [
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0.0)
        )
        for axis in _AXES
    ]
    return _is_within_distance(gaps, max_chord)


def _is_within_distance(offsets: list[Column], max_chord: float) -> Column:
    return sum(offset * offset for offset in offsets) <= max_chord * max_chord


def _cube(position: Column, cube_size: float) -> Column:
    return struct(*[floor(position[axis] / cube_size).alias(axis) for axis in _AXES])


def _cube_id(cube: Column) -> Column:
    return concat_ws(":", *[cube[axis] for axis in _AXES])
