"""Near-duplicate embeddings: exact all-pairs cosine similarity search by dual-tree traversal.

Identical vectors are first deduplicated into one weighted point. Spark then builds the top levels
of each label's tree: a cell too large for one task is split around centers sampled from it, and
cell pairs are pruned if their bounding balls are too far apart. Each remaining cell becomes a cover
tree, and each remaining cell pair is traversed by a task; see :mod:`auditloom.llm.cover_tree`.

No task holds more than two cells. As with any exact method, the cost grows with the intrinsic
dimension of the vectors: on high-dimensional noise, the bounds prune very little.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from auditloom.llm import cover_tree
from auditloom.llm.cover_tree import CoverTree
from auditloom.llm.frames import KeyedRows, Workspace, let, union
from auditloom.operators.graphs import connected_components
from auditloom.operators.joins import skew_join, spread

# Maximum vectors per cover tree. Task memory is a small multiple of the square of this value.
CELL_VECTORS = 1500
_MAX_BRANCHES = 32


def group_near_vectors(embeddings: DataFrame, min_cosine: float) -> DataFrame:
    """Add ``n_links``, ``component_id`` and a ``kept`` flag marking one row per component.

    Two rows are linked if they have the same ``label`` and the cosine similarity of their
    ``embedding`` values, in double precision, is at least ``min_cosine``. A component's id is its
    lowest ``vec_id``.

    A row has no links if its label is null, or if its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different lengths are never linked. Each row is a separate
    vector, so duplicate rows link to each other. Null ids sort last. Existing columns with an
    output column's name are overwritten, and empty input returns an empty DataFrame.
    """
    rows = KeyedRows(embeddings, "vec_id", "embedding")
    with rows.workspace() as workspace:
        points, row_to_point = _deduplicate_vectors(rows, workspace)
        summarize = partial(_summarize_links, min_cosine=min_cosine)
        links = _build_tree_pairs(points, min_cosine, workspace)
        links = workspace.table(
            links.mapInArrow(summarize, "source long, target long, linked long")
        )
        link_counts = links.groupBy(col("source").alias("node")).agg(
            F.sum("linked").alias("linked")
        )
        point_stats = link_counts.join(
            connected_components(links, workspace), "node", "left"
        )
        row_stats = skew_join(
            row_to_point, point_stats.withColumnRenamed("node", "point"), ["point"]
        )
        representative = coalesce("component", "point", "row").alias("keeper")
        n_links = coalesce(col("linked") - 1, lit(0)).alias("n_links")
        all_rows = rows.select().join(row_stats, "row", "left")
        groups = rows.keep(all_rows.select("row", n_links, representative))

    component_ids = rows.select("vec_id").toDF("keeper", "component_id")
    is_kept = (col("row") == col("keeper")).alias("kept")
    assignments = skew_join(groups, component_ids, ["keeper"]).select(
        "row", "n_links", "component_id", is_kept
    )
    return rows.attach(assignments, "inner")


def find_similar_pairs(embeddings: DataFrame, min_cosine: float) -> DataFrame:
    """Return the links of :func:`group_near_vectors` as ``vec_id``, ``other_id`` and ``is_copy``.

    ``other_id`` is the later row of each pair. Rows with identical vectors are represented by the
    first one, and each duplicate has a single link to it, flagged ``is_copy``. All links between
    distinct vectors are returned.
    """
    rows = KeyedRows(embeddings, "vec_id", "embedding")
    with rows.workspace() as workspace:
        points, row_to_point = _deduplicate_vectors(rows, workspace)
        list_links = partial(_list_links, min_cosine=min_cosine)
        links = _build_tree_pairs(points, min_cosine, workspace).mapInArrow(
            list_links, "point long, row long"
        )
        row_to_point = row_to_point.filter(col("row") != col("point")).withColumn(
            "is_copy", lit(True)
        )
        pairs = rows.keep(
            row_to_point.unionByName(links.withColumn("is_copy", lit(False)))
        )
    for join_key, id_column in (("point", "vec_id"), ("row", "other_id")):
        pairs = skew_join(
            pairs, rows.select("vec_id").toDF(join_key, id_column), [join_key]
        )
    return pairs.select("vec_id", "other_id", "is_copy")


def _deduplicate_vectors(
    rows: KeyedRows, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct unit vectors per label and a map of each valid ``row`` to its ``point``."""
    # The generator blocks filter pushdown, which would make Spark normalize each vector again.
    unit_vector = explode(array(_unit_vector(col("embedding").cast("array<double>"))))
    valid_rows = rows.select("label", unit_vector.alias("vector")).dropna()
    points = valid_rows.groupBy("label", "vector")
    points = workspace.table(
        points.agg(F.min("row").alias("point"), count("*").alias("weight"))
    )
    return points, skew_join(valid_rows, points, ["label", "vector"]).select(
        "row", "point"
    )


def _unit_vector(vector: Column) -> Column:
    """L2-normalize a vector, or return null if it cannot be normalized.

    Scaling by the largest magnitude first avoids overflow and underflow when squaring.
    """

    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor, lambda scale: transform(values, lambda value: value / scale + 0.0)
        )

    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    max_abs = greatest(array_max(vector), -array_min(vector))
    normalized = let(
        divide(vector, max_abs), lambda scaled: divide(scaled, _l2_norm(scaled))
    )
    return when(is_finite & (max_abs > 0), normalized)


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def _euclidean_distance(left: Column | str, right: Column | str) -> Column:
    return _l2_norm(zip_with(left, right, lambda a, b: a - b))


def _build_tree_pairs(
    points: DataFrame, min_cosine: float, workspace: Workspace
) -> DataFrame:
    """Build a ``tree`` and an ``other_tree`` for each cell pair that may contain a link."""
    if not min_cosine <= 1 - cover_tree.DISTANCE_TOLERANCE**2:
        raise ValueError(
            "The cosine must be below 1, or rounding decides about equal vectors."
        )
    cell_points, pairs = _partition_into_cells(
        points, float(cover_tree.cosine_to_distance(min_cosine)), workspace
    )
    schema = "cell long, tree struct<points:binary, nodes:binary, ids:binary, weights:binary>"
    trees = workspace.table(
        spread(cell_points, "cell")
        .groupBy("cell")
        .applyInArrow(_build_cell_tree, schema)
    )
    pairs = spread(pairs, "cell").join(trees, "cell")
    return spread(pairs, "other").join(trees.toDF("other", "other_tree"), "other")


def _partition_into_cells(
    points: DataFrame, max_distance: float, workspace: Workspace
) -> tuple[DataFrame, ...]:
    """Return the points with a bounded-size ``cell``, and the cell pairs within ``max_distance``.

    A cell's id is the id of its center, which is one of its points.
    """
    points = points.withColumn("dimensions", size("vector"))
    roots = points.groupBy("label", "dimensions")
    roots = workspace.table(
        roots.agg(F.min("point").alias("cell"), count("*").alias("size"))
    )
    pairs = roots.select("cell", col("cell").alias("other"))
    finalized = []
    points = skew_join(points, roots, ["label", "dimensions"])
    points = points.select("cell", "size", "point", "weight", "vector")
    cells = points.filter(col("point") == col("cell")).withColumnRenamed(
        "vector", "center"
    )
    cells = cells.select("cell", "size", "center", lit(2.0).alias("radius"))

    is_oversized = col("size") > CELL_VECTORS
    while not cells.filter(is_oversized).isEmpty():
        finalized.append(points.filter(~is_oversized))
        reassigned = workspace.table(
            _assign_to_nearest_center(points.filter(is_oversized), seed=len(finalized))
        )
        center_vector = when(col("point") == col("cell"), col("vector"))
        children = reassigned.groupBy("parent", "cell").agg(
            count("*").alias("size"),
            any_value(center_vector, True).alias("center"),
            F.max("distance").alias("radius"),
        )
        unsplit = cells.filter(~is_oversized).withColumn("parent", col("cell"))
        cells = workspace.table(children.unionByName(unsplit))
        pairs = workspace.table(_expand_cell_pairs(pairs, cells, max_distance))
        points = skew_join(reassigned, cells.select("cell", "size"), ["cell"]).select(
            *points.columns
        )
    return union([*finalized, points]), pairs


def _assign_to_nearest_center(points: DataFrame, seed: int) -> DataFrame:
    """Sample centers from each cell and reassign every point to its nearest center's cell."""
    point_hash = xxhash64(lit(seed), "point")
    branch_count = least(ceil(1.5 * col("size") / CELL_VECTORS), lit(_MAX_BRANCHES))
    centers = (
        points.groupBy("cell", pmod(point_hash, branch_count))
        .agg(min_by(struct("point", "vector"), point_hash).alias("center"))
        .groupBy("cell")
        .agg(collect_list("center").alias("centers"))
    )

    def score_center(center: Column) -> Column:
        distance = _euclidean_distance("vector", center["vector"]).alias("distance")
        # Nulls sort first, so a center stays in its own cell. Other ties are broken by hash.
        tie_break = when(
            col("point") != center["point"], xxhash64(point_hash, center["point"])
        )
        return struct(
            distance, tie_break.alias("tie_break"), center["point"].alias("cell")
        )

    nearest = inline(array(array_min(transform("centers", score_center))))
    with_centers = skew_join(points, centers, ["cell"]).withColumnRenamed(
        "cell", "parent"
    )
    return with_centers.select("parent", "point", "weight", "vector", nearest)


def _expand_cell_pairs(
    pairs: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Expand cell pairs into the child pairs whose bounding balls are within ``max_distance``."""
    balls = cells.select("parent", "cell", "center", "radius")
    other_balls = balls.toDF("other_parent", "other", "other_center", "other_radius")
    expanded = spread(
        pairs.toDF("parent", "other_parent").join(balls, "parent"), "other_parent"
    )
    is_canonical_pair = (col("parent") != col("other_parent")) | (
        col("cell") <= col("other")
    )
    gap = (
        _euclidean_distance("center", "other_center")
        - col("radius")
        - col("other_radius")
    )
    candidates = expanded.join(other_balls, "other_parent").filter(
        is_canonical_pair & (gap <= max_distance + cover_tree.DISTANCE_TOLERANCE)
    )
    return candidates.select("cell", "other")


def _build_cell_tree(cell: pa.Table) -> pa.Table:
    cell = cell.sort_by("point")
    vectors = (
        cell["vector"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
    )
    tree, order = cover_tree.build_tree(vectors)
    ids, weights = (cell[name].to_numpy()[order] for name in ("point", "weight"))
    fields = {**tree._asdict(), "ids": ids, "weights": weights}
    serialized = pa.record_batch(
        {name: [values.tobytes()] for name, values in fields.items()}
    )
    return pa.table({"cell": cell["cell"][:1], "tree": serialized.to_struct_array()})


def _unpack_tree_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each pair's deserialized trees, their point ids and weights, and a same-cell flag."""
    for batch in batches:
        for pair in zip(batch["tree"], batch["other_tree"]):
            sides = [side.as_py() for side in pair]
            ids = [np.frombuffer(side["ids"], np.int64) for side in sides]
            weights = [np.frombuffer(side["weights"], np.int64) for side in sides]
            left, right = (
                CoverTree(
                    np.frombuffer(side["points"]).reshape(len(side_ids), -1),
                    np.frombuffer(side["nodes"], cover_tree.NODE_DTYPE),
                )
                for side, side_ids in zip(sides, ids)
            )
            yield left, right, np.concatenate(ids), np.concatenate(weights), ids[0][
                0
            ] == ids[1][0]


def _summarize_links(batches: Iterable[pa.RecordBatch], min_cosine: float) -> Iterator:
    """Yield each linked point's total neighbor weight and a connected point, per cell pair."""
    for left, right, ids, weights, is_same_cell in _unpack_tree_pairs(batches):
        link_weights, representatives = cover_tree.link_summary(
            left, right, weights, min_cosine
        )
        if is_same_cell:
            link_weights[len(left.points) :] = 0
        linked_indices = np.flatnonzero(
            (link_weights > 0) | (ids != ids[representatives])
        )
        columns = {
            "source": ids,
            "target": ids[representatives],
            "linked": link_weights,
        }
        yield pa.record_batch(
            {name: values[linked_indices] for name, values in columns.items()}
        )


def _list_links(batches: Iterable[pa.RecordBatch], min_cosine: float) -> Iterator:
    for left, right, ids, _, is_same_cell in _unpack_tree_pairs(batches):
        for left_indices, right_indices in cover_tree.find_point_pairs(
            left, right, min_cosine
        ):
            endpoints = np.stack(
                [ids[left_indices], ids[len(left.points) + right_indices]]
            )
            left_ids, right_ids = (
                endpoints[:, left_indices < right_indices]
                if is_same_cell
                else endpoints
            )
            yield pa.record_batch(
                {
                    "point": np.minimum(left_ids, right_ids),
                    "row": np.maximum(left_ids, right_ids),
                }
            )
