"""Grid-based spatial join of points within a given radius of each other."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    rint,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from cratecast.operators.joins import lookup_join
from cratecast.operators.sizes import estimate_task_count

CELL = ["cell_x", "cell_y"]
POINTS_PER_SHARD = 256
SHARDS_PER_TASK = 16

# Widens distance bounds derived from cell indices, so floating-point error cannot drop a pair.
FLOAT_TOLERANCE_FACTOR = 1 + 1e-9


def distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two structs with x and y fields."""
    dx, dy = a["x"] - b["x"], a["y"] - b["y"]
    return sqrt(dx * dx + dy * dy)


def floor_as_double(value: Column) -> Column:
    """Return the floor as a double, since a long could overflow on extreme coordinates."""
    rounded = rint(value)
    return rounded - (rounded > value).cast("double") + 0.0


def with_grid_cell(points: DataFrame, cell_size: float) -> DataFrame:
    """Add the grid cell indices for each point's x and y."""
    return points.withColumns(
        {
            "cell_x": floor_as_double(col("x") / cell_size),
            "cell_y": floor_as_double(col("y") / cell_size),
        }
    )


def explode_to_nearby_cells(df: DataFrame, reach: int) -> DataFrame:
    """Replicate each row to every cell within `reach` cells of its own on both axes."""
    for axis in CELL:
        cell, offset = col(axis), col("_step")
        exploded = df.withColumn("_step", explode(sequence(lit(-reach), lit(reach))))
        # Beyond 2^53, adding an offset may not change the cell index, which would produce duplicate cells.
        is_distinct = (offset == 0) | (cell + offset - cell == offset)
        df = exploded.filter(is_distinct).withColumn(axis, cell + offset).drop("_step")
    return df


def radius_join(left: DataFrame, right: DataFrame, radius: float) -> DataFrame:
    """Return all pairs of a left row (struct `a`) and a right row (struct `b`) whose `distance` is at most `radius`.

    Right points in dense cells are salted into shards and left points are replicated to each shard, so
    the comparisons are spread across the cluster even when many points share one location.
    """
    cell_size = radius * FLOAT_TOLERANCE_FACTOR
    num_tasks = estimate_task_count(left, right)
    # Spark normalizes floating-point join keys, which would invalidate the partitioning below, so join on a hash.
    cell_hash = xxhash64(*CELL).alias("cell")
    left_points = explode_to_nearby_cells(
        with_grid_cell(left, cell_size), reach=1
    ).select(cell_hash, struct(*left.columns).alias("a"))
    right_points = with_grid_cell(right, cell_size).select(
        cell_hash, struct(*right.columns).alias("b")
    )
    dense_cells = (
        right_points.groupBy("cell")
        .agg(
            least(ceil(count("*") / POINTS_PER_SHARD), lit(SHARDS_PER_TASK * num_tasks))
            .cast("int")
            .alias("shards")
        )
        .filter(col("shards") > 1)
    )
    num_shards = coalesce("shards", lit(1))
    right_points = lookup_join(right_points, dense_cells, ["cell"]).withColumn(
        "shard", pmod(F.hash("b"), num_shards)
    )
    left_points = lookup_join(left_points, dense_cells, ["cell"]).withColumn(
        "shard", explode(sequence(lit(0), num_shards - 1))
    )
    return (
        left_points.repartition(num_tasks, "cell", "shard")
        .join(
            right_points.repartition(num_tasks, "cell", "shard").hint("merge"),
            ["cell", "shard"],
        )
        .select("a", "b", distance(col("a"), col("b")).alias("distance"))
        .filter(col("distance") <= radius)
    )
