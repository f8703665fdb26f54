"""Exact density clustering (DBSCAN) without enumerating all point pairs in dense regions.

Rows with the same coordinates are aggregated into one weighted site. Sites are assigned to grid cells small
enough that all sites in a cell are within the radius of each other. Every site in a cell with enough rows is
therefore a core point, and neighbours are counted only for the few sites in sparse cells. Clusters are the
connected components of the cell graph (Gan and Tao, "DBSCAN Revisited", 2015).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    greatest,
    hypot,
    inline,
    lit,
    struct,
    when,
)

from cratecast.operators.components import connected_components
from cratecast.operators.joins import lookup_join
from cratecast.operators.ordering import OrderedGroups, top_k
from cratecast.operators.proximity import (
    CELL,
    FLOAT_TOLERANCE_FACTOR,
    distance,
    explode_to_nearby_cells,
    floor_as_double,
    with_grid_cell,
    radius_join,
)
from cratecast.sources.scratch import materialize

NOISE_LABEL = -1
CELLS_PER_RADIUS = 1.5
MAX_SITES_PER_BOX = 48
BOX_SPLIT_FACTOR = 4

# After this many splits, the box width is below double-precision resolution at the scale of the radius.
MAX_SPLITS = 27


def density_clusters(
    points: DataFrame, id_column: str, radius: float, min_rows: int
) -> DataFrame:
    """Run DBSCAN and return one row per distinct (x, y), with `is_core` and `cluster`.

    A position is a core point if at least `min_rows` rows, including its own, lie within `radius`. Clusters are
    numbered from 0 in order of their smallest core id. Any other position joins the lowest-numbered cluster with
    a core point within `radius`, or gets NOISE_LABEL. Each id must occur at only one position.
    """
    cell_size = radius / CELLS_PER_RADIUS
    positions = points.groupBy("x", "y").agg(
        F.min(id_column).alias("site"), count("*").alias("weight")
    )
    sites = materialize(
        _with_core_flag(
            materialize(with_grid_cell(positions, cell_size)), radius, min_rows
        )
    )
    core_sites = sites.filter("is_core")
    cells = core_sites.groupBy(*CELL).agg(F.min("site").alias("node"))
    clusters = _assign_cluster_ids(
        materialize(
            connected_components(cells, _find_cell_links(core_sites, radius, cell_size))
        )
    )

    # Core sites look up their own cluster; non-core sites look up those of their neighbours, which are few.
    core_clusters = lookup_join(core_sites, clusters, CELL).select("site", "cluster")
    lookup_sites = when(col("is_core"), array("site")).otherwise(col("neighbours"))
    return (
        sites.select("x", "y", "is_core", explode(lookup_sites).alias("site"))
        .join(core_clusters, "site", "left")
        .groupBy("x", "y", "is_core")
        .agg(coalesce(F.min("cluster"), lit(NOISE_LABEL)).alias("cluster"))
    )


def _with_core_flag(sites: DataFrame, radius: float, min_rows: int) -> DataFrame:
    """Add `is_core` and, for non-core sites, the full list of `neighbours` (including the site itself).

    Any `min_rows` sites meet the weight threshold, so cells and neighbourhoods are capped at that many sites.
    """
    sparse_sites = (
        top_k(sites, CELL, ["site"], min_rows)
        .withColumn("cell_weight", F.sum("weight").over(Window.partitionBy(*CELL)))
        .filter(col("cell_weight") < min_rows)
    )
    neighbour_pairs = radius_join(
        sparse_sites.select("site", "x", "y"),
        sites.select("site", "x", "y", "weight"),
        radius,
    )
    neighbourhoods = (
        top_k(neighbour_pairs.select("a.site", "b"), ["site"], ["b.site"], min_rows)
        .groupBy("site")
        .agg(
            (F.sum("b.weight") >= min_rows).alias("is_core"),
            collect_list("b.site").alias("neighbours"),
        )
    )
    return sites.join(neighbourhoods, "site", "left").fillna({"is_core": True})


def _find_cell_links(
    core_sites: DataFrame, radius: float, cell_size: float
) -> DataFrame:
    """Return cell pairs (`a`, `b`, identified by smallest site id) with core sites within the radius of each other.

    Boxes are compared using at most MAX_SITES_PER_BOX sites each. If no link is found and either box may have
    more sites, both are subdivided and the sub-boxes that are close enough are compared in the same way.
    """
    boxes = _build_bounding_boxes(core_sites)
    exploded_boxes = explode_to_nearby_cells(
        boxes.withColumnRenamed("box", "box_a"), reach=2
    )
    pairs = (
        exploded_boxes.join(boxes.withColumnRenamed("box", "box_b").hint("merge"), CELL)
        .select(
            col("box_a.first").alias("a"),
            col("box_b.first").alias("b"),
            "box_a",
            "box_b",
        )
        .filter(col("a") < col("b"))
    )
    links = None
    for _ in range(MAX_SPLITS):
        candidates = materialize(_filter_candidate_pairs(pairs, radius, cell_size))
        new_links = candidates.filter("linked").select("a", "b")
        links = new_links if links is None else links.unionByName(new_links)
        if candidates.filter(~col("linked")).isEmpty():
            return links
        unresolved_pairs = materialize(
            candidates.filter(~col("linked")).join(new_links, ["a", "b"], "left_anti")
        )
        cells_to_split = unresolved_pairs.select(
            inline(array("at_a", "at_b"))
        ).distinct()
        cell_size /= BOX_SPLIT_FACTOR
        core_sites = materialize(
            with_grid_cell(
                lookup_join(core_sites, cells_to_split, CELL, "left_semi"), cell_size
            )
        )
        parent_cell = struct(
            *(
                floor_as_double(col(axis) / BOX_SPLIT_FACTOR).alias(axis)
                for axis in CELL
            )
        )
        sub_boxes = _build_bounding_boxes(core_sites).select(parent_cell, "box")
        pairs = unresolved_pairs.join(sub_boxes.toDF("at_a", "box_a"), "at_a").join(
            sub_boxes.toDF("at_b", "box_b"), "at_b"
        )
    raise RuntimeError(
        f"{MAX_SPLITS} splits did not show whether some cells are within the radius of each other"
    )


def _build_bounding_boxes(sites: DataFrame) -> DataFrame:
    """Build a `box` struct per cell: grid coordinates, the lowest-id sites and whether that list is known complete."""
    box = struct(
        struct(*CELL).alias("at"),
        F.min("site").alias("first"),
        collect_list(struct("x", "y")).alias("sites"),
        (count("*") < MAX_SITES_PER_BOX).alias("whole"),
    )
    return (
        top_k(sites, CELL, ["site"], MAX_SITES_PER_BOX)
        .groupBy(*CELL)
        .agg(box.alias("box"))
    )


def _filter_candidate_pairs(
    pairs: DataFrame, radius: float, cell_size: float
) -> DataFrame:
    """Keep the box pairs that are `linked` or cannot be ruled out yet."""
    box_a, box_b = col("box_a"), col("box_b")
    gaps = [
        greatest(F.abs(box_a["at"][axis] - box_b["at"][axis]) - 1, lit(0.0)) * cell_size
        for axis in CELL
    ]
    is_linked = exists(
        box_a["sites"],
        lambda p: exists(box_b["sites"], lambda q: distance(p, q) <= radius),
    )
    return (
        pairs.filter(hypot(*gaps) <= radius * FLOAT_TOLERANCE_FACTOR)
        .withColumn("linked", is_linked)
        .filter(~(box_a["whole"] & box_b["whole"]) | col("linked"))
        .select(
            "a", "b", box_a["at"].alias("at_a"), box_b["at"].alias("at_b"), "linked"
        )
    )


def _assign_cluster_ids(cells: DataFrame) -> DataFrame:
    """Assign each cell a cluster id: the zero-based rank of its component's smallest site id."""
    components = cells.groupBy("component").agg(F.min("node").alias("first"))
    ranks = OrderedGroups.of(components, [], ["first"]).with_position("rank").rows
    cluster_ids = ranks.select("component", (col("rank") - 1).alias("cluster"))
    return materialize(
        lookup_join(cells, cluster_ids, ["component"]).select(*CELL, "cluster")
    )
