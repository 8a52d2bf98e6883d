"""Exact radius joins on the sphere that remain efficient in dense areas.

Points are indexed in a hierarchical 3-D grid of cubic cells, so the poles and the antimeridian need no
special handling. Each probe (query location) starts from the few cells that cover its search radius.
Only dense cells are expanded, with one equi-join per level, and irrelevant cells are pruned at each step.
Candidate probe-point pairs are generated only in cells of bounded size, then filtered by great-circle distance.

Probes and points both have ``latitude`` and ``longitude``; rows without valid coordinates match nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when, xxhash64

from ingestlib.functions.geo import EARTH_RADIUS_KM, distance_km, has_valid_coordinates
from ingestlib.operators.joins import lookup_join
from ingestlib.operators.ordered import RunningAggregate, as_of_join, top_n_per_key
from ingestlib.workspace import materialize, repartition_for_parallelism

POINTS_PER_CELL = 256
POINTS_PER_BOUNDARY_CELL = 16

_EARTH_RADIUS_M = f"{EARTH_RADIUS_KM * 1000}D"
_AXES = ("x", "y", "z")
# Cell sides are 4**level metres. Bounds are widened by a millimetre to allow for rounding error.
_TOLERANCE_M = 0.001
_LEVELS_PER_PLAN = 3
_SQUARED_CHORD = " + ".join(
    f"(_{axis} - _probe_{axis}) * (_{axis} - _probe_{axis})" for axis in _AXES
)


def top_k_within_radius(
    probes: DataFrame,
    points: DataFrame,
    *,
    probe_id: str,
    point_id: str,
    radius_m: Column | float,
    most: int,
    count: Column | None = None,
    priority: Column | None = None,
    by_distance: Column | None = None,
    kind: str | None = None,
    accepts: Column | None = None,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Return the top points within each probe's radius, with both sides' columns, ``distance_m`` and ``rank``.

    Each probe keeps up to ``count`` points, capped at ``most``. Points are ranked from 1 by distance, or by
    ascending ``priority`` where ``by_distance`` is false; ties go to the smaller point id.
    ``accepts`` filters the points with a predicate on the probe and the points' ``kind`` column.
    """
    groups = [kind] if kind else []
    sort_key = struct(
        (lit(0) if priority is None else priority).alias("priority"), point_id
    )
    points, _ = materialize(
        _with_cartesian_coordinates(points).withColumn("_ranking", sort_key)
    )
    probes = _prepare_probes(probes, probe_id, radius_m).withColumns(
        {
            "_count": lit(most) if count is None else count,
            "_by_distance": lit(True) if by_distance is None else by_distance,
        }
    )
    grid = _Grid.measure(probes, points, [], groups, points_per_cell)
    if grid.has_piles:
        points, _ = materialize(_prune_colocated_points(points, groups, point_id, most))
        grid = _Grid.measure(probes, points, [], groups, points_per_cell)

    def prune_by_rank_bound(frontier: DataFrame) -> DataFrame:
        """Prune the cells whose best possible point ranks behind ``count`` guaranteed matches."""
        bound_template = "struct(if(_by_distance, {}, 0D) AS distance, if(_by_distance, NULL, _node.best) AS ranking)"
        guaranteed_count = F.expr(
            "CASE WHEN _farthest > _reach THEN 0 WHEN _by_distance THEN _node.points ELSE 1 END"
        )
        ordered_window = Window.partitionBy("_probe", probe_id).orderBy("_at_worst")
        running_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            frontier.withColumn("_at_worst", F.expr(bound_template.format("_farthest")))
            .withColumn("_certain", F.sum(guaranteed_count).over(running_window))
            .withColumn(
                "_bound",
                F.min(F.expr("if(_certain >= _count, _at_worst, NULL)")).over(
                    full_window
                ),
            )
            .filter(f"_bound IS NULL OR {bound_template.format('_nearest')} <= _bound")
            .withColumn(
                "_reach",
                F.expr("if(_by_distance, least(_reach, _bound.distance), _reach)"),
            )
            .drop("_at_worst", "_certain", "_bound")
        )

    min_sort_key = F.min("_ranking").alias("best")
    cells = grid.descend(
        probes, points, accepts, lit(True), prune_by_rank_bound, min_sort_key
    )
    pairs_df = (
        _pairs(cells, grid.by_level(points), groups)
        .filter(_is_within_radius())
        .withColumn("distance_m", _distance_m())
    )
    if accepts is not None:
        pairs_df = pairs_df.filter(accepts)
    order_by = [
        F.expr("if(_by_distance, distance_m, 0D)"),
        F.expr("if(_by_distance, NULL, _ranking)"),
        point_id,
    ]
    ranked_df = top_n_per_key(pairs_df, ["_probe", probe_id], order_by, most, "rank")
    return _drop_internal_columns(ranked_df.filter("rank <= _count"))


def sum_within_radius(
    probes: DataFrame,
    points: DataFrame,
    *,
    probe_id: str,
    radius_m: Column | float,
    sums: Mapping[str, str],
    above: tuple[str, str] | None = None,
    on: Sequence[str] = (),
    points_per_cell: int = POINTS_PER_BOUNDARY_CELL,
) -> DataFrame:
    """Return each probe that has points within its radius, with the SQL expressions in ``sums`` summed over them.

    ``above`` is a (point column, probe column) pair and adds ``count_above``, the number of points whose value
    exceeds the probe's. ``on`` lists additional equi-join keys. Cells entirely inside the radius are
    pre-aggregated to one row, so only points near the boundary are joined individually.
    """
    comparison_columns = list(above[:1] if above else ())
    sum_exprs = [F.sum(name).alias(name) for name in (*sums, "_weight")]
    values_df = points.withColumns(
        {name: F.expr(expr) for name, expr in {**sums, "_weight": "1L"}.items()}
    )
    locations_df, _ = materialize(
        _with_cartesian_coordinates(
            values_df.groupBy(*on, "latitude", "longitude", *comparison_columns).agg(
                *sum_exprs
            )
        )
    )
    probe_columns = _drop_internal_columns(probes).columns
    probes = _prepare_probes(probes, probe_id, radius_m)
    grid = _Grid.measure(probes, locations_df, on, on, points_per_cell)
    is_boundary_cell = F.expr("_farthest > _reach")
    cells = grid.descend(
        probes, locations_df, None, is_boundary_cell, lambda frontier: frontier
    )
    cell_points_df = grid.by_level(locations_df)
    if grid.depth:
        cells, _ = materialize(cells)

    partials_df = _pairs(
        cells.filter(is_boundary_cell) if grid.depth else cells, cell_points_df, on
    ).filter(_is_within_radius())
    if above:
        partials_df = partials_df.withColumn(
            "count_above", when(col(above[0]) > col(above[1]), col("_weight"))
        )
    if grid.depth:
        interior_df = cells.filter(~is_boundary_cell)
        cell_keys = [*on, "_cell"]
        if above:
            join_kwargs = {
                "name": "count_above",
                "running": RunningAggregate("sum", "_weight", "after"),
                "keys": cell_keys,
            }
            interior_df = as_of_join(
                interior_df,
                cell_points_df,
                probe_time=above[1],
                fact_time=above[0],
                **join_kwargs,
            )
        partials_df = partials_df.unionByName(
            _pairs(interior_df, cell_points_df.groupBy(cell_keys).agg(*sum_exprs), on),
            allowMissingColumns=True,
        )
    count_exprs = (
        [F.expr("coalesce(sum(count_above), 0) AS count_above")] if above else []
    )
    return (
        partials_df.groupBy(probe_columns).agg(*sum_exprs, *count_exprs).drop("_weight")
    )


@dataclass(frozen=True)
class _Grid:
    """The grid levels that a join needs, from that of the largest radius down to one with no dense cells.

    Each cell is aggregated once per value of ``groups``. A cell is dense if a single probe could match more
    than ``points_per_cell`` points in it, so density is counted per value of the ``on`` join keys.
    """

    on: Sequence[str]
    groups: Sequence[str]
    points_per_cell: int
    top: int
    bottom: int
    depth: int
    has_piles: bool

    @classmethod
    def measure(
        cls,
        probes: DataFrame,
        points: DataFrame,
        on: Sequence[str],
        groups: Sequence[str],
        points_per_cell: int,
    ) -> _Grid:
        """Size the grid from the probe radii and point density. Only three scalars are collected to the driver."""
        min_probe_level, top = probes.selectExpr(
            "coalesce(min(_level), 0)", "coalesce(max(_level), 0)"
        ).first()
        counts_df = (
            points.withColumn("_cell", explode(_cells_by_level(0, top)))
            .groupBy(*on, "_cell")
            .count()
        )
        min_dense_level = (
            counts_df.filter(col("count") > points_per_cell)
            .agg(F.min("_cell.level"))
            .first()[0]
        )
        leaf_level = top if min_dense_level is None else max(min_dense_level - 1, 0)
        return cls(
            on,
            groups,
            points_per_cell,
            top,
            min(min_probe_level, leaf_level),
            top - leaf_level,
            min_dense_level == 0,
        )

    def by_level(self, points: DataFrame) -> DataFrame:
        """Return one row per point and grid level, with the ``_cell`` that contains the point."""
        return points.withColumn(
            "_cell", explode(_cells_by_level(self.bottom, self.top))
        )

    def descend(
        self,
        probes: DataFrame,
        points: DataFrame,
        accepts: Column | None,
        should_expand: Column,
        prune: Callable[[DataFrame], DataFrame],
        *agg_exprs: Column,
    ) -> DataFrame:
        """Return the candidate cells for each probe, expanding dense cells into their children."""
        frontier = probes.withColumn("_cell", explode(_covering_cells()))
        if self.depth == 0:
            return repartition_for_parallelism(frontier, "_probe")
        bounding_box = [
            F.expr(f"{agg}(_{axis}) AS {agg}_{axis}")
            for agg in ("min", "max")
            for axis in _AXES
        ]
        node = struct(F.expr("count(*) AS points"), *bounding_box, *agg_exprs)
        nodes_df = (
            self.by_level(points)
            .groupBy(*self.groups, "_cell")
            .agg(node.alias("_node"))
        )
        density_df = nodes_df.groupBy(*self.on, "_cell").agg(
            F.sum("_node.points").alias("_crowd")
        )
        node_with_density = (
            col("_node").withField("crowd", col("_crowd")).alias("_node")
        )
        nodes_df, _ = materialize(
            lookup_join(nodes_df, density_df, [*self.on, "_cell"]).select(
                *self.groups, "_cell", node_with_density
            )
        )
        parent_coordinates = ", ".join(
            f"shiftright(_cell.{axis}, 2) AS {axis}" for axis in _AXES
        )
        children_df = nodes_df.selectExpr(
            *self.groups,
            f"struct(_cell.level + 1 AS level, {parent_coordinates}) AS _cell",
            "true AS _opened",
            "struct(_cell AS cell, _node AS node) AS _child",
        )

        frontier = lookup_join(frontier, nodes_df, [*self.on, "_cell"], "inner")
        frontier = prune(
            repartition_for_parallelism(
                _prune_distant_cells(
                    frontier if accepts is None else frontier.filter(accepts)
                ),
                "_probe",
            )
        )
        is_dense = F.expr(
            f"_node.crowd > {self.points_per_cell} AND _cell.level > {self.bottom}"
        )
        for step in range(self.depth):
            if step and step % _LEVELS_PER_PLAN == 0:
                frontier = repartition_for_parallelism(
                    materialize(frontier)[0], "_probe"
                )
            flagged_df = frontier.withColumn("_opened", is_dense & should_expand)
            expanded_df = lookup_join(
                flagged_df, children_df, [*self.groups, "_cell", "_opened"]
            ).withColumns(
                {
                    "_cell": coalesce("_child.cell", "_cell"),
                    "_node": coalesce("_child.node", "_node"),
                }
            )
            frontier = prune(
                _prune_distant_cells(expanded_df.drop("_child", "_opened"))
            )
        return frontier.drop("_node")


def _with_cartesian_coordinates(rows: DataFrame, prefix: str = "_") -> DataFrame:
    lat = "radians(latitude)"
    lon = "radians(longitude)"
    unit_vector = {
        "x": f"cos({lat}) * cos({lon})",
        "y": f"cos({lat}) * sin({lon})",
        "z": f"sin({lat})",
    }
    return rows.filter(has_valid_coordinates()).selectExpr(
        "*",
        *(
            f"{_EARTH_RADIUS_M} * {unit_vector[axis]} AS {prefix}{axis}"
            for axis in _AXES
        ),
    )


def _prepare_probes(
    probes: DataFrame, probe_id: str, radius_m: Column | float
) -> DataFrame:
    """Add ``_reach``, the radius as a chord length, and the ``_level`` whose cells span the search diameter."""
    chord_length = f"2 * {_EARTH_RADIUS_M} * sin(least(_radius / (2 * {_EARTH_RADIUS_M}), pi() / 2))"
    return (
        _with_cartesian_coordinates(probes, "_probe_")
        .withColumns(
            {"_probe": xxhash64(probe_id), "_radius": lit(radius_m).cast("double")}
        )
        .filter("_radius >= 0 AND NOT isnan(_radius)")
        .withColumnsRenamed(
            {"latitude": "_probe_latitude", "longitude": "_probe_longitude"}
        )
        .selectExpr(
            "*",
            f"{chord_length} AS _reach",
            f"int(ceil(log(4, 2 * {chord_length} + 1))) AS _level",
        )
    )


def _cells_by_level(bottom: int, top: int) -> Column:
    def build_cell_sql(level: int) -> str:
        coordinates = ", ".join(
            f"shiftright(int(floor(_{axis})), {2 * level}) AS {axis}" for axis in _AXES
        )
        return f"struct({level} AS level, {coordinates})"

    return F.expr(f"array({', '.join(map(build_cell_sql, range(bottom, top + 1)))})")


def _covering_cells() -> Column:
    """Return the cells at a probe's level that intersect the bounding cube of its radius (at most eight)."""

    def build_range_sql(axis: str) -> str:
        low, high = (
            f"shiftright(int(floor(_probe_{axis} {sign} (_reach + {_TOLERANCE_M}))), 2 * _level)"
            for sign in "-+"
        )
        return f"sequence({low}, {high})"

    cell_sql = "named_struct('level', _level, 'x', cell_x, 'y', cell_y, 'z', cell_z)"
    return F.expr(
        f"flatten(transform({build_range_sql('x')}, cell_x -> "
        f"flatten(transform({build_range_sql('y')}, cell_y -> transform({build_range_sql('z')}, cell_z -> {cell_sql})))))"
    )


def _prune_distant_cells(frontier: DataFrame) -> DataFrame:
    """Compute each probe's min and max distance to a cell's bounding box, and prune cells outside the radius."""
    offsets = [
        (f"_node.min_{axis} - _probe_{axis}", f"_probe_{axis} - _node.max_{axis}")
        for axis in _AXES
    ]
    min_distance_sq = " + ".join(
        f"pow(greatest({below}, {above}, 0D), 2)" for below, above in offsets
    )
    max_distance_sq = " + ".join(
        f"pow(least({below}, {above}), 2)" for below, above in offsets
    )
    bounds = {
        "_nearest": f"sqrt({min_distance_sq}) - {_TOLERANCE_M}",
        "_farthest": f"sqrt({max_distance_sq}) + {_TOLERANCE_M}",
    }
    return frontier.withColumns(
        {name: F.expr(bound) for name, bound in bounds.items()}
    ).filter("_nearest <= _reach")


def _prune_colocated_points(
    points: DataFrame, groups: Sequence[str], point_id: str, most: int
) -> DataFrame:
    """Keep the top ``most`` points by id and by priority for each group and location.

    The grid cannot separate points with identical coordinates, but only these can appear in the result.
    """
    location_keys = [*groups, "latitude", "longitude"]
    by_id_df, by_priority_df = (
        top_n_per_key(points, location_keys, [sort_col], most)
        for sort_col in (point_id, "_ranking")
    )
    return by_id_df.union(by_priority_df).distinct()


def _pairs(cells: DataFrame, contents: DataFrame, groups: Sequence[str]) -> DataFrame:
    join_keys = [*(name for name in groups if name in cells.columns), "_cell"]
    return lookup_join(cells, contents, join_keys, "inner")


def _is_within_radius() -> Column:
    """Compare chord lengths to avoid trigonometry, using great-circle distance only within 1 mm of the boundary."""
    within_inner_bound, within_outer_bound = (
        F.expr(f"sqrt({_SQUARED_CHORD}) <= _reach {sign} {_TOLERANCE_M}")
        for sign in "-+"
    )
    return within_outer_bound & (within_inner_bound | (_distance_m() <= col("_radius")))


def _distance_m() -> Column:
    return (
        distance_km("_probe_latitude", "_probe_longitude", "latitude", "longitude")
        * 1000
    )


def _drop_internal_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        *(
            name
            for name in rows.columns
            if name[0] != "_" and name not in ("latitude", "longitude")
        )
    )
