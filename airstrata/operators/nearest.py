"""An exact k-nearest-neighbour join implemented with equi-joins.

Targets are indexed in a hierarchy of increasingly fine grids. Each cell stores the bounding box of its targets
and one representative target (the witness). Points are joined to the grids level by level, coarsest first. At
each level, the distance to a point's k-th nearest witness is an upper bound on the distance to its k-th
neighbour, and cells whose bounding box lies beyond that bound are pruned. Each point is therefore compared with
a few dozen cells per level and finally with the targets of a few cells, regardless of local target density.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    least,
    lit,
    nth_value,
    row_number,
    xxhash64,
)

from airstrata.functions.geo import DistanceMetric, Position
from airstrata.operators.keyed import is_broadcastable, skew_join
from airstrata.sources.scratch import checkpoint

# Each level divides the cell side length by this factor; a power of two keeps the cells exactly nested.
GRID_SPLIT_FACTOR = 8
# Subdivision stops at the first level where no cell has more distinct positions than this.
CELL_CAPACITY = 64
MAX_LEVELS = 10

_LEVELS_PER_PROBE = 5
# Tolerance for coordinate rounding and millimetre-level ties, so a true neighbour is never pruned.
_MARGIN = 2e-6


class NearestNeighbourSearch:
    """Finds the ``k`` nearest targets for each point. The lowest ``target_id`` breaks ties.

    Targets need ``lat`` and ``lon`` columns; points need ``latitude`` and ``longitude``.
    ``within`` sets the maximum search distance. ``per`` groups the targets by the given columns: each point
    gets neighbours from every group, or only from its own group if it also has those columns.
    The targets are read more than once, so materialize them first if they are expensive to compute.
    """

    def __init__(
        self,
        targets: DataFrame,
        target_id: str,
        metric: DistanceMetric,
        k: int = 1,
        within: float | None = None,
        per: Sequence[str] = (),
        cell_capacity: int = CELL_CAPACITY,
    ) -> None:
        self.targets = targets
        self.target_id = target_id
        self.metric = metric
        self.k = k
        self.within = within
        self.per = list(per)
        self.cell_capacity = cell_capacity
        self._reach = 2 * metric.extent if within is None else within + _MARGIN
        self._top_side = metric.extent if within is None else 4 * self._reach
        self._target_at = Position("lat", "lon")
        self._spot = _axis_columns("_spot", metric.coordinates(self._target_at))

    def join(self, points: DataFrame, point_id: str) -> DataFrame:
        """Return one row per point and neighbour, with the columns of both, ``distance`` and a 1-based ``rank``."""
        position = Position()
        coordinates = _axis_columns("_point", self.metric.coordinates(position))
        # Fix the partition count to prevent coalescing by size: a point is a few bytes but needs hundreds of comparisons.
        repartitioned = points.repartition(
            points.sparkSession.sparkContext.defaultParallelism, point_id
        )
        frontier = self._top_cells(
            repartitioned.withColumns({**coordinates, "_bound": lit(self._reach)})
        )
        point_window = Window.partitionBy(point_id, *self.per)
        join_keys = [
            "_cell",
            *(column for column in self.per if column in points.columns),
        ]
        passthrough_columns = dict.fromkeys([*points.columns, *coordinates, *self.per])
        for cells, level in zip(self._grids, self._levels[1:]):
            closest = self._closest_cells(
                _join_by_cell(frontier, cells, level.cells, join_keys, point_id),
                point_window,
            )
            frontier = closest.selectExpr(
                *passthrough_columns, "_bound", "_child AS _cell"
            )
            join_keys = ["_cell", *self.per]
        pairs = _join_by_cell(
            frontier, self._members, self.k * self._levels[0].spots, join_keys, point_id
        )
        pairs = pairs.filter(f"{self._length('_point{i} - _spot{i}')} <= _bound")
        pairs = pairs.withColumn(
            "distance", self.metric.distance(position, self._target_at)
        )
        if self.within is not None:
            pairs = pairs.filter(col("distance") <= self.within)
        rank = row_number().over(
            point_window.orderBy(
                self.metric.ranking(position, self._target_at), self.target_id
            )
        )
        ranked = pairs.withColumn("rank", rank).filter(col("rank") <= self.k)
        return ranked.select(*points.columns, *self.targets.columns, "distance", "rank")

    @cached_property
    def _spots(self) -> DataFrame:
        """The distinct target positions, so that co-located targets count once."""
        return (
            self.targets.select(*self.per, "lat", "lon")
            .distinct()
            .withColumns(self._spot)
        )

    @cached_property
    def _levels(self) -> list[Row]:
        """Counts of ``cells`` and distinct positions (``spots``) per level, up to the first with no cell over capacity."""
        levels = []
        while len(levels) < MAX_LEVELS:
            level_expr = f"explode(sequence({len(levels)}, {len(levels) + _LEVELS_PER_PROBE - 1})) AS _level"
            cells = (
                self._spots.selectExpr("*", level_expr)
                .groupBy(*self.per, "_level", self._cell("_level"))
                .count()
            )
            level_stats = cells.groupBy("_level").agg(
                count("*").alias("cells"),
                F.sum("count").alias("spots"),
                F.max("count").alias("fullest"),
            )
            for level in sorted(level_stats.collect()) or [
                Row(cells=0, spots=0, fullest=0)
            ]:
                levels.append(level)
                if level.fullest <= self.cell_capacity:
                    return levels
        return levels

    @cached_property
    def _grids(self) -> list[DataFrame]:
        """One grid per level below the top: each cell (``_child``) with its parent (``_cell``), bounding box and witness."""
        agg_exprs = [
            *self._per_axis("min(_spot{i}) AS _low{i}"),
            *self._per_axis("max(_spot{i}) AS _high{i}"),
            *self._per_axis("min_by(_spot{i}, xxhash64(lat, lon)) AS _witness{i}"),
        ]
        grids = []
        for level in range(1, len(self._levels)):
            parent = self._cell(level - 1).alias("_cell")
            child = self._cell(level).alias("_child")
            grids.append(
                self._spots.groupBy(*self.per, parent, child).agg(*map(expr, agg_exprs))
            )
        return grids

    @cached_property
    def _members(self) -> DataFrame:
        """The targets keyed by leaf cell. Among co-located targets, only the k lowest ids can be neighbours."""
        position_window = Window.partitionBy(*self.per, "lat", "lon").orderBy(
            self.target_id
        )
        candidates = self.targets.withColumn(
            "_turn", row_number().over(position_window)
        ).filter(col("_turn") <= self.k)
        return candidates.withColumns(self._spot).withColumn(
            "_cell", self._cell(len(self._grids))
        )

    def _top_cells(self, points: DataFrame) -> DataFrame:
        """Pair each point with the top-level cells in its search radius: one global cell, or up to two per axis."""
        radius = "0" if self.within is None else "_bound"
        first, last = (
            f"floor((_point{{i}} {sign} {radius}) / {self._top_side!r}D)"
            for sign in "-+"
        )
        for index_expr in self._per_axis(
            f"explode(sequence({first}, {last})) AS _index{{i}}"
        ):
            points = points.selectExpr("*", index_expr)
        return points.withColumn("_cell", xxhash64(*self._per_axis("_index{i}")))

    def _closest_cells(self, pairs: DataFrame, point_window: WindowSpec) -> DataFrame:
        """Tighten each point's distance bound and prune the cells that cannot contain one of its neighbours."""
        with_distances = pairs.selectExpr(
            "*",
            self._length("greatest(_low{i} - _point{i}, _point{i} - _high{i}, 0D)")
            + " AS _to_box",
            self._length("_point{i} - _witness{i}") + " AS _to_witness",
        ).filter("_to_box <= _bound")
        if self.k == 1:
            kth_distance = F.min("_to_witness").over(point_window)
        else:
            distance_window = point_window.orderBy("_to_witness").rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            kth_distance = nth_value("_to_witness", self.k).over(distance_window)
        return with_distances.withColumn(
            "_bound", least("_bound", kth_distance + _MARGIN)
        ).filter("_to_box <= _bound")

    def _cell(self, level: int | str) -> Column:
        """Return a target's cell id at ``level``, a number or column name. Hash collisions only add candidates."""
        indexes = self._per_axis(
            f"floor(_spot{{i}} / {self._top_side!r}D * pow({GRID_SPLIT_FACTOR}, {level}))"
        )
        return expr(f"xxhash64({', '.join(indexes)})")

    def _length(self, component: str) -> str:
        squares = self._per_axis(f"({component}) * ({component})")
        return f"sqrt({' + '.join(squares)})"

    def _per_axis(self, template: str) -> list[str]:
        """Render a SQL template once per axis, substituting the axis index for ``{i}``."""
        return [template.format(i=axis) for axis in range(len(self._spot))]


def _join_by_cell(
    points: DataFrame, cells: DataFrame, at_most: int, on: list[str], point_id: str
) -> DataFrame:
    """Broadcast ``cells`` if its row bound ``at_most`` is small enough; otherwise salt hot cells by point id."""
    if is_broadcastable(at_most):
        return points.join(broadcast(cells), on)
    return skew_join(checkpoint(points), cells.hint("merge"), on, [point_id])


def _axis_columns(prefix: str, coordinates: Sequence[Column]) -> dict[str, Column]:
    return {f"{prefix}{axis}": value for axis, value in enumerate(coordinates)}
