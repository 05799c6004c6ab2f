"""Exact, skew-resistant ordered windows that avoid sending all rows of a key to one task.

``Window.partitionBy(key).orderBy(...)`` sorts all rows of a key in a single task. Here the sort range is
split into blocks. Each block is windowed independently, and only a few rows per block pass to the next
level, which handles block boundaries the same way. The top level is a plain window over the remaining rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

AggregateFunction = Callable[[str], Column]

_IS_SEED = "_is_seed"


@dataclass(frozen=True)
class Ordering:
    """Partitioning by ``keys`` and sorting by ``order``, whose first column is a non-null integer.

    Each entry of ``block_bits`` adds a level, finest first, whose blocks span ``2 ** bits`` values of
    that column. One level suits a column of known range; two also handle sparse counters.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block_bits: Sequence[int]
    descending: bool = False

    @property
    def position(self) -> str:
        return self.order[0]

    @property
    def block(self) -> Column:
        """The row's block index at the finest level."""
        return F.shiftright(self.position, self.block_bits[0])

    def reversed(self) -> "Ordering":
        return replace(self, descending=not self.descending)

    def coarser(self) -> "Ordering":
        return replace(self, block_bits=self.block_bits[1:])

    def of_blocks(self) -> "Ordering":
        """Return the ordering for block aggregates, each of which takes the position of one of its rows."""
        return replace(self.coarser(), order=[self.position])

    def window(self, seeded: bool = False) -> WindowSpec:
        """Return a window partitioned by key and ``_block``, or by key only at the top level."""
        direction = F.desc if self.descending else F.asc
        if not self.block_bits:
            return Window.partitionBy(*self.keys).orderBy(*map(direction, self.order))
        seed_order = [F.desc(_IS_SEED)] if seeded else []
        return Window.partitionBy(*self.keys, "_block").orderBy(
            *seed_order, *map(direction, self.order)
        )


def with_neighbours(
    df: DataFrame,
    ordering: Ordering,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    behind: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Add window columns that read at most ``behind`` preceding and ``ahead`` following rows.

    ``build_columns`` builds them for a given window, with ``lag``, ``lead`` or a bounded frame. Rows whose
    neighbours are all in the same block are computed within that block. The rest are computed using only
    the rows near block boundaries. Both branches reuse the same shuffle.
    """
    window = ordering.window()
    if not ordering.block_bits:
        return df.withColumns(build_columns(window))

    row_num = F.row_number().over(window)
    rows_before = row_num - 1
    rows_after = (
        F.count("*").over(_cumulative_frame(window, Window.unboundedFollowing))
        - row_num
    )
    interior_flag = f"_settled_{len(ordering.block_bits)}"
    flagged_df = df.withColumn("_block", ordering.block).withColumns(
        {
            interior_flag: (rows_before >= behind) & (rows_after >= ahead),
            "_margin": F.least(rows_before, rows_after),
        }
    )
    interior_df = (
        flagged_df.withColumns(build_columns(window))
        .where(interior_flag)
        .drop("_block", "_margin")
    )
    boundary_df = flagged_df.where(F.col("_margin") < behind + ahead).drop(
        "_block", "_margin"
    )
    cross_block_df = with_neighbours(
        boundary_df, ordering.coarser(), build_columns, behind, ahead
    ).where(~F.col(interior_flag))
    return interior_df.unionByName(cross_block_df).drop(interior_flag)


def with_lag(
    df: DataFrame, ordering: Ordering, name: str, value: Column | str
) -> DataFrame:
    """Add the previous row's ``value`` as ``name``; null on a key's first row."""
    return with_neighbours(
        df, ordering, lambda window: {name: F.lag(value).over(window)}, behind=1
    )


def with_lead(
    df: DataFrame, ordering: Ordering, name: str, value: Column | str
) -> DataFrame:
    """Add the next row's ``value`` as ``name``; null on a key's last row."""
    return with_neighbours(
        df, ordering, lambda window: {name: F.lead(value).over(window)}, ahead=1
    )


def with_running(
    df: DataFrame,
    ordering: Ordering,
    measures: Mapping[str, tuple[AggregateFunction, Column]],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates, from a key's first row through the current one.

    ``measures`` maps each new column to an aggregate function (``F.sum``, ``F.min`` or ``F.max``) and its
    input. ``totals`` maps additional columns to the measure whose final value they repeat on every row.
    Each block starts from a seed row that holds the aggregate of all preceding blocks.
    """
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in measures.items()}
    totals = totals or {}

    def accumulate(level_df: DataFrame, level: Ordering, last_row: int) -> DataFrame:
        window = level.window(seeded=True)
        running_cols = {
            name: expr.over(_cumulative_frame(window, last_row))
            for name, expr in agg_exprs.items()
        }
        if not level.block_bits:
            full_frame = _cumulative_frame(window, Window.unboundedFollowing)
            return level_df.withColumns(
                running_cols
                | {
                    name: agg_exprs[measure].over(full_frame)
                    for name, measure in totals.items()
                }
            )

        block_aggs = [
            F.min(level.position).alias(level.position),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        ]
        blocks_df = level_df.groupBy(*level.keys, level.block.alias("_block")).agg(
            *block_aggs
        )
        seeds_df = accumulate(blocks_df, level.of_blocks(), last_row=-1).withColumn(
            _IS_SEED, F.lit(True)
        )
        combined_df = level_df.withColumn(_IS_SEED, F.lit(False)).unionByName(
            seeds_df, allowMissingColumns=True
        )
        seed_totals = {
            name: F.first(name).over(_cumulative_frame(window, Window.currentRow))
            for name in totals
        }
        accumulated_df = combined_df.withColumn("_block", level.block).withColumns(
            running_cols | seed_totals
        )
        return accumulated_df.where(~F.col(_IS_SEED)).drop(_IS_SEED, "_block")

    measures_df = df.withColumns({name: value for name, (_, value) in measures.items()})
    return accumulate(measures_df, ordering, Window.currentRow)


def collapse_runs(
    df: DataFrame,
    ordering: Ordering,
    value: Column,
    measures: Mapping[str, tuple[AggregateFunction, Column]],
    expects: Column | None = None,
    preview: Column | None = None,
) -> DataFrame:
    """Return one row per run of consecutive rows: keys, first position, first ``value`` and ``measures``.

    A row continues the run when its ``value`` equals the previous row's ``expects``, which defaults to that
    row's value. The comparison is null-safe. ``previous_run.expected`` is the previous run's last expected
    value, and ``next_run`` is the ``preview`` struct of the next run's first row; each is null if there is
    no such run.

    Runs are collapsed within blocks and then merged across block boundaries, so each aggregate function
    must also be valid on its own partial results. The ordering must be ascending.
    """
    position = ordering.position
    runs_df = df.select(
        *ordering.keys,
        position,
        value.alias("value"),
        *(expr.alias(name) for name, (_, expr) in measures.items()),
        *([] if expects is None else [expects.alias("_expects")]),
        (F.struct(position) if preview is None else preview).alias("_preview"),
        F.lit(None).alias("previous_run"),
        F.lit(None).alias("next_run"),
    )
    expected = F.col("value" if expects is None else "_expects")
    first_row_cols = [position, "value", "_preview", "previous_run"]
    last_row_cols = ["next_run"] if expects is None else ["next_run", "_expects"]

    window = Window.partitionBy(*ordering.keys, "_block", "_alone").orderBy(position)
    previous = F.lag(F.struct(expected.alias("expected"))).over(window)
    is_run_start = ~F.col("value").eqNullSafe(previous["expected"])
    is_run_end = ~expected.eqNullSafe(F.lead("value").over(window))
    neighbour_cols = {
        "previous_run": F.coalesce("previous_run", F.when(is_run_start, previous)),
        "next_run": F.coalesce(
            "next_run", F.when(is_run_end, F.lead("_preview").over(window))
        ),
    }
    # A run is complete once both neighbours are known. Give it its own window partition to avoid skew.
    completed_run_key = F.when(
        F.col("previous_run").isNotNull() & F.col("next_run").isNotNull(),
        F.col(position),
    )
    for block in [
        *(F.shiftright(position, bits) for bits in ordering.block_bits),
        F.lit(0),
    ]:
        runs_df = (
            runs_df.withColumns({"_block": block, "_alone": completed_run_key})
            .withColumns(neighbour_cols)
            .withColumn(
                "_run",
                F.count("previous_run").over(
                    _cumulative_frame(window, Window.currentRow)
                ),
            )
            .groupBy(*ordering.keys, "_block", "_alone", "_run")
            .agg(
                *(F.min_by(name, position).alias(name) for name in first_row_cols),
                *(
                    agg_func(name).alias(name)
                    for name, (agg_func, _) in measures.items()
                ),
                *(F.max_by(name, position).alias(name) for name in last_row_cols),
            )
        )
    return runs_df.select(
        *ordering.keys, position, "value", *measures, "previous_run", "next_run"
    )


def _cumulative_frame(window: WindowSpec, last_row: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, last_row)
