"""FIFO allocation of supply to demand, without a queue or a join.

For each key, cumulative quantities map the ordered supplies and demands to two sequences of
contiguous intervals. A supply is allocated to a demand wherever their intervals overlap, and the
overlaps are found by sorting the interval ends.

To avoid processing a skewed key in a single task, allocation is hierarchical. Groups of rows, such
as days, are overlaid first, producing *cells* in which one supply group overlaps one demand group.
Each group's members are then split at its cell boundaries, and the resulting segments are overlaid
within each cell.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    last,
    lead,
    lit,
    struct,
    when,
)

from ledgerloom.functions.ledger import total
from ledgerloom.functions.logic import all_not_null
from ledgerloom.schemas import TOTAL_TYPE, Keys
from ledgerloom.skew import full_partition_window, union_all, cumulative_window


def allocate(df: DataFrame, keys: Keys, levels: Sequence[str]) -> DataFrame:
    """Return one row per matched ``supply`` and ``demand``, with the allocated ``quantity``.

    ``df`` must have ``is_supply`` and a positive ``quantity``. ``levels`` lists the ordering
    columns from coarse to fine, and the last must uniquely identify a row. ``supply`` and
    ``demand`` are structs of those columns; one of them is null for any unmatched remainder.

    The output never has more rows than the input. A task holds the members of one or two groups,
    plus one row for each group on the opposite side that overlaps one of them.
    """
    is_supply = col("is_supply")
    item = col("item")
    cells = None
    for depth in range(len(levels)):
        parent_keys = [*keys, "is_supply", *levels[:depth]]
        level_cols = levels[: depth + 1]
        group_totals = df.groupBy(*keys, is_supply, *level_cols).agg(
            total("quantity").alias("quantity")
        )
        members = (df if len(level_cols) == len(levels) else group_totals).select(
            *parent_keys, struct(*level_cols).alias("item"), "quantity"
        )
        if cells is None:
            root_cell_cols = {"cell": lit(0), "start": lit(None), "end": lit(None)}
            segments = _assign_intervals(
                members.withColumns(root_cell_cols), parent_keys
            )
        else:
            members_and_cells = union_all(
                [members, _explode_cells_by_group(cells, keys)]
            )
            segments = _overlay_intervals(
                _assign_intervals(members_and_cells, parent_keys),
                parent_keys,
                ["item", "cell"],
            )
        side_cols = {"supply": when(is_supply, item), "demand": when(~is_supply, item)}
        cells = _overlay_intervals(
            segments.withColumns(side_cols), [*keys, "cell"], list(side_cols)
        )
    quantity = (col("end") - col("start")).cast(TOTAL_TYPE).alias("quantity")
    return cells.select(*keys, "supply", "demand", quantity)


def _explode_cells_by_group(cells: DataFrame, keys: Keys) -> DataFrame:
    """Explode each cell into one row per participating group, using its start as the cell id."""
    owners = array(
        *(
            struct(lit(side == "supply").alias("is_supply"), col(side).alias("owner"))
            for side in ("supply", "demand")
        )
    )
    return (
        cells.select(*keys, "start", "end", inline(owners))
        .filter(all_not_null("owner"))
        .select(
            *keys, "is_supply", "owner.*", "start", "end", col("start").alias("cell")
        )
    )


def _assign_intervals(df: DataFrame, parent_keys: Keys) -> DataFrame:
    """Assign each ``item`` a ``start`` and ``end``, offset from its parent group's first cell."""
    offset = F.min("cell").over(full_partition_window(parent_keys, ["item"]))
    cumulative_end = offset + F.sum("quantity").over(
        cumulative_window(parent_keys, ["item"])
    )
    return df.withColumns(
        {
            "start": coalesce("start", cumulative_end - col("quantity")).cast(
                TOTAL_TYPE
            ),
            "end": coalesce("end", cumulative_end).cast(TOTAL_TYPE),
        }
    )


def _overlay_intervals(
    intervals: DataFrame, partition_keys: Keys, layers: Sequence[str]
) -> DataFrame:
    """Split layers of contiguous intervals at every end and fill in each layer's value per segment.

    Each interval must be non-null only in its own layer's column, and all layers must start at the
    same position.
    """
    descending_order = [desc("end")]
    previous_end = lead("end").over(
        Window.partitionBy(*partition_keys).orderBy(*descending_order)
    )
    filled_layers = {
        layer: last(layer, ignorenulls=True).over(
            cumulative_window(partition_keys, descending_order)
        )
        for layer in layers
    }
    segments = intervals.withColumns(
        {**filled_layers, "start": coalesce(previous_end, "start")}
    )
    return segments.filter(col("start") < col("end"))
