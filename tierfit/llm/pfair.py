"""Compute one period of an earliest-deadline-first Pfair schedule for any number of sources, using only built-ins.

A source of weight ``w`` gets ``w`` turns in a period of ``P`` slots, where ``P`` is the sum of all weights. Turn ``j``
is released at ``floor(j * P / w)`` and is due before ``ceil((j + 1) * P / w)``. Each slot is assigned to the released
turn with the earliest deadline, which keeps every source's absolute lag below one turn (Baruah et al., 1996).

The schedule is computed without a sequential scan of the slots (following Dekel and Sahni, 1983). The period is
modelled as a tree in which each node is split into a few hundred sub-intervals, or *cells*. A bottom-up pass finds
the turns released in each node that would overflow into the next even with no backlog. A top-down pass then assigns
each node's turns to its cells. Sources of equal weight are processed as one batch, and turns with only one eligible
cell are counted rather than queued.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfit.frames import frozen
from tierfit.llm.relations import shuffle_partitions

# Maximum cells per node. Fewer are used if a node could otherwise receive more than _BATCHES_PER_NODE batches.
MAX_CELLS, _BATCHES_PER_NODE = 1024, 1 << 19

# A batch is one turn of ``count`` equal-weight sources, starting at member ``first``. Batches sort by priority. Bit
# ``k`` of ``late`` is set if the batch overflows the level-``k`` cell in which it is released.
_BATCH_FIELDS = ("deadline", "lightness", "first", "count", "turn", "release", "late")
_BATCH_ARRAY_TYPE = (
    f"ARRAY<STRUCT<{', '.join(f'{name}: BIGINT' for name in _BATCH_FIELDS)}>>"
)


def release_and_deadline(
    turn: Column, weight: Column, period: int
) -> dict[str, Column]:
    """Return a turn's ``release`` and ``deadline``, using exact decimal arithmetic to avoid 64-bit overflow."""
    start = turn.cast("decimal(19, 0)") * period
    ceil_offset = period + weight - 1
    return {
        "release": F.call_function("div", start, weight),
        "deadline": F.call_function("div", start + ceil_offset, weight),
    }


def schedule_period_slots(weights: DataFrame, period: int, n_weights: int) -> DataFrame:
    """Assign a ``slot`` to each (``weight``, ``member``, ``turn``), returning one row per slot in the period.

    ``weights`` has ``n_weights`` rows, each with a distinct positive ``weight`` and its member ``count``. Deadline
    ties are broken by higher weight, then by lower member index.
    """
    weight = F.col("weight")
    zero = F.lit(0).cast("bigint")
    limit = F.lit(MAX_CELLS)
    chunks = weights.withColumn(
        "turn", F.explode(F.sequence(zero, weight - 1, limit))
    ).repartition("weight", "turn")
    turns = chunks.withColumn(
        "turn",
        F.explode(F.sequence("turn", F.least(F.col("turn") + limit, weight) - 1)),
    )
    fields = {"lightness": -weight, "first": zero, "late": zero} | release_and_deadline(
        F.col("turn"), weight, period
    )
    batches = turns.withColumns(fields).select(*_BATCH_FIELDS)

    max_fanout = max(2, min(MAX_CELLS, _BATCHES_PER_NODE // max(n_weights, 1)))
    depth = 1
    while max_fanout**depth < period:
        depth += 1
    n_cells = min(max_fanout, math.ceil(period ** (1 / depth)) + 1)
    for level in range(depth - 1):
        node = F.expr(f"release DIV {n_cells ** (level + 1)}")
        assigned = _assign_batches_to_cells(
            batches.withColumn("node", node), level, n_cells
        )
        overflow_bits = F.col("late") + F.when(
            F.col("cell") >= (node + 1) * n_cells, 2 << level
        ).otherwise(0)
        grouped = assigned.withColumn("late", overflow_bits).groupBy(
            "deadline", "lightness", "turn", "release", "late"
        )
        batches = frozen(
            grouped.agg(F.min("first").alias("first"), F.sum("count").alias("count"))
        )
    batches = batches.withColumn("cell", zero)
    for level in reversed(range(depth)):
        batches = frozen(
            _assign_batches_to_cells(
                batches.withColumnRenamed("cell", "node"), level, n_cells
            )
        )
    return batches.selectExpr(
        "-lightness AS weight", "first AS member", "turn", "cell AS slot"
    )


def _assign_batches_to_cells(batches: DataFrame, level: int, n_cells: int) -> DataFrame:
    """Assign each batch a ``cell`` in its ``node``, splitting as needed. Overflow goes to the cell after the node."""
    cell_size = n_cells**level
    first_cell = F.col("node") * n_cells
    earliest_cell = F.expr(f"release DIV {cell_size} + bit_get(late, {level})")
    candidates = batches.withColumn("cell", F.greatest(earliest_cell, first_cell))
    is_flexible = F.expr(f"(deadline - 1) DIV {cell_size} > cell") & (
        F.col("cell") < first_cell + n_cells
    )

    capacity = cell_size - F.sum(F.when(is_flexible, 0).otherwise(F.col("count")))
    summary = F.struct(
        capacity.alias("room"),
        F.collect_list(F.when(is_flexible, F.struct(*_BATCH_FIELDS))).alias("arrivals"),
    )
    by_cell = candidates.groupBy("node", "cell").agg(summary.alias("offer"))
    # Nodes are small but expensive to process, so adaptive query execution would coalesce too many into one task.
    by_cell = by_cell.repartition(shuffle_partitions(batches), "node")
    nodes = by_cell.groupBy("node").agg(
        F.map_from_entries(F.collect_list(F.struct("cell", "offer"))).alias("offers")
    )

    def fill_cell(state: Column, cell: Column) -> Column:
        entry = F.try_element_at("offers", cell)
        queue = F.sort_array(
            F.concat(state["waiting"], F.coalesce(entry["arrivals"], F.array()))
        )
        # Bind the queue to a lambda argument so that it is sorted only once.
        bound = F.array(
            F.struct(
                queue.alias("queue"),
                F.coalesce(entry["room"], F.lit(cell_size)).alias("room"),
            )
        )
        return F.transform(
            bound,
            lambda args: _dequeue_turns(state["dealt"], args["queue"], args["room"]),
        )[0]

    initial = F.struct(
        F.array().cast(f"ARRAY<{_BATCH_ARRAY_TYPE}>").alias("dealt"),
        F.array().cast(_BATCH_ARRAY_TYPE).alias("waiting"),
    )
    cells = F.sequence(first_cell, first_cell + n_cells - 1)
    schedule = F.aggregate(
        cells,
        initial,
        fill_cell,
        lambda state: F.concat(state["dealt"], F.array(state["waiting"])),
    )
    cell_batches = nodes.select(
        "node", F.posexplode(schedule).alias("place", "batches")
    )
    assigned = cell_batches.select(
        F.inline("batches"), (first_cell + F.col("place")).alias("cell")
    )
    return assigned.filter(F.col("count") > 0).unionByName(
        candidates.filter(~is_flexible).drop("node")
    )


def _dequeue_turns(assigned: Column, queue: Column, capacity: Column) -> Column:
    """Append the first ``capacity`` turns of the queue to ``assigned`` and return the rest as ``waiting``."""

    def accumulate_batch(acc: Column, batch: Column) -> Column:
        total = acc["total"] + batch["count"]
        fits = total <= capacity
        free_slots = F.when(fits, capacity - total).otherwise(acc["left"])
        return F.struct(
            (acc["n"] + fits.cast("int")).alias("n"),
            total.alias("total"),
            free_slots.alias("left"),
        )

    def split_queue(acc: Column) -> Column:
        n, free_slots = acc["n"], acc["left"]

        def get_remainder(batch: Column) -> Column:
            return batch.withField("first", batch["first"] + free_slots).withField(
                "count", batch["count"] - free_slots
            )

        split_batch = F.slice(queue, n + 1, 1)
        dequeued = F.concat(
            F.slice(queue, 1, n),
            F.transform(
                split_batch, lambda batch: batch.withField("count", free_slots)
            ),
        )
        waiting = F.concat(
            F.transform(split_batch, get_remainder),
            F.slice(queue, n + 2, F.size(queue)),
        )
        return F.struct(
            F.concat(assigned, F.array(dequeued)).alias("dealt"),
            waiting.alias("waiting"),
        )

    initial = F.struct(
        F.lit(0).alias("n"),
        F.lit(0).cast("bigint").alias("total"),
        capacity.alias("left"),
    )
    return F.aggregate(
        F.slice(queue, 1, F.least(capacity, F.size(queue)).cast("int")),
        initial,
        accumulate_batch,
        split_queue,
    )
