"""Weighted interleaving of sources by proportionate-fair (Pfair) scheduling, using only DataFrame functions.

Block ``k`` (zero-based) of a source with weight ``w`` is released at slot ``floor(k / w)`` and is due before slot
``ceil((k + 1) / w)``. Each slot takes the released block with the earliest deadline. After any ``t`` slots, every
source is less than one block from its target ``w * t`` (Baruah et al., "Proportionate Progress", 1996).

Sorting by deadline alone would schedule a high-weight source's blocks before their release, and the exact algorithm is
sequential. However, its dependence on history is bounded: once all blocks pending at a given slot are due, only their
count matters, and that has a closed form. Each period of slots is therefore computed independently in its own row,
after a warm-up that reproduces the exact state of the sequential algorithm.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    overlay,
    repeat,
    row_number,
    rpad,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from marketframe.operators.partitioning import (
    get_input_size,
    salted_left_join,
    get_target_parallelism,
)
from marketframe.storage.scratch import stage_to_parquet

# Sources with a weight below 1 / RESOLUTION share one stream, the pool. This bounds each period's warm-up.
RESOLUTION = 2000
_POOL_STREAM_ID = 0
_MIN_PERIOD = 256

# Prevents floating-point error from rounding a quotient that should be an integer in the wrong direction.
_TOLERANCE = 1e-13

# The source table is broadcast only up to this size in Parquet.
_BROADCAST_BYTES = 2 << 20

SCHEDULE_COLUMNS = (
    "weight",
    "block",
    "release",
    "deadline",
    "slot",
    "block_offset",
    "in_mix",
)


def _effective_size(size: Column | None) -> Column:
    return (
        lit(1).cast("bigint") if size is None else greatest(size.cast("bigint"), lit(1))
    )


def compute_temperature_weights(
    docs: DataFrame, exponent: float = 0.5, size: Column | None = None
) -> DataFrame:
    """Compute a ``weight`` per ``source`` that downsamples large sources and uses small ones fully, without repeats.

    Each source's target share of the corpus is proportional to its size raised to ``exponent``, and its weight is that
    target capped at its actual size. An exponent of 1 keeps the original proportions. Null is a valid source.
    """
    sizes = stage_to_parquet(
        docs.groupBy("source").agg(F.sum(_effective_size(size)).alias("size")),
        "source-sizes",
    )
    scaled_size = F.pow("size", exponent)
    target_size = scaled_size * sizes.agg(F.sum("size") / F.sum(scaled_size)).scalar()
    return sizes.select("source", least(col("size"), target_size).alias("weight"))


def _source_join_key() -> Column:
    """Build a null-safe join key from ``source``."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _floor_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _release_slot(block: Column, weight: Column) -> Column:
    return floor(block / weight * (1 + _TOLERANCE))


def _deadline_slot(block: Column, weight: Column) -> Column:
    return ceil((block + 1) / weight * (1 - _TOLERANCE))


def _count_released_before(slot: Column, weight: Column) -> Column:
    lower_bound = floor(slot * weight)
    return lower_bound + (_release_slot(lower_bound, weight) < slot).cast("bigint")


def _blocks_by_deadline(streams: Column, first: Column, end: Column) -> Column:
    """Return the blocks released in slots ``[first, end)``, sorted by deadline with ties broken by stream id.

    Pool blocks are due immediately. This puts the pool less than one block ahead, so no other block misses its deadline.
    """

    def list_stream_blocks(stream: Column) -> Column:
        def build_block_struct(block: Column) -> Column:
            release = _release_slot(block, stream.weight)
            due = when(stream.stream == _POOL_STREAM_ID, release + 1).otherwise(
                _deadline_slot(block, stream.weight)
            )
            fields = dict(
                due=due,
                stream=stream.stream,
                block=block,
                release=release,
                left=stream.blocks - block,
            )
            return struct(*(value.alias(name) for name, value in fields.items()))

        low = _count_released_before(first, stream.weight)
        high = _count_released_before(end, stream.weight)
        return transform(
            F.filter(sequence(low, high), lambda block: block < high),
            build_block_struct,
        )

    return sort_array(flatten(transform(streams, list_stream_blocks)))


def _assign_earliest_free_slots(
    releases: Column, first: Column, waiting: Column, n_slots: int
) -> Column:
    """Greedily assign the first free slot at or after each release. ``waiting`` slots from ``first`` are reserved."""

    def assign_slot(state: Column, release: Column) -> Column:
        def reserve_slot(index: Column) -> Column:
            occupancy = overlay(state.marks, lit("x"), index)
            slots = array_append(state.slots, first + index - 1)
            return struct(occupancy.alias("marks"), slots.alias("slots"))

        # Wrap the index in a single-element array so that the search is evaluated only once.
        return transform(
            array(F.position(lit("."), state.marks, (release - first + 1).cast("int"))),
            reserve_slot,
        )[0]

    occupancy = rpad(repeat(lit("x"), waiting.cast("int")), n_slots, ".")
    initial_state = struct(
        occupancy.alias("marks"), array().cast("array<bigint>").alias("slots")
    )
    return aggregate(releases, initial_state, assign_slot, lambda state: state.slots)


def _has_slot(resolution: int) -> Column:
    return col("weight") * resolution >= 1 - _TOLERANCE


def _assign_streams(sizes: DataFrame, weights: DataFrame, resolution: int) -> DataFrame:
    """Return each weighted source's ``size``, normalized ``weight`` and assigned ``stream``.

    Sources with a weight of at least ``1 / resolution`` get dedicated streams, numbered from 1. The rest are pooled.
    """
    valid = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    by_source = valid.groupBy(_source_join_key().alias("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted = stage_to_parquet(sizes.join(by_source, "source"), "weighted-sources")
    normalized = weighted.withColumn(
        "weight", col("weight") / weighted.agg(F.sum("weight")).scalar()
    )
    has_slot = _has_slot(resolution)
    stream_id = row_number().over(Window.partitionBy(has_slot).orderBy("source"))
    dedicated = normalized.filter(has_slot).withColumn("stream", stream_id)
    pooled = normalized.filter(~has_slot)
    return stage_to_parquet(
        dedicated.unionByName(pooled.withColumn("stream", lit(_POOL_STREAM_ID))),
        "streams",
    )


def _build_slot_schedule(
    totals: DataFrame, with_surplus: bool
) -> tuple[DataFrame, int]:
    """Return the ``slot`` of each ``block`` per non-pool ``stream``, and the first slot where a stream is exhausted."""
    weight = col("weight")
    blocks = col("blocks")
    is_pool = col("stream") == _POOL_STREAM_ID
    n_streams, max_stride, first_end, last_end, pool_end = totals.agg(
        count("*"),
        F.max(when(~is_pool, 1 / weight)),
        F.min(_deadline_slot(blocks, weight)),
        F.max(when(~is_pool, _deadline_slot(blocks, weight))),
        F.min(when(is_pool, _release_slot(blocks, weight))),
    ).first()
    warmup = math.ceil(max_stride or 0) + 1
    period = max(warmup, _MIN_PERIOD)
    n_slots = (last_end if with_surplus else first_end) or 0

    spark = totals.sparkSession
    start = col("id")
    streams = col("streams")
    periods = spark.range(
        0,
        n_slots,
        period,
        min(n_slots // (16 * period) + 1, get_target_parallelism(spark)),
    )
    periods = periods.crossJoin(
        broadcast(totals.agg(collect_list(struct("*")).alias("streams")))
    )
    first = greatest(start - warmup, lit(0))
    backlog = aggregate(
        streams,
        -first,
        lambda acc, stream: acc + _count_released_before(first, stream.weight),
    )
    queues = periods.withColumns(
        {
            "waiting": backlog,
            "queue": _blocks_by_deadline(streams, first, start + period),
        }
    )
    slots = _assign_earliest_free_slots(
        col("queue.release"), first, col("waiting"), warmup + period + n_streams + 1
    )
    assigned = queues.select(
        start, inline(arrays_zip("queue", slots.alias("slot")))
    ).select(start, "queue.*", "slot")
    should_keep = (
        col("slot").between(start, start + period - 1) & (col("left") >= 0) & ~is_pool
    )
    schedule = stage_to_parquet(
        assigned.filter(should_keep).select("stream", "block", "slot", "left"),
        "timetable",
    )

    (dedicated_end,) = schedule.filter(col("left") == 0).agg(F.min("slot")).first()
    return schedule.drop("left"), min(
        (end for end in (dedicated_end, pool_end) if end is not None), default=0
    )


def _with_stream(rows: DataFrame, streams: DataFrame) -> DataFrame:
    """Add each row's ``stream``, or -1 if its source has no ``share``. The join tolerates any skew in ``source``."""
    streams = streams.select("source", "stream", col("weight").alias("share"))
    if get_input_size(streams).bytes <= _BROADCAST_BYTES:
        return rows.join(broadcast(streams), "source", "left").fillna({"stream": -1})
    return salted_left_join(rows, streams, ["source"], "draw").fillna({"stream": -1})


def _with_position(
    rows: DataFrame, key: str, range_id: Column, *order: str
) -> DataFrame:
    """Set ``position`` to the total size of preceding rows per ``key``, sorted by ``range_id``, ``order`` and ``draw``.

    Each key's rows are partitioned by ``range_id`` so that no window partition holds an entire source.
    """
    ranged = rows.withColumn("range", range_id)
    totals = ranged.groupBy(key, "range").agg(F.sum("size").alias("total"))
    preceding_total = F.sum("total").over(
        Window.partitionBy(key).orderBy("range")
    ) - col("total")
    range_starts = totals.select(key, "range", preceding_total.alias("range_start"))
    range_window = Window.partitionBy(key, "range").orderBy(*order, "draw", "tie_break")
    running_total = F.sum("size").over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    position = col("range_start") + running_total - col("size")
    return (
        ranged.join(range_starts, [key, "range"])
        .withColumn("position", position)
        .drop("range", "range_start")
    )


def _with_stream_position(rows: DataFrame, streams: DataFrame) -> DataFrame:
    """Add each row's ``stream`` and its ``position`` in that stream. Pooled sources are interleaved by weight."""
    bits = (4 * get_target_parallelism(rows.sparkSession)).bit_length()
    rows = _with_stream(rows, streams)
    hash_range = shiftright("draw", 64 - bits)
    is_pool = col("stream") == _POOL_STREAM_ID
    n_pooled, max_mix_size = streams.agg(
        count_if(is_pool), F.min(col("size") / col("weight"))
    ).first()
    if n_pooled < 2:
        return _with_position(rows, "stream", hash_range)

    # Jitter each document's sort key within its span so that equal sources do not cluster in the same ranges.
    jitter = (shiftrightunsigned(xxhash64("source", "draw"), 11) + 1) / float(2**53)
    position = col("position")
    size = col("size")
    share = col("share")
    pooled = _with_position(rows.filter(is_pool), "source", hash_range)
    pooled = pooled.withColumn("turn", (position + jitter * size) / share)
    is_surplus = (position + size) / share > max_mix_size * (1 + _TOLERANCE)
    pool_range = struct(is_surplus, floor(log2("turn") * 2**bits))
    pooled = _with_position(pooled, "stream", pool_range, "turn").drop("turn")
    return _with_position(rows.filter(~is_pool), "stream", hash_range).unionByName(
        pooled
    )


def _schedule_rows(
    docs: DataFrame,
    weights: DataFrame | Mapping,
    block_size: int,
    size: Column | None,
    resolution: int,
    seed: int,
    with_surplus: bool,
) -> DataFrame:
    """Return each document as a ``row`` struct plus ``SCHEDULE_COLUMNS``. ``with_surplus`` keeps rows not in the mix."""
    if block_size < 1:
        raise ValueError("block_size must be at least 1")
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    rows = docs.select(
        struct("*").alias("row"),
        _source_join_key().alias("source"),
        _effective_size(size).alias("size"),
        xxhash64("doc_id", lit(seed)).alias("draw"),
    ).withColumn("tie_break", xxhash64(col("row").cast("string")))
    streams = _assign_streams(
        rows.groupBy("source").agg(F.sum("size").alias("size")), weights, resolution
    )
    n_blocks = _floor_div(F.sum("size") + block_size - 1, lit(block_size))
    totals = streams.groupBy("stream").agg(
        F.sum("weight").alias("weight"), n_blocks.alias("blocks")
    )
    totals = stage_to_parquet(totals, "stream-totals")
    slot_schedule, mix_length = _build_slot_schedule(totals, with_surplus)

    position = col("position")
    block = col("block")
    weight = col("weight")
    positioned = _with_stream_position(rows, streams).join(
        broadcast(totals), "stream", "left"
    )
    with_blocks = positioned.withColumn("block", _floor_div(position, lit(block_size)))
    slot = when(
        col("stream") == _POOL_STREAM_ID, _release_slot(block, weight)
    ).otherwise(col("slot"))
    scheduled = with_blocks.join(slot_schedule, ["stream", "block"], "left").select(
        "row",
        coalesce(weight, lit(0.0)).alias("weight"),
        when(weight.isNotNull(), block).alias("block"),
        _release_slot(block, weight).alias("release"),
        _deadline_slot(block, weight).alias("deadline"),
        slot.alias("slot"),
        when(weight.isNotNull(), position % block_size).alias("block_offset"),
        coalesce(slot < mix_length, lit(False)).alias("in_mix"),
    )
    return scheduled if with_surplus else scheduled.filter("in_mix")


def schedule_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    block_size: int = 4,
    size: Column | None = None,
    resolution: int = RESOLUTION,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``SCHEDULE_COLUMNS`` per row; ``slot`` and ``block_offset`` define the order.

    Each source is shuffled by ``seed`` and split into blocks of ``block_size`` documents. If ``size`` is given, such as
    a token count, blocks and weights use that unit, and a document belongs to the block in which it starts. ``weights``
    (``source``, ``weight``) are normalized over the sources that have documents, and are not rounded. All sources with
    a weight below ``1 / resolution`` are pooled into shared blocks in proportion to their weights, and report the
    pool's total ``weight``. The mix ends when the first source, or the pool, is exhausted, with each less than one
    block from its target share. ``in_mix`` is false for the remaining rows.

    Null is a valid source. A source whose weight is missing, non-finite or non-positive has null slots and is excluded
    from the mix. Sizes that are null or below 1 count as 1, and text is otherwise unused. Rows with null ids and
    duplicate rows are each scheduled, with ties broken by a row hash. Empty input produces empty output, and other
    columns may have any name.
    """
    input_docs = docs.select("doc_id", "source", _effective_size(size).alias("size"))
    rows = _schedule_rows(
        input_docs,
        weights,
        block_size,
        col("size"),
        resolution,
        seed,
        with_surplus=True,
    )
    return rows.select("row.doc_id", "row.source", *SCHEDULE_COLUMNS)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    block_size: int = 4,
    size: Column | None = None,
    resolution: int = RESOLUTION,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that ``schedule_sources`` includes in the mix, in schedule order and with the input schema."""
    rows = _schedule_rows(
        docs, weights, block_size, size, resolution, seed, with_surplus=False
    )
    return rows.orderBy("slot", "block_offset").select("row.*")
