"""Test source mixing against a sequential reference schedule and the bound on deviation from target shares."""

import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from marketframe.llm import mixing, queries
from marketframe.llm.mixing import (
    mix_sources,
    schedule_sources,
    compute_temperature_weights,
)
from tests.llm.building import (
    documents,
    edge_case_documents,
    collect_sorted_rows,
    read_sample_rows,
)


def make_source_rows(sizes: dict) -> list[tuple]:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (doc_id, "x" * (doc_id % 9), None, source)
        for doc_id, source in enumerate(sources, 100)
    ]


def reference_schedule(
    weights: dict[str, int], block_counts: dict[str, int]
) -> list[tuple]:
    """Schedule released blocks by earliest deadline first, stopping when the selected source is exhausted."""
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    n_scheduled, schedule = Counter(), []
    while True:
        candidates = [
            (
                math.ceil((n_scheduled[s] + 1) / share),
                s,
                math.floor(n_scheduled[s] / share),
            )
            for s, share in shares.items()
        ]
        deadline, source, release = min(
            candidate for candidate in candidates if candidate[2] <= len(schedule)
        )
        if n_scheduled[source] == block_counts[source]:
            return schedule
        schedule.append((len(schedule), source, n_scheduled[source], release, deadline))
        n_scheduled[source] += 1


def largest_deviation(sources: list, shares: dict) -> float:
    n_scheduled, max_deviation = Counter(), 0.0
    for n_slots, source in enumerate(sources, 1):
        n_scheduled[source] += 1
        max_deviation = max(
            max_deviation,
            *(abs(n_scheduled[s] - share * n_slots) for s, share in shares.items()),
        )
    return max_deviation


def test_schedule_matches_reference_over_multiple_periods(spark):
    # Scheduling by deadline alone would put the heavy source four blocks ahead of its target share.
    weights = {"heavy": 10, "medium": 3, **{f"light {i}": 1 for i in range(7)}}
    sizes = {
        source: 200 if source == "heavy" else 25 * weight
        for source, weight in weights.items()
    }
    docs_df = documents(spark, make_source_rows(sizes))
    columns = (
        "slot",
        "source",
        "block",
        "release",
        "deadline",
        "block_offset",
        "in_mix",
        "doc_id",
    )
    actual = collect_sorted_rows(
        schedule_sources(docs_df, weights, block_size=3, resolution=20), *columns
    )

    expected = reference_schedule(
        weights, {source: math.ceil(size / 3) for source, size in sizes.items()}
    )
    assert (
        sorted({row[:5] for row in actual if row[6]}) == expected
        and len(expected) > 100
    )
    assert (
        len({(row[0], row[5]) for row in actual})
        == len({row[7] for row in actual})
        == sum(sizes.values())
    )
    assert (
        largest_deviation(
            [row[1] for row in expected],
            {s: weight / 20 for s, weight in weights.items()},
        )
        < 1
    )
    assert (
        collect_sorted_rows(
            schedule_sources(docs_df.repartition(3), weights, block_size=3), *columns
        )
        == actual
    )


def test_schedule_matches_reference_when_period_exceeds_resolution(spark):
    weights = {
        "heavy": 1009,
        "medium": 307,
        **{f"light {i}": 23 + 3 * i for i in range(9)},
    }
    docs_df = documents(spark, make_source_rows(weights))
    schedule_df = schedule_sources(
        docs_df, weights, block_size=1, resolution=100
    ).filter("in_mix")
    assert collect_sorted_rows(
        schedule_df, "slot", "source", "block", "release", "deadline"
    ) == reference_schedule(weights, weights)


def test_long_tail_sources_match_target_weights(spark):
    sizes = {"hot": 2000, "odd": 24, **{f"small {i}": 40 for i in range(50)}}
    docs_df = documents(spark, make_source_rows(sizes))
    weights = dict(
        collect_sorted_rows(compute_temperature_weights(docs_df), "source", "weight")
    )
    rows = collect_sorted_rows(
        schedule_sources(docs_df, weights, resolution=120).filter("in_mix"),
        "slot",
        "source",
    )
    assert Counter(source for _, source in rows) == {
        **sizes,
        "hot": pytest.approx(weights["hot"], abs=8),
    }
    shares = {
        source: weight / sum(weights.values()) for source, weight in weights.items()
    }
    assert (
        list(dict(rows)) == list(range(len(dict(rows))))
        and largest_deviation(list(dict(rows).values()), shares) < 1
    )


def test_pooled_sources_match_individual_weights(spark):
    weights = {
        "heavy": 800,
        **{f"{kind} {i}": 5 for kind in ("whole", "thinned") for i in range(20)},
    }
    docs_df = documents(
        spark,
        make_source_rows(
            {s: 30 if "thinned" in s else weight for s, weight in weights.items()}
        ),
    )
    source_counts = Counter(
        row.source for row in mix_sources(docs_df, weights, resolution=20).collect()
    )
    # The pool may exceed its target share by one block at the end of the mix.
    excess_counts = source_counts - Counter(weights)
    assert (
        source_counts >= Counter(weights)
        and excess_counts.total() == len(excess_counts) <= 4
    )


@pytest.mark.parametrize("rare, size", [("rare", 5), (None, 1)])
def test_single_source_below_resolution_is_fully_included(spark, rare, size):
    sizes = {"hot": 6000, **{f"even {i}": 2400 for i in range(5)}, rare: size}
    docs_df = documents(spark, make_source_rows(sizes))
    rows = collect_sorted_rows(
        schedule_sources(docs_df, compute_temperature_weights(docs_df)).filter(
            "in_mix"
        ),
        "slot",
        "source",
        "weight",
    )
    source_by_slot = {row[0]: row[1] for row in rows}
    shares = {row[1]: row[2] for row in rows}
    assert [row[1] for row in rows].count(rare) == size and 0 < shares[
        rare
    ] < 1 / mixing.RESOLUTION
    assert (
        list(source_by_slot) == list(range(len(source_by_slot)))
        and largest_deviation(list(source_by_slot.values()), shares) < 1
    )


def test_supports_weighting_by_character_count(spark):
    docs_df = documents(
        spark,
        [
            (n, "x" * (10 if n % 2 else 40), None, "short" if n % 2 else "long")
            for n in range(400)
        ],
    )
    mixed_df = mix_sources(
        docs_df, {"short": 1, "long": 1}, block_size=200, size=length("text")
    )
    assert collect_sorted_rows(
        mixed_df.groupBy("source").agg(F.sum(length("text"))), "*"
    ) == [("long", 2200), ("short", 2000)]


def test_large_source_is_downsampled_and_tiny_source_does_not_truncate_mix(spark):
    docs_df = documents(
        spark, make_source_rows({"large": 900, "small": 100, "tiny": 1})
    )
    source_counts = dict(
        collect_sorted_rows(
            mix_sources(docs_df, compute_temperature_weights(docs_df), block_size=1)
            .groupBy("source")
            .count(),
            "*",
        )
    )
    assert (
        source_counts["large"] == pytest.approx(1001 * 30 / 41, abs=8)
        and source_counts["small"] == 100
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [mixing._BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_pools_sources_when_source_count_exceeds_resolution(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(mixing, "_BROADCAST_BYTES", broadcast_bytes)
    light_sources = {f"light {i}": 1 for i in range(100)}
    docs_df = documents(spark, make_source_rows({"heavy": 500, **light_sources}))
    mixed_df = mix_sources(
        docs_df, {"heavy": 300, **light_sources}, block_size=1, resolution=20
    )
    sources = [row.source.split()[0] for row in mixed_df.collect()]
    assert (
        sources.count("light") == 100
        and largest_deviation(sources, {"heavy": 0.75, "light": 0.25}) < 1
    )


def test_handles_edge_case_rows_and_weights(spark):
    docs_df = edge_case_documents(
        spark, make_source_rows({"a": 40, "unlisted": 2, "zero": 2, "undefined": 2})
    )
    weights = {None: 1, "a": 1, "zero": 0, "undefined": float("nan"), "absent": 5}
    schedule = collect_sorted_rows(
        schedule_sources(docs_df, weights, block_size=1),
        "slot",
        "doc_id",
        "source",
        "weight",
        "in_mix",
    )
    assert Counter(row[2:] for row in schedule) == {
        (None, 0.5, True): 13,
        ("a", 0.5, True): 13,
        ("a", 0.5, False): 27,
        **{(source, 0, False): 2 for source in ("unlisted", "zero", "undefined")},
    }
    mixed_df = mix_sources(docs_df, weights, block_size=1)
    rows = [tuple(row) for row in mixed_df.collect()]
    assert mixed_df.dtypes == docs_df.dtypes and not Counter(rows) - Counter(
        collect_sorted_rows(docs_df, "*")
    )
    assert [row[0] for row in rows] == [row[1] for row in schedule if row[4]]


def test_empty_input_or_weights_produce_empty_mix(spark):
    empty_df = documents(spark, [])
    assert schedule_sources(empty_df, compute_temperature_weights(empty_df)).isEmpty()
    assert collect_sorted_rows(
        schedule_sources(documents(spark, [(1, "x")]), {}), "slot", "in_mix"
    ) == [(None, False)]


def test_schedules_sample_corpus_without_python_udfs(spark, tables):
    schedule_df = queries.source_schedule(spark, tables)
    plan = schedule_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|Cartesian|NestedLoop", plan
    )
    rows = collect_sorted_rows(
        schedule_df, "slot", "source", "weight", "in_mix", "doc_id"
    )
    assert sorted(row[4:] for row in rows) == sorted(
        read_sample_rows(tables, "documents", "doc_id")
    )
    source_by_slot = {row[0]: row[1] for row in rows if row[3]}
    assert list(source_by_slot) == list(range(len(source_by_slot)))
    assert (
        largest_deviation(
            list(source_by_slot.values()), {row[1]: row[2] for row in rows}
        )
        < 1
    )
