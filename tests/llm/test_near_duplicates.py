"""Test connected components, SimHash and MinHash against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import collect_list, lit, sort_array

from marketframe.llm import minhash, queries
from marketframe.llm.bucket_join import assign_tiles
from marketframe.llm.components import EDGE_SCHEMA, find_component_roots
from marketframe.llm.minhash import MinHash, minhash_classes
from marketframe.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    simhash_groups,
)
from marketframe.sources.tables import table_path
from tests.building import table
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    sort_rows,
    edge_case_documents,
    prose,
    collect_sorted_rows,
    read_sample_rows,
    make_shingles,
    min_component_ids,
)


@pytest.fixture
def small_tasks(spark):
    """Limit tasks and Arrow batches to a few rows, so each sees only a fraction of the data, as on a large table."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_component_root_is_min_node_for_long_paths_and_large_star(spark, small_tasks):
    shuffled_path = random.Random(0).sample(range(-200, 0), 200)
    edges = [
        sorted(pair, reverse=True) for pair in zip(shuffled_path, shuffled_path[1:])
    ]
    edges += [(node + 1, node) for node in range(200)] + [
        (5000, node) for node in range(1000, 2000)
    ] * 2
    assert collect_sorted_rows(
        find_component_roots(table(spark, EDGE_SCHEMA, edges)), "node", "root"
    ) == [
        *((node, -200) for node in range(-199, 0)),
        *((node, 0) for node in range(1, 201)),
        *((node, 1000) for node in (*range(1001, 2000), 5000)),
    ]


def test_tiles_are_small_and_cover_all_pairs_in_large_bucket(spark):
    nodes_df = table(
        spark,
        "bucket bigint, node bigint",
        [(min(node // 200, 1), node) for node in range(205)],
    )
    tiles = collect_sorted_rows(
        assign_tiles(nodes_df, 20)
        .groupBy("bucket", "tile")
        .agg(sort_array(collect_list("node"))),
        "*",
    )
    covered_pairs = {pair for *_, nodes in tiles for pair in combinations(nodes, 2)}
    assert covered_pairs == {
        *combinations(range(200), 2),
        *combinations(range(200, 205), 2),
    }
    assert max(len(nodes) for *_, nodes in tiles) < 70


@pytest.mark.parametrize(
    "max_distance, crowd", [(0, 512), (3, 512), (4, 512), (4, 3), (7, 8)]
)
def test_fingerprint_components_match_brute_force_for_any_bucket_size(
    spark, small_tasks, max_distance, crowd
):
    rng, fingerprints = random.Random(max_distance), set()
    for centre in (rng.getrandbits(64) for _ in range(100)):
        for distance in (0, max_distance, max_distance + 1):
            fingerprints.add(
                centre ^ sum(1 << bit for bit in rng.sample(range(64), distance))
            )
    fingerprints = sorted(fingerprints | {rng.getrandbits(20) << 44 for _ in range(60)})
    nodes = np.array(fingerprints, np.uint64).view(np.int64).tolist()

    edges = set(
        collect_sorted_rows(
            find_fingerprint_edges(
                table(spark, "node bigint", zip(nodes)), max_distance, crowd
            ),
            "*",
        )
    )
    components = min_component_ids(
        nodes, lambda a, b: (max(nodes[a], nodes[b]), min(nodes[a], nodes[b])) in edges
    )
    assert components == min_component_ids(
        nodes,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )


def reference_simhash(text: str | None) -> int:
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(shingle.encode(), 42)
            for shingle in make_shingles(text, 4)
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def test_simhash_components_match_reference_on_sample_and_edge_cases(
    spark, tables, tmp_path
):
    texts = [text for (text,) in read_sample_rows(tables, "documents", "text")]
    extra_rows = list(
        enumerate(
            texts
            + [replace_random_words(prose(9, 800), seed, 3) for seed in range(40)],
            100,
        )
    )
    edge_case_documents(spark, extra_rows).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    ids, fingerprints = zip(
        *(
            (doc_id, reference_simhash(text))
            for doc_id, text in EDGE_CASE_ROWS + extra_rows
        )
    )
    components = min_component_ids(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    actual = collect_sorted_rows(
        queries.simhash_components(spark, str(tmp_path)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == sort_rows(
        zip(ids, (f"{value:016x}" for value in fingerprints), components)
    )
    assert len(set(components)) < len(set(fingerprints))


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    extra_rows = [
        (None, prose(5)),
        (8, prose(6)),
        (30, prose(7), "en"),
        (30, prose(7), "de"),
        (31, prose(7) + " "),
    ]
    docs = edge_case_documents(spark, extra_rows)
    deduplicated_df = drop_near_duplicates(docs)
    rows = collect_sorted_rows(deduplicated_df, "*")
    assert deduplicated_df.dtypes == docs.dtypes and set(rows) <= set(
        collect_sorted_rows(docs, "*")
    )
    assert [row[0] for row in rows] == [
        None,
        -(2**63),
        -3,
        2,
        3,
        7,
        8,
        8,
        10,
        30,
        2**63 - 1,
    ]


def test_deduplication_shuffles_text_once(plain_spark):
    plain_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = (
        drop_near_duplicates(documents(plain_spark, EDGE_CASE_ROWS[:3]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.split("LocalTableScan")[0].count("Exchange") == 1


def jaccard(left: set, right: set) -> float:
    return (
        0.0
        if left.isdisjoint(right) and left != right
        else len(left & right) / len(left | right) if left else 1.0
    )


def test_minhash_signatures_match_reference_and_estimate_jaccard(spark):
    hasher, base_text = MinHash(), prose(9, 400)
    texts = [text for _, text in EDGE_CASE_ROWS if len(text or "") < 50_000] + [
        replace_random_words(base_text, n, n) for n in range(0, 90, 3)
    ]
    signatures_df = documents(spark, enumerate(texts)).select(
        "doc_id",
        hasher.signature("text").alias("own"),
        hasher.signature(lit(base_text)).alias("base"),
    )
    coefficients = [xxhash.xxh64_intdigest(b"%d" % i, hasher.seed) for i in range(256)]
    errors = []
    for text, (_, signature, similarity) in zip(
        texts,
        collect_sorted_rows(
            signatures_df, "doc_id", "own", hasher.likeness("own", "base")
        ),
    ):
        keys = [
            xxhash.xxh64_intdigest(shingle.encode(), 42) >> 32
            for shingle in make_shingles(text, 5)
        ]
        min_hashes = [
            min(((a * key + b) % 2**64 >> 32 for key in keys), default=2**32 - 1)
            for a, b in zip(coefficients[::2], coefficients[1::2])
        ]
        assert np.frombuffer(signature, ">u4").tolist() == min_hashes
        errors.append(
            similarity
            - jaccard(set(make_shingles(text, 5)), set(make_shingles(base_text, 5)))
        )
    assert np.abs(errors).max() < 0.15 and abs(np.mean(errors)) < 0.03


def test_minhash_classes_match_exact_jaccard_classes(spark, tables, monkeypatch):
    monkeypatch.setattr(minhash, "_SIGNATURES_PER_PART", 8)
    monkeypatch.setattr(minhash, "_SHINGLE_SETS_PER_PART", 8)
    near_threshold_texts = [
        replace_random_words(prose(9, 200), seed, 2 + seed % 5) for seed in range(60)
    ]
    at_threshold_texts = ["a b c d e f g h", "a b c d e f g h i"]
    texts = (
        [text for (text,) in read_sample_rows(tables, "documents", "text")]
        + near_threshold_texts
        + at_threshold_texts
    )
    extra_rows = list(enumerate(texts, 100))
    ids, shingle_sets = zip(
        *(
            (doc_id, set(make_shingles(text, 5)))
            for doc_id, text in EDGE_CASE_ROWS + extra_rows
        )
    )
    classes = min_component_ids(
        ids, lambda a, b: jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    )
    assert collect_sorted_rows(
        minhash_classes(edge_case_documents(spark, extra_rows)), "doc_id", "class_id"
    ) == sort_rows(zip(ids, classes))
    assert classes[-1] == classes[-2] and 1 < len(set(classes[-62:-2])) < 60


@pytest.mark.parametrize(
    "operator", [simhash_groups, drop_near_duplicates, minhash_classes]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).isEmpty()
