"""Tests for Pfair interleaving against a sequential earliest-deadline-first (EDF) scheduler."""

import heapq
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_document,
    create_dataframe,
    extra_columns_preserved,
    with_conflicting_columns,
)
from tests.support.frames import table
from tierfit.llm.mixing import (
    Mixture,
    build_damped_mixture,
    interleave,
    select_mixture_documents,
)
from tierfit.llm.pfair import release_and_deadline


def reference_slot_schedule(weights, n_slots):
    shares = [Fraction(weight, sum(weights)) for weight in weights]
    allocated = [0] * len(weights)
    for slot in range(n_slots):
        released = [
            source
            for source, share in enumerate(shares)
            if share and allocated[source] // share <= slot
        ]
        source = min(
            released,
            key=lambda source: math.ceil((allocated[source] + 1) / shares[source]),
        )
        allocated[source] += 1
        yield source


def make_sized_documents(sizes_by_source):
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return [
        make_document(n, "é" * size, source=source)
        for n, (source, size) in enumerate(pairs)
    ]


def earliest_deadline_first(weights):
    """Yield the source for each slot in one period, breaking deadline ties by highest weight, then lowest index."""
    period = sum(weights)
    allocated = Counter()
    releases = defaultdict(list, {0: range(len(weights))})
    ready = []
    for slot in range(period):
        for source in releases.pop(slot, ()):
            heapq.heappush(
                ready,
                (
                    -(-(allocated[source] + 1) * period // weights[source]),
                    -weights[source],
                    source,
                ),
            )
        *_, source = heapq.heappop(ready)
        allocated[source] += 1
        releases[max(slot + 1, allocated[source] * period // weights[source])].append(
            source
        )
        yield source


def assert_lag_below_one_block(blocks, period):
    """Assert that each source stays within one block of its share. Lag peaks just before its slots, lead just after."""
    assert sorted(blocks.slot) == list(range(period))
    for _, source_slots in blocks.groupby("source").slot:
        slots = np.sort(source_slots)
        allocated = np.arange(len(source_slots))
        assert (
            max(
                *(slots * len(source_slots) - allocated * period),
                *((allocated + 1) * period - (slots + 1) * len(source_slots)),
            )
            < period
        )


@pytest.mark.parametrize("max_cells", [1024, 30, 5])
def test_order_matches_sequential_edf_at_any_tree_depth(spark, monkeypatch, max_cells):
    monkeypatch.setattr("tierfit.llm.pfair.MAX_CELLS", max_cells)
    rng = random.Random(max_cells)
    weights = [rng.choice([1, 1, 2, 3, rng.randint(1, 25)]) for _ in range(70)] + [211]
    sources = [
        str(source) for source, weight in enumerate(weights) for _ in range(weight)
    ]
    docs = table(spark, doc_id=range(len(sources)), source=sources)
    blocks = (
        interleave(docs, Mixture(Counter(sources), block_size=1), F.lit(1))
        .toPandas()
        .sort_values("slot")
    )

    assert list(map(int, blocks.source)) == list(earliest_deadline_first(weights))
    assert_lag_below_one_block(blocks, len(sources))


@pytest.mark.parametrize(
    "quotas", [[25] * 2048, [7107] + [101] * 999], ids=["equal", "70 to 1"]
)
def test_shares_are_exact_with_thousands_of_sources(spark, quotas):
    docs = table(
        spark,
        doc_id=range(len(quotas)),
        source=range(len(quotas)),
        size=[10 * quota - 1 for quota in quotas],
    )
    blocks = interleave(
        docs,
        build_damped_mixture(docs, F.col("size"), exponent=1, block_size=10),
        F.col("size"),
    ).toPandas()
    assert (
        blocks.in_mixture.all()
        and (blocks.target_share == np.take(quotas, blocks.source) / sum(quotas)).all()
    )
    assert_lag_below_one_block(blocks, sum(quotas))


def test_release_and_deadline_are_exact_when_products_exceed_64_bits(spark):
    block_index = 10**12 + 1
    weight = 3 * 10**12 + 7
    period = 9 * 10**12 + 11
    (times,) = (
        spark.range(block_index, block_index + 1)
        .select(*release_and_deadline(F.col("id"), F.lit(weight), period).values())
        .collect()
    )
    assert times == (
        block_index * period // weight,
        -(-(block_index + 1) * period // weight),
    )


def test_pieces_fill_blocks_in_edf_order(spark):
    rows = make_sized_documents(
        {
            "hot": [7, 0, 33, 90, 12] * 60,
            "it's": [25, 3] * 30,
            "${c}": [400, 400],
            None: [9] * 90,
        }
    )
    mixture = Mixture(
        {"hot": 7, "it's": 1, "${c}": 1, None: 1}, block_size=20, periods=30
    )
    pieces = interleave(create_dataframe(spark, rows), mixture).collect()

    sizes = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.slot):
        assert (
            piece.release <= piece.slot < piece.deadline
            and piece.piece_start == sizes[piece.doc_id]
        )
        sizes[piece.doc_id] += piece.piece_size
    assert dict(sizes) == {row["doc_id"]: len(row["text"]) for row in rows}

    for slot, source in enumerate(reference_slot_schedule([7, 1, 1, 1], 300)):
        slot_pieces = [piece for piece in pieces if piece.slot == slot]
        assert {piece.source for piece in slot_pieces} == {
            list(mixture.weights)[source]
        }
        assert sorted(
            piece.block_offset + i
            for piece in slot_pieces
            for i in range(piece.piece_size)
        ) == list(range(20))
    assert all(piece.in_mixture == (piece.slot < 300) for piece in pieces)


def test_documents_follow_schedule_and_keep_ratio_after_source_is_exhausted(spark):
    docs = create_dataframe(
        spark,
        make_sized_documents(
            {"a": [1] * 50, "b": [1] * 50, "c": [1] * 2, "unlisted": [1] * 5}
        ),
    )
    mixed_df = select_mixture_documents(
        docs, Mixture({"a": 3, "b": 2, "c": 1}, block_size=1, periods=10), size=F.lit(1)
    )
    expected = "".join(
        "abc"[source] for source in reference_slot_schedule([3, 2, 1], 60)
    )
    assert "".join(row.source for row in mixed_df.collect()) == expected[
        :12
    ] + expected[12:].replace("c", "")


def test_square_root_damping_keeps_small_sources_and_downsamples_large_sources(spark):
    docs = create_dataframe(
        spark,
        make_sized_documents(
            {
                "hot": [100] * 3200,
                **{f"s{n}": [100] * 100 for n in range(4)},
                None: [5],
                "t": [0],
            }
        ),
    )
    mixture = build_damped_mixture(docs, block_size=100)
    selected_counts = Counter(
        row.source for row in select_mixture_documents(docs, mixture).collect()
    )

    assert {row.source for row in mixture.weights.collect()} == selected_counts.keys()
    assert selected_counts.pop("hot") == pytest.approx(
        math.sqrt(3200 * 3600 / 7), rel=0.01
    )
    assert selected_counts == {
        "s0": 100,
        "s1": 100,
        "s2": 100,
        "s3": 100,
        None: 1,
        "t": 1,
    }


def test_many_equal_sized_sources_are_not_downsampled(spark):
    docs = spark.range(2048 * 10).select(
        F.col("id").alias("doc_id"), (F.col("id") % 2048).alias("source")
    )
    size = F.lit(10_000)
    assert (
        select_mixture_documents(docs, build_damped_mixture(docs, size), size).count()
        == 2048 * 10
    )


def test_each_source_fills_its_quota(spark):
    counts = {
        "a": 400,
        None: 300,
        "b": 200,
        "": 150,
        "c": 100,
        **{f"s{n}": 1 + n % 7 for n in range(40)},
    }
    rows = make_sized_documents(
        {source: [10] * count for source, count in counts.items()}
    )
    rows = [row | {"doc_id": None} if row["source"] == "c" else row for row in rows]
    docs = with_conflicting_columns(
        create_dataframe(spark, rows), "name", "weight", "member", "turn", "offset"
    )
    mixture = build_damped_mixture(docs, block_size=10)
    pieces = interleave(docs, mixture).collect()

    mean = len(rows) / len(counts)
    expected = {
        source: min(count, math.ceil(math.sqrt(count * mean)))
        for source, count in counts.items()
    }
    assert Counter(piece.source for piece in pieces if piece.in_mixture) == expected
    assert len({piece.slot for piece in pieces}) == len(pieces) == len(
        rows
    ) and extra_columns_preserved(pieces)


def test_handles_nulls_duplicate_rows_and_extra_columns(spark):
    rows = [make_document(1, "abc")] * 2 + [
        make_document(None, None),
        make_document(2, ""),
        make_document(3, "x", source=None),
    ]
    docs = with_conflicting_columns(
        create_dataframe(spark, rows), "block", "slot", "document"
    )
    pieces = interleave(docs, Mixture({"web": 1}, block_size=100)).collect()

    actual = sorted(
        ((row.doc_id, row.slot, row.piece_size, row.in_mixture) for row in pieces),
        key=str,
    )
    assert actual == [
        (1, 0, 3, True),
        (1, 0, 3, True),
        (2, 0, 0, True),
        (3, None, 1, False),
        (None, 0, 0, True),
    ]
    assert sorted(row.block_offset for row in pieces if row.doc_id == 1) == [
        0,
        3,
    ] and extra_columns_preserved(pieces)
    assert Counter(
        select_mixture_documents(docs, build_damped_mixture(docs)).collect()
    ) == Counter(docs.collect())


@pytest.mark.parametrize("weights", [{"a": -1}, {"a": 0.5}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="Weights"):
        Mixture(weights)
