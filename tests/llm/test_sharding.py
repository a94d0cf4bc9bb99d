"""Tests that the Maglev lookup table is balanced and stable, and rows are written to their assigned shards."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, xxhash64

from askwave.llm.sharding import assign_shards, build_maglev_table, write_shards
from tests.compare import collect_rows
from tests.llm.texts import make_unique_words, table


@pytest.mark.parametrize(
    ("n_shards", "size"), [(1, 2), (7, 7), (10, 1_009), (256, 65_537)]
)
def test_slot_counts_per_shard_differ_by_at_most_one(n_shards, size):
    slot_counts = Counter(build_maglev_table(range(n_shards), size))
    assert slot_counts.keys() == set(range(n_shards))
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_maglev_table(range(50))
    after = build_maglev_table([shard for shard in reversed(range(50)) if shard != 17])
    assert sum(
        old != new and old != 17 for old, new in zip(before, after)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "size"), [([], 7), (range(8), 7), (range(3), 9), ([0], 1)]
)
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError, match="shard|prime"):
        build_maglev_table(shards, size)


def test_writes_each_row_to_its_assigned_shard(spark, tmp_path):
    rows = [(n, "text") for n in range(2_000)] + [
        (None, None),
        (None, ""),
        (5, make_unique_words(0, 100_000)),
        (5, "text"),
    ]
    sharded_df = assign_shards(table(spark, rows), range(4), size=101)
    shard_by_slot = build_maglev_table(range(4), 101)
    manifest = collect_rows(
        write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=300)
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    written_rows = collect_rows(
        written_df.withColumn("hashed", xxhash64(col("doc_id").cast("string")))
    )

    assert Counter((row["doc_id"], row["text"]) for row in written_rows) == Counter(
        rows
    )
    assert all(
        row["shard"] == shard_by_slot[row["hashed"] % 101] and row["slot"] == "clash"
        for row in written_rows
    )
    rows_per_shard = Counter(row["shard"] for row in written_rows)
    assert all(420 < count < 580 for count in rows_per_shard.values())
    assert {
        shard: sum(file["n_rows"] for file in manifest if file["shard"] == shard)
        for shard in rows_per_shard
    } == rows_per_shard
    assert max(file["n_rows"] for file in manifest) <= 300


def test_empty_input_returns_empty_manifest(spark, tmp_path):
    assert (
        collect_rows(
            write_shards(
                assign_shards(table(spark, []), range(2), size=7),
                str(tmp_path / "shards"),
            )
        )
        == []
    )
