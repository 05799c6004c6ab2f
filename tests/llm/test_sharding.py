import re
from collections import Counter

import pytest

from tallywatch.llm import queries, sharding
from tallywatch.llm.sharding import (
    make_shard_names,
    assign_slots,
    with_shard,
    write_shards,
)
from tests.checks import rows
from tests.llm.corpus import documents, plan, with_conflicting_columns


def test_assigns_slots_round_robin_by_shard_preference(monkeypatch):
    preferences = {
        "a": [3, 0, 4, 1, 5, 2, 6],
        "b": [0, 2, 4, 6, 1, 3, 5],
        "c": [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        sharding, "_preferences", lambda name, slots: iter(preferences[name])
    )
    assert "".join(assign_slots(["c", "a", "b", "a"], slots=7)) == "babacca"


def test_slots_are_balanced_and_few_move_when_a_shard_is_removed():
    shard_names = make_shard_names(50)
    before = assign_slots(shard_names)
    after = assign_slots(shard_names[1:])
    assert max(Counter(before).values()) - min(Counter(before).values()) == 1
    assert sum(
        old not in (new, shard_names[0]) for old, new in zip(before, after, strict=True)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"), [([], 7), (["a"], 9), (list("abc"), 2), (["a"], 2**31 - 1)]
)
def test_rejects_invalid_shard_and_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        assign_slots(shards, slots)


def test_shard_assignment_handles_edge_cases(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, [None, "", "long " * 500_000, "a", "b"], [1, 1, -(2**63), None, None]
        )
    )
    sharded_df = with_shard(docs_df, ["it's, odd", "b"], slots=101)
    shard_by_slot = assign_slots(["it's, odd", "b"], slots=101)
    assignments = rows(sharded_df, "doc_id", "slot", "shard")
    assert len(assignments) == 5 and len(set(assignments)) == 3
    assert all(shard_by_slot[slot] == shard for _, slot, shard in assignments)
    assert sorted(sharded_df.columns) == sorted(docs_df.columns)
    assert with_shard(documents(spark, []), ["a"]).count() == 0


def test_writes_every_row_exactly_once(spark, tmp_path):
    docs_df = documents(spark, map(str, range(4000)))
    write_shards(docs_df, f"{tmp_path}/shards", make_shard_names(4))
    written_rows = rows(spark.read.parquet(f"{tmp_path}/shards"))
    assert written_rows == rows(with_shard(docs_df.repartition(3), make_shard_names(4)))
    assert all(
        900 < size < 1100 for size in Counter(row[-1] for row in written_rows).values()
    )


def test_query_uses_broadcast_join(spark, sample_tables):
    sharded_df = queries.shard_placement(spark, sample_tables)
    shard_by_slot = assign_slots(make_shard_names(queries.NUM_SHARDS))
    assert all(shard_by_slot[slot] == shard for _, slot, shard in rows(sharded_df))
    assert "BroadcastHashJoin" in plan(sharded_df)
    assert not re.search("hashpartitioning|Python|Arrow|ExistingRDD", plan(sharded_df))
