"""Expressions over arrays of keyed structs, such as the pods listed in a poll.

None requires a shuffle. Joins and deduplication sort and compare adjacent entries, so they run in O(n log n).
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so the optimizer cannot inline it into downstream filters.

    The result must be a top-level expression in a ``select`` or ``withColumn``.
    """
    return F.explode(F.array(value))


def length_or_zero(entries: Column | str) -> Column:
    """Return the array length as a long, or 0 for a null array."""
    return F.coalesce(F.array_size(entries), F.lit(0)).cast("long")


def count_where(entries: Column | str, condition: Callable[[Column], Column]) -> Column:
    """Count the entries that satisfy ``condition``."""
    return length_or_zero(F.filter(entries, condition))


def sum_field(entries: Column | str, field: str) -> Column:
    """Sum a non-null long field, returning 0 for an empty or null array."""
    return F.coalesce(
        F.aggregate(
            entries, F.lit(0).cast("long"), lambda acc, entry: acc + entry[field]
        ),
        F.lit(0),
    )


def max_per_key(entries: Column, key_fields: Sequence[str]) -> Column:
    """Return the greatest entry per key, sorted by key. ``key_fields`` must be the struct's leading fields."""
    return let(
        F.sort_array(entries),
        lambda ordered: F.filter(
            ordered,
            lambda entry, i: ~_keys_equal(entry, F.get(ordered, i + 1), key_fields),
        ),
    )


def index_of(values: Column, target: Column) -> Column:
    """Return the zero-based index of ``target``, or -1 if it is absent (``get`` returns null for -1)."""
    return F.array_position(values, target).cast("int") - 1


def full_outer_join_arrays(
    before: Column, after: Column, key_fields: Sequence[str]
) -> Column:
    """Full outer join two arrays with unique keys, returning an array of ``struct<before, after>``.

    A side is null if the key is missing from its array. A null array is treated as empty.
    """

    def tag_entries(entries: Column, is_after: bool) -> Column:
        def tag_entry(entry: Column) -> Column:
            key_cols = [entry[name].alias(name) for name in key_fields]
            return F.struct(
                *key_cols, F.lit(is_after).alias("is_after"), entry.alias("entry")
            )

        return F.coalesce(F.transform(entries, tag_entry), F.array())

    def pair_adjacent_entries(merged: Column) -> Column:
        def build_pair(item: Column, i: Column) -> Column:
            prev_item = F.get(merged, i - 1)
            next_item = F.get(merged, i + 1)
            before_entry = F.when(
                _keys_equal(item, prev_item, key_fields), prev_item["entry"]
            )
            after_pair = F.struct(
                before_entry.alias("before"), item["entry"].alias("after")
            )
            before_only_pair = F.struct(
                item["entry"].alias("before"), F.lit(None).alias("after")
            )
            return F.when(item["is_after"], after_pair).when(
                ~_keys_equal(item, next_item, key_fields), before_only_pair
            )

        return F.filter(F.transform(merged, build_pair), lambda pair: pair.isNotNull())

    return let(
        F.sort_array(F.concat(tag_entries(before, False), tag_entries(after, True))),
        pair_adjacent_entries,
    )


def _keys_equal(left: Column, right: Column, key_fields: Sequence[str]) -> Column:
    return reduce(and_, (left[name].eqNullSafe(right[name]) for name in key_fields))
