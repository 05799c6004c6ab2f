"""Detect benchmark passages in documents, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. Documents and benchmark
items are joined on their seeds, and each hit is verified by comparing the surrounding words. A Bloom filter of
the benchmark's seeds drops nearly all corpus seeds during the scan, so only likely matches reach the join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywatch.llm.batches import Ragged, limit_batch_bytes, pieces, sanitize_text
from tallywatch.llm.lookups import with_lookup
from tallywatch.llm.words import hash_lowercase_words
from tallywatch.operators.skew import broadcast_if_small
from tallywatch.storage import Workspace, materialize_to_parquet

WINDOW_WORDS, MATCHING_WORDS = 16, 13
# For any three substitutions in a window, at least one of these masks avoids them all, so no overlap is missed.
SEED_MASKS = ("1111111", "1110100111", "110001100111", "1011001010011")

_MIN_MASK_LENGTH = min(map(len, SEED_MASKS))
# A seed's context is this many preceding words plus one window from its start, covering every window that contains it.
_LEFT_CONTEXT_WORDS = WINDOW_WORDS - _MIN_MASK_LENGTH
_CONTEXT_WORDS = _LEFT_CONTEXT_WORDS + WINDOW_WORDS
# Multiplier for the polynomial hash of a seed's words: an odd number near 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each seed sets four bits in one 64-bit Bloom filter cell, indexed by the seed's 6-bit fields at these offsets.
_BLOOM_BIT_SHIFTS = (34, 40, 46, 52)
_CELLS_PER_SEED, _MOST_CELLS = 4, 1 << 22
_SEEDS_PER_BATCH = 1 << 15


def with_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add a ``contaminated`` flag and, for flagged rows, the best-matching window's ``item_id`` and ``matched_words``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are case-insensitive runs of letters and digits. A
    document of any length is contaminated if any window of 16 consecutive words matches an item in at least 13.
    Items of 7 to 12 words must match in full, and shorter or null items are ignored.

    Each row is evaluated on its own text, even if its id is null or duplicated. Null or empty text is never
    flagged, and an empty benchmark flags nothing. Ties between items go to the smallest id.
    """
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    with Workspace(docs.sparkSession, "decontamination") as workspace:
        benchmark_seeds = (
            _extract_seeds(benchmark, F.col("item_id"), padding=1)
            .groupBy(
                "seed",
                F.col("context").alias("item_context"),
                F.col("needed").alias("item_needed"),
            )
            .agg(F.min("key").alias("item_id"))
        )
        benchmark_seeds = workspace.table("passages", benchmark_seeds)
        candidate_seeds = _extract_seeds(
            docs, doc_key, padding=0, among=_build_bloom_filter(benchmark_seeds)
        )
        hits = candidate_seeds.join(broadcast_if_small(benchmark_seeds), "seed")
        n_matched = F.col("matched_words")
        overlaps = hits.withColumn(
            "matched_words",
            _max_window_matches(F.col("context"), F.col("item_context")),
        )
        best_matches = (
            overlaps.where(n_matched >= F.col("item_needed"))
            .groupBy("key")
            .agg(
                F.min_by("item_id", F.struct(-n_matched, "item_id")).alias("item_id"),
                F.max(n_matched).alias("matched_words"),
            )
        )
        lookup_df = materialize_to_parquet(best_matches, "contaminated")
    return with_lookup(docs, doc_key, broadcast_if_small(lookup_df)).withColumn(
        "contaminated", n_matched.isNotNull()
    )


def _extract_seeds(
    texts: DataFrame, key: Column, padding: int, among: np.ndarray | None = None
) -> DataFrame:
    """Extract a seed for each mask at each word position, optionally filtered by the Bloom filter ``among``.

    Each row also has the source text's ``key``, the number of matching words ``needed`` to detect that text, and a
    ``context`` of word hashes, filled with ``padding`` at positions outside the text.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in pieces(batch["text"])
        ):
            words = hash_lowercase_words(rows["text"])
            for mask in SEED_MASKS:
                seeds = _seed_hashes(words.values, mask)
                starts = (
                    np.arange(len(seeds))
                    if among is None
                    else _probe_bloom_filter(seeds, among)
                )
                for offset in range(0, len(starts), _SEEDS_PER_BATCH):
                    yield build_seed_batch(
                        rows,
                        words,
                        seeds,
                        starts[offset : offset + _SEEDS_PER_BATCH],
                        len(mask),
                    )

    def build_seed_batch(
        rows: pa.RecordBatch,
        words: Ragged,
        seeds: np.ndarray,
        starts: np.ndarray,
        span: int,
    ):
        row_idx = np.searchsorted(words.offsets, starts, "right") - 1
        within_row = starts + span <= words.offsets[row_idx + 1]
        starts = starts[within_row]
        row_idx = row_idx[within_row]
        context_idx = starts[:, None] + np.arange(_CONTEXT_WORDS) - _LEFT_CONTEXT_WORDS
        in_bounds = (context_idx >= words.offsets[row_idx, None]) & (
            context_idx < words.offsets[row_idx + 1, None]
        )
        context = np.where(
            in_bounds,
            words.values.view(np.int64).take(context_idx, mode="clip"),
            padding,
        )
        return pa.record_batch(
            {
                "key": rows["key"].take(row_idx),
                "seed": seeds[starts].view(np.int64),
                "needed": np.minimum(words.lengths[row_idx], MATCHING_WORDS),
                "context": Ragged(
                    context.ravel(), np.arange(len(starts) + 1) * _CONTEXT_WORDS
                ).to_lists(),
            }
        )

    limit_batch_bytes(texts.sparkSession)
    keyed_texts = texts.select(key.alias("key"), sanitize_text().alias("text"))
    seed_schema = StructType.fromDDL("seed long, needed long, context array<long>")
    return keyed_texts.mapInArrow(
        scan_batches, StructType([keyed_texts.schema["key"], *seed_schema])
    )


def _seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    n_seeds = max(len(words) - len(mask) + 1, 0)
    seeds = np.full(n_seeds, int(mask, 2), np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            seeds *= _HASH_MULTIPLIER
            seeds += words[offset : offset + n_seeds]
    return seeds


def _build_bloom_filter(benchmark_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most 32 MB. Saturation sends more seeds to the join but does not change the result."""
    n_cells = min(
        1 << (benchmark_seeds.count() * _CELLS_PER_SEED).bit_length(), _MOST_CELLS
    )
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, CAST(shiftright(seed, {shift}) & 63 AS INT))"
            for shift in _BLOOM_BIT_SHIFTS
        )
    )
    nonzero_cells = (
        benchmark_seeds.groupBy(F.col("seed").bitwiseAND(n_cells - 1))
        .agg(F.bit_or(bits))
        .toArrow()
    )
    bloom = np.zeros(n_cells, np.int64)
    bloom[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return bloom


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    seeds = seeds.view(np.int64)
    cells = bloom[seeds & len(bloom) - 1]
    indices = np.flatnonzero(cells)
    for shift in _BLOOM_BIT_SHIFTS:
        indices = indices[cells[indices] >> (seeds[indices] >> shift & 63) & 1 == 1]
    return indices


def _max_window_matches(context: Column, other_context: Column) -> Column:
    """Return the maximum number of matching words in any window of two aligned contexts."""

    def max_window_popcount(match_bits: Column) -> Column:
        windows = (
            F.shiftright(match_bits, start).bitwiseAND((1 << WINDOW_WORDS) - 1)
            for start in range(_LEFT_CONTEXT_WORDS + 1)
        )
        return F.greatest(*map(F.bit_count, windows))

    match_flags = F.zip_with(
        context,
        other_context,
        lambda word, other_word: (word == other_word).cast("int"),
    )
    return F.aggregate(
        match_flags, F.lit(0), lambda acc, flag: acc * 2 + flag, max_window_popcount
    )
