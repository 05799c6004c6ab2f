"""Word shingle sets, bottom-k sketches and similarity thresholds for near-duplicate detection."""

import hashlib
import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywatch.llm.batches import Ragged, make_batch_udf, sanitize_text
from tallywatch.llm.words import find_non_whitespace_runs, shingle_hashes, span_hashes


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least ``percent``.

    The other fields balance work across stages. ``miss_chance`` bounds the per-pair false negative probability
    for sketches of ``sketch_size`` values. Inverted lists of up to ``longest_list`` sets are paired directly.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-9
    longest_list: int = 8

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must lie from 1 to 100, and a shingle needs a word."
            )
        if not self.least_agreement:
            raise ValueError(
                f"Sketches of {self.sketch_size} values are too small for {self.percent}% similarity."
            )

    @property
    def least_agreement(self) -> int:
        """Minimum overlap of two near duplicates within their union's sketch, with failure probability at most ``miss_chance``."""
        k = self.sketch_size
        threshold = self.percent / 100
        cdf = accumulate(
            math.comb(k, n) * threshold**n * (1 - threshold) ** (k - n)
            for n in range(k)
        )
        return sum(probability <= self.miss_chance for probability in cdf)

    def agreement_needed(self, num_hashes: Column) -> Column:
        """Scale ``least_agreement`` to ``num_hashes``, which is below ``sketch_size`` when the full set is smaller."""
        return F.ceil(num_hashes * self.least_agreement / self.sketch_size)

    def may_link(self, sketch: Column, other_sketch: Column) -> Column:
        """Return whether the overlap within the union's sketch is high enough to make this a candidate pair."""
        union_sketch = F.slice(
            F.sort_array(F.array_union(sketch, other_sketch)), 1, self.sketch_size
        )
        shared_hashes = F.array_intersect(
            F.array_intersect(sketch, other_sketch), union_sketch
        )
        return F.size(shared_hashes) >= self.agreement_needed(F.size(union_sketch))

    def links(self, intersection_size, size, other_size):
        """Check exact Jaccard similarity against the threshold, given intersection and set sizes as columns or arrays."""
        return (100 + self.percent) * intersection_size >= self.percent * (
            size + other_size
        )


def shingle_set(shingle_words: int, sketch_size: int | None = None) -> Column:
    """Return the shingle set of ``text`` as a struct of ``n_shingles``, a 128-bit ``fingerprint`` and ``hashes``.

    Each shingle is represented by its 64-bit hash. If ``sketch_size`` is set, ``hashes`` holds only that many of
    the smallest. Words are split on ASCII whitespace, and only A to Z are lowercased.
    """

    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        lowered = Ragged.of_bytes(pc.ascii_lower(texts))
        starts, ends = find_non_whitespace_runs(lowered)
        shingles = shingle_hashes(
            starts.holding(span_hashes(lowered.values, starts.values, ends)),
            shingle_words,
        )
        hashes = shingles.holding(shingles.values.view(np.int64))
        for row in hashes:
            row.sort()
        sets = hashes.where(
            (hashes.places == 0) | (hashes.values != np.roll(hashes.values, 1))
        )
        fingerprints = [
            hashlib.blake2b(row.data, digest_size=16).digest() for row in sets
        ]
        output_hashes = (
            sets if sketch_size is None else sets.where(sets.places < sketch_size)
        )
        fields = {
            "n_shingles": sets.lengths,
            "fingerprint": pa.array(fingerprints),
            "hashes": output_hashes.to_lists(),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return make_batch_udf(
        compute_shingle_sets, "n_shingles long, fingerprint binary, hashes array<long>"
    )(sanitize_text())
