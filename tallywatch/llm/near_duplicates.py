"""Near-duplicate document detection with bottom-k MinHash sketches.

A single hash function orders all shingles, and a sketch holds a set's smallest hashes. An inverted index of
those hashes yields candidate pairs, the sketch of each pair's union filters them, and the Jaccard similarity of
the full sets verifies them. Exact duplicates are excluded first. Only texts whose sets share enough hashes are
read a second time, and posting lists too long for pairwise comparison are handled by ``crowds``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.crowds import find_dense_group_members, find_non_hub_links
from tallywatch.llm.shingles import SimilarityConfig, shingle_set
from tallywatch.operators.graphs import connected_components_by_contraction
from tallywatch.operators.skew import broadcast_if_small
from tallywatch.storage import Workspace, materialize_to_parquet

DEFAULT_SIMILARITY = SimilarityConfig()


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component. Texts are never truncated, and the similarity
    threshold is inclusive. A text shorter than a shingle counts as one shingle; a null text or one without words
    matches nothing. Rows that share an id are treated as one document with the edges of all its texts. A row
    with a null id has no component and is kept.
    """
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        sketches = workspace.table("sketches", _build_sketches(docs, similarity))
        comparable = sketches.where(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        exact_duplicates = workspace.table(
            "copies", _find_exact_duplicates(comparable, workspace)
        )
        distinct = comparable.join(
            broadcast_if_small(exact_duplicates.select("set_id")), "set_id", "left_anti"
        )

        candidates = workspace.table(
            "suspects", _find_candidate_sets(distinct, similarity, workspace)
        )
        set_keys = comparable.join(candidates, "set_id").select(
            "set_id", "doc_id", "text_hash", "in_crowd"
        )
        sets = workspace.table(
            "sets",
            _build_full_shingle_sets(
                docs, workspace.table("wanted", set_keys), similarity
            ),
        )
        members = workspace.table(
            "members", find_dense_group_members(sets, candidates, similarity, workspace)
        )
        hub_pairs = members.select(
            F.col("set_id").alias("one"), F.col("hub").alias("other")
        ).where("one != other")
        verified = workspace.table(
            "verified",
            _verify_pairs(
                _find_candidate_pairs(candidates).union(hub_pairs), sets, similarity
            ),
        )

        edges = (
            exact_duplicates.select(
                F.col("doc_id").alias("node"), F.col("original").alias("other")
            )
            .union(verified.select("one_doc_id", "other_doc_id"))
            .union(find_non_hub_links(sets, members, verified, similarity, workspace))
        )
        components = connected_components_by_contraction(edges).withColumnRenamed(
            "node", "doc_id"
        )
        component = F.coalesce("component", "doc_id")
        groups = sketches.join(components, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return materialize_to_parquet(groups, "near-duplicate-groups")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all columns. Repeated rows are deduplicated."""
    id_counts = (
        near_duplicate_groups(docs, similarity).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = materialize_to_parquet(
        id_counts.where(~F.col("kept") | (F.col("count") > 1)), "near-duplicate-ids"
    )
    unique = docs.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    repeated = docs.join(
        broadcast_if_small(duplicate_ids.where("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    row_struct = F.struct(repeated["*"])
    deduplicated = repeated.groupBy("doc_id", "text").agg(
        F.min_by(row_struct, F.to_json(row_struct)).alias("row")
    )
    return docs.limit(0).unionByName(unique).unionByName(deduplicated.select("row.*"))


def _build_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build each row's sketch, with a generated ``set_id`` and a ``text_hash`` for joining back to its text."""
    sketch = shingle_set(similarity.shingle_words, similarity.sketch_size)
    sketched = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), sketch.alias("set")
    )
    return sketched.select(
        F.monotonically_increasing_id().alias("set_id"), "doc_id", "text_hash", "set.*"
    )


def _find_exact_duplicates(sketches: DataFrame, workspace: Workspace) -> DataFrame:
    """Return all but one row per group of identical shingle sets, with the representative's id in ``original``."""
    groups = sketches.groupBy("fingerprint").agg(
        F.min("set_id").alias("first"),
        F.min_by("doc_id", "set_id").alias("original"),
        F.count("*").alias("rows"),
    )
    duplicates = workspace.table("repeated", groups.where("rows > 1"))
    return (
        sketches.join(duplicates, "fingerprint")
        .where("set_id != first")
        .select("set_id", "doc_id", "original")
    )


def _find_candidate_sets(
    sketches: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return the sets that share enough sketch hashes to match, with those hashes split by posting list length.

    Two matching sets either share a short posting list, or both appear in enough long ones to be ``in_crowd``.
    """
    min_overlap = similarity.agreement_needed(F.size("hashes"))
    postings = sketches.select("set_id", min_overlap.alias("needed"), "hashes").select(
        "set_id", "needed", F.explode("hashes").alias("value")
    )
    list_lengths = workspace.table(
        "lengths", postings.groupBy("value").count().where("count > 1")
    )
    is_short = F.col("count") <= similarity.longest_list
    shared_hashes = (
        postings.join(list_lengths, "value")
        .groupBy("set_id", "needed")
        .agg(
            F.collect_list(F.when(is_short, F.col("value"))).alias("short_lists"),
            F.collect_list(F.when(~is_short, F.col("value"))).alias("long_lists"),
        )
    )
    candidates = shared_hashes.where(
        F.size("short_lists") + F.size("long_lists") >= F.col("needed")
    )
    return candidates.withColumn("in_crowd", F.size("long_lists") >= F.col("needed"))


def _find_candidate_pairs(candidates: DataFrame) -> DataFrame:
    """Return the pairs that share enough short posting lists, assuming maximum overlap in their long ones."""
    entry = F.struct("set_id", "needed", F.size("long_lists").alias("long"))
    postings = candidates.select(
        entry.alias("entry"), F.explode("short_lists").alias("value")
    )
    index = postings.groupBy("value").agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )
    pairs = (
        index.groupBy("entries")
        .count()
        .withColumn("a", F.explode("entries"))
        .withColumn("b", F.explode("entries"))
    )
    min_short_overlap = F.greatest("a.needed", "b.needed") - F.least("a.long", "b.long")
    return (
        pairs.where(F.col("a.set_id") < F.col("b.set_id"))
        .groupBy(F.col("a.set_id").alias("one"), F.col("b.set_id").alias("other"))
        .agg((F.sum("count") >= F.min(min_short_overlap)).alias("enough"))
        .where("enough")
        .drop("enough")
    )


def _build_full_shingle_sets(
    docs: DataFrame, set_keys: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build one full shingle set per row of ``set_keys``, even if several texts with its id produce that set."""
    ids = broadcast_if_small(set_keys.select("doc_id"))
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").distinct()
    keyed = texts.withColumn("text_hash", F.xxhash64("text")).join(
        broadcast_if_small(set_keys), ["doc_id", "text_hash"]
    )
    sets = keyed.select(
        "set_id",
        "doc_id",
        "in_crowd",
        shingle_set(similarity.shingle_words).alias("set"),
    )
    sketch = F.slice("set.hashes", 1, similarity.sketch_size)
    return sets.select(
        "set_id",
        "doc_id",
        "in_crowd",
        "set.n_shingles",
        "set.hashes",
        sketch.alias("sketch"),
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def join_sets(df: DataFrame, *names: str) -> DataFrame:
        for side in ("one", "other"):
            renamed = (F.col(name).alias(f"{side}_{name}") for name in names)
            df = df.join(sets.select(F.col("set_id").alias(side), *renamed), side)
        return df

    def pair_cols(name: str) -> tuple[Column, Column]:
        return F.col(f"one_{name}"), F.col(f"other_{name}")

    candidates = join_sets(pairs, "sketch").where(
        similarity.may_link(*pair_cols("sketch"))
    )
    overlap = F.size(F.array_intersect(*pair_cols("hashes"))).cast("long")
    verified = join_sets(candidates, "doc_id", "n_shingles", "hashes").where(
        similarity.links(overlap, *pair_cols("n_shingles"))
    )
    return verified.select("one", "other", *pair_cols("doc_id"))
