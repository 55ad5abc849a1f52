"""Cluster near-duplicates: generate candidate pairs with Order MinHash and verify them by banded alignment.

The algorithm avoids enumerating all pairs in a large cluster without discarding any candidates:

1. Exact duplicates are sketched and compared once, as a single *node*.
2. Nodes that share a sketch key form an LSH *bucket*. Nodes in oversized buckets are rebucketed by
   their rarest shingles, which separates texts that only share a passage but never similar texts.
3. Bucket members are compared with one pivot (the *hub*), resolving a duplicate cluster in linear time.
4. Only pairs whose nodes are still in different clusters are then compared individually.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from foreloom.llm.components import connected_components, map_to_components
from foreloom.llm.corpus import id_sort_key, row_key, sanitize_text, join_row_results
from foreloom.llm.kernels.order_minhash import (
    OrderMinHasher,
    meets_alignment_threshold,
    label_occurrences,
    shingle_sequences,
)
from foreloom.llm.tasks import make_text_udf
from foreloom.scaling.lookup import join_materialized
from foreloom.scaling.sizing import with_join_hint
from foreloom.sources.scratch import materialize, new_scratch_path, scratch_scope
from foreloom.sources.tables import store_table


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    Each text is represented as a sequence of shingles of ``shingle_words`` lowercase words. Two texts
    are near-duplicates if an alignment matches at least a ``similarity`` fraction of the longer one's
    shingles. Alignment is order-sensitive, so texts with reordered passages do not match.

    Each of the ``n_keys`` LSH keys combines ``picks`` shingles. With the defaults, a pair at the threshold
    shares a key with probability 0.999. A bucket with more than ``crowd`` texts is oversized.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    n_keys: int = 32
    picks: int = 4
    crowd: int = 16

    def sketch(self, texts: pa.Array) -> dict:
        """Return the digest, length and LSH keys of each text's shingle sequence."""
        sequences = list(shingle_sequences(texts, self.shingle_words))
        hasher = OrderMinHasher(self.n_keys, self.picks)
        return {
            "digest": [xxh3_128_digest(sequence) for sequence in sequences],
            "length": [len(sequence) for sequence in sequences],
            "keys": [
                hasher(label_occurrences(sequence)).view(np.int64)
                for sequence in sequences
            ],
        }

    def shingles(self, texts: pa.Array) -> dict:
        """Return all shingles of each text, labeled by occurrence."""
        sequences = shingle_sequences(texts, self.shingle_words)
        return {
            "keys": [
                label_occurrences(sequence).view(np.int64) for sequence in sequences
            ]
        }

    def compare(self, left_texts: pa.Array, right_texts: pa.Array) -> dict:
        """Return whether each pair of texts meets the similarity threshold."""
        texts = pa.concat_arrays([left_texts, right_texts]).dictionary_encode()
        sequences = list(shingle_sequences(texts.dictionary, self.shingle_words))
        pairs = texts.indices.to_numpy().reshape(2, -1).T
        return {
            "linked": [
                meets_alignment_threshold(sequences[a], sequences[b], self.similarity)
                for a, b in pairs
            ]
        }

    def within_reach(self, overlap: str, length: str) -> str:
        """Build a SQL predicate checking that ``overlap`` shared shingles meet the threshold for a text of ``length``."""
        return f"{overlap} >= {self.similarity}D * {length} - 1e-9"


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id``, ``class_size`` and ``is_representative``.

    Each cluster is a connected component of the similarity graph and has exactly one representative:
    the row with the smallest ID, which becomes the ``class_id``. Ties go to the lowest text hash.
    Identical rows are treated like any other duplicates. Null, empty and blank texts form one cluster.
    """
    return _cluster_documents(docs, likeness).select(
        "row.doc_id", "class_id", "class_size", "is_representative"
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the representative row of each cluster found by `find_near_duplicates`."""
    duplicates = (
        _cluster_documents(docs, likeness).filter("class_size > 1").groupBy("row")
    )
    dedup_flags = duplicates.agg(
        F.expr("bool_or(is_representative) AS stays"),
        F.expr("bool_and(is_representative) AS alone"),
    )
    dedup_flags = with_join_hint(materialize(dedup_flags.filter("NOT alone")))
    deduplicated = join_row_results(docs, dedup_flags, "left_anti")
    if not (duplicated_representatives := dedup_flags.filter("stays")).isEmpty():
        deduplicated = deduplicated.union(
            join_row_results(
                docs, duplicated_representatives, "left_semi"
            ).dropDuplicates(["row"])
        )
    return deduplicated.select("document.*")


def _cluster_documents(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    spark = docs.sparkSession
    sketch_udf = make_text_udf(
        spark, likeness.sketch, "digest binary, length int, keys array<long>"
    )
    keyed_texts = docs.select(row_key(), sanitize_text().alias("text"))
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        numbered = keyed_texts.select(
            "row",
            F.monotonically_increasing_id().alias("row_no"),
            sketch_udf("text").alias("sketch"),
        )
        sketches = materialize(numbered.select("row", "row_no", "sketch.*"))
        digest_groups = sketches.groupBy("digest").agg(
            F.min("row_no").alias("node"), F.count("*").alias("n")
        )
        rows = join_materialized(
            sketches,
            materialize(digest_groups.filter("n > 1").drop("n")),
            ["digest"],
            "row_no",
        )
        rows = rows.withColumn("node", F.coalesce("node", "row_no"))

        members, texts = _build_candidate_buckets(
            rows.filter("node = row_no"), keyed_texts, likeness
        )
        components = _find_bucket_components(members, texts, likeness)
        rows = rows.select("row", "row_no", "node")
        if components is not None:
            rows = map_to_components(rows, "node", components, "row_no")

        representative = F.min(
            F.struct(id_sort_key("row.doc_id"), "row", "row_no")
        ).alias("first")
        clusters = materialize(
            rows.groupBy("node")
            .agg(representative, F.count("*").alias("n"))
            .filter("n > 1")
        )
        result = join_materialized(rows, clusters, ["node"], "row_no").selectExpr(
            "row",
            "if(n IS NULL, row.doc_id, first.row.doc_id) AS class_id",
            "coalesce(n, 1) AS class_size",
            "n IS NULL OR first.row_no = row_no AS is_representative",
        )
        return store_table(result, path)


def _find_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``length``, ``bucket`` and bucket ``size`` for every key a node shares with other nodes."""
    entries = nodes.select("node", "length", F.explode_outer("keys").alias("bucket"))
    bucket_sizes = materialize(
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return join_materialized(entries, bucket_sizes, ["bucket"], "node", "inner")


def _build_candidate_buckets(
    nodes: DataFrame, keyed_texts: DataFrame, likeness: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the members of all candidate buckets, and their texts.

    A member's ``room`` is an upper bound on its shingle overlap with a node first paired with it in that bucket.
    """
    lsh_members = materialize(_find_lsh_buckets(nodes))
    candidate_nodes = lsh_members.groupBy("node").agg(
        (F.max("size") > likeness.crowd).alias("crowded")
    )
    candidate_rows = materialize(
        nodes.select("row", "node", "length").join(candidate_nodes, "node")
    )
    texts = materialize(
        join_materialized(keyed_texts, candidate_rows, ["row"], "row", "inner")
        .drop("row")
        .distinct()
    )

    members = lsh_members.filter(f"size <= {likeness.crowd}").selectExpr(
        "bucket", "node", "length", "length AS room"
    )
    if not (oversized_bucket_texts := texts.filter("crowded")).isEmpty():
        members = materialize(
            members.union(
                _build_prefix_filter_buckets(oversized_bucket_texts, likeness)
            )
        )
    return members, texts.select("node", "text")


def _build_prefix_filter_buckets(
    texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Apply prefix filtering: bucket texts by each shingle that could be the rarest shared with a near-duplicate."""
    shingles_udf = make_text_udf(
        texts.sparkSession, likeness.shingles, "keys array<long>"
    )
    shared_shingles = _find_lsh_buckets(
        materialize(
            texts.select("node", "length", shingles_udf("text")["keys"].alias("keys"))
        )
    )
    max_overlap = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("size"), "bucket")
    )
    return shared_shingles.select(
        "bucket", "node", "length", max_overlap.alias("room")
    ).filter(likeness.within_reach("room", "length"))


def _find_bucket_components(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame | None:
    """Return the connected components of verified pairs within buckets, or None if no nodes share a bucket."""
    edges = components = None
    prev_n_pairs = math.inf
    while True:
        unresolved = _filter_unresolved_buckets(members, components)
        n_members, n_pairs = unresolved.selectExpr("count(*)", "sum(n_outside)").first()
        if not n_members:
            return components
        # After the first round, keep comparing against hubs while many pairs remain and each round halves their count.
        use_hubs = (
            edges is None or likeness.crowd * n_members < n_pairs < prev_n_pairs / 2
        )
        member = F.struct("node", "component", "length", "room")
        if use_hubs:
            pairs = unresolved.select(member.alias("a"), F.col("hub").alias("b"))
        else:
            minority_members = unresolved.filter("component != largest").select(
                "bucket", member.alias("b")
            )
            pairs = unresolved.select("bucket", member.alias("a")).join(
                minority_members, "bucket"
            )
        new_edges = _verify(pairs, texts, likeness)
        edges = new_edges if edges is None else edges.union(new_edges)
        if components is None or not new_edges.isEmpty():
            components = connected_components(edges)
        if not use_hubs:
            return components
        members = unresolved.filter("node != hub.node").select(*members.columns)
        prev_n_pairs = n_pairs


def _filter_unresolved_buckets(
    members: DataFrame, components: DataFrame | None
) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Adds each member's ``component`` and its bucket's ``largest`` component, ``n_outside`` (the number of
    members outside it) and ``hub`` (the member of the smallest component with the fewest rare shingles).
    """
    labeled_members = members.withColumn("component", F.col("node"))
    if components is not None:
        labeled_members = map_to_components(
            labeled_members, "component", components, "bucket"
        )
    component_stats = labeled_members.groupBy("bucket", "component").agg(
        F.count("*").alias("n"),
        F.expr(
            "min(struct(length - room AS rare, node, component, length, room)) AS hub"
        ),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.expr("sum(n) - max(n) AS n_outside"),
        F.expr("max(struct(n, component)).component AS largest"),
        F.expr("min(struct(n, hub)).hub AS hub"),
    )
    return materialize(
        join_materialized(
            labeled_members,
            materialize(bucket_stats.filter("n_outside > 0")),
            ["bucket"],
            "node",
            "inner",
        )
    )


def _verify(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Align each distinct candidate pair that could add a new edge, and return those that meet the threshold."""
    overlap_filter = likeness.within_reach(
        "least(a.room, b.room)", "greatest(a.length, b.length)"
    )
    candidate_pairs = pairs.filter(f"a.component != b.component AND {overlap_filter}")
    pairs = materialize(
        candidate_pairs.selectExpr(
            "greatest(a.node, b.node) AS a", "least(a.node, b.node) AS b"
        ).distinct()
    )
    for side, other_side in ("ab", "ba"):
        pairs = join_materialized(
            pairs,
            texts.selectExpr(f"node AS {side}", f"text AS text_{side}"),
            [side],
            other_side,
        )
    compare_udf = make_text_udf(texts.sparkSession, likeness.compare, "linked boolean")
    return materialize(
        pairs.filter(compare_udf("text_a", "text_b")["linked"]).select("a", "b")
    )
