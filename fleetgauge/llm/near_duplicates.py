"""Cluster near-duplicate documents as connected components of a shingle-set similarity graph.

1. Collapse all documents with the same shingle set into a single node.
2. Assign nodes that match on a signature band to the same LSH bucket.
3. Pick each bucket's most central member, and compare each node with the few centres it co-occurs with most often.
   This connects a group of near-duplicates in a roughly linear number of comparisons.
4. Skip buckets whose members are already in one component. Run the members of the remaining buckets through an
   exact prefix filter (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008), which generates
   only cross-component candidate pairs, and none for documents that merely share a passage.

Buckets are never capped or expanded into all pairs, and every edge is verified against the full shingle sets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from fleetgauge.llm.minhash import CirculantMinHash
from fleetgauge.llm.relational import (
    DOCUMENT_KEY,
    maybe_broadcast,
    keyed,
    select_documents,
    clean_text,
)
from fleetgauge.llm.tasks import make_text_udf
from fleetgauge.operators.graph import with_component
from fleetgauge.operators.grouping import top_per_group
from fleetgauge.operators.joins import lookup
from fleetgauge.workspace import materialize

MIN_PERCENT = 75
MAX_MISS_PROBABILITY = 1e-3

_SKETCH_SCHEMA = "struct<size: bigint, checksum: bigint, buckets: array<bigint>>"
_OVERLAP_SCHEMA = "struct<intersection: bigint, union: bigint>"
_SET_KEY = ["size", "checksum", "signature"]
_MAX_CENTRE_ATTEMPTS = 3
_BLOCK_NODES = 2_000


def cluster_near_duplicates(
    docs: DataFrame,
    min_percent: int = MIN_PERCENT,
    hashing: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Return the document key, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least ``min_percent`` percent.
    ``component_id`` is the smallest ``doc_id`` in the cluster, and that document is kept. Texts that are null or have
    no words have an empty set and no links. Duplicate rows get the same result. A row with a null ID is kept only if
    every ID in its cluster is null.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must lie between 1 and 100")
    if hashing.miss_probability(min_percent / 100) > MAX_MISS_PROBABILITY:
        raise ValueError(
            f"These bands would miss links at {min_percent}%; use more bands or fewer rows in each"
        )
    texts = keyed(docs.select("doc_id", "text")).withColumn("text", clean_text())
    sketch_udf = make_text_udf(docs.sparkSession, hashing.sketch, _SKETCH_SCHEMA)
    sketched = texts.select(*DOCUMENT_KEY, sketch_udf("text").alias("sketch")).select(
        *DOCUMENT_KEY, "sketch.*"
    )
    sketches = materialize(sketched.withColumn("signature", xxhash64("buckets")))

    grouped_by_set = sketches.filter(col("size") > 0).groupBy(*_SET_KEY, "buckets")
    version = coalesce(min_by("_version", "doc_id"), F.min("_version"))
    representatives = grouped_by_set.agg(
        F.min("doc_id").alias("doc_id"), version.alias("_version")
    )
    nodes = materialize(
        representatives.withColumn("node", monotonically_increasing_id())
    )

    members = materialize(_bucket_members(nodes))
    candidates = members.filter("is_first").select(*DOCUMENT_KEY, "node", "size")
    candidate_texts = (
        lookup(texts, maybe_broadcast(candidates), DOCUMENT_KEY, match_nulls=True)
        .drop("_version")
        .distinct()
    )
    components = _SimilarityLinker(
        materialize(candidate_texts), hashing, min_percent
    ).components(members)

    min_doc_ids = components.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    clusters = lookup(
        nodes,
        lookup(components.drop("doc_id"), min_doc_ids, "component"),
        "node",
        "left",
    )
    set_components = clusters.select(
        *_SET_KEY, coalesce("smallest", "doc_id").alias("component_id")
    )
    component_id = coalesce("component_id", "doc_id")
    return lookup(sketches, set_components, _SET_KEY, "left").select(
        *DOCUMENT_KEY,
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    min_percent: int = MIN_PERCENT,
    hashing: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Return the documents kept by ``cluster_near_duplicates``, with all columns and duplicate rows removed."""
    status_counts = (
        cluster_near_duplicates(docs, min_percent, hashing)
        .groupBy(*DOCUMENT_KEY, "kept")
        .count()
    )
    duplicates = materialize(status_counts.filter(~col("kept") | (col("count") > 1)))
    deduplicated = select_documents(
        docs, duplicates.filter("kept"), "semi"
    ).dropDuplicates(["doc_id", "text"])
    return select_documents(docs, duplicates, "anti").union(deduplicated)


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return one row per node and multi-node ``bucket``. A node's ``centrality`` is the total size of those buckets."""
    entries = nodes.select(
        *DOCUMENT_KEY, "node", "size", explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter(col("count") > 1)
    )
    window = Window.partitionBy("node")
    node_stats = {
        "centrality": F.sum("count").over(window),
        "is_first": col("bucket") == F.min("bucket").over(window),
    }
    return (
        lookup(entries, maybe_broadcast(shared_buckets), "bucket")
        .withColumns(node_stats)
        .drop("count")
    )


@dataclass(frozen=True)
class _SimilarityLinker:
    """Links similar nodes. ``texts`` holds each ``node``, its ``size`` and a representative ``doc_id`` and ``text``."""

    texts: DataFrame
    hashing: CirculantMinHash
    min_percent: int

    def components(self, members: DataFrame) -> DataFrame:
        # Break ties by node hash so that buckets choose centres consistently and yield few distinct candidate pairs.
        centre_score = col("centrality") + pmod(xxhash64("node"), lit(1 << 20)) / (
            1 << 20
        )
        centres = members.groupBy("bucket").agg(
            max_by("node", centre_score).alias("other")
        )
        pair_counts = (
            lookup(members, centres, "bucket")
            .filter(col("node") != col("other"))
            .groupBy("node", "other")
            .count()
        )
        top_pairs = top_per_group(
            pair_counts, ["node"], [desc("count"), "other"], _MAX_CENTRE_ATTEMPTS
        ).select("node", "other")
        labels = materialize(
            with_component(
                self.texts.select("node", "doc_id"), "node", self._confirmed(top_pairs)
            )
        )

        labelled_members = lookup(
            members.select("bucket", "node"), maybe_broadcast(labels), "node"
        )
        mixed_buckets = (
            labelled_members.groupBy("bucket")
            .agg(_has_multiple_values("component").alias("mixed"))
            .filter("mixed")
            .select("bucket")
        )
        unresolved_nodes = materialize(
            lookup(labelled_members, mixed_buckets, "bucket")
            .select("node", "component")
            .distinct()
        )
        component_edges = self._confirmed(
            self._remaining_pairs(unresolved_nodes), "component", "other_component"
        )
        return with_component(
            labels.withColumnRenamed("component", "part"), "part", component_edges
        ).drop("part")

    def _confirmed(
        self, pairs: DataFrame, src_col: str = "node", dst_col: str = "other"
    ) -> DataFrame:
        """Return ``src_col`` and ``dst_col`` for pairs whose ``node`` and ``other`` meet the similarity threshold."""
        # Join on the skewed key last: rows include a text by then, so Spark can detect skewed partitions by byte size.
        with_text = lookup(pairs, self.texts.select("node", "text"), "node")
        text_pairs = lookup(
            with_text,
            self.texts.select(
                col("node").alias("other"), col("text").alias("other_text")
            ),
            "other",
        )
        overlap_udf = make_text_udf(
            pairs.sparkSession, self.hashing.similarities, _OVERLAP_SCHEMA
        )
        overlaps = text_pairs.select(
            src_col, dst_col, overlap_udf("text", "other_text").alias("sizes")
        )
        is_similar = 100 * col("sizes.intersection") >= self.min_percent * col(
            "sizes.union"
        )
        return overlaps.filter(is_similar).drop("sizes")

    def _remaining_pairs(self, unresolved_nodes: DataFrame) -> DataFrame:
        """Return cross-component candidate pairs, including all that meet the similarity threshold.

        Under a global shingle ordering, the intersection of two sets is bounded by the number of shingles each has
        remaining (``left``) from their first shared shingle onwards. This prunes most pairs before the join.
        """
        prefixes = materialize(self._prefixes(unresolved_nodes))
        n_same_size_candidates = count_if(self._suffices("left", "size", "size"))
        component_stats = prefixes.groupBy("shingle", "component").agg(
            count("*").alias("holders"),
            n_same_size_candidates.alias("weight"),
            F.min("size").alias("smallest"),
        )
        shingle_stats = component_stats.groupBy("shingle").agg(
            _has_multiple_values("component").alias("mixed"),
            F.max(struct("weight", "component"))["component"].alias("largest"),
            F.min("smallest").alias("smallest"),
            ceil(F.sum("holders") / _BLOCK_NODES).alias("blocks"),
        )
        shared_prefixes = lookup(prefixes, shingle_stats.filter("mixed"), "shingle")
        entries = materialize(
            shared_prefixes.filter(self._suffices("left", "size", "smallest"))
        )

        # Every pair has a node outside its shingle's largest component, so that component needs no self-join.
        # Split frequent shingles into blocks to limit skew, giving each pair of blocks its own join key.
        block_id = pmod(xxhash64("node"), "blocks")
        all_blocks = explode(sequence(lit(0), col("blocks") - 1))
        column_map = {
            "node": "other",
            "component": "other_component",
            "size": "other_size",
            "left": "other_left",
        }
        outside_largest = entries.filter(col("component") != col("largest"))
        left = outside_largest.select(
            "shingle",
            block_id.alias("row"),
            all_blocks.alias("column"),
            *column_map,
            "largest",
        )
        right = entries.select(
            "shingle", all_blocks.alias("row"), block_id.alias("column"), *column_map
        ).withColumnsRenamed(column_map)
        join_keys = ["shingle", "row", "column"]
        n_partitions = int(
            entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        pairs = left.repartition(n_partitions, *join_keys).join(right, join_keys)

        is_canonical = (col("other_component") == col("largest")) | (
            col("component") < col("other_component")
        )
        can_match = self._suffices(least("left", "other_left"), "size", "other_size")
        return (
            pairs.filter(is_canonical & can_match)
            .select("node", "other", "component", "other_component")
            .distinct()
        )

    def _prefixes(self, unresolved_nodes: DataFrame) -> DataFrame:
        """Return each node's shingle prefix, long enough that any similar set must share at least one shingle with it.

        Shingles unique to one component sort first and are omitted; the rest are ordered by ascending frequency.
        """
        shingles_udf = make_text_udf(
            unresolved_nodes.sparkSession, self.hashing.shingle_lists, "array<bigint>"
        )
        with_shingles = lookup(
            self.texts, maybe_broadcast(unresolved_nodes), "node"
        ).withColumn("shingles", shingles_udf("text"))
        entries = with_shingles.select(
            "node", "component", "size", explode("shingles").alias("shingle")
        )
        shingle_stats = entries.groupBy("shingle").agg(
            count("*").alias("holders"),
            _has_multiple_values("component").alias("mixed"),
        )
        shared_shingles = materialize(shingle_stats.filter("mixed").drop("mixed"))
        frequency_window = Window.partitionBy("node").orderBy(
            desc("holders"), "shingle"
        )
        ranked = lookup(
            entries, maybe_broadcast(shared_shingles), "shingle"
        ).withColumn("left", row_number().over(frequency_window))
        return ranked.filter(
            100 * col("left").cast("long") >= self.min_percent * col("size")
        ).drop("holders")

    def _suffices(self, overlap: Column | str, size: str, other_size: str) -> Column:
        overlap = col(overlap) if isinstance(overlap, str) else overlap
        return (100 + self.min_percent) * overlap.cast("long") >= self.min_percent * (
            col(size) + col(other_size)
        )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) < F.max(column)
