"""Near-duplicate detection using connected components of a text similarity graph.

Texts whose DartMinHash signatures share an LSH bucket are candidates, and a candidate pair becomes
an edge if its exact similarity meets the threshold. This connects every pair that an all-pairs
comparison within each bucket would, without enumerating those pairs:

1. Collapse identical texts into one node.
2. Compare each node with the hub of each of its buckets (the member with the most collisions).
   This clusters a group of near duplicates of any size in linear time.
3. Apply an exact prefix filter to members of buckets that still span multiple clusters. Two nodes
   can only match if they share one of their rarest shingles, which prunes texts that merely share
   a passage. Verify the remaining candidate pairs, distributed over a grid of tasks.

Texts are lowercased and split on whitespace. A text shorter than a shingle counts as one shingle,
so null, empty and blank texts form one cluster. Texts are not truncated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    first,
    floor,
    inline,
    isnull,
    least,
    lit,
    log,
    monotonically_increasing_id,
    struct,
)

from fieldtally.llm.arrays import text_udf
from fieldtally.llm.darts import SimilarityConfig
from fieldtally.llm.frames import with_join_hint, content_hash, filter_by_keys
from fieldtally.operators.graph import connected_components
from fieldtally.operators.joins import (
    attach,
    fan_out,
    join_in_tiles,
    null_safe_join,
    salted_join,
)
from fieldtally.sources.scratch import checkpoint

# Tolerance on pruning bounds, so floating-point rounding never excludes a pair at the threshold.
_SLACK = 1e-9

# Width of the size buckets used for candidate lookup, as a fraction of mass (total shingle weight).
_SIZE_STEP = 0.005


def mark_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `class_id`, `class_size` and `kept` flag for each input row.

    Each cluster is identified by its smallest id (nulls last), and that document is kept. Duplicate
    rows each count towards `class_size` and get the same result. Other columns are ignored, and
    empty input returns no rows.
    """
    assignments = _assign_duplicate_clusters(docs, likeness, id_col, text_col)
    return assignments.select(col("id").alias(id_col), "class_id", "class_size", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return exactly one row per cluster, preserving all columns regardless of their names.

    Retains the row that `mark_near_duplicates` marks as kept, or one of its duplicates. Empty input
    returns no rows.
    """
    key_exprs = {"id": col(id_col), "digest": content_hash(text_col)}
    assignments = _assign_duplicate_clusters(docs, likeness, id_col, text_col).filter(
        col("class_size") > 1
    )
    key_counts = assignments.groupBy("id", "digest", "kept").count()
    duplicate_keys = checkpoint(key_counts.filter(~col("kept") | (col("count") > 1)))
    unique_docs = filter_by_keys(docs, duplicate_keys, key_exprs, keep=False)
    if duplicate_keys.filter("kept").isEmpty():
        return unique_docs
    duplicate_docs = filter_by_keys(
        docs, duplicate_keys.filter("kept"), key_exprs, keep=True
    )
    deduplicated = duplicate_docs.groupBy(content_hash(text_col)).agg(
        first(struct("*")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _assign_duplicate_clusters(
    docs: DataFrame, likeness: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    hashed_docs = docs.select(
        col(id_col).alias("id"),
        content_hash(text_col).alias("digest"),
        col(text_col).alias("text"),
    )
    sketch = text_udf(likeness.sketch, "mass double, buckets array<bigint>")("text")
    sketches = checkpoint(hashed_docs.select("id", "digest", sketch.alias("sketch")))
    nodes = checkpoint(
        sketches.groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("rows"),
            first("sketch").alias("sketch"),
        )
        .select(
            monotonically_increasing_id().alias("node"),
            "digest",
            "id",
            "rows",
            "sketch.*",
        )
    )
    clusters = _cluster_nodes(nodes, hashed_docs, likeness)

    clustered_nodes = checkpoint(
        attach(nodes.select("node", "digest", "id", "rows"), clusters, ["node"])
        .filter(col("class").isNotNull() | (col("rows") > 1))
        .withColumn("class", coalesce("class", "node"))
    )
    sort_key = struct(isnull("id").alias("nameless"), "id", "digest")
    cluster_stats = clustered_nodes.groupBy("class").agg(
        F.min(sort_key).alias("winner"), F.sum("rows").alias("class_size")
    )
    by_digest = attach(clustered_nodes, cluster_stats, ["class"]).select(
        "digest", "winner", "class_size"
    )
    representative = coalesce("winner", sort_key)
    return attach(sketches.drop("sketch"), by_digest, ["digest"]).select(
        "id",
        "digest",
        representative.id.alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (sort_key == representative).alias("kept"),
    )


def _cluster_nodes(
    nodes: DataFrame, hashed_docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Assign a cluster (`class`) to every `node` that shares a bucket with another node."""
    members = _bucket_members(nodes)
    candidate_nodes = checkpoint(members.select("node").distinct())
    candidate_keys = attach(
        nodes.select("node", "id", "digest"), candidate_nodes, ["node"], "inner"
    )
    texts = checkpoint(
        null_safe_join(hashed_docs, with_join_hint(candidate_keys), ["id", "digest"])
        .groupBy("node")
        .agg(first("text").alias("text"))
    )

    hub_pairs = members.filter(
        (col("node") != col("hub"))
        & _meets_similarity_threshold(
            least("mass", "hub_mass"), col("mass"), col("hub_mass"), likeness
        )
    ).select(col("hub").alias("a"), col("node").alias("b"))
    clusters = _merge_clusters(
        candidate_nodes.withColumn("class", col("node")),
        _links(hub_pairs, texts, likeness),
    )

    unresolved = _find_unresolved_nodes(attach(members, clusters, ["node"]))
    if unresolved.isEmpty():
        return clusters
    pairs = _generate_candidate_pairs(
        _build_prefix_index(unresolved, texts, likeness), likeness
    )
    edges = _links(pairs, texts, likeness)
    return _merge_clusters(
        clusters, edges.select(col("class_a").alias("a"), col("class_b").alias("b"))
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return one row per node and shared bucket, with the bucket's `hub` and `hub_mass`."""
    entries = nodes.select("node", "mass", explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
    members = checkpoint(
        attach(entries, shared_buckets, ["bucket"], "inner")
        .groupBy("node", "mass")
        .agg(
            F.sum("count").alias("collisions"), collect_list("bucket").alias("buckets")
        )
    ).select("node", "mass", "collisions", explode("buckets").alias("bucket"))
    hub = F.max(struct("collisions", "node", "mass"))
    hubs = members.groupBy("bucket").agg(
        hub.node.alias("hub"), hub.mass.alias("hub_mass")
    )
    return checkpoint(attach(members.drop("collisions"), hubs, ["bucket"]))


def _links(pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the distinct pairs (`a`, `b`) that meet the similarity threshold.

    A node may appear in many pairs.
    """
    pairs = checkpoint(pairs.distinct())
    if pairs.isEmpty():
        return pairs
    text_pairs = pairs
    for node_col in ("b", "a"):
        node_texts = texts.toDF(node_col, f"text_{node_col}")
        text_pairs = salted_join(
            text_pairs, node_texts, [node_col], "inner", like=pairs
        )
    similarity = text_udf(likeness.similarity, "double")("text_a", "text_b")
    return checkpoint(
        text_pairs.filter(similarity >= likeness.threshold).select(pairs.columns)
    )


def _merge_clusters(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge clusters connected by edges (`a`, `b`) and return the updated node assignments."""
    if edges.isEmpty():
        return clusters
    joined = attach(
        clusters, connected_components(edges).toDF("class", "merged"), ["class"]
    )
    return checkpoint(joined.select("node", coalesce("merged", "class").alias("class")))


def _find_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Return the non-hub nodes that share a bucket with a non-hub node from another cluster."""
    non_hubs = checkpoint(members.filter(col("node") != col("hub")))
    is_mixed = (F.min("class") < F.max("class")).alias("is_mixed")
    mixed_buckets = non_hubs.groupBy("bucket").agg(is_mixed).filter("is_mixed")
    unresolved = attach(non_hubs, mixed_buckets, ["bucket"], "inner")
    return checkpoint(unresolved.select("node", "class", "mass").distinct())


def _build_prefix_index(
    unresolved: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Index each node by every `shingle` that could be the rarest it shares with a matching node.

    Shingles found in only one cluster are dropped, since they cannot connect clusters. The rest are
    ordered from rarest to most frequent, and `overlap` is the maximum weight the node can share
    from that shingle onwards.
    """
    shingles_udf = text_udf(
        likeness.weighted_shingles, "array<struct<shingle:bigint,weight:double>>"
    )
    nodes = fan_out(unresolved, "node").hint("shuffle_hash").join(texts, "node")
    nodes = checkpoint(
        nodes.select(*unresolved.columns, shingles_udf("text").alias("shingles"))
    )
    postings = nodes.select(*unresolved.columns, inline("shingles"))
    cross_cluster_shingles = (
        postings.groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            (F.min("class") < F.max("class")).alias("crosses"),
        )
        .filter("crosses")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    overlap = col("overlap")
    return checkpoint(
        attach(postings, cross_cluster_shingles, ["shingle"], "inner")
        .withColumn("overlap", F.sum("weight").over(frequency_window))
        .filter(_meets_similarity_threshold(overlap, col("mass"), overlap, likeness))
        .select(
            *unresolved.columns,
            "shingle",
            "overlap",
            _size_bucket(col("mass")).alias("size"),
        )
    )


def _generate_candidate_pairs(
    prefix_index: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return cross-cluster pairs that share a prefix shingle and could still meet the threshold.

    Each shingle's largest cluster is excluded from the probe side, so it never joins with itself.
    Other nodes probe only the size buckets their overlap allows, out of at most a few thousand.
    """
    shingle_stats = (
        prefix_index.groupBy("shingle", "class")
        .agg(count("*").alias("nodes"), collect_set("size").alias("sizes"))
        .withColumn("size", explode("sizes"))
        .groupBy("shingle")
        .agg(
            F.max(struct("nodes", "class"))["class"].alias("largest"),
            collect_set("size").alias("sizes"),
        )
    )
    postings = attach(prefix_index, shingle_stats, ["shingle"])
    postings = postings.withColumn("inside", col("class") == col("largest"))

    threshold = likeness.threshold - _SLACK
    mass = col("mass")
    min_mass = mass * threshold
    max_mass = col("overlap") * (1 + 1 / threshold) - mass
    allowed_sizes = F.filter(
        "sizes",
        lambda size: size.between(_size_bucket(min_mass), _size_bucket(max_mass)),
    )
    probes = postings.filter(~col("inside")).withColumn("size", explode(allowed_sizes))

    def prepare_side(df: DataFrame, side: str) -> DataFrame:
        renames = {
            name: f"{name}_{side}" for name in ("class", "mass", "overlap", "inside")
        }
        projected = df.select("shingle", "size", col("node").alias(side), *renames)
        return checkpoint(projected.withColumnsRenamed(renames))

    max_overlap = least("overlap_a", "overlap_b")
    return (
        join_in_tiles(
            fan_out(prepare_side(probes, "a"), "a"),
            prepare_side(postings, "b"),
            ["shingle", "size"],
        )
        .filter(col("inside_b") | (col("class_a") < col("class_b")))
        .filter(
            _meets_similarity_threshold(
                max_overlap, col("mass_a"), col("mass_b"), likeness
            )
        )
        .select("a", "b", "class_a", "class_b")
    )


def _size_bucket(mass: Column) -> Column:
    return floor(log(mass) / _SIZE_STEP)


def _meets_similarity_threshold(
    overlap: Column, mass: Column, other_mass: Column, likeness: SimilarityConfig
) -> Column:
    """Check whether these masses and `overlap` meet the weighted Jaccard similarity threshold."""
    return overlap >= (likeness.threshold - _SLACK) * (mass + other_mass - overlap)
