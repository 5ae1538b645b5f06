"""Cluster near duplicates using star graphs of verified edges within MinHash LSH buckets."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.llm.minhash import MinHash
from sensorloom.llm.tables import load, text_digest, with_struct_fields, with_lookup
from sensorloom.operators.components import BATCH_EDGES, connected_components
from sensorloom.operators.skew import lookup_join, salted_join, skew_join
from sensorloom.sources.scratch import materialize, materialize_steps

# Per-iteration growth factor for the number of star centres in an unresolved bucket.
_STAR_GROWTH = 8


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the minimum ID of its near-duplicate group and a ``kept`` flag."""
    grouped = group_near_duplicates(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def group_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's minimum ``doc_id``) and ``kept``.

    Texts are ASCII-lowercased and split on ASCII whitespace. Each text is represented by the set
    of its 64-bit shingle hashes, or by one hash of all its words if it is shorter than a shingle.
    Two documents share an edge if the Jaccard similarity of their full sets meets the threshold.

    Identical texts are deduplicated first. In each LSH bucket, one text (the centre) is compared
    with the others. If those still span multiple components, they are rebucketed by exact prefix
    filtering, and more centres are sampled until no pair could merge two components. Bucket sizes
    are never capped, so a pair can only be missed if it shares no band.

    Null or blank texts have no shingles and no edges. A row with a null ``doc_id`` is matched
    normally, but is kept only if no row in its group has an ID. Duplicate rows get the same
    ``kept`` value.
    """
    grouped = _with_duplicate_group(docs, "n_shingles", minhash)
    flattened = with_struct_fields(
        grouped, F.col("n_shingles"), "n_shingles", "component_id"
    )
    return flattened.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each group, breaking ties arbitrarily."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("whole"))
    kept = _with_duplicate_group(packed, "found", minhash).where(
        "doc_id <=> found.component_id"
    )
    duplicate_groups = kept.where("found.n_rows > 1").groupBy("found.key")
    deduplicated = duplicate_groups.agg(F.first("whole").alias("whole"))
    return (
        kept.where("found.n_rows = 1")
        .select("whole.*")
        .union(deduplicated.select("whole.*"))
    )


def _with_duplicate_group(docs: DataFrame, name: str, minhash: MinHash) -> DataFrame:
    """Add a struct column ``name`` describing each row's group. Blank texts are singletons."""
    groups = materialize_steps(
        docs.sparkSession, lambda: _groups_by_digest(docs, minhash)
    )
    group = F.col(name)
    singleton = group.withField("component_id", F.col("doc_id")).withField(
        "n_rows", F.lit(1)
    )
    joined = with_lookup(docs, name, text_digest(), groups)
    return joined.withColumn(
        name, F.when(group.n_shingles == 0, singleton).otherwise(group)
    )


def _groups_by_digest(docs: DataFrame, minhash: MinHash) -> DataFrame:
    texts = materialize(_distinct_texts(docs, minhash))
    members = materialize(_bucket_members(texts))
    bodies = materialize(_candidate_texts(docs, texts, members))
    components = _cluster_candidates(members, bodies, minhash)

    labelled = _with_component(texts.drop("bands"), components)
    component_stats = (
        skew_join(texts.select("node", "first_id", "copies"), components, ["node"])
        .groupBy("component")
        .agg(F.min("first_id").alias("least_id"), F.sum("copies").alias("n_rows"))
    )
    group = F.struct(
        F.col("size").alias("n_shingles"),
        F.coalesce("least_id", "first_id").alias("component_id"),
        F.coalesce("n_rows", "copies").alias("n_rows"),
        F.col("component").alias("key"),
    )
    with_stats = lookup_join(labelled, component_stats, ["component"], "left")
    return with_stats.select("digest", group.alias("found"))


def _distinct_texts(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign a ``node`` ID to each distinct text. Only signatures are shuffled, not the texts."""
    signature = minhash.signature(F.col("text")).alias("signature")
    return (
        docs.select("doc_id", text_digest().alias("digest"), signature)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("signature.size").alias("size"),
            F.first("signature.bands").alias("bands"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _bucket_members(texts: DataFrame) -> DataFrame:
    """Pair the ``centre`` of each ``bucket`` with every other ``node`` in that bucket.

    Short or frequently duplicated texts are preferred as centres because they are the most likely
    to match all other members. Ties are broken consistently across buckets so that different
    bands mostly generate the same candidate pairs.
    """
    rank = F.col("size") / F.col("copies") + F.hash("digest") / 2.0**40
    entries = texts.select(
        "node", "size", rank.alias("rank"), F.explode("bands").alias("bucket")
    )
    centres = (
        entries.groupBy("bucket")
        .agg(F.min_by("node", "rank").alias("centre"), F.count("*").alias("n_members"))
        .where("n_members > 1")
    )
    members = salted_join(
        entries.drop("rank"), materialize(centres.drop("n_members")), ["bucket"]
    )
    return members.where("node != centre")


def _candidate_texts(
    docs: DataFrame, texts: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the ``text`` of each node that shares a bucket with another node."""
    nodes = members.select(
        F.explode(F.array("node", "centre")).alias("node")
    ).distinct()
    candidates = texts.select("digest", "node", "size").join(nodes, "node")
    joined = lookup_join(
        docs.select(text_digest().alias("digest"), "text"), candidates, ["digest"]
    )
    return joined.groupBy("node", "size").agg(F.first("text").alias("text"))


def _cluster_candidates(
    members: DataFrame, bodies: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ``component`` of every ``node`` with at least one edge.

    ``pending`` holds the members that have not yet been a centre of their bucket. Only pairs among
    them remain to be checked.
    """
    edges = _verified(members.selectExpr("centre AS a", "node AS b"), bodies, minhash)
    components = _compute_components(edges)
    pending = _unresolved_members(
        members.withColumn("n_shared", F.col("size")), components, minhash
    )
    if not pending.isEmpty():
        pending = _unresolved_members(
            _rebucket_by_rare_shingles(pending, bodies, minhash), components, minhash
        )

    for iteration in count(1):
        if pending.isEmpty():
            return components
        n_centres = _STAR_GROWTH**iteration
        is_sampled = (
            F.pmod(F.xxhash64("node", F.lit(iteration)), F.col("n_outside")) < n_centres
        )
        is_centre = (F.col("component") != F.col("largest")) & is_sampled
        new_edges = _verified(
            _star_candidate_pairs(pending, is_centre, minhash), bodies, minhash
        )
        if not new_edges.isEmpty():
            components = _compute_components(
                new_edges.union(components.select("node", "component"))
            )
        pending = pending.where(~is_centre & (F.col("n_outside") > n_centres))
        if not pending.isEmpty():
            pending = _unresolved_members(pending, components, minhash)


def _verified(pairs: DataFrame, bodies: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the distinct pairs (a, b) whose exact Jaccard similarity meets the threshold."""
    pairs = materialize(
        pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )
    for side in "ab":
        texts = bodies.selectExpr(
            f"node AS {side}", f"size AS size_{side}", f"text AS text_{side}"
        )
        pairs = salted_join(pairs, texts, [side])
    n_common = (
        pairs.size_a + pairs.size_b - minhash.union_size(pairs.text_a, pairs.text_b)
    )
    similar_pairs = pairs.where(
        minhash.is_similar(n_common, pairs.size_a, pairs.size_b)
    )
    return materialize(similar_pairs.select("a", "b"))


def _compute_components(edges: DataFrame) -> DataFrame:
    coalesced = edges.coalesce(edges.count() // BATCH_EDGES + 1)
    return materialize(connected_components(coalesced))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = skew_join(df, components, ["node"], "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _unresolved_members(
    members: DataFrame, components: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the members that could still connect to another component in their bucket.

    Each row includes the bucket's ``largest`` component and the number of members outside it.
    """
    labelled = _with_component(
        members.select("bucket", "node", "size", "n_shared"), components
    )
    bucket_stats = (
        labelled.groupBy("bucket", "component")
        .agg(F.count("*").alias("n"), F.min("size").alias("size"))
        .groupBy("bucket")
        .agg(
            F.max_by("component", "n").alias("largest"),
            (F.sum("n") - F.max("n")).alias("n_outside"),
            F.min("size").alias("least_size"),
        )
        .where("n_outside > 0")
    )
    can_match = minhash.is_similar(
        F.col("n_shared"), F.col("size"), F.col("least_size")
    )
    return materialize(lookup_join(labelled, bucket_stats, ["bucket"]).where(can_match))


def _rebucket_by_rare_shingles(
    pending: DataFrame, bodies: DataFrame, minhash: MinHash
) -> DataFrame:
    """Reassign each pending node to one bucket for each of its rarest shingles (prefix filtering).

    With shingles ordered from rarest to most frequent, two similar sets both land in the bucket of
    their first shared shingle. Their overlap is at most ``n_shared``, the number of shingles from
    that position onward (Xiao et al., "Efficient similarity joins for near duplicate detection",
    2008). This prunes texts that only share a passage or a common origin without pairing them.
    """
    nodes = bodies.join(pending.select("node").distinct(), "node")
    shingle = F.explode(minhash.shingle_set(F.col("text"))).alias("bucket")
    shingles = materialize(nodes.select("node", "size", shingle))
    shingle_counts = materialize(shingles.groupBy("bucket").count().where("count > 1"))
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    return materialize(
        salted_join(shingles, shingle_counts, ["bucket"])
        .withColumn("n_shared", F.row_number().over(frequency_window).cast("long"))
        .where(minhash.is_similar(F.col("n_shared"), F.col("size"), F.col("n_shared")))
    )


def _star_candidate_pairs(
    pending: DataFrame, is_centre: Column, minhash: MinHash
) -> DataFrame:
    """Return the (centre, member) pairs within each bucket that could merge two components."""
    centre = F.struct("node", "component", "size", "n_shared").alias("centre")
    pairs = skew_join(
        pending, pending.where(is_centre).select("bucket", centre), ["bucket"]
    )
    max_overlap = F.least("n_shared", "centre.n_shared")
    return (
        pairs.where("component != centre.component")
        .where(minhash.is_similar(max_overlap, F.col("size"), F.col("centre.size")))
        .selectExpr("centre.node AS a", "node AS b")
    )
