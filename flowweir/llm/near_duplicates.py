"""Cluster near-duplicate documents using MinHash LSH buckets and star graphs of candidate edges.

1. Deduplicate identical shingle sets, so exact duplicates add no further cost.
2. Generate candidate edges only from each bucket's members to one centre: at most one per band and document.
3. Verify the edges against the full shingle sets, and cluster them with connected components.
4. Star graphs miss matches between two members that are dissimilar to the centre. To recover these, run an exact
   prefix filter on documents whose buckets still span multiple clusters, generating cross-cluster edges only.

No bucket is capped or collected in a single task: centres are chosen by partial aggregation, and hot keys are salted.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowweir.llm.joins import join_by_size
from flowweir.llm.minhash import MinHash
from flowweir.operators.graph import connected_components
from flowweir.operators.joins import Salting
from flowweir.sources.storage import checkpoint_table, scratch_tables


def cluster_near_duplicates(
    documents: DataFrame, threshold_pct: int = 75, minhash: MinHash = MinHash()
) -> DataFrame:
    """Cluster documents by ``text``, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold_pct`` percent.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` flags that document.
    A threshold below 75 requires a ``minhash`` with a smaller ``band_size``.

    Texts that are null or contain no words have no shingles and never match. Rows with the same id and text get
    the same result. Rows with a null id never match and are always kept. Other input columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    component = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")
    )
    result_cols = [
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    ]
    with scratch_tables(documents.sparkSession) as materialize:
        sketches = materialize(
            texts.withColumn("sketch", minhash.sketch("text")).select(
                "doc_id", "sketch.*"
            )
        )
        components = _DuplicateClusterer(
            threshold_pct, minhash, materialize
        ).components_of_sets(texts, sketches)
        labelled = join_by_size(sketches.drop("buckets"), components, "digest", "left")
        return checkpoint_table(labelled.select("doc_id", "n_shingles", *result_cols))


def drop_near_duplicates(
    documents: DataFrame, threshold_pct: int = 75, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the documents kept by ``cluster_near_duplicates``, preserving all columns.

    Rows that share an id are retained if any of them is kept, and are deduplicated by text. Rows with a null id
    or no words never match, even against exact duplicates.
    """
    clusters = cluster_near_duplicates(documents, threshold_pct, minhash).filter(
        _is_linkable()
    )
    per_id = clusters.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected = checkpoint_table(
        per_id.filter(~F.col("kept") | (F.col("rows") > 1)).drop("rows")
    )
    unaffected = join_by_size(
        documents, affected.select("doc_id"), "doc_id", "left_anti"
    ).to(documents.schema)
    duplicate_ids = affected.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected
    duplicate_id_rows = join_by_size(
        documents, duplicate_ids, "doc_id", "left_semi"
    ).to(documents.schema)
    return unaffected.union(duplicate_id_rows.dropDuplicates(["doc_id", "text"]))


def _is_linkable() -> Column:
    return (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()


@dataclass(frozen=True)
class _DuplicateClusterer:
    """Builds clusters from MinHash sketches. The ``class`` column labels a cluster with an arbitrary member's id."""

    percent: int
    minhash: MinHash
    store: Callable[[DataFrame], DataFrame]

    def components_of_sets(self, texts: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return ``digest`` and ``component_id`` for every shingle set with an exact or near duplicate."""
        per_set = sketches.filter(_is_linkable()).groupBy(
            "digest", "n_shingles", "buckets"
        )
        unique_sketches = self.store(
            per_set.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )

        members = self._bucket_members(unique_sketches)
        candidates = join_by_size(
            texts,
            self.store(members.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
        shingle_sets = self.store(
            candidates.distinct().select(
                "doc_id", self.minhash.shingles("text").alias("shingles")
            )
        )
        star_edges = self._spokes(members)
        sizes = (F.col("n_shingles"), F.col("centre_size"))
        edges = star_edges.filter(self._enough(F.least(*sizes), *sizes)).select(
            "doc_id", "centre"
        )
        clusters = self._star_classes(self._confirm(edges, shingle_sets))
        prefixes = self._prefixes(
            join_by_size(shingle_sets, self._contested(star_edges, clusters), "doc_id")
        )
        clusters = self._merge_classes(
            clusters, self._confirm(self._edges_between_classes(prefixes), shingle_sets)
        )

        component_ids = self.store(
            clusters.groupBy("class").agg(F.min("doc_id").alias("component_id"))
        )
        labelled = join_by_size(
            unique_sketches.select("doc_id", "digest", "copies"),
            clusters,
            "doc_id",
            "left",
        )
        duplicates = join_by_size(
            labelled.filter(F.col("class").isNotNull() | (F.col("copies") > 1)),
            component_ids,
            "class",
            "left",
        )
        return self.store(
            duplicates.select(
                "digest", F.coalesce("component_id", "doc_id").alias("component_id")
            )
        )

    def _enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with the given sizes and overlap meet the Jaccard threshold."""
        return (100 + self.percent) * overlap.cast("long") >= self.percent * (
            size.cast("long") + other_size
        )

    def _bucket_members(self, unique_sketches: DataFrame) -> DataFrame:
        """Return one row per document and shared ``bucket``, for documents with at least ``least_shared`` of them.

        ``company`` is the document's total collision count across its buckets.
        """
        members = unique_sketches.select(
            "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
        )
        bucket_sizes = self.store(
            members.groupBy("bucket").count().filter(F.col("count") > 1)
        )
        doc_window = Window.partitionBy("doc_id")
        count_cols = {
            "company": F.sum(F.col("count") - 1).over(doc_window),
            "shared": F.count("*").over(doc_window),
        }
        with_counts = join_by_size(members, bucket_sizes, "bucket").withColumns(
            count_cols
        )
        return self.store(
            with_counts.filter(F.col("shared") >= self.minhash.least_shared).drop(
                "count", "shared"
            )
        )

    def _spokes(self, members: DataFrame) -> DataFrame:
        """Build star edges by pairing each non-centre member with its bucket's ``centre`` and ``centre_size``.

        The centre is the member with the most collisions, which is the most likely to match. Among edited copies
        it is the least edited, and in a bucket formed by a common passage it has the least additional text.
        """
        best = F.max(
            F.struct(
                "company",
                F.col("doc_id").alias("centre"),
                F.col("n_shingles").alias("centre_size"),
            )
        )
        centres = (
            members.groupBy("bucket")
            .agg(best.alias("best"))
            .select("bucket", "best.centre", "best.centre_size")
        )
        return join_by_size(members, self.store(centres), "bucket").filter(
            F.col("doc_id") != F.col("centre")
        )

    def _confirm(self, edges: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return the distinct ``doc_id`` to ``centre`` edges whose exact Jaccard similarity meets the threshold."""
        edges = self.store(edges.distinct())
        salting = Salting.measure(edges, ["centre"])
        if not salting.row_count:
            return edges
        centre_sets = salting.replicate(shingle_sets.toDF("centre", "centre_shingles"))
        pairs = (
            salting.scatter(edges)
            .join(shingle_sets, "doc_id")
            .join(centre_sets, salting.join_key)
        )
        sizes = map(
            F.size,
            (
                F.array_intersect("shingles", "centre_shingles"),
                "shingles",
                "centre_shingles",
            ),
        )
        return self.store(pairs.filter(self._enough(*sizes)).select(*edges.columns))

    def _star_classes(self, edges: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``class`` for all matched documents.

        Connected components runs only on the much smaller graph of centres.
        """
        endpoints = edges.select(
            F.explode(F.array("doc_id", "centre")).alias("doc_id"), "centre"
        )
        doc_centres = self.store(
            endpoints.groupBy("doc_id").agg(F.collect_set("centre").alias("centres"))
        )
        centre_edges = doc_centres.select(
            F.array_min("centres").alias("src"), F.explode("centres").alias("dst")
        )
        return self._renamed(
            doc_centres.select("doc_id", F.array_min("centres")),
            self.store(connected_components(centre_edges)),
        )

    def _merge_classes(self, clusters: DataFrame, edges: DataFrame) -> DataFrame:
        """Merge the clusters connected by ``edges``, including previously unclustered documents."""
        if edges.isEmpty():
            return clusters
        merged = self.store(
            connected_components(
                edges.select("class", "centre_class").toDF("src", "dst")
            )
        )
        return self._renamed(
            clusters.union(merged.select("node", "node")).distinct(), merged
        )

    def _renamed(self, clusters: DataFrame, components: DataFrame) -> DataFrame:
        joined = join_by_size(
            clusters.toDF("doc_id", "node"), components, "node", "left"
        )
        return self.store(
            joined.select("doc_id", F.coalesce("component", "node").alias("class"))
        )

    def _contested(self, star_edges: DataFrame, clusters: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``class`` for documents that may still match another cluster.

        These have at least ``least_shared`` buckets containing uncompared members of other clusters.
        """
        labelled = join_by_size(
            star_edges.select("doc_id", "bucket"), clusters, "doc_id", "left"
        )
        labelled = labelled.withColumn("class", F.coalesce("class", "doc_id"))
        mixed_bucket_members = join_by_size(
            labelled, self._in_several_classes(labelled, "bucket"), "bucket"
        )
        bucket_counts = mixed_bucket_members.groupBy("doc_id", "class").count()
        return self.store(
            bucket_counts.filter(F.col("count") >= self.minhash.least_shared).drop(
                "count"
            )
        )

    def _in_several_classes(self, df: DataFrame, key: str) -> DataFrame:
        """Return the values of ``key`` that occur in more than one cluster, with their ``frequency``."""
        is_mixed = (F.min("class") != F.max("class")).alias("is_mixed")
        key_counts = df.groupBy(key).agg(F.count("*").alias("frequency"), is_mixed)
        return self.store(key_counts.filter("is_mixed").drop("is_mixed"))

    def _prefixes(self, shingle_sets: DataFrame) -> DataFrame:
        """Return each set's prefix shingles for cross-cluster prefix filtering (Xiao et al., 2008).

        Only shingles found in multiple clusters can contribute to a cross-cluster match. With shingles ordered
        rarest first, the first one two documents share must leave enough ``remaining`` in each to meet the
        threshold. A common passage sorts last, so it appears in a prefix only if it makes up most of the document.
        """
        remaining = F.col("remaining")
        size = F.col("size")
        shingles = shingle_sets.select(
            "*",
            F.size("shingles").alias("size"),
            F.explode("shingles").alias("shingle"),
        )
        cross_cluster = join_by_size(
            shingles.drop("shingles"),
            self._in_several_classes(shingles, "shingle"),
            "shingle",
        )
        frequency_window = Window.partitionBy("doc_id").orderBy(
            F.desc("frequency"), "shingle"
        )
        ranked = cross_cluster.withColumn(
            "remaining", F.row_number().over(frequency_window)
        ).drop("frequency")
        # Upper bound on the size of a set that could still match using the remaining shingles.
        max_match_size = (
            F.floor((100 + self.percent) * remaining.cast("long") / self.percent) - size
        )
        prefixes = ranked.filter(self._enough(remaining, size, remaining)).withColumn(
            "reach", max_match_size
        )
        return self.store(prefixes.drop("remaining"))

    def _edges_between_classes(self, prefixes: DataFrame) -> DataFrame:
        """Generate candidate edges between documents that share a prefix shingle and meet each other's size bound.

        The candidates include every cross-cluster match. Documents that cannot match even the best-case candidate
        for a shingle are pruned first, which removes nearly all those that only share a template. The largest
        cluster for each shingle provides no centres, so its members are never paired with each other.
        """
        size = F.col("size")
        max_match_size = F.col("reach")
        bound_aggs = [F.min(size).alias("size"), F.max(max_match_size).alias("reach")]
        per_cluster = prefixes.groupBy("shingle", "class").agg(
            F.count("*").alias("members"), *bound_aggs
        )
        per_shingle = per_cluster.groupBy("shingle").agg(
            F.max_by("class", "members"), *bound_aggs
        )
        per_shingle = self.store(
            per_shingle.toDF("shingle", "largest", "least_size", "best_reach")
        )
        is_candidate = (max_match_size >= F.col("least_size")) & (
            size <= F.col("best_reach")
        )
        candidates = join_by_size(prefixes, per_shingle, "shingle").filter(is_candidate)

        centres = candidates.filter(F.col("class") != F.col("largest")).select(
            "shingle", "doc_id", "class", size, max_match_size
        )
        centres = centres.toDF(
            "shingle", "centre", "centre_class", "centre_size", "centre_reach"
        )
        salting = Salting.measure(candidates, ["shingle"])
        pairs = salting.scatter(candidates).join(
            salting.replicate(centres), salting.join_key
        )
        is_canonical_pair = (F.col("class") == F.col("largest")) | (
            F.col("class") > F.col("centre_class")
        )
        within_size_bounds = (max_match_size >= F.col("centre_size")) & (
            size <= F.col("centre_reach")
        )
        return pairs.filter(is_canonical_pair & within_size_bounds).select(
            "doc_id", "centre", "class", "centre_class"
        )
