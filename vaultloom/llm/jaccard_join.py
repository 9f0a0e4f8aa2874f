"""Group near-duplicate documents with a size-aware similarity join on their word shingle sets.

Under a global shingle ordering, any two sets that meet the threshold have their first two common
shingles among their rarest few, called their *prefixes*. Following Deng, Tao and Li, "Overlap Set
Similarity Joins with Theoretical Guarantees" (2018), candidates are generated in one of two ways:

- *Light* (small) sets enumerate all two-shingle subsets of their prefix and use them as join keys.
- *Heavy* (large) sets would have too many subsets, so they scan single-shingle inverted lists instead.

The size boundary between the two is chosen to minimise estimated cost. In both cases a set is added
to *posting lists*. A list can contain a huge group of near duplicates, so its pairs are never fully
enumerated. Each member is first compared with the list's most representative member, which connects
most of such a group. Only members that are still unconnected are then paired, using a tiled join
with lossless filters. Every edge is therefore either verified or known not to change the groups.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.llm.frames import BATCH_BYTES, ROW_KEY, row_key, store
from vaultloom.llm.shingles import BITMAP_WORDS, build_shingle_sets
from vaultloom.operators.graph import MAX_EDGES_IN_MEMORY, connected_components
from vaultloom.operators.skew import skew_join, lookup_small
from vaultloom.storage import temporary_folder, unique_name

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

# Adding a set to a posting list costs about as much as scanning this many entries.
_POSTING_COST = 20
# Longer prefixes produce so many subsets that their sets are excluded from cost estimation.
_MAX_LIGHT_PREFIX_LENGTH = 32
_TILE = 512
_COPIES_AT_ONCE = 4096


def find_similarity_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
    boundary: int | None = None,
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``component_id`` and whether it ``is_first`` in its component.

    Text is split on ASCII whitespace, with A-Z lowercased. Its shingle set contains every distinct
    sequence of ``width`` consecutive words; a shorter text forms a single shingle. Two rows are
    connected if the Jaccard similarity of their sets is at least ``threshold``, which must exceed 0.5.
    ``component_id`` is the minimum ``doc_id`` in the connected component. Null or blank text has an
    empty set and matches nothing. Duplicate rows get the same result, and a null ``doc_id`` sorts last.

    ``boundary`` overrides the maximum size of a light set. Like ``block_bytes``, it never changes
    the result.
    """
    if width < 1 or not 0.5 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0.5 and at most 1"
        )
    threshold_fraction = Fraction(threshold).limit_denominator(1_000_000)
    with temporary_folder(docs.sparkSession) as folder:
        rows = store(
            build_shingle_sets(docs, width, threshold_fraction, block_bytes), folder
        )
        rows = rows.withColumn(
            "rank", F.struct(F.isnull("doc_id").alias("last"), *ROW_KEY)
        )
        is_candidate = F.col("digest").isNotNull()
        # Deduplicate identical sets. Assign node ids before materialising so they stay stable.
        set_aggs = (
            F.any_value(name).alias(name)
            for name in ("size", "shared", "commonness", "bitmap")
        )
        distinct_sets = (
            rows.where(is_candidate)
            .groupBy("digest")
            .agg(F.min("rank").alias("first"), *set_aggs)
        )
        sets = store(
            distinct_sets.withColumn("node", F.monotonically_increasing_id()), folder
        )

        join = SizeAwareJoin(sets, threshold_fraction, folder)
        labels = join.components(
            join.cheapest_boundary() if boundary is None else boundary
        )
        labelled_sets = store(
            _with_component(sets.select("node", "digest", "first"), labels), folder
        )
        first_ranks = labelled_sets.groupBy("component").agg(
            F.min("first").alias("first")
        )
        first_ranks = skew_join(
            labelled_sets.drop("first"), first_ranks, ["component"]
        ).select("digest", "first")
        row_metadata = rows.select("rank", "copies", "size", "digest")
        singletons = row_metadata.where(~is_candidate).withColumn(
            "first", F.col("rank")
        )
        return store(
            skew_join(row_metadata.where(is_candidate), first_ranks, ["digest"])
            .unionByName(singletons)
            .transform(_explode_copies)
            .selectExpr(
                *(f"rank.{name}" for name in ROW_KEY),
                "size AS n_shingles",
                "first.doc_id AS component_id",
                "rank = first AS is_first",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Keep the first row of each group from :func:`find_similarity_groups`, preserving all columns.

    Among rows with the same ``doc_id`` and text, an arbitrary one is kept.
    """
    key_col = unique_name("key")
    duplicate_keys = (
        find_similarity_groups(docs, width, threshold)
        .where("NOT is_first")
        .select(F.struct(*ROW_KEY).alias(key_col))
    )
    return (
        docs.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .join(duplicate_keys, key_col, "left_anti")
        .drop(key_col)
    )


class SizeAwareJoin:
    """Self-join of materialised, distinct sets from :func:`build_shingle_sets`, each with a ``node`` id."""

    def __init__(self, sets: DataFrame, threshold: Fraction, folder: str) -> None:
        self._sets, self._folder = sets, folder
        self._share = threshold.numerator
        self._whole = threshold.denominator
        # Number of a set's shared shingles that can go unmatched while still meeting the minimum overlap.
        slack_sql = f"int(size(shared) - (size * {self._share} + {self._whole - 1}) DIV {self._whole})"
        self._prefixes = sets.selectExpr(
            "node",
            "size",
            "commonness",
            "size(shared) AS n_shared",
            f"slice(shared, 1, {slack_sql} + 1) AS short",
            f"slice(shared, 1, {slack_sql} + 2) AS long",
        )

    def cheapest_boundary(self) -> int:
        """Return the light-set size limit with the lowest estimated cost, preferring the largest on ties.

        A set incurs a cost for each posting list it is added to and for the other entries in that list.
        Single-shingle list lengths are counted exactly. Subset list lengths are estimated from pairs
        of adjacent shingles, so the estimate takes linear time.
        """
        postings = self._prefixes.where(
            f"size * {self._whole - self._share} <= {_MAX_LIGHT_PREFIX_LENGTH * self._whole}"
        ).selectExpr(
            "size",
            """inline(concat(
                transform(short, shingle -> struct(false AS light, shingle AS list, 1D AS weight)),
                transform(slice(long, 2, size(long)), (shingle, n) ->
                    struct(true AS light, xxhash64(long[n], shingle) AS list, size(long) / 2 AS weight))))""",
        )
        other_entry_count = F.sum("entries").over(Window.partitionBy("list")) - 1
        costs = (
            postings.groupBy("list", "light", "size")
            .agg(F.count("*").alias("entries"), F.sum("weight").alias("weight"))
            .withColumn("cost", F.col("weight") * (_POSTING_COST + other_entry_count))
            .groupBy("size")
            .agg(F.expr("sum(IF(light, -cost, cost)) AS saving"))
        )
        sizes, savings = zip((0, 0.0), *sorted(costs.collect()))
        return max(zip(accumulate(savings), sizes))[1]

    def postings(self, boundary: int) -> DataFrame:
        """Build each set's postings, where ``reach`` is the largest set size it can match in that list.

        A list's key represents the first shingles two sets have in common, so earlier shingles
        (counted by ``lost``) cannot contribute to the overlap.
        """
        subset_postings = (
            self._prefixes.where(f"size <= {boundary}")
            .selectExpr("*", "posexplode(slice(long, 2, size(long))) AS (lost, second)")
            .withColumn(
                "list",
                F.expr(
                    "explode(transform(slice(long, 1, lost + 1), one -> xxhash64(one, second)))"
                ),
            )
        )
        # Single-shingle lists contain the heavy sets and any light sets large enough to match one.
        shingle_postings = self._prefixes.where(
            f"size * {self._whole} >= {(boundary + 1) * self._share}"
        ).selectExpr("*", "posexplode(short) AS (lost, list)")
        max_match_size_sql = f"(n_shared - lost) * {self._share + self._whole}L DIV {self._share} - size AS reach"
        columns = ("list", "node", "size", "commonness", max_match_size_sql)
        return subset_postings.selectExpr(*columns).unionByName(
            shingle_postings.selectExpr(*columns)
        )

    def components(self, boundary: int) -> DataFrame:
        """Return the connected ``component`` of each ``node`` that has at least one edge."""
        postings = self.postings(boundary)
        list_stats = (
            postings.groupBy("list")
            .agg(
                F.count("*").alias("entries"),
                F.min("size").alias("smallest"),
                F.max("reach").alias("widest"),
                F.max_by("node", F.struct("commonness", "node")).alias("typical"),
            )
            .where("entries > 1 AND smallest <= widest")
        )
        members = skew_join(postings, list_stats, ["list"], "inner").where(
            "reach >= smallest AND size <= widest"
        )
        members = self._store(
            members.select("list", "node", "size", "reach", "typical")
        )
        members = members.where("node != typical")
        edges = self._verified(members.select("node", "typical"))
        labels = self._connect(edges)
        new_edges = self._verified(
            self._unconnected_pairs(_with_component(members.drop("typical"), labels))
        )
        return labels if new_edges.isEmpty() else self._connect(edges.union(new_edges))

    def _unconnected_pairs(self, members: DataFrame) -> DataFrame:
        """Return the pairs in each posting list that span different components and pass the filters.

        The left side excludes the list's largest component, so that component is never self-joined.
        """
        multi_component_lists = (
            members.groupBy("list", "component")
            .count()
            .groupBy("list")
            .agg(
                F.max_by("component", "count").alias("largest"),
                F.expr(f"int(ceil(sum(count) / {_TILE})) AS columns"),
                F.expr(f"int(ceil((sum(count) - max(count)) / {_TILE})) AS rows"),
            )
            .where("rows > 0")
        )
        entries = lookup_small(
            members, self._store(multi_component_lists), ["list"], "inner"
        )
        entries = entries.join(
            self._sets.selectExpr("node", "bitmap", "size - size(shared) AS own"),
            "node",
        )
        left = entries.where("component != largest").selectExpr(
            "*",
            "pmod(hash(node), rows) AS row",
            "explode(sequence(0, columns - 1)) AS column",
        )
        right = entries.selectExpr(
            "*",
            "explode(sequence(0, rows - 1)) AS row",
            "pmod(hash(node), columns) AS column",
        )
        hamming_distance_sql = " + ".join(
            f"bit_count(a.bitmap[{n}] ^ b.bitmap[{n}])" for n in range(BITMAP_WORDS)
        )
        return (
            left.alias("a")
            .join(right.alias("b"), ["list", "row", "column"])
            .where("b.component = b.largest OR b.component < a.component")
            .where("a.size <= b.reach AND b.size <= a.reach")
            .where(
                f"(a.own + b.own + {hamming_distance_sql}) * {self._whole + self._share}"
                f" <= (a.size + b.size) * {self._whole - self._share}"
            )
            .select("a.node", "b.node")
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate node pairs whose Jaccard similarity meets the threshold."""
        pairs = self._store(pairs.toDF("a", "b").distinct())
        if pairs.isEmpty():
            return pairs
        for side in "ba":
            sets = self._sets.selectExpr(
                f"node AS {side}", f"size AS size_{side}", f"shared AS shared_{side}"
            )
            pairs = skew_join(pairs, sets, [side], "inner")
        overlap_sql = "size(array_intersect(shared_a, shared_b))"
        similarity_predicate = f"{overlap_sql} * {self._share + self._whole}L >= (size_a + size_b) * {self._share}"
        return self._store(pairs.where(similarity_predicate).select("a", "b"))

    def _connect(self, edges: DataFrame) -> DataFrame:
        coalesced_edges = edges.coalesce(edges.count() // MAX_EDGES_IN_MEMORY + 1)
        return connected_components(coalesced_edges, self._folder)

    def _store(self, rows: DataFrame) -> DataFrame:
        return store(rows, self._folder)


def _explode_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in two stages to keep the arrays small."""
    chunks = rows.withColumn(
        "copies", F.expr(f"explode(sequence(copies, 1, -{_COPIES_AT_ONCE}))")
    )
    return chunks.withColumn(
        "copies", F.expr(f"explode(sequence(1, least(copies, {_COPIES_AT_ONCE})))")
    ).drop("copies")


def _with_component(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``node``, defaulting to the node's own id if it has no label."""
    return lookup_small(rows, labels, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )
