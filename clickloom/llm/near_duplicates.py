"""Near-duplicate clustering with MinHash LSH, verifying candidates against their full shingle sets.

Identical sets are deduplicated first. Each bucket is then treated as a star graph: its members (leaves) are
compared only with its centre, so a bucket of n documents costs n - 1 comparisons. The connected components
of the verified edges resolve nearly every bucket. Two leaves may still match each other but not the centre,
so unresolved leaves go through an exact search using additional centres. Bucket sizes are never capped.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    equal_null,
    explode,
    first,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from clickloom.llm.arrays import sizes_to_offsets, ranges
from clickloom.llm.minhash import SimilarityConfig, band_buckets, shingle_sets
from clickloom.llm.tasks import add_columns, lookup, store, temp_column_name, utf8
from clickloom.operators.graphs import connected_components
from clickloom.operators.skew import Lookup

DEFAULT_SIMILARITY = SimilarityConfig()
# Each task in the exact search of unresolved leaves holds about twice this many shingles.
TILE_SHINGLES = 2**20


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicates and return doc_id, `n_shingles`, `component_id` and a `kept` flag for each row.

    The component id is the smallest doc_id in the connected component, and that document is kept.
    Texts are never truncated. A null or empty text has no shingles and matches nothing. A row with a
    null doc_id matches nothing, has a null component and is kept. Rows with the same doc_id share a
    component. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = store(_compute_sketches(texts, config), "sketches")
    distinct, exact_edges = _deduplicate_shingle_sets(
        sketches.filter((col("n_shingles") > 0) & col("doc_id").isNotNull())
    )
    members = _find_candidate_buckets(distinct)
    sets = _build_shingle_lookup(
        lookup(members.select("doc_id").distinct(), "doc_id").join(texts), config
    )

    leaves = members.filter(col("doc_id") != col("centre"))
    components = store(
        connected_components(
            _verify_star_edges(leaves, sets, config).union(exact_edges)
        ),
        "components",
    )
    unresolved = _find_unresolved_leaves(
        _with_component(leaves, "doc_id", components), sets.rows, config
    )
    merges = store(
        connected_components(
            _find_cross_component_edges(unresolved, sets.rows, config, tile_shingles)
        ),
        "components",
    )

    nodes = components.select("node").union(merges.select("node")).distinct()
    nodes = store(
        _with_component(
            _with_component(nodes, "node", components), "component", merges
        ),
        "components",
    )
    component_ids = lookup(
        nodes.groupBy("component").agg(F.min("node").alias("component_id")), "component"
    )
    clusters = component_ids.join(nodes).select(
        col("node").alias("doc_id"), "component_id"
    )
    result = sketches.join(clusters, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
    return result.select(
        "doc_id",
        "n_shingles",
        "component_id",
        equal_null("doc_id", "component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` marks as kept, with all their columns.

    Rows with the same doc_id and text are also deduplicated.
    """
    duplicate_ids = (
        cluster_near_duplicates(docs, config).filter(~col("kept")).select("doc_id")
    )
    row_number_col = temp_column_name()
    window = Window.partitionBy("doc_id", xxhash64("text")).orderBy(lit(0))
    ranked = docs.join(duplicate_ids, "doc_id", "left_anti").withColumn(
        row_number_col, row_number().over(window)
    )
    return ranked.filter(col(row_number_col) == 1).to(docs.schema)


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(column: pa.Array) -> tuple:
        shingles, offsets = shingle_sets(column, config.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        buckets = band_buckets(shingles, offsets, config).ravel()
        return (
            np.diff(offsets),
            digests,
            pa.ListArray.from_arrays(np.arange(len(offsets)) * config.bands, buckets),
        )

    return add_columns(
        texts,
        utf8(),
        "n_shingles long, digest binary, buckets array<long>",
        sketch_batch,
        drop=["text"],
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative (smallest doc_id) per distinct shingle set, and edges to its exact duplicates."""
    min_doc_id = F.min("doc_id").alias("doc_id")
    count = F.count("*").alias("copies")
    distinct = store(
        sketches.groupBy("digest").agg(
            min_doc_id, count, first("buckets").alias("buckets")
        ),
        "sets",
    )
    representatives = lookup(
        distinct.filter(col("copies") > 1).select("digest", col("doc_id").alias("a")),
        "digest",
    )
    return distinct, representatives.join(sketches).select(
        "a", col("doc_id").alias("b")
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple documents, using each bucket's smallest doc_id as its `centre`."""
    members = sketches.select("doc_id", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), F.count("*").alias("size")
    )
    return store(
        lookup(buckets.filter(col("size") > 1).drop("size"), "bucket").join(members),
        "buckets",
    )


def _build_shingle_lookup(texts: DataFrame, config: SimilarityConfig) -> Lookup:
    def shingle_batch(column: pa.Array) -> list[pa.Array]:
        shingles, offsets = shingle_sets(column, config.shingle_words)
        return [pa.ListArray.from_arrays(offsets, shingles.view(np.int64))]

    return lookup(
        add_columns(
            texts, utf8(), "shingles array<long>", shingle_batch, drop=["text"]
        ),
        "doc_id",
    )


def _verify_star_edges(
    leaves: DataFrame, sets: Lookup, config: SimilarityConfig
) -> DataFrame:
    pairs = sets.join(leaves.select("centre", "doc_id").distinct(), on=["centre"])
    pairs = pairs.withColumnRenamed("shingles", "of_centre").join(sets.rows, "doc_id")
    total_size = F.size("shingles").cast("long") + F.size("of_centre")
    overlap = F.size(array_intersect("shingles", "of_centre")).cast("long")
    return (
        pairs.filter(config.holds(overlap, total_size - overlap))
        .select("centre", "doc_id")
        .toDF("a", "b")
    )


def _with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the `component` of each node in `node_col`. An isolated node is its own component."""
    joined = df.join(components.toDF(node_col, "found"), node_col, "left")
    return joined.withColumn("component", coalesce("found", node_col)).drop("found")


def _filter_cross_component(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs in more than one component."""
    key_flags = df.groupBy(key).agg(
        (F.min("component") < F.max("component")).alias("several")
    )
    return lookup(key_flags.filter("several").select(key), key).join(df)


def _find_unresolved_leaves(
    leaves: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the leaves that could still match a leaf of another component in their bucket, with their set sizes.

    A document is pruned if too few of its shingles occur in any other component. This eliminates the
    large buckets caused by boilerplate shared across many otherwise different documents.
    """
    leaves = store(_filter_cross_component(leaves, "bucket"), "buckets")
    documents = leaves.select("doc_id", "component").distinct().join(sets, "doc_id")
    size = F.size("shingles").cast("long").alias("size")
    shingles = documents.select(
        "doc_id", "component", size, explode("shingles").alias("shingle")
    )
    shared = (
        _filter_cross_component(shingles, "shingle").groupBy("doc_id", "size").count()
    )
    candidates = (
        shared.filter(config.holds(col("count"), col("size")))
        .groupBy("doc_id")
        .agg(F.sum("size").alias("size"))
    )
    return store(leaves.join(candidates, "doc_id"), "buckets")


def _find_cross_component_edges(
    leaves: DataFrame, sets: DataFrame, config: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return edges (a, b) connecting all components that have near-duplicates in the same bucket.

    Only members outside a bucket's largest component need to act as centres. A bucket too large for
    one task is split into tiles, each pairing a subset of those centres with a subset of all members.
    Buckets from different bands with identical members are searched only once.
    """
    component_stats = leaves.groupBy("bucket", "component").agg(
        F.sum("size").alias("size"), bit_xor(xxhash64("doc_id")).alias("members")
    )
    buckets = component_stats.groupBy("bucket").agg(
        bit_xor("members").alias("members"),
        F.max(struct("size", "component"))["component"].alias("largest"),
        ceil((F.sum("size") - F.max("size")) / tile_shingles).alias("rows"),
        ceil(F.sum("size") / tile_shingles).alias("columns"),
    )
    layouts = buckets.filter(col("rows") > 0).groupBy(
        "members", "largest", "rows", "columns"
    )
    leaves_with_layout = lookup(
        layouts.agg(F.min("bucket").alias("bucket")), "bucket"
    ).join(leaves)

    n_rows = col("rows")
    n_cols = col("columns")
    tile = col("tile")
    row = when(col("component") != col("largest"), pmod(xxhash64("doc_id"), n_rows))
    column = pmod(xxhash64("doc_id"), n_cols)
    centre_tiles = when(
        row.isNotNull(), sequence(row * n_cols, row * n_cols + n_cols - 1)
    ).otherwise(array())
    leaf_tiles = sequence(column, n_rows * n_cols - 1, n_cols)
    tiles = leaves_with_layout.withColumn(
        "tile", explode(array_union(leaf_tiles, centre_tiles))
    )
    role_flags = [
        row.eqNullSafe(floor(tile / n_cols)).alias("is_centre"),
        (tile % n_cols == column).alias("is_leaf"),
    ]

    def match_tile(members: pa.Table) -> pa.Table:
        return _match_centres_to_leaves(members, config)

    members = tiles.select("bucket", "tile", "doc_id", "component", *role_flags).join(
        sets, "doc_id"
    )
    return members.groupBy("bucket", "tile").applyInArrow(match_tile, "a long, b long")


def _match_centres_to_leaves(members: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare each centre with the leaves not yet in its component, and return edges between matching components."""
    sets = members["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    offsets = sizes_to_offsets(sizes)
    distinct, shingle_ids = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    components = members["component"].to_numpy().copy()
    is_pending = members["is_leaf"].to_numpy().copy()
    in_centre = np.zeros(len(distinct), np.int32)
    edges = []
    for centre in np.flatnonzero(members["is_centre"].to_numpy()).tolist():
        is_pending[centre] = False
        passes_size_filter = config.holds(
            np.minimum(sizes, sizes[centre]), np.maximum(sizes, sizes[centre])
        )
        leaves = np.flatnonzero(
            is_pending & passes_size_filter & (components != components[centre])
        )
        centre_shingles = shingle_ids[offsets[centre] : offsets[centre + 1]]
        in_centre[centre_shingles] = 1
        hits = in_centre[shingle_ids[ranges(offsets[leaves], sizes[leaves])]]
        in_centre[centre_shingles] = 0
        overlap = np.add.reduceat(hits, sizes_to_offsets(sizes[leaves])[:-1])
        for other in set(
            components[
                leaves[config.holds(overlap, sizes[leaves] + sizes[centre] - overlap)]
            ].tolist()
        ):
            edges.append((components[centre], other))
            components[components == other] = components[centre]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})
