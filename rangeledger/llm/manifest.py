"""Merkle manifest for a corpus: one root hash that commits to every row, plus a short inclusion proof per row.

Each source has a Merkle tree over its rows ordered by ``doc_id``, whose root is the source's *subroot*. The subroots,
ordered by source, are the leaves of a top-level tree. A parent is the SHA-256 of the concatenated hex digests of
consecutive children; the last parent of a level may have fewer children, or only one.

The trees are partitioned into *tiles* (subtrees a few levels deep), so a source of any size is distributed across
tasks and each *tier* of tiles costs one shuffle. The tile roots of one tier are the leaves of the next. A top-down
pass attaches the sibling hashes ``above`` each tile, so a task can generate proofs and recompute the root for all of
the tile's leaves locally with a :class:`~rangeledger.llm.midstate_tree.MidstateTree`.

A manifest is a table of the leaf-level tiles. Write it as Parquet alongside the corpus and publish its ``root``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rangeledger.llm.corpus import read_table, staged
from rangeledger.llm.midstate_tree import MidstateTree, fold
from rangeledger.operators.lookups import lookup_join, union_by_name
from rangeledger.operators.ordered import with_row_number

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
TILE_LEVELS = 5

_PROOF_TYPE = "array<struct<left string, right string>>"


def leaf_digest(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    string_cols = (
        F.col(field).cast("string") if isinstance(field, str) else field.cast("string")
        for field in fields
    )
    encoded_cols = (
        F.coalesce(
            F.concat(F.octet_length(col).cast("string"), F.lit(":"), col), F.lit("-")
        )
        for col in string_cols
    )
    return F.sha2(F.concat(*encoded_cols), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    arity: int = ARITY,
    tile_levels: int = TILE_LEVELS,
) -> DataFrame:
    """Build a Merkle manifest over the ``fields`` of every row. Also requires ``source``; other columns are ignored.

    Null ids and the null source sort first, and sources are ordered by their UTF-8 bytes. Ties on id are broken by
    leaf digest, and each duplicate row gets its own leaf. Null and empty values hash differently, and texts are never
    truncated. A single leaf is its own subroot, and a single subroot is the root. Empty input gives an empty manifest.
    ``tile_levels`` affects only the query plan, not the digests.
    """
    if arity < 2 or tile_levels < 1:
        raise ValueError(
            f"A tile needs a level and a parent two children, not {tile_levels} and {arity}"
        )
    entries = _build_leaf_entries(
        docs,
        fields,
        F.col("source").cast("string"),
        F.monotonically_increasing_id().alias("copy"),
    )
    leaves = staged(entries).selectExpr(
        "source", "copy", "doc_id", "leaf AS digest", "struct(doc_id, leaf) AS entry"
    )
    source_tiers = _build_tiers(
        with_row_number(leaves, ["doc_id", "digest"], "place", ["source"]),
        arity,
        tile_levels,
    )
    subroots = source_tiers[-1].selectExpr(
        "string(NULL) AS source", "top AS digest", "tile AS entry"
    )
    root_tiers = _build_tiers(
        with_row_number(subroots, ["entry.source"], "place"), arity, tile_levels
    )

    root_tile = root_tiers[-1].selectExpr(
        "*", f"CAST(array() AS {_PROOF_TYPE}) AS above", "top AS subroot", "top AS root"
    )
    subroot_tiles = _propagate_proofs(
        root_tile, [source_tiers[-1], *root_tiers[:-1]]
    ).withColumn("subroot", F.col("top"))
    return staged(_propagate_proofs(subroot_tiles, source_tiers[:-1]).drop("top"))


def source_roots(manifest: DataFrame) -> DataFrame:
    """Return one row per ``source`` with its ``n_documents``, its ``subroot`` and the corpus ``root``."""
    sources = manifest.groupBy("tile.source", "subroot", "root").agg(
        F.sum(F.size("entries")).alias("n_documents")
    )
    return sources.select("source", "n_documents", "subroot", "root")


def inclusion_proofs(
    manifest: DataFrame, replacements: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``leaf``, ``source``, ``subroot``, ``root``, ``proof`` and ``folded_root`` for each entry.

    The proof lists the concatenated ``left`` and ``right`` sibling hashes at each level. ``folded_root`` is the root
    recomputed with only this leaf swapped for its ``replacement``, looked up by ``leaf`` in ``replacements``. If a
    leaf has several replacements, the smallest is used; if it has none, the original leaf is used.
    """
    tiles = manifest.withColumn("candidates", F.col("digests"))
    if replacements is not None:
        deduped_replacements = replacements.groupBy("leaf").agg(
            F.min("replacement").alias("replacement")
        )
        tile_leaves = manifest.select(
            "tile", F.explode(F.array_distinct("digests")).alias("leaf")
        )
        replacement_map = F.map_from_entries(
            F.collect_list(F.struct("leaf", "replacement"))
        ).alias("changes")
        tiles = manifest.join(
            lookup_join(tile_leaves, deduped_replacements, "leaf", "inner")
            .groupBy("tile")
            .agg(replacement_map),
            "tile",
            "left",
        )
        updated_digests = F.transform(
            "digests", lambda leaf: F.coalesce(F.try_element_at("changes", leaf), leaf)
        )
        tiles = tiles.withColumn("candidates", updated_digests)
    return _explode_tile_proofs(tiles).select(
        "entry.*", "source", "subroot", "root", "proof", "folded_root"
    )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root from a leaf and its inclusion proof, so a row can be verified without the manifest."""
    leaf_col = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(
        proof,
        leaf_col,
        lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256),
    )


def audit_corpus(
    manifest: DataFrame, docs: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return each ``doc_id`` that differs from the manifest, with a ``finding`` of 'missing', 'added' or 'altered'.

    Duplicate rows are counted, and null is treated as a regular id. The result is empty if the corpus is unchanged.
    """
    expected = manifest.selectExpr("inline(entries)", "-1 AS surplus")
    count_deltas = union_by_name(
        expected, _build_leaf_entries(docs, fields, F.lit(1).alias("surplus"))
    )
    unmatched = (
        count_deltas.groupBy("doc_id", "leaf")
        .agg(F.sum("surplus").alias("surplus"))
        .where("surplus != 0")
    )
    finding_expr = "CASE WHEN max(surplus) < 0 THEN 'missing' WHEN min(surplus) > 0 THEN 'added' ELSE 'altered' END"
    return unmatched.groupBy("doc_id").agg(F.expr(finding_expr).alias("finding"))


def corpus_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's subroot and the root to publish for the ``documents`` table."""
    return source_roots(build_manifest(read_table(spark, data_dir, "documents")))


def _build_leaf_entries(
    docs: DataFrame, fields: Sequence[str], *extra_cols: Column
) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), leaf_digest(fields).alias("leaf"), *extra_cols
    )


def _build_tiers(nodes: DataFrame, arity: int, tile_levels: int) -> list[DataFrame]:
    """Build each source's tiers from nodes with a ``digest``, a 1-based ``place`` and an identifying ``entry``.

    The last tier has one tile per source. Sources that reach a single tile earlier pass through as tiles of height 0.
    """

    @F.arrow_udf("string")
    def compute_tile_roots(digests: pa.Array, heights: pa.Array) -> pa.Array:
        trees = (
            MidstateTree(_as_bytes(leaves.values), arity, height.as_py())
            for leaves, height in zip(digests, heights)
        )
        return pa.array([tree.top for tree in trees], pa.string())

    # Tiles with siblings use the full height. A partially filled first tile is the whole tree and may be shallower.
    min_height_expr = " + ".join(
        f"int(size(digests) > {arity**level})" for level in range(tile_levels)
    )
    shape_exprs = [
        f"{arity} AS arity",
        f"IF(tile.number > 0, {tile_levels}, {min_height_expr}) AS height",
    ]
    tile_key = F.expr(
        f"struct(source, (place - 1) div {arity**tile_levels} AS number) AS tile"
    )
    tiers = []
    while not tiers or not tiers[-1].where("tile.number > 0").isEmpty():
        tiles = nodes.groupBy(tile_key).agg(
            F.expr("sort_array(collect_list(struct(place, digest, entry))) AS nodes")
        )
        tiles = tiles.selectExpr(
            "tile", "nodes.digest AS digests", "nodes.entry AS entries"
        ).selectExpr("*", *shape_exprs)
        tiers.append(
            staged(tiles.withColumn("top", compute_tile_roots("digests", "height")))
        )
        nodes = tiers[-1].selectExpr(
            "tile.source", "tile.number + 1 AS place", "top AS digest", "tile AS entry"
        )
    return tiers


def _propagate_proofs(tiles: DataFrame, lower_tiers: Sequence[DataFrame]) -> DataFrame:
    """Propagate proofs down from ``tiles`` and return the lowest tier with ``above``, ``subroot`` and ``root``."""
    for tier in reversed(lower_tiers):
        proofs = _explode_tile_proofs(tiles.withColumn("candidates", F.col("digests")))
        tiles = tier.join(
            proofs.selectExpr(
                "entry AS tile", "proof AS above", "subroot", "root"
            ).hint("merge"),
            "tile",
        )
    return tiles


def _explode_tile_proofs(tiles: DataFrame) -> DataFrame:
    """Explode tiles into one row per ``entry``, with its ``proof`` and the ``folded_root`` of its candidate digest."""
    placeholder_exprs = [
        f"CAST(NULL AS {_PROOF_TYPE}) AS proof",
        "string(NULL) AS folded_root",
    ]
    output_schema = tiles.selectExpr(
        "get(entries, 0) AS entry", "tile.source", "subroot", "root", *placeholder_exprs
    ).schema
    arrow_schema = to_arrow_schema(output_schema)

    def generate_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (tile for batch in batches for tile in batch.to_struct_array()):
            tile_proof = zip(*map(_as_bytes, tile["above"].values.flatten()))
            tree = MidstateTree(
                _as_bytes(tile["digests"].values),
                tile["arity"].as_py(),
                tile["height"].as_py(),
                tile_proof,
            )
            candidates = _as_bytes(tile["candidates"].values)
            paths = list(map(tree.path, range(len(candidates))))
            tile_cols = (
                pa.repeat(tile[name], len(paths))
                for name in ("source", "subroot", "root")
            )
            proofs = [[(slot.left, slot.right) for slot in path] for path in paths]
            roots = list(map(fold, candidates, paths))
            yield pa.record_batch(
                [tile["entries"].values, *tile_cols, proofs, roots], schema=arrow_schema
            )

    input_cols = [
        "tile.source",
        "subroot",
        "root",
        "arity",
        "height",
        "digests",
        "entries",
        "candidates",
        "above",
    ]
    return tiles.select(*input_cols).mapInArrow(generate_proofs, output_schema)


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_numpy(False).tolist()
