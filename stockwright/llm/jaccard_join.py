"""Jaccard similarity self-join on word shingle sets, using adaptive prefix filtering.

Under a global shingle ordering, two similar sets share at least ``m`` shingles among the first
``size - least_overlap + m`` of each (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).
A longer prefix needs more index entries but yields fewer candidates. The join has four phases:

1. Deduplicate identical sets, and prune sets that cannot match with a hash-ordered prefix filter.
2. Sort each remaining set's shingles rarest first, and pick the ``m`` with the lowest estimated
   cost.
3. Group sets by their most frequent prefix shingle into tiles of bounded size. Pair only the tiles
   whose prefixes share enough shingles, then generate and verify candidates within each tile pair.
4. Emit a spanning forest and link counts for each tile pair, rather than every matching pair, and
   compute connected components from the forests.

Shingles are compared by 64-bit hashes. Nothing is capped or sampled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from stockwright.algorithms.graphs import with_connected_components
from stockwright.algorithms.lookups import lookup_join
from stockwright.algorithms.tiles import tiled_self_join
from stockwright.llm import text_arrays as arrays
from stockwright.llm.frames import (
    KEY_FIELD,
    broadcast_if_small,
    document_key,
    select_keyed_texts,
    run_phase,
    settled,
    unused_column_name,
    join_findings,
)
from stockwright.llm.jaccard_tiles import FOREST_SCHEMA, MEMBER_FIELDS, verify_tiles
from stockwright.session import shuffle_partitions

# Screening requires one prefix match per this many shingles of minimum overlap.
_SCREEN_DIVISOR = 9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and partitioning settings for the Jaccard join.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        percent: Minimum Jaccard similarity (intersection over union), as a percentage.
        max_matches: Maximum number of shared prefix shingles a set can require of its candidates.
        tile_sets: Approximate maximum number of sets per tile.
        tile_shingles: Approximate maximum number of shingles per tile, unless one set exceeds it.
    """

    shingle_words: int = 5
    percent: int = 75
    max_matches: int = 8
    tile_sets: int = 512
    tile_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for a match, which is also a matching set's minimum size."""
        return -(-sizes * self.percent // 100)


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    sizes = np.diff(offsets)
    # Zero-pad each text so that a short one still fills a complete window.
    pad_positions = np.repeat(offsets[1:], width - 1)
    hashes = arrays.window_hashes(
        np.insert(arrays.word_hashes(words), pad_positions, 0), width
    )
    starts = offsets[:-1] + (width - 1) * np.arange(len(sizes))
    counts = np.minimum(np.maximum(sizes - width + 1, 1), sizes)
    sorted_hashes = (
        np.sort(hashes[start : start + count]) for start, count in zip(starts, counts)
    )
    return [shingles[arrays.run_starts(shingles)] for shingles in sorted_hashes]


def _digests(sets: list[np.ndarray]) -> list[bytes]:
    return [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]


def _build_prefix_profiles(similarity: SimilarityConfig, batch: pa.RecordBatch) -> list:
    """Compute each set's hash-ordered prefix and how many prefix shingles may go unmatched."""

    def get_required_matches(sizes: np.ndarray) -> np.ndarray:
        return -(-similarity.least_overlap(sizes) // _SCREEN_DIVISOR)

    sets = _shingle_sets(batch["text"], similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    min_overlaps = similarity.least_overlap(sizes)
    lengths = sizes - min_overlaps + get_required_matches(sizes)
    prefixes = [shingles[:length] for shingles, length in zip(sets, lengths)]
    return [
        batch["key"],
        _digests(sets),
        sizes,
        prefixes,
        lengths - get_required_matches(min_overlaps),
    ]


def _build_full_sets(similarity: SimilarityConfig, batch: pa.RecordBatch) -> list:
    sets = _shingle_sets(batch["text"], similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    return [_digests(sets), sets, sizes, similarity.least_overlap(sizes)]


def _screen_candidates(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``n_rows``, ``n_shingles`` and the set ``digest`` per non-blank document ``key``.

    For each distinct set whose prefix overlaps enough with other prefixes, one representative id
    is flagged as ``passed``.
    """
    schema = f"{KEY_FIELD}, digest binary, n_shingles bigint, prefix array<bigint>, spare bigint"
    profiles = arrays.map_slices(
        texts, partial(_build_prefix_profiles, similarity), schema
    )
    profiles = settled(
        profiles.filter("n_shingles > 0").select("*", "key.doc_id"), "profiles"
    )
    singleton_counts = (
        profiles.select("doc_id", explode("prefix").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("unshared"))
    )
    distinct_sets = (
        profiles.groupBy("digest", "spare")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("sets"), F.max("spare").alias("spare"))
    )
    # Texts that share an id have their counts combined, so they cannot be safely pruned.
    pass_condition = "sets > 1 OR nvl(unshared, 0) <= spare"
    pass_flags = lookup_join(distinct_sets, singleton_counts, "doc_id").selectExpr(
        "doc_id", f"{pass_condition} AS passed"
    )
    grouped = profiles.groupBy("key", "doc_id", "digest", "n_shingles")
    return lookup_join(grouped.agg(F.count("*").alias("n_rows")), pass_flags, "doc_id")


def choose_required_matches(
    frequencies: Column, slack: Column, size: Column, max_matches: Column
) -> Column:
    """Return the required match count, from 1 to ``max_matches``, with the lowest estimated cost.

    ``frequencies`` gives the number of sets containing each of a set's shared shingles, rarest
    first. The prefix is the first ``slack + matches`` of those shingles. Filtering costs one step
    per occurrence of a prefix shingle in another set. At most one in ``matches`` occurrences yields
    a candidate, and each candidate costs ``size`` to verify.
    """

    def estimate_cost(matches: Column) -> Column:
        prefix = F.slice(frequencies, 1, (slack + matches).cast("int"))
        n_postings = aggregate(prefix, lit(0.0), lambda acc, count: acc + count - 1)
        cost = n_postings + size * n_postings / matches
        return struct(cost.alias("cost"), matches.alias("matches"))

    return array_min(transform(sequence(lit(1), max_matches), estimate_cost))["matches"]


def _with_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep each set's shared shingles, sorted rarest first, and choose its prefix length.

    Shingles unique to one set would sort first and never match, so they only take up prefix
    positions. Sets with too many of them to reach the minimum overlap are dropped.
    """
    postings = sets.select("set_id", explode("shingles").alias("shingle"))
    frequencies = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    sorted_sets = (
        lookup_join(postings, frequencies, "shingle", "inner")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(sort_array(collect_list(struct("holders", "shingle"))).alias("ranked"))
        .join(sets.drop("shingles"), "set_id")
    )
    slack = F.size("ranked") - col("least_overlap")
    max_matches = least("least_overlap", lit(similarity.max_matches))
    matches = choose_required_matches(
        col("ranked.holders"), slack, col("size"), max_matches
    )
    return (
        sorted_sets.filter(slack >= 0)
        .withColumns({"matches": matches, "shingles": col("ranked.shingle")})
        .withColumn("prefix_length", (slack + col("matches")).cast("int"))
        .drop("ranked", "least_overlap")
    )


def _assign_hubs(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each set's ``prefix`` and ``hub``, its prefix shingle found in the most prefixes.

    A set is ``loose`` if it has too few shared shingles to match a set of equal or greater size.
    Two loose sets never match, regardless of how much boilerplate they have in common.
    """
    prefix = F.slice("shingles", 1, "prefix_length").alias("prefix")
    percent = similarity.percent
    is_loose = (100 + percent) * F.size("shingles").cast("bigint") < 2 * percent * col(
        "size"
    )
    prefixes = sets.select("set_id", "size", "matches", prefix, is_loose.alias("loose"))
    postings = prefixes.select("set_id", explode("prefix").alias("shingle"))
    frequencies = postings.groupBy("shingle").count().filter("count > 1")
    hub = F.max(struct("count", "shingle"))["shingle"].alias("hub")
    hubs = (
        lookup_join(postings, frequencies, "shingle", "inner")
        .groupBy("set_id")
        .agg(hub)
    )
    return prefixes.join(hubs, "set_id")


def _assign_cells(hubs: DataFrame, component: Column) -> DataFrame:
    """Add the ``cell`` blocking key: hub, ``loose`` flag and component (null if unknown)."""
    cell = struct("hub", "loose", component.cast("bigint").alias("component"))
    return hubs.withColumn("cell", cell)


def _assign_tiles(cells: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Hash-partition each cell's sets into enough ``tiles`` to bound the size of each ``tile``."""
    load = greatest(
        F.count("*") / similarity.tile_sets, F.sum("size") / similarity.tile_shingles
    )
    tile_counts = cells.groupBy("cell").agg(ceil(load).alias("tiles"))
    assignments = lookup_join(
        cells.select("set_id", "cell"), tile_counts, "cell", "inner"
    )
    return assignments.withColumn("tile", pmod(xxhash64("set_id"), col("tiles")))


def _build_tiles(sets: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per tile, with its sets collected into ``members``."""
    grouped = sets.join(assignments, "set_id").groupBy("cell", "tile")
    return settled(
        grouped.agg(collect_list(struct(*MEMBER_FIELDS)).alias("members")), "tiles"
    )


def _candidate_tile_pairs(cells: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return the pairs of distinct tiles that may contain a candidate pair not yet connected."""
    postings = cells.withColumn("shingle", explode("prefix")).groupBy("shingle", "cell")
    postings = postings.agg(
        struct("cell", F.min("matches").alias("matches")).alias("entry")
    )
    cross_cell_pairs = (
        tiled_self_join(settled(postings, "cell-prefixes"), "shingle", "entry")
        .selectExpr(
            "low.cell low", "high.cell high", "least(low.matches, high.matches) matches"
        )
        .groupBy("low", "high")
        .agg((F.count("*") >= F.min("matches")).alias("enough"))
        .filter("enough")
    )
    same_cell_pairs = (
        tiles.filter("tile > 0").selectExpr("cell AS low", "cell AS high").distinct()
    )
    pairs = (
        cross_cell_pairs.drop("enough")
        .union(same_cell_pairs)
        .filter("NOT (low.loose AND high.loose)")
    )
    pairs = pairs.filter("nvl(low.component != high.component, true)")
    for side in ("low", "high"):
        pairs = lookup_join(
            pairs, tiles["cell", "tile"].toDF(side, f"{side}_tile"), side, "inner"
        )
    return pairs.filter("low != high OR low_tile < high_tile")


def _verify_tile_pairs(
    tile_pairs: DataFrame, tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify the candidates within each tile and across each of the ``tile_pairs``.

    Each comparison emits one row per linked set, with its spanning tree ``root`` and its number of
    ``links``.
    """
    tile_pairs = settled(
        tile_pairs.repartition(shuffle_partitions(tile_pairs)), "meetings"
    )
    for side in ("low", "high"):
        side_tiles = tiles.toDF(side, f"{side}_tile", f"{side}_members")
        tile_pairs = lookup_join(
            tile_pairs, side_tiles, [side, f"{side}_tile"], "inner"
        )
    self_comparisons = tiles.filter("cell.component IS NULL").selectExpr(
        "members", "NULL AS others"
    )
    comparisons = self_comparisons.union(
        tile_pairs.select("low_members", "high_members")
    )
    verify = partial(verify_tiles, similarity.percent)
    return settled(comparisons.mapInArrow(verify, FOREST_SCHEMA), "forests")


def _link_sets(
    sets: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return the union of the spanning forests of all tiles and tile pairs.

    If ``count_links`` is false, the tiles of a skewed hub are first compared along the edges of a
    binary tree. Sets connected in that pass need no further comparison with each other, so a large
    cluster of near-duplicates takes roughly linear time.
    """
    hubs = settled(_assign_hubs(sets, similarity), "hubs")
    cells = _assign_cells(hubs, lit(None))
    forests = []
    skewed_assignments = _assign_tiles(cells, similarity).filter(
        "tiles > 2 AND NOT cell.loose"
    )
    if not count_links and not skewed_assignments.isEmpty():
        tiles = _build_tiles(sets, skewed_assignments)
        tree_edges = tiles.selectExpr(
            "cell low", "tile div 2 low_tile", "cell high", "tile high_tile"
        )
        forests.append(
            _verify_tile_pairs(tree_edges.filter("high_tile > 0"), tiles, similarity)
        )
        edges = forests[0].select("set_id", "root")
        components = with_connected_components(
            edges.select("set_id").distinct(), "set_id", edges
        )
        cells = _assign_cells(
            hubs.join(settled(components, "known"), "set_id", "left"), col("component")
        )
    tiles = _build_tiles(sets, _assign_tiles(cells, similarity))
    return reduce(
        DataFrame.union,
        forests,
        _verify_tile_pairs(_candidate_tile_pairs(cells, tiles), tiles, similarity),
    )


def _find_set_components(
    texts: DataFrame,
    classes: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
) -> DataFrame:
    """Return ``links`` and ``component`` for each linked equivalence class of ``texts``."""
    schema = "digest binary, shingles array<bigint>, size bigint, least_overlap bigint"
    sets = arrays.map_slices(texts, partial(_build_full_sets, similarity), schema)
    sets = sets.dropDuplicates(["digest"]).join(classes, "digest")
    sets = settled(sets.withColumn("set_id", monotonically_increasing_id()), "sets")
    prefixed_sets = settled(
        _with_prefixes(sets.drop("digest", "rank"), similarity), "prefixes"
    )
    forests = _link_sets(prefixed_sets, similarity, count_links)
    linked_sets = forests.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked_sets = with_connected_components(
        linked_sets, "set_id", forests.select("set_id", "root")
    )
    return linked_sets.join(sets.select("set_id", "digest", "rank"), "set_id")


def _find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return ``n_rows``, ``n_shingles``, ``n_links`` and ``first`` per non-blank document ``key``.

    ``first`` is the key of the canonical document in the duplicate group.
    """
    texts = select_keyed_texts(docs)
    screened = run_phase("screened", _screen_candidates, texts, similarity)
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "key")
    classes = screened.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min(sort_key).alias("rank")
    )
    candidate_ids = broadcast_if_small(screened.filter("passed").select("doc_id"))
    texts = lookup_join(
        texts.select("key.doc_id", "text"), candidate_ids, "doc_id", "semi"
    )
    linked_sets = run_phase(
        "components", _find_set_components, texts, classes, similarity, count_links
    )
    canonical_keys = linked_sets.groupBy("component").agg(F.min("rank").alias("first"))
    linked_sets = lookup_join(linked_sets, canonical_keys, "component").select(
        "digest", "links", "first"
    )
    class_summary = classes.join(linked_sets, "digest", "left").selectExpr(
        "digest",
        "copies - 1 + nvl(links, 0) AS n_links",
        "nvl(first, rank).key AS first",
    )
    return lookup_join(screened, class_summary, "digest").drop(
        "doc_id", "digest", "passed"
    )


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``n_links`` to every row.

    The full text is ASCII-lowercased and split into words on ASCII whitespace. Documents are linked
    if their similarity is at or above the threshold. ``component_id`` is the smallest ``doc_id`` in
    the document's connected component, including its own, and ``n_links`` is the number of
    documents directly linked to it.

    A null or blank text has no shingles and no links. Rows with the same id and text are treated as
    one document, and each receives the same result. Documents with a null id are linked like any
    other, and ``component_id`` is null only if every id in the component is null.

    Counting links requires verifying every candidate. For a large cluster of similar but distinct
    texts, that work is tiled but still quadratic. ``drop_near_duplicates`` avoids this cost.
    """
    groups = _find_duplicate_groups(docs, similarity, count_links=True)
    findings = groups.selectExpr(
        "key", "n_shingles", "first.doc_id AS component_id", "n_links"
    )
    doc_id = col("doc_id").cast("bigint")
    return join_findings(docs, findings).withColumns(
        {
            "n_shingles": coalesce("n_shingles", lit(0)),
            "component_id": coalesce("component_id", doc_id),
            "n_links": coalesce("n_links", lit(0)),
        }
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each ``jaccard_join`` component.

    Ties are broken by the text hash, then by the remaining columns. Null and blank texts have no
    links, so they are always kept.
    """
    key_col = unused_column_name(docs, "key")
    row_num_col = unused_column_name(docs, "place")
    groups = _find_duplicate_groups(docs, similarity, count_links=False)
    duplicates = settled(groups.filter("key != first OR n_rows > 1"), "duplicates")
    keyed_docs = docs.withColumn(key_col, document_key())

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            keyed_docs,
            broadcast_if_small(keys.select("key").toDF(key_col)),
            key_col,
            how,
        )

    tiebreak_cols = [
        col("`{}`".format(name.replace("`", "``")))
        for name in docs.drop("text").columns
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(to_json(struct(*tiebreak_cols)))
    canonical_copies = filter_by_keys(duplicates.filter("key = first"), "semi")
    deduplicated = canonical_copies.withColumn(
        row_num_col, row_number().over(dedup_window)
    ).filter(col(row_num_col) == 1)
    return (
        filter_by_keys(duplicates, "anti")
        .union(deduplicated.drop(row_num_col))
        .drop(key_col)
    )
