"""Exact Jaccard similarity join of documents on word shingles, using recursive Voronoi partitioning.

1. Documents with identical shingle sets are merged into an equivalence class, represented by its smallest id.
2. Nearly all pairs in a corpus are at distance 1, so the window of any sampled pivot would contain every document.
   Top-level regions therefore come from a prefix filter. Each document is the pivot for the shingles that first occur
   in it. Another document joins that region only if dropping the shingles of all later pivots leaves it within the
   radius of its full set. Two linked documents both meet this condition for the last pivot in their intersection.
   Most documents end up in singleton regions and need no further processing.
3. A region too large for one task is recursively partitioned around pivots sampled from its members, with
   triangle-inequality windows around the cells (Jacox and Samet, 2008). Members close to the same pivot form a group
   and need not be compared with each other. A cell that does not shrink is split into tiles that compare the members
   outside its largest group with all other members.
4. Each remaining region is joined in a single task using the same recursion. Each link is counted only by the region,
   cell or tile that owns it. A task emits only counts and spanning links: at most two rows per member.
"""

from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial, reduce
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm import voronoi
from ledgerloom.llm.blocks import (
    BLOCK_BYTES,
    OWNER_BITS,
    Block,
    BlockedCorpus,
    flatten_values,
)
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.expressions import index_range
from ledgerloom.llm.interim import checkpoint_and_release
from ledgerloom.llm.tasks import arrow_schema, make_arrow_udf
from ledgerloom.llm.words import (
    TokenizedTexts,
    binary_array,
    first_positions,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
)
from ledgerloom.operators.joins import anti_join, join_lookup, join_skewed, semi_join
from ledgerloom.operators.ordered import top_per_group
from ledgerloom.sources.workspace import checkpoint, size_in_bytes

PROFILES_SCHEMA = "doc_id long, size long, digest binary, regions array<struct<region: long, reach: long>>"
# ``visited`` lists the earlier regions that also contain the member; ``homes`` is the subset where ``home`` was true.
CELL_MEMBERS_SCHEMA = """
    region long, doc_id long, copies long, home boolean, homes array<long>, visited array<long>, parent_load long,
    shingles binary, other_id long, similarity double"""
LINK_RESULTS_SCHEMA = "doc_id long, other_id long, similarity double, n_links long"


@dataclass(frozen=True)
class JoinSettings:
    """``shingle_words`` and ``threshold`` define a link. The size settings affect partitioning, never the result.

    If ``every_link`` is set, all links are counted. Otherwise, documents known to be connected are not compared.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    every_link: bool = False
    block_bytes: int = BLOCK_BYTES
    region_bytes: int = 8 * 2**20
    region_members: int = 400
    pivots: int = 16

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")


@dataclass(frozen=True)
class NearDuplicates:
    """The result of a similarity join.

    ``documents`` has ``doc_id``, ``n_shingles``, ``component_id`` and ``representative_id`` (the smallest id with the
    same shingle set), plus ``n_links`` if every link was counted. ``links`` has enough linked pairs of representatives
    to span each component: ``doc_id``, the smaller ``other_id`` and their ``similarity``.
    """

    documents: DataFrame
    links: DataFrame


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets.

    A non-blank text with fewer than ``width`` words yields a single shingle.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    widths = np.repeat(np.minimum(words.counts, width), counts)
    hashes = words.window_hashes(concat_ranges(words.offsets[:-1], counts), widths)
    offsets = sizes_to_offsets(counts)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_new = hashes != np.roll(hashes, 1)
    is_new[offsets[:-1][counts > 0]] = True
    return hashes[is_new], sizes_to_offsets(segment_sums(is_new, offsets))


def _fingerprints(
    settings: JoinSettings, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = shingle_sets(block.texts, settings.shingle_words)
    return hashes >> OWNER_BITS << OWNER_BITS, np.repeat(
        np.arange(len(block.ids)), np.diff(offsets)
    )


def _profile_block(
    settings: JoinSettings, schema: pa.Schema, block: Block, seen: pa.Table
) -> pa.Table:
    """Compute each document's top-level regions and ``reach``: the number of its shingles not owned by later pivots."""
    hashes, offsets = shingle_sets(block.texts, settings.shingle_words)
    sizes = np.diff(offsets)
    earlier_keys = flatten_values(seen["keys"]).view(np.uint64)
    owners = np.repeat(block.number << OWNER_BITS | np.arange(len(sizes)), sizes)
    first_indices = first_positions(
        np.concatenate((earlier_keys, hashes >> OWNER_BITS))
    )[len(earlier_keys) :]
    pivots = np.concatenate((flatten_values(seen["sources"]), owners))[first_indices]

    min_reaches = -(
        -sizes * settings.threshold.numerator // settings.threshold.denominator
    )
    regions = []
    for doc_pivots, min_reach in zip(np.split(pivots, offsets[1:-1]), min_reaches):
        latest_pivots = np.sort(doc_pivots)[min_reach - 1 :]
        run_ends = np.flatnonzero(latest_pivots != np.append(latest_pivots[1:], -1))
        regions.append(
            list(zip(latest_pivots[run_ends].tolist(), (run_ends + min_reach).tolist()))
        )
    digests = [
        blake2b(doc_hashes, digest_size=16).digest()
        for doc_hashes in np.split(hashes, offsets[1:-1])
    ]
    return pa.table([block.ids, sizes, digests, regions], schema=schema)


def _assign_top_regions(classes: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign documents to top-level regions, dropping singleton regions.

    At threshold ``t``, linked sets of sizes ``a`` and ``b`` share at least ``(a + b) * t / (1 + t)`` shingles, which is
    a lower bound on the reach of both. ``home`` is true if this bound allows the document to be the smaller of a pair.
    Regions are also split into size bands, wide enough that the larger of a pair is in the same band or the next.
    """
    overlap_ratio = threshold / (1 + threshold)

    def overlap_condition(other_size: str) -> str:
        return f"reach * {overlap_ratio.denominator} >= (size + {other_size}) * {overlap_ratio.numerator}"

    band = floor(log(1.001 / threshold, "size")) - col("bands_down")
    members = (
        classes.select("doc_id", "copies", "size", inline("regions"))
        .withColumn("bands_down", explode(lit([0, 1])))
        .withColumn("region", xxhash64("region", band))
        .withColumn("home", expr(f"bands_down = 0 AND {overlap_condition('size')}"))
    )
    regions = members.groupBy("region").agg(
        expr("min(if(home, size, NULL)) AS smallest"), F.count("*").alias("n")
    )
    members = join_skewed(
        members, regions.filter("n > 1").drop("n"), ["region"]
    ).filter(overlap_condition("smallest"))
    return members.select("doc_id", "copies", "region", "home")


def _attach_shingles(
    docs: DataFrame, members: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Join each region member to its shingles. Only the texts of the few documents in shared regions are shuffled."""

    def pack_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_sets(texts, settings.shingle_words)
        return binary_array(hashes.view(np.uint8), offsets * hashes.itemsize)

    sorted_regions = sort_array(collect_list(struct("region", "home"))).alias("places")
    members = checkpoint(members.groupBy("doc_id", "copies").agg(sorted_regions))
    texts = semi_join(
        docs.select(col("doc_id").cast("long"), "text"), members, "doc_id"
    )
    texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    sets = texts.select(
        "doc_id",
        make_arrow_udf(docs.sparkSession, pack_shingles, "binary")("text").alias(
            "shingles"
        ),
    )
    exploded = sets.join(members, "doc_id").select(
        "*", posexplode("places").alias("turn", "place")
    )
    return exploded.selectExpr(
        *["place.region", "doc_id", "copies", "place.home"],
        "filter(slice(places, 1, turn), earlier -> earlier.home).region AS homes",
        "slice(places, 1, turn).region AS visited",
        *["bigint(NULL) AS parent_load", "shingles"],
    )


def _decode_shingle_sets(members: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(shingles, np.uint64)
        for shingles in members["shingles"].to_pylist()
    ]


def _region_bitsets(members: pa.Table) -> list[np.ndarray]:
    """Encode each member's ``homes`` and ``visited`` as bitsets."""
    bits = {
        region: 1 << index
        for index, region in enumerate(set(flatten_values(members["visited"]).tolist()))
    }
    columns = (members[name].to_pylist() for name in ("homes", "visited"))
    return [
        np.array([sum(map(bits.get, regions)) for regions in column], object)
        for column in columns
    ]


def _join_region(
    settings: JoinSettings, schema: pa.Schema, members: pa.Table
) -> pa.Table:
    """Count the links a region owns, weighted by the other endpoint's ``copies``, and select spanning links."""
    members = members.append_column("size", pc.binary_length(members["shingles"]))
    members = members.sort_by([("size", "ascending"), ("doc_id", "ascending")])
    ids, copies, home, groups = (
        members[name].to_numpy() for name in ("doc_id", "copies", "home", "group")
    )
    homes, visited = _region_bitsets(members)
    components = groups.copy()
    n_links = np.zeros(len(ids), np.int64)
    results = []
    space = voronoi.SetSpace(_decode_shingle_sets(members), settings.threshold)
    for pivot, matches, similarities, is_owned in voronoi.join_region(
        space, home, groups, settings.every_link
    ):
        if settings.every_link:
            earlier_regions = (
                homes[np.minimum(matches, pivot)] & visited[np.maximum(matches, pivot)]
            )
            new_matches = matches[is_owned & (earlier_regions == 0)]
            n_links[new_matches] += copies[pivot]
            n_links[pivot] += copies[new_matches].sum()
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        for index in first_indices[matched_components != components[pivot]]:
            results.append(
                {
                    "doc_id": ids[matches[index]],
                    "other_id": ids[pivot],
                    "similarity": similarities[index],
                }
            )
        components[np.isin(components, matched_components)] = components[pivot]
    results += [
        {"doc_id": ids[member], "n_links": n_links[member]}
        for member in np.flatnonzero(n_links)
    ]
    return pa.Table.from_pylist(results, schema)


def _assign_cells(
    settings: JoinSettings, schema: pa.Schema, rows: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Replicate a region slice into its Voronoi cells and record a close candidate pivot for each member, if any.

    For connectivity, members only need to link to the same candidate. To count as linked to each other, they must be
    within half the radius of it. Central candidates are tried first because most members are close to them.
    """
    if len(rows) == 0:
        return schema.empty_table()
    n = len(candidates)
    all_indices = np.arange(len(candidates) + len(rows))
    candidates = candidates.sort_by("turn")
    space = voronoi.SetSpace(
        _decode_shingle_sets(candidates) + _decode_shingle_sets(rows),
        settings.threshold,
    )
    elements = space.elements(all_indices)
    distances, is_linked = map(
        np.array,
        zip(*(space.compare(pivot, all_indices, elements) for pivot in range(n))),
    )
    order = np.argsort(distances[:, :n].sum(axis=1), kind="stable")
    pivots = order[
        voronoi.select_separated_pivots(distances[np.ix_(order, order)], space.radius)
    ]
    is_close = (
        (distances <= space.radius / 2 - voronoi.ROUNDING_MARGIN)
        if settings.every_link
        else is_linked
    )

    cells, members = np.nonzero(voronoi.in_windows(distances[pivots, n:], space.radius))
    rows = rows.take(members)
    set_indices = members + n
    matches = order[is_close[order].argmax(axis=0)][set_indices]
    is_unmatched = ~is_close.any(axis=0)[set_indices]
    updated_columns = {
        "region": candidates["cell"].to_numpy()[pivots][cells],
        "home": rows["home"].to_numpy()
        & (distances[pivots].argmin(axis=0)[set_indices] == cells),
        "parent_load": rows["load"],
        "other_id": pa.array(
            candidates["doc_id"].to_numpy()[matches], mask=is_unmatched
        ),
        "similarity": 1 - distances[matches, set_indices],
    }
    return pa.table(
        dict(zip(rows.column_names, rows.columns)) | updated_columns, schema=schema
    )


def _estimate_load(settings: JoinSettings) -> Column:
    """Estimate a member's task load in bytes. A minimum applies because cost scales with members times bytes."""
    min_load = -(-settings.region_bytes // settings.region_members)
    return expr(
        f"least(greatest(length(shingles), {min_load}), {settings.region_bytes})"
    )


def _n_slices(load: Column, settings: JoinSettings) -> Column:
    return ceil(load / settings.region_bytes).cast("int")


def _slice_id(n_slices: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_slices).cast("int")


def _split_regions(members: DataFrame, level: int, settings: JoinSettings) -> DataFrame:
    """Split large regions into Voronoi cells. Members are hashed into slices, and pivots are replicated to each."""
    n_slices = _n_slices(col("load"), settings)
    order = [desc("home"), xxhash64("doc_id", lit(level)), "doc_id"]
    candidates = top_per_group(
        members, ["region"], order, settings.pivots, "turn"
    ).select(
        "region",
        explode(index_range(n_slices)).alias("slice"),
        "turn",
        "doc_id",
        "shingles",
        xxhash64("region", "doc_id").alias("cell"),
    )
    candidates = candidates.toDF(*candidates.columns).groupBy("region", "slice")
    slices = members.withColumn("slice", _slice_id(n_slices)).groupBy("region", "slice")
    assign = partial(_assign_cells, settings, arrow_schema(CELL_MEMBERS_SCHEMA))
    return slices.cogroup(candidates).applyInArrow(assign, CELL_MEMBERS_SCHEMA)


def _assign_groups(close: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign one ``group``, consistent across regions, to each ``doc_id`` that is close to some ``other_id``."""
    if not settings.every_link:
        return connected_components(close, "doc_id", "other_id").toDF("doc_id", "group")
    candidates = join_lookup(close, close.groupBy("other_id").count(), ["other_id"])
    return checkpoint(
        candidates.groupBy("doc_id").agg(
            F.max(struct("count", "other_id")).other_id.alias("group")
        )
    )


def _tiles(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Split cells into bounded-size tiles that pair each outlier slice once with itself and with every other slice.

    Outliers are the members outside a cell's largest group and occupy its first slices. To avoid double counting, a
    slice is marked as an already visited region in every tile except the one that pairs it with itself.
    """
    loads = members.groupBy("region", "group").agg(
        F.sum(_estimate_load(settings)).alias("core_load")
    )
    cores = loads.groupBy("region").agg(
        F.max(struct("core_load", col("group").alias("core"))).alias("largest")
    )
    members = join_lookup(members, cores.select("region", "largest.*"), ["region"])
    is_outlier = col("group") != col("core")
    n_core = _n_slices(col("core_load"), settings)
    n_outlier = _n_slices(col("load") - col("core_load"), settings)
    paired = members.select(
        "*",
        when(is_outlier, _slice_id(n_outlier))
        .otherwise(n_outlier + _slice_id(n_core))
        .alias("slice"),
        explode(
            index_range(when(is_outlier, n_outlier + n_core).otherwise(n_outlier))
        ).alias("other_slice"),
    )
    self_tile = expr(
        "if(slice = other_slice, array(), array(xxhash64(region, slice, slice)))"
    )
    tile = xxhash64(
        "region", least("slice", "other_slice"), greatest("slice", "other_slice")
    )
    return paired.withColumns(
        {"region": tile}
        | {name: concat(name, self_tile) for name in ("homes", "visited")}
    )


def _active_regions(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the regions that can still produce a link, with their ``load`` and next ``step``."""
    load = F.sum(_estimate_load(settings))
    step = when(load <= settings.region_bytes, "join").when(
        load > 0.75 * F.max("parent_load"), "tile"
    )
    regions = members.groupBy("region").agg(
        load.alias("load"),
        when(F.max("home") & (F.count("*") > 1), step.otherwise("divide")).alias(
            "step"
        ),
    )
    return regions.filter("step IS NOT NULL")


def _count_intra_group_links(groups: DataFrame, members: DataFrame) -> DataFrame:
    """Derive each member's intra-group ``n_links`` from the group's total copies, since every group is a clique."""
    weighted = groups.join(members.select("doc_id", "copies").distinct(), "doc_id")
    totals = weighted.groupBy("group").agg(F.sum("copies").alias("total"))
    return join_lookup(weighted, totals, ["group"]).selectExpr(
        "doc_id", "total - copies AS n_links"
    )


def _join_regions(top_members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``LINK_RESULTS_SCHEMA`` rows: spanning links and partial counts of links to other classes."""
    members = top_members
    leaves = []
    close = []
    steps = set()
    for level in count():
        regions = checkpoint(_active_regions(members, settings))
        steps = steps - {"divide"} | set(regions.agg(collect_set("step")).first()[0])
        members = join_lookup(members, regions, ["region"], size_in_bytes(regions))
        leaves.append(members.filter("step != 'divide'"))
        if "divide" not in steps:
            break
        members = checkpoint(
            _split_regions(members.filter("step = 'divide'"), level, settings)
        )
        close.append(members.select("doc_id", "other_id", "similarity").dropna())
        members = members.drop("other_id", "similarity")

    members = reduce(DataFrame.unionByName, leaves)
    results = close.copy()
    group = col("doc_id")
    if close:
        groups = _assign_groups(reduce(DataFrame.union, close), settings)
        members = join_lookup(members, groups, ["doc_id"], size_in_bytes(groups))
        group = coalesce("group", "doc_id")
        results += (
            [_count_intra_group_links(groups, top_members)]
            if settings.every_link
            else []
        )
    members = members.withColumn("group", group)
    if "tile" in steps:
        tiles = _tiles(members.filter("step = 'tile'"), settings)
        members = members.filter("step = 'join'").union(tiles.select(*members.columns))

    schema = arrow_schema(LINK_RESULTS_SCHEMA)
    regions = members.select(
        "region", "doc_id", "copies", "group", "home", "homes", "visited", "shingles"
    )
    joined = regions.groupBy("region").applyInArrow(
        lambda rows: _join_region(settings, schema, rows), LINK_RESULTS_SCHEMA
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), results, joined
    )


def find_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> NearDuplicates:
    """Cluster documents into connected components, linking pairs with similarity at or above the threshold.

    Words are split on ASCII whitespace, and ASCII case is ignored. Shingles are compared by 64-bit hash. A text with
    fewer words than the shingle width yields one shingle; a null or blank text yields none and has no links.
    Rows with a null id are dropped, rows that share an id are deduplicated to their maximum text, and other columns
    are ignored. Empty input produces empty output. Each text is processed whole and must fit in a single task.
    """
    corpus = BlockedCorpus(docs, settings.block_bytes)
    seen = corpus.seen_earlier(partial(_fingerprints, settings))
    profiles = corpus.map_with(
        seen,
        partial(_profile_block, settings, arrow_schema(PROFILES_SCHEMA)),
        PROFILES_SCHEMA,
    )
    profiles = checkpoint_and_release(profiles)
    equal_sets = profiles.filter("size > 0").groupBy("digest", "size", "regions")
    classes = checkpoint(
        equal_sets.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )

    members = checkpoint_and_release(
        _attach_shingles(
            docs, _assign_top_regions(classes, settings.threshold), settings
        )
    )
    results = checkpoint(_join_regions(members, settings))
    endpoints = greatest("doc_id", "other_id").alias("doc_id"), least(
        "doc_id", "other_id"
    ).alias("other_id")
    links = (
        results.filter("doc_id != other_id").select(*endpoints, "similarity").distinct()
    )

    # Compute results per class, then join only the classes with duplicates or links back to their documents.
    components = connected_components(links, "doc_id", "other_id").withColumnRenamed(
        "node", "doc_id"
    )
    counts = results.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    class_stats = classes.join(components, "doc_id", "left").join(
        counts, "doc_id", "left"
    )
    class_stats = class_stats.filter(
        "copies > 1 OR component IS NOT NULL OR n_links > 0"
    ).selectExpr(
        "digest",
        "doc_id AS representative",
        "component",
        "copies - 1 + coalesce(n_links, 0) AS n_links",
    )
    documents = join_lookup(
        profiles.drop("regions"), class_stats, ["digest"]
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, representative, doc_id) AS component_id",
        "coalesce(representative, doc_id) AS representative_id",
        *(["coalesce(n_links, 0) AS n_links"] if settings.every_link else []),
    )
    return NearDuplicates(documents, links)


def count_links(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Return the join's ``documents`` with exact ``n_links`` to other documents, without materialising all pairs."""
    return find_near_duplicates(docs, replace(settings, every_link=True)).documents


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Deduplicate to one full row per component: the one with the smallest id and that id's maximum text.

    Null and blank texts are singleton components and are kept. Rows with a null id are dropped. Only rows with
    duplicate ids are aggregated; all others are just filtered.
    """
    ids_to_drop = (
        find_near_duplicates(docs, settings)
        .documents.filter("doc_id != component_id")
        .select("doc_id")
    )
    rows = docs.filter("doc_id IS NOT NULL").select("doc_id", struct("*").alias("row"))
    duplicate_ids = checkpoint(
        rows.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    deduplicated = anti_join(rows, ids_to_drop.union(duplicate_ids), "doc_id")
    if not duplicate_ids.isEmpty():
        duplicates_by_id = semi_join(
            rows, duplicate_ids.subtract(ids_to_drop), "doc_id"
        ).groupBy("doc_id")
        deduplicated = deduplicated.union(
            duplicates_by_id.agg(max_by("row", struct("row.text")))
        )
    return deduplicated.select("row.*")
