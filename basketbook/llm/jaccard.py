"""Exact Jaccard similarity join on word shingles, using set relations to prune comparisons.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017): blocks of
the inverted lists are skipped by position (`prefix_index`), and a set's results are computed
incrementally from those of a highly similar set (`shingles.DeltaEncodedSets`).

Identical texts are deduplicated into one set up front. Related sets are grouped into families,
which are partitioned into packs. A task holds one pack in memory (the resident sets, or build
side) and streams the probe sets against it, so memory is bounded for clusters of any size. A pack
with many probes is split across several tasks. All functions read `doc_id` and `text`; a null
text has no words, and ids may be null or duplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from enum import IntEnum
from functools import reduce
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketbook.functions.columns import coalesce_false, unique_column_name
from basketbook.llm import prefix_index
from basketbook.llm.bloom import add_bloom_flag, apply_bloom_filter
from basketbook.llm.expressions import text_digest
from basketbook.llm.shingles import DeltaEncodedSets, JaccardSimilarity
from basketbook.llm.words import iter_chunks
from basketbook.operators.graph import component_roots
from basketbook.operators.joins import lookup, lookup_group
from basketbook.sources.workspace import materialize

PACK_SHINGLES = 1 << 20
# Approximate probe volume per task, as a multiple of the pack size.
_PACKS_PER_BATCH = 8
_BATCH_KEYS = ("family", "pack", "shift")
_OUTPUT_BATCH_ROWS = 1 << 16
# A new hub may cost another pass, so the rest of a family only gets one if the previous hub
# connected at least this fraction of the family and more than a few packs remain.
_MIN_HUB_SHARE = 1 / 16
_SMALL_FAMILY_PACKS = 6


class _FamilyState(IntEnum):
    """Work left within a family: a hub pass, none, or comparison across all of its packs."""

    UNTRIED = 0
    CONNECTED = 1
    LOOSE = 2


class _JoinRole(IntEnum):
    RESIDENT = 0
    HUB = 1
    VISITOR = 2


class _PackEntry(NamedTuple):
    family: int
    pack: int
    shift: int
    role: int
    node: int
    shingles: np.ndarray


class _ProbeResult(NamedTuple):
    """Indices of the resident sets that match a probe, with intersection and union sizes."""

    seat: _PackEntry
    linked: np.ndarray
    shared: np.ndarray
    united: np.ndarray


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    pack_shingles: int = PACK_SHINGLES,
) -> DataFrame:
    """Assign each row to a connected component of the similarity graph.

    Returns `doc_id`, `n_shingles`, `component_id`, `component_size` and `text_id`.
    `component_id` is the lowest id in the component. `text_id` is the lowest id with identical
    text, which identifies that text in `find_similar_pairs`.
    """
    texts = _cluster_distinct_texts(documents, similarity, pack_shingles)
    texts = texts.withColumnRenamed("doc_id", "text_id")
    digests = documents.select("doc_id", text_digest("text").alias("digest"))
    is_empty = F.col("size") == 0
    return lookup_group(digests, texts, ["digest"]).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(is_empty, F.col("doc_id"))
        .otherwise(F.col("lowest_id"))
        .alias("component_id"),
        F.when(is_empty, 1).otherwise(F.col("rows")).alias("component_size"),
        "text_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    pack_shingles: int = PACK_SHINGLES,
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per connected component.

    The schema is unchanged. Rows without words never match, so they are all kept.
    """
    digest_col, bloom_col, decision_col = (
        unique_column_name(documents, n) for n in ("digest", "doubt", "verdict")
    )
    decisions = materialize(
        _cluster_distinct_texts(documents, similarity, pack_shingles)
        .filter(F.col("rows") > 1)
        .select(
            F.col("digest").alias(digest_col),
            F.struct("stays", "doc_id").alias(decision_col),
        )
    )
    # Most texts have no duplicates, so use a Bloom filter to shuffle only the candidates.
    with_digest = documents.withColumn(digest_col, text_digest("text"))
    flagged = add_bloom_flag(with_digest, decisions, digest_col, bloom_col)
    is_candidate = F.col(bloom_col) & coalesce_false(
        F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    is_canonical = F.col(decision_col)["stays"] & F.col(decision_col)[
        "doc_id"
    ].eqNullSafe(F.col("doc_id"))
    deduplicated = (
        lookup_group(flagged.filter(is_candidate), decisions, [digest_col])
        .filter(F.isnull(decision_col) | is_canonical)
        .drop(decision_col)
        .dropDuplicates([digest_col])
    )
    return (
        flagged.filter(~is_candidate)
        .unionByName(deduplicated)
        .drop(digest_col, bloom_col)
    )


def find_similar_pairs(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    pack_shingles: int = PACK_SHINGLES,
) -> DataFrame:
    """Return each similar pair of distinct texts once: `doc_id`, `other_id`, `shared`, `united`.

    Each text is identified by its lowest id. `shared` and `united` are the intersection and union
    sizes of the two shingle sets. The output is quadratic in the size of a near-duplicate
    cluster, which `cluster_near_duplicates` avoids.
    """
    join = _SimilarityJoin(documents, similarity, pack_shingles)
    probes = [
        _assign_to_packs(join.callers, _below("packs")),
        _intra_family_probes(join.members),
    ]
    pairs = join.run(join.members, probes, _iter_all_edges, ["shared", "united"])
    for endpoint in ("node", "other"):
        ids = join.sets.select(
            F.col("node").alias(endpoint), F.col("doc_id").alias(f"{endpoint}_id")
        )
        pairs = lookup(pairs, ids, endpoint)
    sorted_ids = F.sort_array(F.array("node_id", "other_id"))
    return pairs.select(
        sorted_ids[0].alias("doc_id"),
        sorted_ids[1].alias("other_id"),
        "shared",
        "united",
    )


def _cluster_distinct_texts(
    documents: DataFrame, similarity: JaccardSimilarity, pack_shingles: int
) -> DataFrame:
    """Return each distinct text with its component's `lowest_id` and row count (`rows`).

    `stays` flags the canonical text of each component.
    """
    join = _SimilarityJoin(documents, similarity, pack_shingles)
    roots = component_roots(_find_connecting_edges(join), "node", "other")
    texts = materialize(
        lookup(join.sets, roots, "node").withColumn("root", F.coalesce("root", "node"))
    )
    components = texts.groupBy("root").agg(
        F.min("doc_id").alias("lowest_id"),
        F.sum("copies").alias("rows"),
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest"))["digest"].alias(
            "first"
        ),
    )
    return lookup(texts, components, "root").withColumn(
        "stays", F.col("digest") == F.col("first")
    )


def _find_connecting_edges(join: _SimilarityJoin) -> DataFrame:
    """Return a sparse edge list with the same connected components as the full join.

    There is about one edge per set and probed pack. Sets connected to the same hub need no direct
    comparison. Each pass groups them into a family, and the next pass joins only the sets that
    may still have undiscovered edges.
    """
    edge_dfs = []
    while True:
        edges, unresolved = _run_hub_pass(join)
        edge_dfs.append(edges)
        if unresolved.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        join.regroup(_reassign_families(join, unresolved, edges))


def _run_hub_pass(join: _SimilarityJoin) -> tuple[DataFrame, DataFrame]:
    """Probe each family's packs with its hub, and return the edges and each unresolved `node`.

    A family is hot if replicating its cross-family probes to every pack would add more than its
    own volume. Those probes go to one pack each instead, where most connect to the hub.
    """
    state = F.col("state")
    cross_probes = materialize(join.callers)
    hot_families = materialize(
        cross_probes.groupBy("family")
        .agg(prefix_index.total_volume().alias("calling"))
        .join(join.families.filter(_needs_hub()), "family")
        .filter(F.col("calling") * (F.col("packs") - 1) > F.col("volume"))
        .select("family")
    )
    hot_probes = lookup(cross_probes, hot_families, "family", "semi")
    pending = join.members.filter(_needs_hub())
    probes = [
        _assign_to_packs(
            pending.filter(F.col("node") == F.col("hub")),
            _below("packs"),
            _JoinRole.HUB,
        ),
        _assign_to_packs(hot_probes, prefix_index.assigned_pack()),
        _assign_to_packs(
            lookup(cross_probes, hot_families, "family", "anti"), _below("packs")
        ),
        _intra_family_probes(join.members.filter(state == _FamilyState.LOOSE.value)),
    ]
    probed_families = cross_probes.select(
        "family", F.lit(True).alias("called")
    ).distinct()
    residents = lookup(join.members, probed_families, "family").filter(
        (state != _FamilyState.CONNECTED.value) | F.col("called")
    )
    edges = materialize(join.run(residents, probes, _iter_spanning_edges))

    candidates = prefix_index.apply_positional_filter(pending)
    unmatched = candidates.join(edges.toDF("node", "hub"), ["node", "hub"], "anti")
    unresolved = (
        lookup(candidates, unmatched.select("family").distinct(), "family", "semi"),
        lookup(pending, hot_families, "family", "semi"),
        hot_probes,
    )
    return edges, materialize(
        reduce(DataFrame.union, (df.select("node") for df in unresolved))
    )


def _reassign_families(
    join: _SimilarityJoin, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the next `family` and `state` for each `node`.

    Nodes are grouped by their largest connected hub. The rest stay in their current family.
    """
    hubs = join.families.filter(_needs_hub()).select(
        F.col("hub").alias("other"), "volume"
    )
    largest_hub = F.max(F.struct("volume", "other"))["other"].alias("hub")
    node_hubs = lookup(edges, hubs, "other", "inner").groupBy("node").agg(largest_hub)
    members = join.members.select("node", "family", "state", "packs").join(
        nodes, "node", "semi"
    )
    members = materialize(members.join(node_hubs, "node", "left"))
    hub_shares = members.groupBy("family").agg(
        (F.count("hub") / F.count("*")).alias("share")
    )
    share = F.col("share")
    should_retry = (share >= _MIN_HUB_SHARE) & (
        F.col("packs") * (1 - share) > _SMALL_FAMILY_PACKS
    )
    state = (
        F.when(F.isnotnull("hub"), _FamilyState.CONNECTED.value)
        .when(_needs_hub() & ~should_retry, _FamilyState.LOOSE.value)
        .otherwise(F.col("state"))
    )
    # Initial family ids are non-negative node ids, so a hub's complement cannot collide with them.
    family = F.coalesce(F.bitwise_not("hub"), "family")
    return lookup(members, hub_shares, "family").select(
        "node", family.alias("family"), state.alias("state")
    )


def _needs_hub() -> Column:
    return (F.col("packs") > 1) & (F.col("state") == _FamilyState.UNTRIED.value)


def _below(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _assign_to_packs(
    nodes: DataFrame, pack: Column, role: _JoinRole = _JoinRole.VISITOR
) -> DataFrame:
    return nodes.select(
        "family", pack.alias("pack"), F.lit(role.value).alias("role"), "node"
    )


def _intra_family_probes(members: DataFrame) -> DataFrame:
    """Assign members that pass the positional filter to probe their family's earlier packs."""
    candidates = prefix_index.apply_positional_filter(
        members.filter(F.col("packs") > 1)
    )
    return _assign_to_packs(candidates.filter(F.col("pack") > 0), _below("pack"))


class _SimilarityJoin:
    """Indexes a table of documents and compares their shingle sets pack by pack.

    `members` assigns each set to one of the `families`. `callers` holds the probes into other
    families where a set may have matches.
    """

    def __init__(
        self, documents: DataFrame, similarity: JaccardSimilarity, pack_shingles: int
    ) -> None:
        self._documents = documents.select("doc_id", "text")
        self._similarity = similarity
        self._pack_shingles = pack_shingles
        self._shift_volume = _PACKS_PER_BATCH * pack_shingles
        sets = prefix_index.build_distinct_sets(self._documents, similarity)
        self.sets = sets.drop("prefix")
        self._placed = prefix_index.assign_families(sets, similarity)
        self._arrange(
            self._placed.withColumn("state", F.lit(_FamilyState.UNTRIED.value))
        )

    def regroup(self, nodes: DataFrame) -> None:
        """Restrict the join to `nodes`, using the given `family` and `state` for each `node`."""
        self._arrange(materialize(self._placed.drop("family").join(nodes, "node")))

    def _arrange(self, assignments: DataFrame) -> None:
        self.families = families = prefix_index.summarise_families(
            assignments, self._pack_shingles
        )
        self.members = materialize(
            prefix_index.family_members(assignments, families, self._similarity)
        )
        self.callers = prefix_index.cross_family_probes(
            assignments, families, self._similarity
        )

    def run(
        self,
        residents: DataFrame,
        probes: list[DataFrame],
        emit_edges: Callable[[np.ndarray, Iterable[_ProbeResult]], Iterator[tuple]],
        metric_cols: Iterable[str] = (),
    ) -> DataFrame:
        """Shuffle texts to the packs of `residents` and return the edges from `emit_edges`."""
        entries = _assign_to_packs(residents, F.col("pack"), _JoinRole.RESIDENT)
        for probe_df in probes:
            entries = entries.union(probe_df)
        entries = lookup(
            entries, self.sets.select("node", "doc_id", "digest", "size"), "node"
        )
        entries = materialize(_in_shifts(materialize(entries), self._shift_volume))
        texts = apply_bloom_filter(self._documents, entries, "doc_id")
        texts = texts.withColumn("digest", text_digest("text"))
        output_cols = ["node", "other", *metric_cols]
        similarity = self._similarity

        def compare_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            packs = groupby(
                _iter_pack_entries(batches, similarity), attrgetter(*_BATCH_KEYS)
            )
            rows = chain.from_iterable(
                emit_edges(*_probe_pack(pack, similarity)) for _, pack in packs
            )
            while chunk := list(islice(rows, _OUTPUT_BATCH_ROWS)):
                yield pa.record_batch(list(np.array(chunk, np.int64).T), output_cols)

        return (
            lookup_group(texts, entries, ["doc_id", "digest"], "inner")
            .select(*_BATCH_KEYS, "role", "node", "text")
            .repartition(*_BATCH_KEYS)
            .sortWithinPartitions(*_BATCH_KEYS, "role", "node")
            .mapInArrow(
                compare_partition, ", ".join(f"{name} long" for name in output_cols)
            )
        )


def _in_shifts(seats: DataFrame, volume: int) -> DataFrame:
    """Salt each pack's probes into `shift` buckets, replicating residents and hubs to all."""
    pack_keys = ["family", "pack"]
    is_probe = F.col("role") == _JoinRole.VISITOR.value
    skewed_packs = (
        seats.filter(is_probe)
        .groupBy(*pack_keys)
        .agg(F.ceil(prefix_index.total_volume() / volume).alias("shifts"))
        .filter(F.col("shifts") > 1)
    )
    num_salts = F.coalesce("shifts", F.lit(1))
    probe_salt = F.array(F.pmod(F.xxhash64("node", *pack_keys), num_salts))
    salts = F.when(is_probe, probe_salt).otherwise(F.sequence(F.lit(0), num_salts - 1))
    return lookup_group(seats, skewed_packs, pack_keys).withColumn(
        "shift", F.explode(salts)
    )


def _iter_pack_entries(
    batches: Iterable[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[_PackEntry]:
    previous_key = None
    for batch in batches:
        keys = zip(*(column.to_pylist() for column in batch.columns[:-1]))
        sets = (
            s for (texts,) in iter_chunks(batch["text"]) for s in similarity.sets(texts)
        )
        for key, shingles in zip(keys, sets):
            # Skip duplicate entries caused by rows with the same id and text.
            if key != previous_key:
                yield _PackEntry(*key, shingles)
            previous_key = key


def _probe_pack(
    seats: Iterator[_PackEntry], similarity: JaccardSimilarity
) -> tuple[np.ndarray, Iterator[_ProbeResult]]:
    """Return a pack's resident node ids and the matches for each resident, then for each probe.

    Residents are compared with each other only in the first salt bucket (`shift` 0).
    """
    residents, probes = [], iter(())
    for entry in seats:
        if entry.role != _JoinRole.RESIDENT:
            probes = chain([entry], seats)
            break
        residents.append(entry)
    if not residents:
        return np.empty(0, np.int64), iter(())
    resident_sets = DeltaEncodedSets([entry.shingles for entry in residents])
    numerator, denominator = similarity.ratio

    def find_matches(entry: _PackEntry) -> _ProbeResult:
        overlaps, union_sizes = resident_sets.compare(entry.shingles)
        matches = np.flatnonzero(overlaps * denominator >= union_sizes * numerator)
        return _ProbeResult(entry, matches, overlaps[matches], union_sizes[matches])

    queries = probes if residents[0].shift else chain(residents, probes)
    return np.array([entry.node for entry in residents]), map(find_matches, queries)


def _iter_all_edges(
    nodes: np.ndarray, answers: Iterable[_ProbeResult]
) -> Iterator[tuple]:
    for entry, matches, overlaps, union_sizes in answers:
        for other, *sizes in zip(
            nodes[matches].tolist(), overlaps.tolist(), union_sizes.tolist()
        ):
            if entry.role != _JoinRole.RESIDENT or other < entry.node:
                yield entry.node, other, *sizes


def _iter_spanning_edges(
    nodes: np.ndarray, answers: Iterable[_ProbeResult]
) -> Iterator[tuple]:
    """Yield an edge from each set to a representative of its component, preferring the hub."""
    labels = np.arange(len(nodes))
    hub = None
    hub_neighbour = None
    for entry, matches, _, _ in answers:
        if not len(matches):
            continue
        merge_mask = np.zeros(len(nodes), np.bool_)
        merge_mask[labels[matches]] = True
        labels[merge_mask[labels]] = merge_mask.argmax()
        if entry.role == _JoinRole.HUB:
            hub, hub_neighbour = entry.node, matches[0]
        elif entry.role == _JoinRole.VISITOR:
            label = labels[matches[0]]
            yield entry.node, (
                hub
                if hub is not None and label == labels[hub_neighbour]
                else nodes[label]
            )
    roots = nodes[labels]
    if hub is not None:
        roots[labels == labels[hub_neighbour]] = hub
    yield from zip(nodes.tolist(), roots.tolist())
