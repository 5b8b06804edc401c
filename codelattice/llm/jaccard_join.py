"""Exact Jaccard similarity self-join over word shingles, using adaptive prefix filtering.

Shingles are ordered by ascending frequency. If two sets share ``o`` shingles, the first ``m`` of
those fall within the first ``size - o + m`` of each set. The standard prefix filter uses ``m = 1``.
Here each document extends its prefix while the estimated cost of scanning more postings is lower
than the verification cost it saves, and a pair is verified only if it shares the required number
of prefix tokens. (Wang, Li and Feng, "Can we beat the prefix filtering?", SIGMOD 2012.)

Identical sets are deduplicated before the join. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codelattice.llm.arrays import concat_ranges
from codelattice.llm.corpus import prepare_texts, read_documents
from codelattice.llm.shingle_sets import build_shingle_sets
from codelattice.llm.words import SHINGLE_WORDS
from codelattice.operators.contraction import linked_components, remap_column
from codelattice.operators.groups import map_groups
from codelattice.operators.keyed import (
    broadcast_if_small,
    lookup_join,
    prepare_skew_join,
)
from codelattice.session import checkpoint, checkpoint_with_count
from codelattice.sources.filesystem import Folder, scratch_folder

# Number of token comparisons that cost about as much as one posting list match.
_TOKENS_PER_MATCH = 8
_LINKS_SCHEMA = "left_id bigint, right_id bigint, intersection bigint, union bigint"


@dataclass(frozen=True)
class JoinSettings:
    """Similarity and performance settings. Only the first two affect the result.

    :param threshold: minimum Jaccard similarity for a link, in (0, 1].
    :param shingle_words: number of consecutive words per shingle.
    :param max_matches: upper bound on the prefix matches a document may require of a candidate.
    :param tile_sets: posting lists and groups with more sets than this are split across tasks.
    :param batch_bytes: bytes of text a task shingles per batch. Frequency counting exchanges one
        message per batch and bucket, so increase this with executor memory for a large corpus.
    """

    threshold: float = 0.75
    shingle_words: int = SHINGLE_WORDS
    max_matches: int = 8
    tile_sets: int = 128
    batch_bytes: int = 4 << 20

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator(10_000)


@dataclass(frozen=True)
class SimilarPairs:
    """All similar pairs of distinct shingle sets, and the mapping from documents to sets.

    ``members`` has every ``doc_id``, ``n_shingles`` and ``representative_id``, the smallest id with
    the same set. ``links`` has ``left_id < right_id``, ``intersection`` and ``union`` sizes.
    """

    members: DataFrame
    links: DataFrame


def choose_min_prefix_matches(
    frequencies: np.ndarray, size: int, min_overlap: int, max_matches: int
) -> int:
    """Choose how many prefix matches a set requires, given the frequencies of its shared tokens.

    A longer prefix scans more postings but tightens the bound on the candidate count: a candidate
    must appear in ``m`` postings of the ``m``-prefix for every ``m`` up to the chosen value.
    """
    base_length = len(frequencies) - min_overlap + 1
    scan_costs = np.cumsum(frequencies[: base_length + max_matches - 1] - 1)[
        base_length - 1 :
    ]
    max_candidates = np.minimum.accumulate(
        scan_costs / np.arange(1, len(scan_costs) + 1)
    )
    return 1 + int(np.argmin(scan_costs + max_candidates * size / _TOKENS_PER_MATCH))


def _max_partner_size[T: (np.ndarray, Column)](
    size: T | int, overlap: T, ratio: Fraction
) -> T:
    """Return the largest candidate set size that meets the threshold with the given overlap.

    A larger candidate needs more overlap and therefore a shorter prefix. Each prefix token thus has
    a size limit (``reach``), based on the maximum overlap if it is the last required match.
    """
    numerator, denominator = ratio.as_integer_ratio()
    return overlap * (numerator + denominator) / numerator - size


def _search_tile(rows: Iterator[tuple], ratio: Fraction) -> Iterator[tuple]:
    """Index the prefixes of a tile's group members and yield at most one link per probe set.

    Candidates are verified in descending order of prefix matches until one meets the threshold.
    """
    numerator, denominator = ratio.as_integer_ratio()

    def build_prefix(
        size: int, min_matches: int, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        prefix = tokens[: len(tokens) - ceil(size * ratio) + min_matches]
        mismatches = np.maximum(np.arange(len(prefix)) + 1 - min_matches, 0)
        return prefix, _max_partner_size(size, len(tokens) - mismatches, ratio)

    sides = groupby(rows, itemgetter(0))
    is_probe_side, members = next(sides)
    if is_probe_side:
        return
    _, member_ids, sizes, member_min_matches, member_tokens = zip(*members)
    prefixes, size_limits = zip(
        *map(build_prefix, sizes, member_min_matches, member_tokens)
    )
    postings = np.repeat(np.arange(len(member_ids)), list(map(len, prefixes)))
    order = np.argsort(index := np.concatenate(prefixes))
    index = index[order]
    postings = postings[order]
    size_limits = np.concatenate(size_limits)[order]
    sizes = np.array(sizes)

    for _, probe_id, size, min_matches, tokens in next(sides, (True, ()))[1]:
        probe_prefix, probe_limits = build_prefix(size, min_matches, tokens)
        starts = np.searchsorted(index, probe_prefix)
        counts = np.searchsorted(index, probe_prefix, "right") - starts
        hits = concat_ranges(starts, counts)
        hits = hits[
            (size_limits[hits] >= size)
            & (np.repeat(probe_limits, counts) >= sizes[postings[hits]])
        ]
        match_counts = np.bincount(postings[hits], minlength=len(member_ids))
        candidates = np.flatnonzero(
            match_counts >= np.minimum(member_min_matches, min_matches)
        )
        for candidate in candidates[
            np.argsort(-match_counts[candidates], kind="stable")
        ]:
            intersection = len(
                np.intersect1d(tokens, member_tokens[candidate], assume_unique=True)
            )
            union = size + int(sizes[candidate]) - intersection
            if intersection * denominator >= union * numerator:
                yield *sorted((probe_id, member_ids[candidate])), intersection, union
                break


def _num_tiles(count_col: str, sets_per_tile: int) -> Column:
    return F.ceil(F.col(count_col) / sets_per_tile)


def _assign_tile(key_col: str, num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64(key_col), num_tiles)


def _explode_tiles(num_tiles: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_tiles - 1))


class _JaccardJoin:
    """The stages of a single join. Its staged tables are valid while the scratch folder exists."""

    def __init__(self, documents: DataFrame, settings: JoinSettings, scratch: Folder):
        self.settings = settings
        self.stage = scratch.stage_and_release
        self.part, self.whole = settings.ratio.as_integer_ratio()
        texts = prepare_texts(documents)
        options = settings.shingle_words, settings.ratio, settings.batch_bytes
        all_sets = self.stage(build_shingle_sets(texts, *options, scratch))
        eligible_sets = all_sets.filter("digest IS NOT NULL")
        representatives = eligible_sets.groupBy("digest").agg(
            F.min("doc_id").alias("first")
        )
        duplicates = lookup_join(eligible_sets, representatives, "digest").filter(
            "doc_id != first"
        )
        duplicates, num_duplicates = checkpoint_with_count(
            duplicates.select("doc_id", "first")
        )
        initial_members = all_sets.selectExpr(
            "doc_id", "size AS n_shingles", "doc_id AS representative_id"
        )
        self.members = remap_column(
            initial_members, "representative_id", duplicates, num_duplicates
        )
        distinct_sets = eligible_sets.join(
            broadcast_if_small(duplicates, num_duplicates), "doc_id", "left_anti"
        )
        min_matches = self._matches().alias("matches")
        self.sets = self.stage(
            distinct_sets.select("doc_id", "size", min_matches, "tokens")
        )
        self.postings = self.stage(self._shared_postings())

    def _matches(self) -> Column:
        ratio = self.settings.ratio
        max_matches = self.settings.max_matches

        def choose_matches_batch(frequencies: pa.Array, sizes: pa.Array) -> pa.Array:
            sets = zip(frequencies.to_numpy(zero_copy_only=False), sizes.to_pylist())
            min_matches = [
                choose_min_prefix_matches(freqs, n, ceil(n * ratio), max_matches)
                for freqs, n in sets
            ]
            return pa.array(min_matches, pa.int32())

        return F.arrow_udf(choose_matches_batch, "int")("frequencies", "size")

    def _shared_postings(self) -> DataFrame:
        """Return postings for tokens in more than one prefix, each with its list's ``leader``.

        The leader is the set with the fewest rarer tokens, which makes it the most likely match.
        """
        min_overlap_sql = f"(size * {self.part} + {self.whole - 1}) div {self.whole}"
        prefix_sql = (
            f"slice(tokens, 1, int(size(tokens) - {min_overlap_sql}) + matches)"
        )
        max_overlap = F.expr("shared - greatest(index + 1 - matches, 0)")
        postings = (
            self.sets.withColumn("shared", F.size("tokens").cast("bigint"))
            .selectExpr("*", f"posexplode({prefix_sql}) AS (index, token)")
            .withColumn("position", F.expr("size - shared + index"))
            .withColumn(
                "reach",
                _max_partner_size(F.col("size"), max_overlap, self.settings.ratio),
            )
            .select("token", "position", "doc_id", "size", "matches", "reach")
        )
        leaders = postings.groupBy("token").agg(
            F.count("*").alias("length"),
            F.min(F.struct(postings.columns[1:])).alias("leader"),
        )
        return lookup_join(
            postings, leaders.filter("length > 1").drop("length"), "token"
        )

    def _wanted(self, prefix_matches: DataFrame) -> DataFrame:
        """Return the candidate (``doc_id``, ``group``) pairs that share enough prefix tokens.

        Each input row is a posting plus aggregates over the group's sets that contain the token:
        ``smallest`` and ``largest`` size, ``farthest`` reach and ``fewest`` required matches.
        """
        size_filter = f"""
            reach >= smallest AND farthest >= size
            AND size * {self.whole} >= smallest * {self.part}
            AND largest * {self.whole} >= size * {self.part}
        """
        pairs = prefix_matches.filter(size_filter).groupBy("doc_id", "group")
        has_min_matches = F.expr("count(*) >= min(least(matches, fewest)) AS enough")
        return pairs.agg(has_min_matches).filter("enough").drop("enough")

    def _links(self, candidates: DataFrame, groups: DataFrame) -> DataFrame:
        """Verify candidate (``doc_id``, ``group``) pairs, returning at least one link per match.

        ``groups`` has each set's ``group`` and the group size, ``members``. Sets are shuffled into
        the tiles of a member-by-probe grid, so set pairs are never materialized for verification.
        """
        candidates, num_candidates = checkpoint_with_count(candidates)
        probe_counts = candidates.groupBy("group").agg(F.count("*").alias("seekers"))
        targets, num_targets = checkpoint_with_count(
            groups.join(
                broadcast_if_small(prepare_skew_join(probe_counts), num_candidates),
                "group",
            )
        )
        grid_sizes = targets.filter("doc_id = group").drop("doc_id")
        candidates = candidates.join(
            broadcast_if_small(grid_sizes, num_targets), "group"
        )
        row_tiles, column_tiles = (
            _num_tiles(side, self.settings.tile_sets) for side in ("members", "seekers")
        )
        members = (
            self.sets.join(broadcast_if_small(targets, num_targets), "doc_id")
            .withColumns(
                {"row": _assign_tile("doc_id", row_tiles), "is_seeker": F.lit(False)}
            )
            .withColumn("column", _explode_tiles(column_tiles))
        )
        probes = (
            self.sets.join(broadcast_if_small(candidates, num_candidates), "doc_id")
            .withColumns(
                {
                    "column": _assign_tile("doc_id", column_tiles),
                    "is_seeker": F.lit(True),
                }
            )
            .withColumn("row", _explode_tiles(row_tiles))
        )
        tile_keys = ["group", "row", "column"]
        tiled_sets = members.unionByName(probes).select(
            *tile_keys, "is_seeker", *self.sets.columns
        )
        search = partial(_search_tile, ratio=self.settings.ratio)
        return self.stage(
            map_groups(
                tiled_sets, tile_keys, ["is_seeker"], search, _LINKS_SCHEMA
            ).drop(*tile_keys)
        )

    def singletons(self) -> DataFrame:
        """Assign each set to its own group."""
        return self.sets.selectExpr("doc_id", "doc_id AS group", "1L AS members")

    def grouped(self, id_mapping: DataFrame, num_mappings: int) -> DataFrame:
        """Assign each set a ``group`` from ``id_mapping`` and add the group size as ``members``."""
        groups = remap_column(
            self.singletons(), "group", id_mapping, num_mappings
        ).drop("members")
        return lookup_join(
            groups, groups.groupBy("group").agg(F.count("*").alias("members")), "group"
        )

    def links_to_leaders(self) -> DataFrame:
        """Return verified links between each set and the leaders of enough of its posting lists."""
        prefix_matches = self.postings.filter("doc_id != leader.doc_id").selectExpr(
            "*",
            "leader.doc_id AS group",
            "leader.size AS smallest",
            "leader.size AS largest",
            "leader.reach AS farthest",
            "leader.matches AS fewest",
        )
        return self._links(self._wanted(prefix_matches), self.singletons())

    def links_between(self, groups: DataFrame) -> DataFrame:
        """Return at least one link for every two groups connected by a similar pair.

        Each group collapses to one entry per posting list and is probed only by sets from smaller
        groups (ties broken by id), so lists within a single group are skipped. The smaller set of
        a pair must also have the shared token early enough to match a set of its own size, so a
        common passage that occurs late in many prefixes generates no comparisons either.
        """
        groups, num_rows = checkpoint_with_count(groups)
        postings = self.postings.drop("leader").join(
            broadcast_if_small(groups, num_rows), "doc_id"
        )
        group_postings = postings.groupBy("token", "group", "members").agg(
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.max("reach").alias("farthest"),
            F.min("matches").alias("fewest"),
        )
        token_stats = group_postings.groupBy("token").agg(
            F.count("*").alias("entries"),
            F.max(F.struct("members", "group")).group.alias("top"),
        )
        cross_group_tokens, num_rows = checkpoint_with_count(
            token_stats.filter("entries > 1")
        )
        cross_group_tokens = broadcast_if_small(cross_group_tokens, num_rows)
        num_tiles = _num_tiles("entries", self.settings.tile_sets)
        group_postings = group_postings.join(cross_group_tokens, "token").withColumns(
            {
                "tile": _assign_tile("group", num_tiles),
                "early": F.expr("farthest >= smallest"),
            }
        )
        early_flags = F.expr("if(reach >= size, array(true, false), array(true))")
        probes = (
            postings.join(cross_group_tokens, "token")
            .filter("group != top")
            .withColumn("tile", _explode_tiles(num_tiles))
            .withColumn("early", F.explode(early_flags))
            .withColumnsRenamed({"group": "own_group", "members": "own_members"})
        )
        prefix_matches = probes.join(group_postings, ["token", "tile", "early"])
        is_smaller_group = (
            "own_members < members OR own_members = members AND own_group < group"
        )
        return self._links(
            self._wanted(prefix_matches.filter(is_smaller_group)), groups
        )


def find_similar_pairs(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets, using the rules of ``find_similar_groups``.

    The number of pairs is quadratic in the size of a near-duplicate cluster. To deduplicate, use
    ``find_similar_groups``, which avoids enumerating them.
    """
    with scratch_folder(documents.sparkSession) as scratch:
        join = _JaccardJoin(documents, settings, scratch)
        links = join.links_between(join.singletons())
        return SimilarPairs(checkpoint(join.members), checkpoint(links))


def find_similar_groups(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Compute the exact connected components of the document similarity graph.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.
    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle yields
    one shingle. Null or blank text yields none and matches nothing. Null and duplicate ids are
    handled as in ``deduplicate_by_id``, other columns are ignored, and empty input returns no rows.

    Sets are first compared with the leaders of their posting lists, which clusters near-duplicates
    at linear cost. Each set is then checked against every other group it could merge with.
    """
    with scratch_folder(documents.sparkSession) as scratch:
        join = _JaccardJoin(documents, settings, scratch)
        leader_links = join.links_to_leaders().select("left_id", "right_id")
        initial_components = linked_components(leader_links, scratch)
        cross_group_links = join.links_between(
            join.grouped(*initial_components)
        ).select("left_id", "right_id")
        for id_col in cross_group_links.columns:
            cross_group_links = remap_column(
                cross_group_links, id_col, *initial_components
            )
        members = join.members.withColumnRenamed("representative_id", "component_id")
        for components in (
            initial_components,
            linked_components(scratch.stage(cross_group_links), scratch),
        ):
            members = remap_column(members, "component_id", *components)
        return checkpoint(members)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (five-word shingles, similarity >= 0.75)."""
    return find_similar_groups(read_documents(spark, data_dir))
