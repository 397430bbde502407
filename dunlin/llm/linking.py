"""Clustering of similar documents using MinHash LSH, with exact verification of every link.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that match on a whole band share a bucket. In normal-sized buckets, pairs that pass the signature
   filter are connected into candidate groups (kind "neighbourhood"). Oversized buckets and candidate groups are merged
   into skewed groups (kind "crowd").
3. Full shingle sets are computed only for group members. A group is verified in one block if it fits. A larger one is
   hash-partitioned into small subgroups in two rounds, and its most typical member, the *centre*, is replicated to
   every subgroup. This connects many near duplicates at linear cost, even if each is similar only to their common source.
4. An exact pass then finds any links missed across subgroups. Counting the shingles that each member shares with other
   clusters gives an upper bound on each pair's similarity, and only pairs not pruned by it are compared, in tiles.

No step materialises all pairs of a group or drops a candidate, and no task holds more than one block.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.llm.blocks import SignatureFilter, link_blocks
from dunlin.llm.components import connected_components
from dunlin.llm.minhash import SIGNATURE_VALUE, MinHasher
from dunlin.llm.tables import (
    ScratchDirectory,
    broadcast_if_small,
    select_id_and_text,
    join_stored,
    deduplicate_by_id,
    store_narrow,
)
from dunlin.operators.running import (
    with_running_aggregates,
    group_sum,
    running_sum,
    sum_before,
)
from dunlin.operators.skew import join_dimensions

MAX_BLOCK_MEMBERS = 1024
BUCKETS_PER_BLOCK = 4

# For groups that need several blocks: the number of partitioning rounds, and of subgroups per required block.
BLOCKING_ROUNDS = 2
SUBGROUPS_PER_BLOCK = 12

# A document with more shingles than this occupies multiple slots in a block.
SHINGLES_PER_SLOT = 1024


@dataclass(frozen=True)
class Linker:
    """Links documents whose shingle sets have a Jaccard similarity of at least `threshold`."""

    hasher: MinHasher
    threshold: Fraction
    band_rows: int
    screen: SignatureFilter
    block_members: int = MAX_BLOCK_MEMBERS

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return a materialised DataFrame of doc_id, `n_shingles` and `component_id`, the smallest id in the cluster."""
        docs = deduplicate_by_id(select_id_and_text(docs))
        with ScratchDirectory(docs.sparkSession) as scratch:
            sketches = scratch.store(self.hasher.sketches(docs))
            num_docs = sketches.count()
            doc_scratch = scratch.sized_for(num_docs)
            non_empty = sketches.filter("n_shingles > 0")
            digest_counts = non_empty.groupBy("digest").agg(
                F.min("doc_id").alias("original"), F.count("*").alias("times")
            )
            exact_matches = join_stored(
                non_empty.select("doc_id", "digest"),
                "digest",
                doc_scratch.store(digest_counts.filter("times > 1")),
            )
            duplicates = doc_scratch.store(
                exact_matches.filter("doc_id != original").select("doc_id", "original")
            )
            representatives = non_empty.join(
                broadcast_if_small(duplicates), "doc_id", "left_anti"
            )

            groups = self._groups(representatives, num_docs, scratch)
            candidate_ids = broadcast_if_small(groups.select("doc_id"))
            shingle_sets = scratch.store(
                self.hasher.full_sets(docs.join(candidate_ids, "doc_id", "left_semi"))
            )
            split_groups, assignments = groups.filter("blocks > 1"), _assign_blocks(
                shingle_sets.join(broadcast_if_small(groups), "doc_id")
            )
            if has_split_groups := split_groups.count() > 0:
                assignments = assignments.unionByName(
                    _replicate_centres(split_groups, shingle_sets, doc_scratch),
                    allowMissingColumns=True,
                )
            blocks = assignments.select(
                *_default_member_columns(F.col("block")), "signature", "shingles"
            )
            components = connected_components(
                link_blocks(blocks, self.screen, self.threshold), doc_scratch
            )
            if has_split_groups:
                cross_block_links = self._links_across_blocks(
                    split_groups, shingle_sets, components, scratch
                )
                components = connected_components(
                    cross_block_links.union(components), doc_scratch
                )

            duplicate_labels = join_stored(
                duplicates,
                "original",
                components.toDF("original", "component_id"),
                "left",
            )
            labels = components.union(
                duplicate_labels.select(
                    "doc_id", F.coalesce("component_id", "original")
                )
            )
            labelled = sketches.select("doc_id", "n_shingles").join(
                labels, "doc_id", "left"
            )
            return store_narrow(
                labelled.withColumn(
                    "component_id", F.coalesce("component_id", "doc_id")
                ),
                num_docs,
            )

    def _groups(
        self, representatives: DataFrame, num_docs: int, scratch: ScratchDirectory
    ) -> DataFrame:
        """Return the members of candidate and skewed groups: doc_id, n_shingles, `group`, and its `blocks` and `centre`."""
        band_bytes = self.band_rows * SIGNATURE_VALUE.itemsize
        band_keys = [
            F.xxhash64(
                F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
            )
            for band in range(self.hasher.length // self.band_rows)
        ]
        bands = representatives.select(
            "doc_id", F.explode(F.array(*band_keys)).alias("bucket")
        )
        bucket_sizes = bands.groupBy("bucket").agg(
            F.count("*").alias("members"), F.min("doc_id").alias("other")
        )
        doc_scratch = scratch.sized_for(num_docs)
        band_scratch = scratch.sized_for(num_docs * len(band_keys))
        shared_buckets = band_scratch.store(bucket_sizes.filter("members > 1"))
        members = band_scratch.store(join_stored(bands, "bucket", shared_buckets))

        is_oversized = F.col("members") * BUCKETS_PER_BLOCK > self.block_members
        signatures = representatives.select("doc_id", "signature").join(
            broadcast_if_small(members.filter(~is_oversized)), "doc_id"
        )
        candidate_links = link_blocks(
            signatures.select(*_default_member_columns(F.col("bucket")), "signature"),
            self.screen,
        )

        # Score documents by total bucket size: the more band collisions a document has, the more typical it is.
        centrality = members.groupBy("doc_id").agg(F.sum("members").alias("company"))
        centre = F.max_by("doc_id", F.struct("company", "doc_id")).alias("centre")
        num_blocks = F.ceil(
            F.sum(_member_size()) / (SHINGLES_PER_SLOT * self.block_members)
        ).alias("blocks")

        def build_groups(links: DataFrame, kind: str) -> DataFrame:
            components = broadcast_if_small(connected_components(links, band_scratch))
            member_sizes = representatives.select("doc_id", "n_shingles").join(
                components, "doc_id"
            )
            # Only skewed groups are split, so any member of a candidate group can serve as its centre.
            scored = (
                member_sizes.join(centrality, "doc_id")
                if kind == "crowd"
                else member_sizes.withColumn("company", F.lit(0))
            )
            group_stats = doc_scratch.store(
                scored.groupBy("component_id").agg(num_blocks, centre)
            )
            group_id = F.xxhash64("component_id", F.lit(kind))
            return doc_scratch.store(
                join_stored(member_sizes, "component_id", group_stats).withColumn(
                    "group", group_id
                )
            )

        candidate_groups = build_groups(candidate_links, "neighbourhood")
        oversized_groups = candidate_groups.filter("blocks > 1").select(
            "doc_id", "component_id"
        )
        skewed_links = (
            members.filter(is_oversized)
            .select("doc_id", "other")
            .union(oversized_groups)
        )
        if not skewed_links.count():
            return candidate_groups.drop("component_id")
        return (
            candidate_groups.filter("blocks = 1")
            .unionByName(build_groups(skewed_links, "crowd"))
            .drop("component_id")
        )

    def _links_across_blocks(
        self,
        split_groups: DataFrame,
        shingle_sets: DataFrame,
        components: DataFrame,
        scratch: ScratchDirectory,
    ) -> DataFrame:
        """Find the links that were missed by splitting groups across blocks.

        Every missing link has an endpoint outside its group's largest cluster. Those members form the probe side
        (`leads`), unless the similarity bound rules them out.

        Only skewed groups are split, and they are disjoint, so each document belongs to exactly one group here.
        """
        member_scratch = scratch.sized_for(split_groups.count())
        labelled = split_groups.join(
            broadcast_if_small(components), "doc_id", "left"
        ).select(
            "doc_id",
            "n_shingles",
            "group",
            F.coalesce("component_id", "doc_id").alias("known"),
        )
        cluster_stats = labelled.groupBy("group", "known").agg(
            F.count("*").alias("size"), F.min("n_shingles").alias("least")
        )
        largest_cluster = F.max_by("known", F.struct("size", "known")).alias("largest")
        group_stats = member_scratch.store(
            cluster_stats.groupBy("group").agg(
                largest_cluster, F.min("least").alias("least")
            )
        )
        members = member_scratch.store(
            join_stored(labelled, "group", group_stats).withColumn(
                "leads", F.expr("known != largest")
            )
        )

        # A member shares at most `max_overlap` shingles with another cluster, and any match has at least `least` in total.
        numerator, denominator = self.threshold.as_integer_ratio()
        max_overlap = F.col("n_shingles") - F.coalesce("private", F.lit(0))
        min_union = F.col("n_shingles") + F.greatest(
            F.col("least") - max_overlap, F.lit(0)
        )
        can_link = max_overlap * denominator >= min_union * numerator
        # A link requires overlap * (numerator + denominator) >= numerator * (sum of both set sizes), and the overlap
        # is at most the mean of the two `max_overlap` values.
        surplus = max_overlap * (numerator + denominator) - 2 * numerator * F.col(
            "n_shingles"
        )
        member_counts = members.join(
            _count_exclusive_shingles(members, shingle_sets, scratch), "doc_id", "left"
        )
        candidates = member_scratch.store(
            member_counts.filter(~F.col("leads") | can_link).withColumn(
                "surplus", surplus
            )
        )

        candidate_sets = shingle_sets.join(
            broadcast_if_small(member_scratch.store(self.staircase(candidates))),
            "doc_id",
        )
        return link_blocks(in_tiles(candidate_sets), self.screen, self.threshold)

    def staircase(self, members: DataFrame) -> DataFrame:
        """Assign `members` (group, doc_id, n_shingles, known, leads, surplus) to a grid so candidate pairs share a tile.

        A pair is a candidate if one member is a probe (`leads`) and their surpluses sum to at least 0. Probes fill the
        grid's rows and all members its columns, both by descending surplus, so candidate pairs form a staircase in one
        corner. Each output record has a `line` (the row index if `leads`, otherwise the column index) and the number
        of `tiles` it spans along that line.
        """
        is_probe = F.col("leads")
        block_capacity = SHINGLES_PER_SLOT * self.block_members
        grid_entries = members.filter(is_probe).unionByName(
            members.withColumn("leads", F.lit(False))
        )
        row_size, column_size = (
            F.when(condition, _member_size()).otherwise(0)
            for condition in (is_probe, ~is_probe)
        )
        # In this sort order, a probe's candidates are exactly the non-probe entries that follow it.
        running_totals = with_running_aggregates(
            grid_entries.withColumn(
                "position",
                F.when(is_probe, -F.col("surplus")).otherwise(F.col("surplus")),
            ),
            ["group"],
            ["position", F.desc("leads"), "doc_id"],
            earlier=sum_before(row_size),
            passed=running_sum(column_size),
            partners=group_sum(column_size),
        )
        preceding_size = F.col("earlier")
        following_size = F.col("partners") - F.col("passed")
        line_index = F.floor(
            F.when(is_probe, preceding_size).otherwise(following_size) / block_capacity
        ).alias("line")
        num_tiles = F.ceil(
            F.when(is_probe, following_size).otherwise(preceding_size) / block_capacity
        ).alias("tiles")
        return running_totals.select(
            "group", "doc_id", "known", "leads", line_index, num_tiles
        ).filter("tiles > 0")


def in_tiles(grid_entries: DataFrame) -> DataFrame:
    """Replicate each row from `Linker.staircase` to all of its tiles, with the tile id in `block`."""
    replicated = grid_entries.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    tile_id = F.when(F.col("leads"), F.xxhash64("group", "line", "step")).otherwise(
        F.xxhash64("group", "step", "line")
    )
    return replicated.withColumn("block", tile_id).drop(
        "group", "line", "tiles", "step"
    )


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a fraction, so that pairs exactly at the threshold are not lost to rounding."""
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    return Fraction(threshold).limit_denominator(10_000)


def _default_member_columns(block: Column) -> list[Column]:
    """Return the initial columns for block members, where each is a probe in its own singleton cluster."""
    return [
        block.alias("block"),
        F.col("doc_id"),
        F.col("doc_id").alias("known"),
        F.lit(True).alias("leads"),
    ]


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Return one row per member and assigned `block`. A group that fits in one block is not split."""
    member_rounds = members.withColumn(
        "deal",
        F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(BLOCKING_ROUNDS)))),
    )
    num_subgroups = F.when(
        F.col("blocks") > 1, F.col("blocks") * SUBGROUPS_PER_BLOCK
    ).otherwise(1)
    return member_rounds.withColumn(
        "block",
        F.xxhash64(
            "group", "deal", F.pmod(F.xxhash64("doc_id", "deal"), num_subgroups)
        ),
    )


def _replicate_centres(
    split_groups: DataFrame, shingle_sets: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Replicate each centre's shingle set to every `block` of its group, using a join to spread the work across tasks."""
    centre_blocks = scratch.store(
        _assign_blocks(split_groups)
        .select(F.col("centre").alias("doc_id"), "block")
        .distinct()
    )
    centres = shingle_sets.join(
        broadcast_if_small(split_groups.filter("doc_id = centre")),
        "doc_id",
        "left_semi",
    )
    return join_dimensions(centre_blocks, "doc_id", centres, how="inner")


def _member_size() -> Column:
    """Return the block capacity that a member uses, in shingles."""
    return F.greatest(F.col("n_shingles"), F.lit(SHINGLES_PER_SLOT))


def _count_exclusive_shingles(
    members: DataFrame, shingle_sets: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return a lower bound on the number of each member's shingles that occur in no other cluster of its group.

    The count is exact for probes (`leads`). In the largest cluster, only shingles unique to one document are counted,
    which avoids joining the bulk of the group back to its shingles.
    """
    doc_shingles = shingle_sets.join(broadcast_if_small(members), "doc_id").withColumn(
        "shingle", F.explode("shingles")
    )
    doc_shingles = doc_shingles.select(
        "doc_id", "known", "leads", F.xxhash64("group", "shingle").alias("shingle")
    )
    sole_doc_id = F.when(F.count("*") == 1, F.min("doc_id")).alias("doc_id")
    in_one_cluster = ((F.min("known") == F.max("known")) & F.max("leads")).alias("own")
    exclusive = scratch.store(
        doc_shingles.groupBy("shingle")
        .agg(sole_doc_id, in_one_cluster)
        .filter("own or doc_id is not null")
    )
    shared_in_cluster = join_stored(
        doc_shingles.filter("leads"),
        "shingle",
        exclusive.filter("doc_id is null").select("shingle"),
    )
    occurrences = (
        exclusive.filter("doc_id is not null")
        .select("doc_id")
        .union(shared_in_cluster.select("doc_id"))
    )
    return occurrences.groupBy("doc_id").agg(F.count("*").alias("private"))
