"""Mix sources to target weights using balanced sampling.

If a source's target is 2.3 times its size, each document is included twice, and a third time with probability 0.3.
Independent sampling can miss the target badly when a few documents are very long. The cube method samples so that both
the word count and the document count match their expected values. It runs on bounded-size blocks regardless of source
size. The few documents left undecided in each block are regrouped into fewer blocks until each source has only one.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm import cube
from dunlin.llm.tables import (
    ScratchDirectory,
    broadcast_if_small,
    null_safe_key,
    select_id_and_text,
    deduplicate_by_id,
    store_narrow,
    wrap_in_struct,
)
from dunlin.operators.frames import union_all
from dunlin.operators.running import with_running_aggregates, row_number
from dunlin.operators.skew import join_dimensions

Weights = Mapping[str | None, float] | Sequence[float]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_DOCUMENTS = 4096


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Compute how many copies of each document in `docs` (doc_id, text, source) to include in the mix.

    The budget, `budget_share` times the total word count, is split across sources in proportion to their weights. Each
    target is capped at `max_repeats` times the source's size, and the excess is redistributed by weight. `weights` is
    either a mapping from source to weight (0 if unlisted) or a sequence cycled over the sources in code point order,
    nulls last.

    Returns doc_id, source, `size` in words, `source_size`, the source's `target`, `copies` and `taken` (words sampled).
    Each document keeps its exact probability of an extra copy, except for eight per source, which are rounded to meet
    the target. The result depends only on the rows and the seed; ties in size are broken by doc_id.

    A null text has size 0, and null is treated as a separate source. Null and duplicate ids are handled by
    `deduplicate_by_id`. Other columns are ignored, and empty input returns no rows.
    """
    if block_documents < 2 * cube.APPROACH_UNITS:
        raise ValueError(f"a block needs at least {2 * cube.APPROACH_UNITS} documents")
    unique_docs = deduplicate_by_id(
        select_id_and_text(docs, F.col("source").cast("string"))
    )
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("long")
    with ScratchDirectory(docs.sparkSession) as scratch:
        doc_sizes = scratch.store(
            unique_docs.select(
                "doc_id",
                "source",
                null_safe_key("source").alias("key"),
                word_count.alias("size"),
            )
        )
        num_docs = doc_sizes.count()
        narrow_scratch = scratch.sized_for(num_docs)
        sources = doc_sizes.groupBy("key").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("documents")
        )
        targets = _compute_source_targets(
            narrow_scratch.store(_with_weights(sources, weights)),
            budget_share,
            max_repeats,
        )
        sampling_plan = targets.withColumns(
            {
                "rate": F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
                "blocks": F.ceil(F.col("documents") / block_documents),
            }
        ).drop("weight", "documents")
        units = join_dimensions(doc_sizes, "key", sampling_plan).withColumn(
            "chance", F.col("rate") - F.floor("rate")
        )
        max_blocks = sampling_plan.agg(F.max("blocks")).first()[0] or 1
        sampled = _draw_balanced_sample(
            units, max_blocks, block_documents, seed, narrow_scratch
        )
        copies = F.floor("rate") + F.col("chance").cast("long")
        sampled_words = (copies * F.col("size")).alias("taken")
        mix = sampled.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            copies.alias("copies"),
            sampled_words,
        )
        return store_narrow(mix, num_docs)


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by its copy count from `mix_sources`. Copies keep their doc_id and are shuffled."""
    copy_counts = broadcast_if_small(mix.where("copies > 0").select("doc_id", "copies"))
    selected_docs = wrap_in_struct(deduplicate_by_id(docs)).join(copy_counts, "doc_id")
    copies = selected_docs.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    shuffle_key = F.xxhash64("doc_id", "copy")
    return (
        copies.repartition(shuffle_key)
        .sortWithinPartitions(shuffle_key)
        .select("row.*")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        weight_by_key = F.map_from_arrays(
            F.array(*(null_safe_key(F.lit(source)) for source in weights)),
            F.lit(values),
        )
        return sources.withColumn(
            "weight", F.coalesce(weight_by_key[F.col("key")], F.lit(0.0))
        )
    ranked = with_running_aggregates(sources, [], ["key"], place=row_number())
    return ranked.withColumn(
        "weight", F.lit(values)[((F.col("place") - 1) % len(values)).cast("int")]
    ).drop("place")


def _compute_source_targets(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit of weight until uncapped sources use the remainder."""
    cap = (max_repeats * F.col("source_size")).cast("double")
    words_per_weight = 0.0
    prev_num_uncapped = None
    while True:
        is_capped = cap <= words_per_weight * F.col("weight")
        remaining_budget, uncapped_weight, num_uncapped = sources.agg(
            budget_share * F.sum("source_size")
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(~is_capped),
        ).first()
        if not uncapped_weight or num_uncapped == prev_num_uncapped:
            return sources.withColumn(
                "target", F.least(cap, words_per_weight * F.col("weight"))
            )
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_num_uncapped = num_uncapped


def _draw_balanced_sample(
    units: DataFrame,
    max_blocks: int,
    block_documents: int,
    seed: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Round every inclusion probability (`chance`) to 0 or 1 using the cube method."""

    def sample_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "doc_id"], ascending=[False, True])
        sizes = block["size"].to_numpy(float)
        num_blocks = int(block["blocks"].iat[0])
        rng = np.random.default_rng(
            [seed, num_blocks, int(block["doc_id"].min()) % 2**64]
        )
        probabilities = cube.run_flight_phase(block["chance"].to_numpy(), sizes, rng)
        if num_blocks == 1:
            probabilities = cube.run_landing_phase(
                cube.run_approach_phase(probabilities, sizes, rng), sizes
            )
        return block.assign(chance=probabilities, blocks=next_block_count(num_blocks))

    def next_block_count(num_blocks: int) -> int:
        return math.ceil(num_blocks * cube.APPROACH_UNITS / block_documents)

    decided = []
    is_decided = F.col("chance").isin(0.0, 1.0)
    while True:
        block_id = F.pmod(F.xxhash64("doc_id", F.lit(seed)), "blocks").alias("block")
        balanced = units.groupBy("key", block_id).applyInPandas(
            sample_block, units.schema
        )
        if max_blocks == 1:
            return union_all([*decided, balanced])
        balanced = scratch.store(balanced)
        decided.append(balanced.where(is_decided))
        units = balanced.where(~is_decided)
        max_blocks = next_block_count(max_blocks)
