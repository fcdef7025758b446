"""Mix sources to target weights by hash-based sampling, using only built-in Spark functions and no document sort.

Each document gets a deterministic hash. A source is repeated in full as many times as its target allows, then sampled
up to the hash threshold that meets the target. The threshold is found by histogram refinement: word counts are summed
per hash bucket, and only the boundary bucket is subdivided. Hashes do not depend on the budget, so samples are nested:
the mix for a larger budget is a superset of the mix for a smaller one.

A document's size is its word count, or 0 for a null text. A null ``source`` is treated as a separate source. The hash
is computed from ``doc_id`` and ``text``, both nullable, so duplicate rows are sampled or dropped together.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.llm.frames import wrap_rows_in_struct, skew_aware_join
from gaugecast.llm.words import WHITE_SPACE
from gaugecast.relational import aggregate, derive_columns, project
from gaugecast.sources.scratch import Materializer, temp_tables, materialize

HASH_BITS = 60

_COPIES_EXPR = "passes + int(draw < threshold)"


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: ``budget`` is the target size relative to the corpus, and ``max_repeats`` caps passes per source.

    Each histogram splits a hash range into ``2 ** bucket_bits`` buckets. This setting does not change the result.
    """

    budget: float = 1.5
    max_repeats: int = 2
    seed: int = 0
    bucket_bits: int = 8


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, ordering sources by code point, nulls last."""
    sources = derive_columns(
        docs.select("source").distinct(),
        rank="row_number() OVER (ORDER BY source NULLS LAST) - 1",
    )
    return sources.select(
        "source", F.lit(list(cycle))[F.col("rank") % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each input row's ``doc_id``, ``size``, ``source_size``, source ``target``, ``taken`` and ``copies``.

    ``weights`` has ``source`` and ``weight`` columns; missing sources get zero weight. Any quota that a source cannot
    fill within ``max_repeats`` is redistributed to the others by weight. Documents are never split, so a source misses
    its target by at most half the size of the document at its threshold. Empty input returns no rows.
    """
    sizes = materialize(docs.select("doc_id", _word_count(), *_sampling_keys(config)))
    planned = derive_columns(
        skew_aware_join(
            sizes,
            _compute_sampling_thresholds(sizes, weights, config),
            "origin",
            "n_documents",
        ),
        copies=_COPIES_EXPR,
    )
    return planned.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mixed corpus, with as many unchanged copies of each document as ``plan_mix`` assigns."""
    with temp_tables(docs) as store:
        thresholds = _compute_sampling_thresholds(
            store(docs.select(_word_count(), *_sampling_keys(config))), weights, config
        )
    planned = skew_aware_join(
        wrap_rows_in_struct(docs, *_sampling_keys(config)),
        thresholds,
        "origin",
        "n_documents",
    )
    return project(
        planned, "row", copy=f"explode(array_repeat(0, int({_COPIES_EXPR})))"
    ).select("row.*")


def _word_count() -> Column:
    """Count words by replacing each with one character. ``regexp_count`` would hold all of a text's words in memory."""
    word_markers = F.regexp_replace(
        F.ltrim("text", F.lit(WHITE_SPACE)), r"\S++\s*+", "|"
    )
    return F.coalesce(F.octet_length(word_markers), F.lit(0)).cast("long").alias("size")


def _sampling_keys(config: MixConfig) -> tuple[Column, Column]:
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), 64 - HASH_BITS
    )
    return F.struct("source").alias("origin"), sample_hash.alias("draw")


def _compute_sampling_thresholds(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's full ``passes`` and the hash ``threshold`` below which documents get an extra copy."""
    with temp_tables(sizes) as store:
        sources = _allocate_source_targets(sizes, weights, config, store)
        sources = derive_columns(
            sources, passes="coalesce(floor(try_divide(target, source_size)), 0)"
        )
        # The threshold is in the hash range [low, high], which contains `held` words, of which `wanted` are needed.
        sources = derive_columns(sources, low="0L", high=f"{(1 << HASH_BITS) - 1}L")
        sources = store(
            derive_columns(
                sources, held="source_size", wanted="target - passes * source_size"
            )
        )
        candidates, shift = sizes.filter("size > 0"), HASH_BITS
        while not (unresolved := sources.filter("wanted > 0 AND low < high")).isEmpty():
            candidates = skew_aware_join(
                candidates.select("origin", "draw", "size"),
                unresolved,
                "origin",
                "n_documents",
            )
            candidates = candidates.filter("draw BETWEEN low AND high")
            shift = max(shift - config.bucket_bits, 0)
            narrowed = sources.join(
                _find_boundary_buckets(candidates, shift), "origin", "left"
            )
            range_exprs = {
                name: f"coalesce(bucket.{name}, {name})"
                for name in ("low", "high", "held", "wanted")
            }
            sources = store(derive_columns(narrowed, **range_exprs).drop("bucket"))
        output_cols = ("origin", "n_documents", "source_size", "target", "passes")
        return materialize(
            project(
                sources, *output_cols, threshold="IF(2 * wanted > held, high + 1, low)"
            )
        )


def _find_boundary_buckets(candidates: DataFrame, shift: int) -> DataFrame:
    """Find each source's last histogram bucket that starts before the cumulative word count reaches ``wanted``."""
    histogram = aggregate(
        candidates,
        ["origin", "wanted", f"shiftright(draw, {shift}) AS number"],
        low="min(draw)",
        high="max(draw)",
        held="sum(size)",
    )
    histogram = derive_columns(
        histogram,
        wanted="wanted - (sum(held) OVER (PARTITION BY origin ORDER BY number) - held)",
    )
    return aggregate(
        histogram.filter("wanted > 0"),
        ["origin"],
        bucket="max(struct(low, high, held, wanted))",
    )


def _allocate_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig, store: Materializer
) -> DataFrame:
    """Allocate by water-filling: raise words per unit weight until sources below their cap use the remaining budget."""
    sources = aggregate(
        sizes, ["origin"], n_documents="count(*)", source_size="sum(size)"
    )
    weights = aggregate(
        weights, ["struct(source) AS origin"], weight="double(sum(weight))"
    )
    sources = sources.join(weights, "origin", "left")
    sources = store(
        derive_columns(
            sources,
            weight="greatest(weight, 0D)",
            most=f"{config.max_repeats} * source_size",
        )
    )
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= F.col("most")
        remaining_budget = config.budget * F.sum("source_size") - F.sum(
            F.when(is_capped, F.col("most")).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(F.col("weight") * level, F.col("most"))
            )
        level = next_level
