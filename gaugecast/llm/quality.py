"""Document quality filters with adaptive limits per language and source.

Two base rules reject documents that are too short or mostly repetitive. The other signals have no fixed threshold: a
document fails if it is an interquartile range (IQR) outlier for its language and source. Quartiles are estimated from
log-bucketed quantile sketches (Masson et al., 2019). These merge losslessly by addition, in any order, so sketches
from multiple runs can be unioned before computing the limits.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.llm.frames import wrap_rows_in_struct, skew_aware_join
from gaugecast.llm.words import (
    TokenizedTexts,
    factorize,
    slice_by_bytes,
    sum_segments,
    split_words,
)
from gaugecast.relational import aggregate, derive_columns, project
from gaugecast.sources.scratch import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
# Adjacent buckets differ by this factor, which bounds the relative quantile error at 1%.
BUCKET_RATIO = 1.02


@dataclass(frozen=True)
class QualitySignal:
    """A non-negative SQL expression over the count columns. ``min_spread`` is the floor applied to its IQR."""

    name: str
    expression: str
    min_spread: float
    two_sided: bool = False


SIGNALS = (
    QualitySignal(
        "word_length", "try_divide(word_chars, n_words)", 0.4, two_sided=True
    ),
    QualitySignal("symbols", "try_divide(n_symbols, n_words)", 0.03),
    # Smooth the denominator by five lines, since one duplicate in a short text is weak evidence.
    QualitySignal("duplicate_lines", "n_dup_lines / (n_lines + 5)", 0.1),
    QualitySignal("repeated_words", "try_divide(n_repeat_words, n_words)", 0.1),
)


def evaluate_quality(
    docs: DataFrame, signals: Sequence[QualitySignal] = SIGNALS, **limit_settings: float
) -> DataFrame:
    """Evaluate every row against limits computed from the input itself, reading each ``text`` once.

    Returns ``doc_id``, the counts, ``base_failed``, ``kept`` and the names of the ``failed_signals``. Null or empty
    text has zero counts and fails the base rules. A null ``lang`` or ``source`` is a regular grouping value, duplicate
    rows are counted and evaluated individually, and limits are inclusive.
    """
    stats_df = materialize(
        compute_text_stats(docs).withColumn("row", F.struct("row.doc_id"))
    )
    evaluated_df = _apply_limits(
        stats_df,
        compute_adaptive_limits(
            build_signal_sketches(stats_df, signals), signals, **limit_settings
        ),
        signals,
    )
    return evaluated_df.select(
        "row.doc_id", *COUNT_COLUMNS[:-1], "base_failed", "kept", "failed_signals"
    )


def filter_by_quality(
    docs: DataFrame, limits_df: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Return passing documents unchanged. Only the base rules apply to a language and source without limits."""
    return (
        _apply_limits(compute_text_stats(docs), limits_df, signals)
        .filter("kept")
        .select("row.*")
    )


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return each ``row`` with its ``stratum`` (language and source), counts over its full text, and ``base_failed``."""
    count_udf = F.arrow_udf(
        _count_batch, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    counts_df = wrap_rows_in_struct(
        docs,
        F.struct("lang", "source").alias("stratum"),
        count_udf("text").alias("counts"),
    )
    return derive_columns(
        counts_df.select("row", "stratum", "counts.*"), base_failed=BASE_FAILED
    )


def build_signal_sketches(
    stats_df: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Build sketches of documents passing the base rules: a count ``n`` per ``stratum``, ``signal`` and bucket ``value``."""
    stack_args = ", ".join(
        f"'{signal.name}', double({signal.expression})" for signal in signals
    )
    unpivoted_df = stats_df.filter("NOT base_failed").selectExpr(
        "stratum", f"stack({len(signals)}, {stack_args}) AS (signal, x)"
    )
    bucket_expr = (
        f"IF(x > 0, pow({BUCKET_RATIO}D, round(log({BUCKET_RATIO}D, x))), 0) AS value"
    )
    return aggregate(unpivoted_df, ["stratum", "signal", bucket_expr], n="count(*)")


def compute_adaptive_limits(
    sketches_df: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    fence: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Compute each stratum's limits, set ``fence`` times the IQR beyond the quartiles.

    Strata with fewer than ``min_documents`` fall back to language-level limits, then to global limits.
    """
    sketches_df = materialize(sketches_df)
    stratum_df, language_df, global_df = (
        _compute_iqr_fences(derive_columns(sketches_df, scope=scope), signals, fence)
        for scope in ("stratum", "struct(stratum.lang)", "true")
    )
    stratum_df = project(
        stratum_df,
        "n_documents",
        "limits",
        stratum="scope",
        language="struct(scope.lang)",
    )
    language_df = project(
        language_df.filter(f"n_documents >= {min_documents}"),
        language="scope",
        shared="limits",
    )
    preferred_limits = F.expr(f"IF(n_documents >= {min_documents}, limits, shared)")
    resolved_limits = F.coalesce(preferred_limits, global_df.select("limits").scalar())
    return materialize(
        stratum_df.join(language_df, "language", "left").select(
            "stratum", "n_documents", resolved_limits.alias("limits")
        )
    )


def _compute_iqr_fences(
    sketches_df: DataFrame, signals: Sequence[QualitySignal], fence: float
) -> DataFrame:
    def build_limits_expr(signal: QualitySignal) -> str:
        margin = f"{fence} * greatest(q3 - q1, {signal.min_spread})"
        low = f"q1 - {margin}" if signal.two_sided else "0D"
        return f"max(struct({low} AS low, q3 + {margin} AS high)) FILTER (WHERE signal = '{signal.name}')"

    cdf_df = derive_columns(
        aggregate(sketches_df, ["scope", "signal", "value"], n="sum(n)"),
        share="sum(n) OVER (PARTITION BY scope, signal ORDER BY value) / sum(n) OVER (PARTITION BY scope, signal)",
    )
    quartiles_df = aggregate(
        cdf_df,
        ["scope", "signal"],
        n="sum(n)",
        q1="min(value) FILTER (WHERE share >= 0.25)",
        q3="min(value) FILTER (WHERE share >= 0.75)",
    )
    fields = ", ".join(
        f"{build_limits_expr(signal)} AS {signal.name}" for signal in signals
    )
    return aggregate(
        quartiles_df, ["scope"], n_documents="max(n)", limits=f"struct({fields})"
    )


def _apply_limits(
    stats_df: DataFrame, limits_df: DataFrame, signals: Sequence[QualitySignal]
) -> DataFrame:
    failure_exprs = ", ".join(
        f"IF(NOT base_failed AND {signal.expression} NOT BETWEEN limits.{signal.name}.low AND "
        f"limits.{signal.name}.high, '{signal.name}', NULL)"
        for signal in signals
    )
    joined_df = skew_aware_join(stats_df, limits_df, "stratum", "n_documents")
    evaluated_df = derive_columns(
        joined_df, failed_signals=f"array_compact(array({failure_exprs}))"
    )
    return derive_columns(
        evaluated_df, kept="NOT base_failed AND size(failed_signals) = 0"
    )


def _count_batch(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_count_slice(texts[row_slice]) for row_slice in slice_by_bytes(texts, 1 << 20)]
    )


def _count_slice(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    word_chars = sum_segments(
        pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.per_text
    )
    contents = texts.fill_null("").cast(pa.binary()).to_pylist()
    n_symbols, n_dup_lines, n_lines = np.array(
        [_count_symbols_and_lines(content) for content in contents]
    ).T
    counts = [
        words.per_text,
        word_chars,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
        n_lines,
    ]
    return pa.StructArray.from_arrays(counts, COUNT_COLUMNS)


def _count_symbols_and_lines(content: bytes) -> tuple[int, int, int]:
    lines = [line for line in content.split(b"\n") if line.strip()]
    return (
        len(content) - len(content.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        len(lines),
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that belong to an n-gram repeated within that text."""
    doc_indices = words.owners
    starts = np.flatnonzero(
        doc_indices[: 1 - REPEAT_WINDOW] == doc_indices[REPEAT_WINDOW - 1 :]
    )
    ngram_ids = doc_indices[starts]
    for offset in range(REPEAT_WINDOW):
        _, ngram_ids = factorize(
            ngram_ids * len(words.vocabulary) + words.ids[starts + offset]
        )
    is_repeated = np.zeros(len(doc_indices), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return sum_segments(is_repeated, words.per_text)
