"""Language identification: pick the character model with the lowest cross-entropy, and reject poorly fitting texts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import inf

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.llm.frames import wrap_rows_in_struct
from gaugecast.llm.kneser_ney import (
    ORDER,
    CharacterModel,
    estimate_models,
    count_ngrams,
    compute_code_lengths,
)
from gaugecast.llm.words import lengths_to_offsets
from gaugecast.relational import aggregate, derive_columns, project
from gaugecast.sources.scratch import Materializer, temp_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

# Cross-entropy in excess of the language's baseline, scaled down for texts shorter than about 100 symbols.
_NOISE_SCALE = "sqrt(1 + 100 / n_symbols)"
_EXCESS_ENTROPY = f"(cross_entropy - usual_bits) / {_NOISE_SCALE}"


@dataclass(frozen=True)
class LanguageProfile:
    """A language's model, baseline bits per symbol on held-out texts, and excess-entropy rejection threshold."""

    name: str
    model: CharacterModel
    usual_bits: float = 0.0
    max_excess: float = inf


def train_language_models(
    labelled: DataFrame,
    false_rejection_rate: float = 0.001,
    min_excess: float = 1.0,
    max_grams: int = 2_000_000,
) -> list[LanguageProfile]:
    """Train one model per ``lang`` on the ``text`` of all its rows.

    A calibration model is also trained with 10% of the texts held out. The rejection threshold is the excess entropy
    exceeded by a fraction ``false_rejection_rate`` of the held-out texts, with a floor of ``min_excess`` bits per
    symbol. A language too small for a holdout split rejects nothing. The models keep at most ``max_grams`` n-grams in
    total.

    Rows with no label or no letters are ignored, duplicate rows count each time, and empty input returns no languages.
    """
    labels = labelled.select("lang").dropna().distinct().limit(MAX_LANGUAGES + 1)
    names = sorted(row.lang for row in labels.collect())
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not names:
        return []
    examples = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(
        (F.array_position(F.lit(names), F.col("lang")) - 1)
        .cast("int")
        .alias("language"),
        F.expr("pmod(xxhash64(text), 10) = 0 AS spared"),
        "text",
    )
    with temp_tables(labelled) as store:
        counts = examples.mapInArrow(
            _count_partition_ngrams, "language int, spared boolean, gram long, n long"
        )
        # A calibration model's id is the bitwise complement of its language index.
        counts = derive_columns(
            counts,
            model="explode(IF(spared, array(language), array(language, ~language)))",
        )
        counts = store(aggregate(counts, ["model", "gram"], n="sum(n)"))
        models = estimate_models(counts, max_grams // (ORDER * len(names)), store)
        calibration_models = {
            ~model_id: model for model_id, model in models.items() if model_id < 0
        }
        thresholds = (
            _calibrate_thresholds(
                examples.filter("spared"),
                calibration_models,
                false_rejection_rate,
                min_excess,
                store,
            )
            if calibration_models
            else {}
        )
    return [
        LanguageProfile(name, models[i], *thresholds.get(i, ()))
        for i, name in enumerate(names)
        if i in models
    ]


def identify_languages(
    docs: DataFrame, languages: Sequence[LanguageProfile]
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` for each input row.

    The prediction depends only on the full ``text``, and ties go to the first language. ``cross_entropy`` is the best
    model's bits per symbol. ``score`` is its posterior probability against the other languages and an unknown language
    whose fit equals the rejection threshold. A rejected text still reports its closest language, scoring below 0.5.

    A text that is null or has no letters is labelled ``und`` with score 0 and rejected. If ``languages`` is empty, all
    other texts are also ``und`` but not rejected. ``doc_id`` is passed through, so it may be null or duplicated.
    """
    predictions = _classify_texts(docs.select("doc_id", "text"), languages)
    return predictions.select(
        "doc_id", "lang_pred", "score", "cross_entropy", "rejected"
    )


def filter_known_languages(
    docs: DataFrame, languages: Sequence[LanguageProfile]
) -> DataFrame:
    """Return the documents that ``identify_languages`` does not reject, unchanged."""
    return (
        _classify_texts(wrap_rows_in_struct(docs, "text"), languages)
        .filter("NOT rejected")
        .select("row.*")
    )


def _classify_texts(
    texts: DataFrame, languages: Sequence[LanguageProfile]
) -> DataFrame:
    def get_best_profile_field(field: str, data_type: str) -> Column:
        return F.get(
            F.lit([getattr(language, field) for language in languages]).cast(
                f"array<{data_type}>"
            ),
            "winner",
        )

    scored = _score_texts(texts, [language.model for language in languages])
    scored = derive_columns(
        scored,
        winner="IF(lettered, int(array_position(bits, array_min(bits))) - 1, NULL)",
    )
    scored = scored.withColumns(
        {
            "lang_pred": F.coalesce(
                get_best_profile_field("name", "string"), F.lit(UNDETERMINED)
            ),
            "usual_bits": get_best_profile_field("usual_bits", "double"),
            "max_excess": get_best_profile_field("max_excess", "double"),
            "cross_entropy": F.expr("bits[winner] / n_symbols"),
        }
    )
    candidate_bits = (
        f"array_append(bits, n_symbols * (usual_bits + max_excess * {_NOISE_SCALE}))"
    )
    return derive_columns(
        scored,
        score=f"IF(winner IS NULL, 0D, 1 / aggregate({candidate_bits}, 0D, (odds, b) -> odds + pow(2, bits[winner] - b)))",
        rejected=f"coalesce({_EXCESS_ENTROPY} > max_excess, NOT lettered)",
    )


def _score_texts(texts: DataFrame, models: Sequence[CharacterModel]) -> DataFrame:
    @F.arrow_udf("bits array<double>, n_symbols long, lettered boolean")
    def score_batch(batch: pa.Array) -> pa.Array:
        bits, n_symbols = compute_code_lengths(batch, models)
        bits_per_text = pa.ListArray.from_arrays(
            lengths_to_offsets([len(models)] * len(batch)), bits.ravel()
        )
        has_letters = pc.match_substring_regex(batch, r"\pL").fill_null(False)
        columns = [bits_per_text, pa.array(n_symbols, mask=n_symbols == 0), has_letters]
        return pa.StructArray.from_arrays(columns, ["bits", "n_symbols", "lettered"])

    return (
        texts.withColumn("text", score_batch("text")).select("*", "text.*").drop("text")
    )


def _calibrate_thresholds(
    holdout: DataFrame,
    models: dict[int, CharacterModel],
    false_rejection_rate: float,
    min_excess: float,
    store: Materializer,
) -> dict[int, tuple[float, float]]:
    """Return each language's baseline bits and rejection threshold. Rounding keeps exact-percentile state small."""
    model_idx = F.array_position(F.lit(list(models)), F.col("language")).cast("int") - 1
    scored = _score_texts(holdout, list(models.values())).withColumn(
        "own_bits", F.get("bits", model_idx)
    )
    # Filtering before the write would score every text twice, using two Python workers per task.
    scored = store(
        project(scored, "language", "n_symbols", cross_entropy="own_bits / n_symbols")
    ).dropna()
    baselines = aggregate(
        scored, ["language"], usual_bits="median(round(cross_entropy, 3))"
    )
    thresholds = aggregate(
        scored.join(F.broadcast(baselines), "language"),
        ["language", "usual_bits"],
        max_excess=f"greatest(percentile(round({_EXCESS_ENTROPY}, 3), {1 - false_rejection_rate}), {min_excess}D)",
    )
    return {
        row.language: (row.usual_bits, row.max_excess) for row in thresholds.collect()
    }


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in (
            pa.table(batch).group_by(["language", "spared"]).aggregate([]).to_pylist()
        ):
            language = pa.scalar(group["language"], pa.int32())
            is_holdout = pa.scalar(group["spared"])
            group_mask = pc.and_(
                pc.equal(batch["language"], language),
                pc.equal(batch["spared"], is_holdout),
            )
            for ngrams, counts in count_ngrams(batch["text"].filter(group_mask)):
                labels = {
                    "language": pa.repeat(language, len(ngrams)),
                    "spared": pa.repeat(is_holdout, len(ngrams)),
                }
                yield pa.record_batch({**labels, "gram": ngrams, "n": counts})
