"""Detect and redact secrets using only built-in Spark functions, without a shuffle.

Three base patterns match known secret formats. Other long tokens go through randomness tests, with the false discovery
rate controlled per document. Offsets are in code points, and end offsets are exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.llm.frames import wrap_rows_in_struct, chunk_text, bind_once
from gaugecast.llm.randomness import apply_benjamini_hochberg, natural_text_p_value

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = "[0-9a-f]{24,}"
LONG_TOKEN_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}"

_CHUNK_LENGTH = 1024


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return each input row's ``doc_id`` and the ``spans`` that ``find_secret_spans`` detects in its full ``text``.

    Null or empty text has no spans. ``doc_id`` is passed through, so it may be null or duplicated.
    """
    return docs.select(
        "doc_id", find_secret_spans(F.col("text"), false_discovery_rate).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.01, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, in ``text`` with a single ``placeholder``.

    If present, ``n_chars`` is recomputed for redacted rows. All other values, including null text, are unchanged.
    """
    scanned_df = wrap_rows_in_struct(
        docs,
        "text",
        find_secret_spans(F.col("text"), false_discovery_rate).alias("spans"),
    )
    redacted = F.when(
        F.size("spans") > 0, _redact_spans(F.col("text"), F.col("spans"), placeholder)
    )
    updates = {"text": F.col("redacted"), "n_chars": F.length("redacted")}

    def build_output_column(name: str) -> Column:
        return (
            F.coalesce(updates[name], F.col("row")[name])
            if name in updates
            else F.col("row")[name]
        ).alias(name)

    return scanned_df.select("row", redacted.alias("redacted")).select(
        *map(build_output_column, docs.columns)
    )


def find_secret_spans(text: Column, false_discovery_rate: float = 0.01) -> Column:
    """Return an array of ``(kind, start, end)`` spans, sorted by start offset and then by order in ``KINDS``.

    Spans of the same kind never overlap; spans of different kinds may. Assignment spans include the key name.
    """

    def meets_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.found, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def score_match(match: Column) -> Column:
        p_value = bind_once(F.rtrim(match.found, F.lit("=")), natural_text_p_value)
        # Longer tokens are more likely to be keys, so they get a larger share of the false discovery budget.
        return match.withField("p", p_value).withField(
            "weight", F.log(match.end - match.start)
        )

    def to_ranked_spans(rank: int, matches: Column) -> Column:
        return F.transform(
            matches, lambda m: _named_struct(start=m.start, rank=F.lit(rank), end=m.end)
        )

    text = F.coalesce(text, F.lit(""))
    matches_by_kind = (
        F.filter(_find_matches(text, ASSIGNMENT_PATTERN), meets_min_length),
        _find_matches(text, ACCESS_KEY_PATTERN),
        _find_matches(text, HEX_STRING_PATTERN),
        apply_benjamini_hochberg(
            F.transform(_find_matches(text, LONG_TOKEN_PATTERN), score_match),
            false_discovery_rate,
        ),
    )
    sorted_spans = F.sort_array(
        F.concat(
            *(
                to_ranked_spans(rank, matches)
                for rank, matches in enumerate(matches_by_kind)
            )
        )
    )
    return F.transform(
        sorted_spans,
        lambda s: _named_struct(
            kind=F.lit(list(KINDS))[s.rank], start=s.start, end=s.end
        ),
    )


def _named_struct(**fields: Column) -> Column:
    return F.named_struct(
        *(arg for name, value in fields.items() for arg in (F.lit(name), value))
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``(found, start, end)``, summing gap and match lengths for offsets."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            lambda a, b: a + b,
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: _named_struct(
                found=match, start=end - F.length(match), end=end
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive scan of a non-empty array by stride doubling, avoiding the quadratic cost of repeated appends."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            totals,
            lambda x, i: F.when(
                i >= stride, combine(F.get(totals, i - stride), x)
            ).otherwise(x),
        )

    return bind_once(
        values,
        lambda v: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(v)).cast("int")), v, scan_step
        ),
    )


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Join the text segments not covered by any span, using ``placeholder`` as the separator."""
    starts = F.array_prepend(_prefix_scan(spans.end, F.greatest), 0)
    gaps = F.zip_with(
        starts,
        F.array_append(spans.start, F.length(text)),
        lambda a, b: _named_struct(start=a, length=b - a),
    )

    def extract_segment(chunks: Column, gap: Column) -> Column:
        gap_chunks = F.slice(
            chunks,
            F.floor(gap.start / _CHUNK_LENGTH) + 1,
            F.floor(gap.length / _CHUNK_LENGTH) + 2,
        )
        return F.substring(
            F.array_join(gap_chunks, ""), gap.start % _CHUNK_LENGTH + 1, gap.length
        )

    valid_gaps = F.filter(gaps, lambda gap: gap.length >= 0)
    segments = bind_once(
        chunk_text(text, _CHUNK_LENGTH),
        lambda chunks: F.transform(valid_gaps, lambda g: extract_segment(chunks, g)),
    )
    return F.array_join(segments, placeholder)
