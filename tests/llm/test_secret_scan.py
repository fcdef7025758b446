"""Test secret detection against a Python regex reference. All keys and passwords here are fake test data."""

import base64
import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from gaugecast.llm.queries import document_secrets, read_documents
from gaugecast.llm.randomness import (
    ENCODINGS,
    compute_randomness_scores,
    apply_benjamini_hochberg,
    infer_encoding,
    normal_cdf,
)
from gaugecast.llm.secret_scan import KINDS, redact_secrets, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_documents,
    generate_text,
    with_clashing_columns,
)

BASE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    "token",
    "API_KEY",
    "paſſword",
    *"=: \"'\n😀é",
    "AKIA",
    "MADEUP00",
    "0123456789ab",
    "x",
    "dGhpcyBpcw+9",
]
BENIGN_TEXT = (
    "internationalization Donaudampfschifffahrtsgesellschaft getElementsByTagName AbstractSingletonProxyFactoryBean "
    "MAXIMUM_CONNECTION_RETRIES /usr/local/lib/python3/site state-of-the-art-method 0000000000000000000001 "
    "abcdefghijklmnopqrstuvwxyz0123456789 ELECTROENCEPHALOGRAPHY 20260901060000123456 test_reads_the_2nd_file "
    f"convertUtf8ToUtf16String {string.ascii_uppercase}{string.ascii_lowercase}{string.digits}+/"
)


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def edge_case_texts() -> list[str | None]:
    fuzzed_texts = [
        "".join(random.Random(n).choices(FRAGMENTS, k=60)) for n in range(150)
    ]
    secret_heavy_text = "é😀 ".join(
        f"secret: made-up-{n} {generate_text(n, 30)}" for n in range(5000)
    )
    return [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        secret_heavy_text,
        "token=token: abcdefg",
        "token=12345",
        "a" * 23,
        "a" * 24,
        "AKIA" * 5,
    ]


def random_tokens(alphabet: str, length: int, count: int) -> list[str]:
    return [
        "".join(random.Random(f"{alphabet}{n}").choices(alphabet, k=length))
        for n in range(count)
    ]


def test_base_rule_spans_match_regex_reference(spark):
    rows = [*enumerate(edge_case_texts()), *[(None, "passwd = 'made-up'")] * 2]
    result = scan_secrets(with_clashing_columns(make_documents(spark, rows))).collect()
    base_spans = (
        (row.doc_id, [tuple(span) for span in row.spans if span.kind != "random"])
        for row in result
    )
    assert sorted_rows(base_spans) == sorted_rows(
        (n, reference_spans(text)) for n, text in rows
    )
    assert all(
        row.spans == sorted(row.spans, key=lambda s: (s.start, KINDS.index(s.kind)))
        for row in result
    )


def test_randomness_checks_detect_keys_and_ignore_benign_tokens(spark):
    keys = [
        key
        for encoding in ENCODINGS
        for key in random_tokens(encoding.alphabet, 48, 30)
    ]
    keys += [
        base64.b64encode(random.Random(n).randbytes(32)).decode() for n in range(30)
    ]
    rows = [(n, f"é {key}, {generate_text(n, 20)}") for n, key in enumerate(keys)]
    rows += [
        (-n, word) for n, word in enumerate([BENIGN_TEXT, *BENIGN_TEXT.split()], 1)
    ]
    spans = scan_secrets(make_documents(spark, rows)).selectExpr(
        "doc_id", "inline(spans)"
    )
    detections = spans.where("kind = 'random'").collect()
    assert all(
        row.doc_id >= 0 and (row.start, row.end) == (2, 2 + len(keys[row.doc_id]))
        for row in detections
    )
    assert len(detections) >= 0.95 * len(keys)


def test_very_long_token_is_scored_in_full(spark):
    blob = base64.b64encode(random.Random(0).randbytes(600_000)).decode()
    spans_by_doc_id = dict(
        scan_secrets(
            make_documents(spark, [(1, blob), (2, blob + "Z" * 50_000)])
        ).collect()
    )
    assert (list(map(tuple, spans_by_doc_id[1])), spans_by_doc_id[2]) == (
        [("random", 0, 800_000)],
        [],
    )


def test_random_token_scores_are_approximately_standard_normal(spark):
    rows = [
        (e.name, token)
        for e in ENCODINGS
        for token in random_tokens(e.alphabet, 400, 300)
    ]
    tokens = spark.createDataFrame(rows, "name string, token string").withColumn(
        "e", infer_encoding(F.col("token"))
    )
    scores = tokens.select(
        "name",
        F.col("e.name").alias("inferred"),
        compute_randomness_scores(F.col("token"), F.col("e")).alias("z"),
    )
    scores_pdf = scores.select("name", "inferred", "z.*").toPandas()
    assert (scores_pdf.name == scores_pdf.pop("inferred")).all()
    assert (scores_pdf.groupby("name").mean().abs() < 0.2).all(axis=None)
    assert ((scores_pdf.groupby("name").std() - 1).abs() < 0.15).all(axis=None)


def test_normal_cdf(spark):
    points = [-6.0, -1.5, 0.0, 0.3, 4.0]
    result = spark.range(1).select(*(normal_cdf(F.lit(x)) for x in points)).first()
    assert list(result) == pytest.approx(
        [math.erfc(-x / math.sqrt(2)) / 2 for x in points], abs=1e-7
    )


def test_benjamini_hochberg_applies_weighted_step_up_procedure(spark):
    cases = {
        ((0.02, 1.0), (0.03, 1.0), (0.036, 1.0), (0.9, 1.0)): [0.02, 0.03, 0.036],
        ((0.02, 1.0), (0.5, 1.0), (0.6, 1.0), (0.9, 1.0)): [],
        ((0.03, 3.0), (0.03, 1.0)): [0.03],
        (): [],
    }
    df = spark.createDataFrame(
        [(list(case),) for case in cases],
        "tests array<struct<p double, weight double>>",
    )
    assert [
        row[0]
        for row in df.select(apply_benjamini_hochberg(F.col("tests"), 0.05).p).collect()
    ] == list(cases.values())


def test_redaction_replaces_exactly_the_detected_spans(spark):
    docs = with_clashing_columns(make_documents(spark, enumerate(edge_case_texts())))
    spans_by_doc_id = dict(scan_secrets(docs).collect())
    expected = []
    for row in docs.collect():
        parts, cursor = [], 0
        for span in spans_by_doc_id[row.doc_id]:
            if span.start >= cursor:
                parts.append(row.text[cursor : span.start])
            cursor = max(cursor, span.end)
        text = row.text and "[REDACTED]".join([*parts, row.text[cursor:]])
        expected.append(
            {
                **row.asDict(),
                "text": text,
                "n_chars": None if text is None else len(text),
            }
        )
    redacted = redact_secrets(docs)
    assert redacted.dtypes == docs.dtypes
    assert [row.asDict() for row in redacted.collect()] == expected


def test_handles_empty_input(spark):
    assert (
        scan_secrets(make_documents(spark, [])).count()
        == redact_secrets(make_documents(spark, [])).count()
        == 0
    )


def test_sample_corpus_digests_match_reference_without_udfs_or_shuffles(
    spark, sample_dir
):
    result = document_secrets(spark, str(sample_dir))
    assert not re.search(
        "Python|Arrow|Exchange", result._jdf.queryExecution().executedPlan().toString()
    )
    expected = []
    for row in read_documents(spark, str(sample_dir)).collect():
        spans = reference_spans(row.text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                row.doc_id,
                *(sum(span[0] == kind for span in spans) for kind in BASE_RULES),
                digest,
            )
        )
    assert sorted_rows(result.drop("spans").collect()) == sorted_rows(expected)
