import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventlens.llm.license_expressions import RESTRICTION_SCORES, evaluate_expression
from eventlens.llm.licenses import scan_licenses
from eventlens.llm.queries import license_notices
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted

BASE_LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def by_sliding(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [
        (phrase.split(), label) for phrase, label in BASE_LICENSE_PHRASES.items()
    ]
    matches = [
        (n, label)
        for n in range(len(words))
        for phrase, label in phrases
        if words[n : n + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


@pytest.mark.parametrize(
    ("expression", "families", "as_restrictive_as"),
    [
        ("mit", "mit", "mit"),
        ("mit or gpl-3.0-only", "gpl mit", "mit"),
        ("mit and gpl-2.0+", "gpl mit", "gpl"),
        ("cc0-1.0 or mit and agpl-3.0", "agpl mit public-domain", "public-domain"),
        ("(cc0-1.0 or mit) and agpl-3.0", "agpl mit public-domain", "agpl"),
        ("agpl-3.0 and mit or 0bsd", "agpl bsd mit", "bsd"),
        ("mit and gpl-2.0 with classpath-exception-2.0", "gpl mit", "lgpl"),
        ("apache-2.0 with llvm-exception", "apache", "apache"),
        ("cc-by-nc-sa-4.0", "cc-by-nc", "cc-by-nc"),
        ("licenseref-own or mitre", "unknown", "unknown"),
        ("mit */ or gpl", "mit", "mit"),
        ("mit\nand gpl", "mit", "mit"),
        ("mit) and more", "mit", "mit"),
        pytest.param("(" * 5000 + "mit" + ")" * 5000, "mit", "mit", id="deeply nested"),
        *(
            (invalid, "unknown", "unknown")
            for invalid in (
                "",
                "mit or",
                "and mit",
                "(mit",
                "()",
                "(mit or isc) with x",
            )
        ),
    ],
)
def test_evaluates_spdx_expressions(expression, families, as_restrictive_as):
    terms = evaluate_expression(expression)

    assert (sorted(terms.families), terms.restriction) == (
        families.split(),
        RESTRICTION_SCORES[as_restrictive_as],
    )


def test_detects_spdx_tags_and_license_phrases(spark):
    texts = [
        "é // SPDX-License-Identifier: (MIT OR GPL-3.0)\nAND code",
        "Licensed under CC BY-NC 4.0.",
        "An SPDX license identifier is a short tag.",
        None,
    ]

    scans = scan_licenses(
        with_conflicting_columns(documents(spark, texts, [1, 1, None, 2]))
    ).collect()

    assert [(scan.doc_id, scan.labels, scan.score) for scan in scans] == [
        (1, ["gpl", "mit"], RESTRICTION_SCORES["mit"]),
        (1, ["cc-by", "cc-by-nc"], RESTRICTION_SCORES["cc-by-nc"]),
        (None, [], 0),
        (2, [], 0),
    ]
    assert [[notice.word for notice in scan.notices] for scan in scans] == [
        [1, 1],
        [2, 2],
        [],
        [],
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_notice_positions_match_sliding_window_reference(spark, sample_data, tmp_path):
    rng = random.Random(4)
    fragments = [
        *BASE_LICENSE_PHRASES,
        "CC",
        "by",
        "MIT",
        "permit",
        "License",
        "licenses",
        "é",
        "İ",
        "7",
        *" \n-_\0\N{NO-BREAK SPACE}" * 2,
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(500)]
    texts += [*EDGE_CASE_TEXTS, *(row["text"] for row in read_table_rows(sample_data))]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )

    scans = collect_sorted(license_notices(spark, str(tmp_path)))

    assert [scan[1:6] for scan in scans] == list(map(by_sliding, texts))
    for *_, base_labels, labels, score in scans:
        assert (
            set(base_labels.split(",")) <= {"", *labels.split(",")} and 0 <= score <= 1
        )
