"""Detect license notices and SPDX tags in a single Aho-Corasick pass over each tokenized text.

A word is a run of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. ``CC-BY`` and
``cc by`` therefore match the same phrase, even across a line break, while ``permit license`` does not match
``mit license``.
"""

from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlens.llm.blocks import apply_in_blocks, sanitize_text
from eventlens.llm.license_expressions import (
    RESTRICTION_SCORES,
    UNKNOWN,
    evaluate_expression,
)

SPDX_TAG = "spdx license identifier"

# Maps phrases that name or quote a license to its family.
NOTICE_PHRASES = {
    "apache license": "apache",
    "apache software license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "eclipse public license": "epl",
    "mozilla public license": "mpl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc0 1 0": "public-domain",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}

_SEPARATORS_AS_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NOTICE_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "phrase": pa.string(),
        "label": pa.string(),
        "restriction": pa.float64(),
    }
)
_SCAN_SCHEMA = "n_words BIGINT, notices ARRAY<STRUCT<word BIGINT, phrase STRING, label STRING, restriction DOUBLE>>"


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = NOTICE_PHRASES
) -> DataFrame:
    """Scan each row for licenses and return ``doc_id, n_words, notices, labels, score``.

    ``notices`` lists every match, including overlaps, as ``word, phrase, label, restriction``, where ``word`` is a
    zero-based word index. An SPDX tag produces one notice per family in its expression, each with the restriction
    score of the whole expression. ``labels`` are distinct and sorted. ``score`` is the maximum restriction score,
    or 0 if there are no notices. Null text is treated as empty.
    """
    scanned_df = docs.select(
        "doc_id",
        apply_in_blocks(
            docs, _LicenseScanner(phrases), _SCAN_SCHEMA, sanitize_text()
        ).alias("scan"),
    )
    return scanned_df.selectExpr(
        "doc_id",
        "scan.*",
        "sort_array(array_distinct(scan.notices.label)) AS labels",
        "coalesce(array_max(scan.notices.restriction), 0D) AS score",
    )


class _LicenseScanner:
    def __init__(self, phrases: Mapping[str, str]):
        self._automaton = ahocorasick.Automaton()
        for phrase, label in {**phrases, SPDX_TAG: None}.items():
            words = _tokenize(phrase.encode().lower())
            self._automaton.add_word(
                _join_with_spaces(words), (phrase, label, len(words))
            )
        self._automaton.make_automaton()

    def __call__(self, texts: pa.Array) -> pa.Array:
        results = []
        for text in map(
            bytes.lower, texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        ):
            words = _tokenize(text)
            results.append((len(words), sorted(self._notices(text, words))))
        return pa.array(
            results,
            pa.struct({"n_words": pa.int64(), "notices": pa.list_(_NOTICE_TYPE)}),
        )

    def _notices(self, text: bytes, words: list[bytes]) -> Iterator[tuple]:
        normalized = _join_with_spaces(words)
        tag_spans = []
        offset = words_seen = 0
        for end, (phrase, label, num_words) in self._automaton.iter(normalized):
            offset, words_seen = end, words_seen + normalized.count(" ", offset, end)
            if label is None:
                tag_spans.append((words_seen - num_words, words_seen - 1))
            else:
                yield words_seen - num_words, phrase, label, RESTRICTION_SCORES.get(
                    label, RESTRICTION_SCORES[UNKNOWN]
                )
        if tag_spans:
            yield from _parse_spdx_tags(text, tag_spans)


def _parse_spdx_tags(text: bytes, tag_spans: list[tuple[int, int]]) -> Iterator[tuple]:
    """Yield notices for the SPDX tags at the given inclusive word spans. Tags not followed by a colon are ignored."""
    in_word = np.frombuffer(
        text.translate(_SEPARATORS_AS_SPACES) + b" ", np.uint8
    ) != ord(" ")
    word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
    raw_text = text.decode("latin-1")
    for first_word, last_word in tag_spans:
        if raw_text.startswith(":", word_ends[last_word]):
            terms = evaluate_expression(raw_text, word_ends[last_word] + 1)
            yield from (
                (first_word, SPDX_TAG, family, terms.restriction)
                for family in terms.families
            )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_SEPARATORS_AS_SPACES).split()


def _join_with_spaces(words: list[bytes]) -> str:
    """Join and pad words with spaces so that only whole words match. Latin-1 keeps one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "
