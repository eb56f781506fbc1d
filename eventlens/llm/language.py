"""Language identification by cross-parsing.

Each text is greedily parsed into the longest phrases that occur in a language's exemplar, a sample of its
labelled text. Fewer phrases indicate lower cross entropy (Ziv and Merhav, "A measure of relative
entropy between individual sequences", 1993). A suffix automaton of the exemplar finds each longest match in one
step per byte.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.blocks import (
    apply_in_blocks,
    to_struct_array,
    unpack_binary,
    sanitize_text,
)
from eventlens.llm.frames import get_unique_column_name
from eventlens.llm.ragged import Ragged, lengths_to_offsets

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PASSAGE_CHARS = 200
# Sample more passages than an exemplar needs, because the actual sample size is random.
_OVERSAMPLING = 2
# Fixed-size segments are parsed in parallel, so the number of steps is independent of text length.
SEGMENT_BYTES = 256
# Pads the last segment of each text. This byte never occurs in valid UTF-8.
_PADDING = 0xFF
# Extra bits needed to halve a language's probability. Compensates for adjacent phrases not being independent.
_BITS_PER_HALVING = 8


class PhraseCounter:
    """Count phrases using the transition table of an exemplar's suffix automaton. A mismatch starts a new phrase."""

    def __init__(self, exemplar: bytes):
        alphabet = sorted(set(exemplar))
        unknown_symbol = len(alphabet)
        padding_symbol = len(alphabet) + 1
        self._width = width = padding_symbol + 1
        self._columns = np.full(256, unknown_symbol, np.uint8)
        self._columns[[*alphabet, _PADDING]] = [*range(unknown_symbol), padding_symbol]
        # Bits needed to encode a phrase as an exemplar offset and a length.
        self.phrase_bits = math.log2(len(exemplar)) + math.log2(SEGMENT_BYTES)

        # Row c < width is the state for a new phrase starting with symbol c. The root follows, then all other states.
        transitions = _build_suffix_automaton(
            self._columns[np.frombuffer(exemplar, np.uint8)].tolist()
        )
        table = np.tile(np.arange(width, dtype=np.int32), (width + len(transitions), 1))
        table[:, padding_symbol] = width
        for state, outgoing in enumerate(transitions[1:], width + 1):
            for symbol, target in outgoing.items():
                table[state, symbol] = width + target
        for symbol, target in transitions[0].items():
            table[symbol] = table[width + target]
        self._table = table.ravel() * np.int32(width)

    def __call__(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of ``byte_matrix``."""
        root = self._width * self._width
        states = np.full(byte_matrix.shape[1], root, np.int32)
        phrase_counts = np.zeros(byte_matrix.shape[1], np.int32)
        for byte_row in byte_matrix:
            states = self._table.take(states + self._columns.take(byte_row))
            phrase_counts += states < root
        return phrase_counts


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return each state's transitions. Paths from state 0 correspond to substrings (Blumer et al., 1985)."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Return lowercase UTF-8 with a space at each end, collapsing each run of non-letter ASCII to one space."""
    raw = unpack_binary(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )
    is_letter = (raw.values >= 0x80) | (
        (raw.values >= ord("a")) & (raw.values <= ord("z"))
    )
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[raw.offsets[:-1]] = True
    cleaned = Ragged(np.maximum(raw.values * is_letter, ord(" ")), raw.offsets)
    return [
        text[mask].tobytes()
        for text, mask in zip(cleaned, Ragged(keep_mask, raw.offsets))
    ]


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one exemplar per language.

    Each task builds its own automata, because they are a few hundred times larger than the exemplars.
    """

    exemplars: dict[str, bytes]

    @cached_property
    def counters(self) -> dict[str, PhraseCounter]:
        return {
            lang: PhraseCounter(exemplar) for lang, exemplar in self.exemplars.items()
        }

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        normalized = _normalize_texts(texts)
        lengths = np.array([len(text) for text in normalized])
        padded = b"".join(
            text + bytes([_PADDING]) * (-len(text) % SEGMENT_BYTES)
            for text in normalized
        )
        byte_matrix = np.ascontiguousarray(
            np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES).T
        )
        segment_offsets = lengths_to_offsets(-(-lengths // SEGMENT_BYTES))

        phrase_counts = np.array(
            [
                Ragged(counter(byte_matrix), segment_offsets).sums()
                for counter in self.counters.values()
            ]
        )
        bits = phrase_counts * np.array(
            [[counter.phrase_bits] for counter in self.counters.values()]
        )
        best_indices = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)
        probability = 1 / np.exp2((min_bits - bits) / _BITS_PER_HALVING).sum(axis=0)
        # A mean phrase length below two bytes indicates that even the best language lacks the text's letters.
        coverage = np.minimum(
            1, 2 - 2 * phrase_counts[best_indices, np.arange(len(normalized))] / lengths
        )
        languages = pa.array(list(self.counters), pa.string())
        return to_struct_array(
            lang_pred=languages.take(best_indices),
            score=probability * coverage,
            bits_per_byte=min_bits / lengths,
        )


def train_language_model(
    labelled_df: DataFrame, *, language_chars: int = 50_000, total_chars: int = 400_000
) -> LanguageModel:
    """Train a model on ``text, lang`` rows, ignoring those with a null language or no letters.

    Each exemplar is a sample of distinct passages from arbitrary offsets in the language's texts, capped at
    ``language_chars`` characters. All languages share a budget of ``total_chars``, which limits the model size.
    """
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    max_languages = total_chars // _PASSAGE_CHARS
    text_counts = dict(
        labelled_df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(text_counts) > max_languages:
        raise ValueError(
            f"{total_chars} characters are too few for more than {max_languages} languages"
        )
    if not text_counts:
        return LanguageModel({})
    exemplar_chars = min(language_chars, total_chars // len(text_counts))
    sample = (
        _sample_passages(labelled_df, text_counts, exemplar_chars)
        .limit(2 * _OVERSAMPLING * max_languages)
        .collect()
    )

    exemplars = dict.fromkeys(sorted({lang for lang, _ in sample}), "")
    for lang, passage in sample:
        if len(exemplars[lang]) < exemplar_chars:
            exemplars[lang] += f"{passage} "
    normalized = _normalize_texts(
        pa.array(
            [exemplar[:exemplar_chars] for exemplar in exemplars.values()], pa.string()
        )
    )
    return LanguageModel(dict(zip(exemplars, normalized)))


def _sample_passages(
    labelled_df: DataFrame, text_counts: dict[str, int], exemplar_chars: int
) -> DataFrame:
    """Sample ``lang, passage`` rows in pseudorandom order.

    Oversamples to fill ``exemplar_chars`` characters per language. Languages with few texts get longer passages.
    """
    text_count = F.map_from_arrays(
        F.lit(list(text_counts)), F.lit(list(text_counts.values()))
    )[F.col("lang")]
    length = f"int(greatest({min(_PASSAGE_CHARS, exemplar_chars)}, {exemplar_chars} div texts))"
    start = f"int(pmod(xxhash64(text), greatest(length(text) - {length} + 1, 1))) + 1"
    is_sampled = f"pmod(xxhash64(1, text), texts) < {_OVERSAMPLING * exemplar_chars} div {length}"
    sampled_df = labelled_df.select("lang", "text", text_count.alias("texts")).filter(
        is_sampled
    )
    passages_df = sampled_df.selectExpr(
        "lang", f"make_valid_utf8(substr(text, {start}, {length})) AS passage"
    )
    return passages_df.distinct().orderBy(F.xxhash64("passage"), "passage", "lang")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score, bits_per_byte`` for every row, based only on its full text.

    The score ranges from 0 to 1 and is low if another language matches almost as well or no exemplar covers the
    text's letters. Ties are broken alphabetically. Text that is null or has no letters is labelled ``und`` with
    score 0, as is every text if the model is empty.
    """
    return docs.select(
        "doc_id", _predict_language(docs, model).alias("language")
    ).select("doc_id", "language.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    wanted: tuple[str, ...] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` (any by default) with a score of at least ``min_score``.

    If the model is empty, only rows whose text has no letters are dropped.
    """
    if not model.exemplars:
        return docs.filter(F.col("text").rlike(_LETTER))
    temp_name = get_unique_column_name(docs, "language")
    prediction = F.col(temp_name)
    is_wanted = prediction["lang_pred"].isin(
        list(model.exemplars if wanted is None else wanted)
    )
    return (
        docs.withColumn(temp_name, _predict_language(docs, model))
        .filter(is_wanted & (prediction["score"] >= min_score))
        .drop(temp_name)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    undetermined = F.expr(
        f"struct('{UNDETERMINED}' AS lang_pred, 0D AS score, double(NULL) AS bits_per_byte)"
    )
    if not model.exemplars:
        return undetermined
    prediction = apply_in_blocks(
        docs,
        model,
        "lang_pred STRING, score DOUBLE, bits_per_byte DOUBLE",
        sanitize_text(),
    )
    return F.when(F.col("text").rlike(_LETTER), prediction).otherwise(undetermined)
