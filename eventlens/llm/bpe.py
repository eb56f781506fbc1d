"""Byte-pair encoding (BPE) and decoding, with merges vectorized across words in NumPy.

Two kinds of byte-level ``tokenizers`` files are supported. Tokenizers with an end-of-word suffix lowercase the text
and drop whitespace. Lossless tokenizers preserve every byte, so decoding restores the original text.

Token ids are stored as BINARY: little-endian unsigned 32-bit integers, the layout that training loaders memory-map.
"""

import json
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from eventlens.llm.blocks import (
    to_binary_array,
    apply_in_blocks,
    split_words,
    to_struct_array,
    unpack_binary,
    sanitize_text,
)
from eventlens.llm.ragged import Ragged, lengths_to_offsets

ID_TYPE = "<u4"
ID_BYTES = 4

# Normalizers required for tokenizers with an end-of-word suffix.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Pre-tokenization pattern for lossless tokenizers. It is implicit and not stored in the tokenizer file.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Per-task cache limits. Total token ids are capped too, because scripts without spaces produce long chunks.
_REMEMBERED_CHUNKS = 400_000
_REMEMBERED_IDS = 4_000_000


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each row, including duplicates, and return ``doc_id, ids``.

    Null or empty text produces no ids. No extra tokens are added and no truncation is applied.
    """
    encoder = Encoder(tokenizer_path)
    ids = apply_in_blocks(
        docs, lambda texts: to_binary_array(encoder(texts)), "BINARY", sanitize_text()
    )
    return docs.select("doc_id", ids.alias("ids"))


def decode_ids(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null is treated as empty, and unknown ids are skipped."""
    decoder = Decoder(tokenizer_path)
    text = apply_in_blocks(
        encoded_df,
        lambda ids: decoder(unpack_binary(ids, ID_TYPE)),
        "STRING",
        F.coalesce("ids", F.lit(b"")),
    )
    return encoded_df.withColumn("decoded", text)


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id, ids, decoded``, combining ``encode_texts`` and ``decode_ids`` in a single Python UDF pass."""
    encoder = Encoder(tokenizer_path)
    decoder = Decoder(tokenizer_path)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return to_struct_array(ids=to_binary_array(ids), decoded=decoder(ids))

    tokens = apply_in_blocks(
        docs, round_trip, "ids BINARY, decoded STRING", sanitize_text()
    )
    return docs.select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.*")


class MergeTable:
    """Lookup table of BPE merge rules, stored as sorted pair keys and their ranks."""

    def __init__(self, merges: np.ndarray):
        """Build the table from ``merges``, which has one ``left, right, merged`` row of token ids per rank."""
        left, right, self._merged = merges.T.astype(np.int32)
        self._no_rank = len(merges)
        rank_by_token = np.full(merges.max() + 1, -1)
        rank_by_token[self._merged] = np.arange(len(merges))
        if (
            np.maximum(rank_by_token[left], rank_by_token[right])
            >= np.arange(len(merges))
        ).any():
            raise ValueError(
                "Every merge must come after the merges that make its two parts"
            )
        keys = self._keys_of(left, right)
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]

    def apply(self, words: Ragged) -> Ragged:
        """Apply BPE merges to non-empty words until no mergeable pair remains.

        Each iteration merges all occurrences of each word's lowest-ranked pair. Ranks are recomputed only for pairs
        adjacent to a merge, and finished words are removed from the working array.
        """
        symbols = words.values.astype(np.int32)
        word_indices = words.rows.astype(np.int32)
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_indices)
        finished = [(symbols[:0], word_indices[:0])]
        while len(symbols):
            word_starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(symbols)),
            )
            is_active = min_ranks < self._no_rank
            finished.append((symbols[~is_active], word_indices[~is_active]))

            merge_positions = _drop_overlapping_positions(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            is_active[merge_positions + 1] = False
            ranks[merge_positions] = ranks[merge_positions - 1] = -1
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_indices = word_indices[active]
            ranks = ranks[active]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._ranks_at(stale, symbols, word_indices)
        return Ragged.grouped(*map(np.concatenate, zip(*finished)), len(words))

    def _ranks_at(
        self, places: np.ndarray, symbols: np.ndarray, word_indices: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each index in ``places``, using binary search."""
        next_positions = np.minimum(places + 1, len(symbols) - 1)
        keys = self._keys_of(symbols[places], symbols[next_positions])
        key_indices = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        is_mergeable = (
            (self._keys[key_indices] == keys)
            & (word_indices[places] == word_indices[next_positions])
            & (next_positions > places)
        )
        return np.where(is_mergeable, self._ranks[key_indices], self._no_rank)

    @staticmethod
    def _keys_of(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, as in ``aaaa``, starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


class Encoder:
    """BPE encoder configured from a ``tokenizers`` file.

    A word never spans a visible character followed by a space, so text can be split into chunks at those boundaries
    and the chunks' ids concatenated. Each distinct chunk is encoded once and cached.
    """

    def __init__(self, tokenizer_path: str):
        spec = _read_tokenizer_spec(tokenizer_path)
        vocab = spec["model"]["vocab"]
        word_suffix = spec["model"].get("end_of_word_suffix") or ""
        self._is_lossless = _is_lossless(spec)
        self._merges = MergeTable(
            np.array(
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]]
            )
        )
        self._inner_bytes = np.array([vocab[char] for char in _build_byte_alphabet()])
        self._last_bytes = np.array(
            [vocab[char + word_suffix] for char in _build_byte_alphabet()]
        )

        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._special = regex.compile(r"(\L<tokens>)", tokens=list(self._special_ids))
        pre_tokenizer = spec["pre_tokenizer"]
        pattern = (
            _BYTE_LEVEL_WORD_PATTERN
            if self._is_lossless
            else pre_tokenizer["pretokenizers"][0]["pattern"]["Regex"]
        )
        self._word = regex.compile(pattern)
        self._normalizer = Tokenizer.from_file(tokenizer_path).normalizer
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self._forget()

    def __call__(self, texts: pa.Array) -> Ragged:
        if (
            len(self._known) > _REMEMBERED_CHUNKS
            or len(self._known.values) > _REMEMBERED_IDS
        ):
            self._forget()
        chunks, unique_chunks = (
            _split_before_spaces(texts) if self._is_lossless else split_words(texts)
        )
        cache_keys = unique_chunks.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._places.get, cache_keys, repeat(-1)), np.int64, len(cache_keys)
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._places.update(
            zip(cache_keys[cache_misses], cache_indices[cache_misses].tolist())
        )
        self._known = self._known.followed_by(
            self._encode_chunks(unique_chunks.take(cache_misses))
        )
        return (
            self._known.take(cache_indices).take(chunks.values).joined(chunks.offsets)
        )

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._known = Ragged(np.zeros(0, ID_TYPE), np.zeros(1, np.int64))

    def _encode_chunks(self, chunks: pa.Array) -> Ragged:
        # Latin-1 can use the fast path: it is already NFC, with stable classes and casing across Unicode versions.
        slow_path_pattern = "|".join(
            [r"[^\x00-\xff]", *(rf"\Q{token}\E" for token in self._special_ids)]
        )
        slow_path_mask = (
            pc.match_substring_regex(chunks, slow_path_pattern)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        normalize_case = str if self._is_lossless else str.lower
        words = [
            (
                self._careful_words(chunk)
                if use_slow_path
                else self._word.findall(normalize_case(chunk))
            )
            for chunk, use_slow_path in zip(
                chunks.to_numpy(zero_copy_only=False), slow_path_mask
            )
        ]
        word_counts = np.fromiter(map(len, words), np.int64, len(words))
        dict_array = pa.array(
            list(chain.from_iterable(words)), pa.string()
        ).dictionary_encode()
        return (
            self._encode_words(dict_array.dictionary)
            .take(dict_array.indices.to_numpy())
            .joined(lengths_to_offsets(word_counts))
        )

    def _careful_words(self, chunk: str) -> list[str]:
        """Split a chunk into special tokens and words, using the ``tokenizers`` library's own Unicode tables."""
        words = []
        for part in self._special.split(chunk) if self._special_ids else [chunk]:
            if part in self._special_ids:
                words.append(part)
            else:
                normalized = (
                    part if self._is_lossless else self._normalizer.normalize_str(part)
                )
                words += (
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                )
        return words

    def _encode_words(self, words: pa.Array) -> Ragged:
        word_bytes = unpack_binary(words)
        symbols = word_bytes.looked_up(self._inner_bytes)
        last_positions = word_bytes.offsets[1:] - 1
        symbols.values[last_positions] = self._last_bytes[
            word_bytes.values[last_positions]
        ]
        special_ids = Ragged(
            np.array(list(self._special_ids.values())),
            np.arange(len(self._special_ids) + 1),
        )
        special_indices = (
            pc.index_in(words, pa.array(list(self._special_ids), pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        row_indices = np.where(
            special_indices < 0, np.arange(len(words)), len(words) + special_indices
        )
        ids = self._merges.apply(symbols).followed_by(special_ids).take(row_indices)
        return Ragged(ids.values.astype(ID_TYPE), ids.offsets)


def _split_before_spaces(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split before each space that follows visible ASCII. Return per-text chunk indices and the distinct chunks."""
    raw = unpack_binary(texts)
    is_visible = (raw.values >= ord("!")) & (raw.values <= ord("~"))
    chunk_offsets = np.union1d(
        np.flatnonzero(is_visible[:-1] & (raw.values[1:] == ord(" "))) + 1, raw.offsets
    )
    dict_array = (
        to_binary_array(Ragged(raw.values, chunk_offsets))
        .cast(pa.string())
        .dictionary_encode()
    )
    return (
        Ragged(
            dict_array.indices.to_numpy(), np.searchsorted(chunk_offsets, raw.offsets)
        ),
        dict_array.dictionary,
    )


class Decoder:
    """BPE decoder configured from a ``tokenizers`` file.

    For tokenizers with an end-of-word suffix, tokens are joined verbatim with spaces. For lossless tokenizers, token
    bytes are concatenated and decoded as UTF-8, with incomplete characters replaced by U+FFFD.
    """

    def __init__(self, tokenizer_path: str):
        spec = _read_tokenizer_spec(tokenizer_path)
        self._is_lossless = _is_lossless(spec)
        char_to_byte = {char: byte for byte, char in enumerate(_build_byte_alphabet())}
        tokens = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if self._is_lossless
                else token.encode()
            )
            for token, token_id in spec["model"]["vocab"].items()
        }
        tokens |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._tokens = pa.array(
            [tokens[token_id] for token_id in range(len(tokens))], pa.binary()
        )

    def __call__(self, ids: Ragged) -> pa.Array:
        in_vocab = ids.values < len(self._tokens)
        offsets = pa.array(lengths_to_offsets(in_vocab)[ids.offsets], pa.int32())
        tokens = pa.ListArray.from_arrays(
            offsets, self._tokens.take(ids.values[in_vocab])
        )
        if not self._is_lossless:
            return pc.binary_join(tokens, b" ").view(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(tokens, b"").tolist()
            ],
            pa.string(),
        )


def _read_tokenizer_spec(tokenizer_path: str) -> dict:
    spec = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    if spec["model"].get("type") != "BPE" or not (
        _uses_end_of_word_suffix(spec) or _is_lossless(spec)
    ):
        raise ValueError(
            f"{tokenizer_path} is neither a lossless byte-level BPE nor a lower-casing one with word ends"
        )
    return spec


def _uses_end_of_word_suffix(spec: dict) -> bool:
    normalizers = (spec["normalizer"] or {}).get("normalizers")
    return (
        bool(spec["model"].get("end_of_word_suffix"))
        and not spec["decoder"]
        and normalizers == _NORMALIZERS
    )


def _is_lossless(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    decoder = spec["decoder"] or {}
    alters_text = (
        spec["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or spec["model"].get("end_of_word_suffix")
    )
    return (
        pre_tokenizer.get("type") == decoder.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not alters_text
    )


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-character mapping: visible Latin-1 maps to itself, other bytes to U+0100 onward."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]
