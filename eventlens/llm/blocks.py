"""Helpers for applying NumPy and Arrow functions to a text column in blocks of about 2 MiB."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.ragged import Ragged, lengths_to_offsets

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BLOCK_BYTES = 2 << 20
# Per-row overhead added to the text size, which bounds the row count in blocks of very short texts.
_ROW_BYTES = 256


def sanitize_text(col_name: str = "text") -> Column:
    """Make a text column safe for Python UDFs by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(col_name, F.lit("")))


def apply_in_blocks(
    df: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column,
) -> Column:
    """Apply ``func`` to blocks of a non-null string or binary column of ``df``. Values are never split across blocks.

    Arrow batches sent to Python are held in several off-heap copies, so this sets a small batch size unless the
    session already configures one. The setting is not restored, because the column is evaluated lazily.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, 2 * _BLOCK_BYTES)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch).to_numpy() + _ROW_BYTES
            )
            num_blocks = max(round(cumulative_bytes[-1] / _BLOCK_BYTES), 1)
            split_indices = (
                np.flatnonzero(
                    np.diff((cumulative_bytes - 1) * num_blocks // cumulative_bytes[-1])
                )
                + 1
            )
            for start, stop in pairwise([0, *split_indices.tolist(), len(batch)]):
                yield func(batch[start:stop])
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)(column)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(rows: Ragged) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(rows.offsets, pa.int32()), rows.values)


def to_binary_array(rows: Ragged) -> pa.BinaryArray:
    """Return a binary array containing the raw bytes of each row's values."""
    offsets = pa.array(rows.offsets * rows.values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(rows), [None, offsets.buffers()[1], pa.py_buffer(rows.values)]
    )


def unpack_binary(values: pa.Array, dtype: str = "u1") -> Ragged:
    """Reinterpret the bytes of each string or binary value as an array of ``dtype``."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat_values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return Ragged(flat_values, (offsets - offsets[0]) // flat_values.itemsize)


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts on ASCII whitespace and return the dictionary-encoded words and the block's vocabulary."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.values.dictionary_encode()
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    word_ids = Ragged(
        encoded.indices.to_numpy()[is_word],
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )
    return word_ids, encoded.dictionary


def hash_strings(vocabulary: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
