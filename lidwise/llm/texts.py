"""Arrow and NumPy helpers for vectorized text processing within a task."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lidwise.llm.corpus import text

# 2**64 divided by the golden ratio: the standard odd multiplier for multiplicative hashing.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def chunk_slices(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    """Return row slices of about ``chunk_bytes`` each, to limit a task's memory use."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    split_points = np.flatnonzero(np.diff(starts // chunk_bytes)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def map_texts(
    func: Callable[[pa.Array], pa.Array | np.ndarray | list], return_type: str
) -> Column:
    """Apply ``func`` to chunks of texts. It must return one ``return_type`` value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(texts[rows]), arrow_type)
            for rows in chunk_slices(texts, 1 << 19)
        ]
        return pa.concat_arrays(results)

    return apply_in_chunks(text())


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Invalid UTF-8, which Spark allows, becomes U+FFFD."""
    return [text_bytes.decode(errors="replace") for text_bytes in as_bytes(texts)]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the non-empty words with each word's text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.not_equal(pc.binary_length(words), 0)
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def eight_byte_grams(data: bytes | np.ndarray) -> np.ndarray:
    """Return a view of every eight-byte sliding window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every integer in the given ranges, along with the index of its range."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        np.arange(len(range_indices))
        + (starts - np.cumsum(sizes) + sizes)[range_indices],
        range_indices,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
