"""Count byte-level BPE tokens without materializing the token sequences."""

import json
import os
import re
import sys
from functools import cache, partial
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from lidwise.llm.texts import as_strings, map_texts

# Limits for each worker's token count cache: number of entries, and characters per cached piece.
_CACHE_MAX_PIECES = 600_000
_CACHE_MAX_PIECE_CHARS = 32

# Maps a symbol pair to its merge rank and merged symbol. Symbols 0 to 255 are raw bytes.
Merges = dict[tuple[int, int], tuple[int, int]]


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the number of tokens the ``tokenizers`` library would produce per text.

    ``tokenizer_file`` is a byte-level BPE ``.json`` file on the submitting machine, by default
    ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. Special tokens are not added, but any that appears
    literally in a text counts as one token. No shuffle is needed.

    Null and empty texts have zero tokens, and long texts are not truncated. Rows are counted
    independently of id. An existing ``n_tokens`` is overwritten. Empty input gives empty output.
    """
    if tokenizer_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Give a tokenizer file, or set TOKENIZER_DIR to the folder that holds it"
        )
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    # Each worker deserializes its own copy of the empty cache and reuses it across tasks.
    shared = docs.sparkSession.sparkContext.broadcast(
        (*read_tokenizer(path), _build_pretokenizer_pattern(), {})
    )
    return docs.withColumn(
        "n_tokens", map_texts(partial(_count_text_tokens, shared), "bigint")
    )


def read_tokenizer(path: Path) -> tuple[Merges, list[str]]:
    """Load the BPE merges and added-token strings from a tokenizer file."""
    config = json.loads(path.read_text(encoding="utf-8"))
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        (model["type"], pretokenizer.get("type"), pretokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or config["normalizer"]
        or pretokenizer["add_prefix_space"]
        or any(map(model.get, ["dropout", "ignore_merges", "end_of_word_suffix"]))
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file encodes printable bytes as themselves and the rest as code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    symbol_ids = {chr(byte): byte for byte in printable}
    symbol_ids |= {chr(256 + index): byte for index, byte in enumerate(non_printable)}

    def intern_symbol(symbol: str) -> int:
        return symbol_ids.setdefault(symbol, len(symbol_ids))

    merges = {}
    for rank, merge in enumerate(model["merges"]):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        merges[intern_symbol(left), intern_symbol(right)] = rank, intern_symbol(
            left + right
        )
    return merges, [token["content"] for token in added_tokens]


def count_piece_tokens(piece: bytes, merges: Merges) -> int:
    """Count a piece's tokens by applying BPE merges, lowest rank first and leftmost on ties.

    Symbols are stored in a doubly linked list and candidate merges in a heap. Stale entries, whose
    symbols have since changed, are skipped when popped.
    """
    get_merge, num_tokens = merges.get, len(piece)
    # The trailing sentinel never merges. It terminates both ends, as index len(piece) and index -1.
    symbols = [*piece, None]
    prev_pos = list(range(-1, num_tokens))
    next_pos = list(range(1, num_tokens + 1))
    heap = [
        (merge, pos)
        for pos, merge in enumerate(map(get_merge, pairwise(piece)))
        if merge
    ]
    heapify(heap)
    while heap:
        merge, pos = heappop(heap)
        right = next_pos[pos]
        if get_merge((symbols[pos], symbols[right])) is not merge:
            continue
        merged = merge[1]
        before = prev_pos[pos]
        after = next_pos[right]
        symbols[pos], symbols[right] = merged, None
        next_pos[pos], prev_pos[after] = after, pos
        num_tokens -= 1
        if merge := get_merge((symbols[before], merged)):
            heappush(heap, (merge, before))
        if merge := get_merge((merged, symbols[after])):
            heappush(heap, (merge, pos))
    return num_tokens


@cache
def _build_pretokenizer_pattern() -> re.Pattern:
    """Build the byte-level pre-tokenizer regex, which splits text into pieces no merge crosses.

    Regex engines use different Unicode versions, so the character classes come from the
    ``tokenizers`` engine to match its counts. Nothing else depends on that library.
    """
    from tokenizers import Regex
    from tokenizers.normalizers import Replace

    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))

    def get_char_ranges(char_class: str) -> tuple[str, str]:
        code_points = set(
            map(ord, Replace(Regex(f"[^{char_class}]+"), "").normalize_str(all_chars))
        )
        starts = sorted(code for code in code_points if code - 1 not in code_points)
        ends = sorted(code for code in code_points if code + 1 not in code_points)
        escaped_ranges = [
            f"\\U{start:08x}-\\U{end:08x}" for start, end in zip(starts, ends)
        ]
        num_bmp_ranges = sum(start <= 0xFFFF for start in starts)
        return "".join(escaped_ranges[:num_bmp_ranges]), "".join(
            escaped_ranges[num_bmp_ranges:]
        )

    (letter, astral_letter), (number, astral_number) = get_char_ranges(
        r"\p{L}"
    ), get_char_ranges(r"\p{N}")
    space = "".join(get_char_ranges(r"\s"))
    astral = r"\U00010000-\U0010ffff"
    # Astral (non-BMP) ranges are scanned linearly, so a lookahead lets BMP characters skip them.
    word_patterns = [
        f" ?(?:[{letter}]+|(?=[{astral}])[{astral_letter}])+",
        f" ?(?:[{number}]+|(?=[{astral}])[{astral_number}])+",
        f" ?(?:[^{space}{letter}{number}{astral}]+|(?=[{astral}])[^{astral_letter}{astral_number}])+",
    ]
    space_patterns = [f"[{space}]+(?![^{space}])", f"[{space}]+"]
    return re.compile(
        "|".join(["'(?:s|t|re|ve|m|ll|d)", *word_patterns, *space_patterns])
    )


def _count_text_tokens(shared: Broadcast, texts: pa.Array) -> list[int]:
    merges, added_tokens, piece_pattern, count_cache = shared.value
    longest_first = sorted(added_tokens, key=len, reverse=True)
    added_token_pattern = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def count_and_cache(piece: str) -> int:
        count = count_piece_tokens(piece.encode(), merges)
        if len(piece) <= _CACHE_MAX_PIECE_CHARS:
            if len(count_cache) >= _CACHE_MAX_PIECES:
                count_cache.clear()
            count_cache[piece] = count
        return count

    def count_doc_tokens(text: str) -> int:
        parts = added_token_pattern.split(text)
        pieces = chain.from_iterable(map(piece_pattern.findall, parts))
        return (
            len(parts)
            - 1
            + sum(
                [count_cache.get(piece) or count_and_cache(piece) for piece in pieces]
            )
        )

    return [count_doc_tokens(text) for text in as_strings(texts)]
