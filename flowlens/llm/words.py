"""Hashes of words and of runs of words, computed for whole Arrow batches at once.

Words are cut at ASCII white space. Hashes are polynomial over unsigned 64-bit
integers, so the hash of any span comes from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = (9, 10, 11, 12, 13, 32)
SLICE_BYTES = 1 << 18

_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))
_tables: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the step and of its inverse."""
    if not _tables or len(_tables["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, step in (("up", _STEP), ("down", _STEP_INVERSE)):
            table = np.full(size, step, dtype=np.uint64)
            table[0] = 1
            _tables[name] = np.cumprod(table, dtype=np.uint64)
    return _tables["up"][:n], _tables["down"][:n]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of codes[start:end] for each pair of starts and ends."""
    up, down = _powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """The hashes of :func:`span_hashes` for every run of ``width`` codes."""
    up, down = _powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * down[:len(codes) - width + 1])


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into slices of whole texts of about ``limit`` bytes.

    Yields the first and the last-plus-one row, the UTF-8 bytes and the texts'
    byte bounds in them. A null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield row, end, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def class_table(*classes: tuple[int, ...]) -> np.ndarray:
    """Class of each byte: 0 for white space, i for bytes in classes[i - 1], one more for the rest."""
    table = np.full(256, len(classes) + 1, dtype=np.uint8)
    for number, members in enumerate(classes, 1):
        table[list(members)] = number
    table[list(WHITE_SPACE)] = 0
    return table


WORD_CLASSES = class_table()
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def words(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray = WORD_CLASSES
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in a slice, and each text's first word.

    A word is a longest run of bytes of one class other than white space; it
    never crosses texts. The third array has one more entry than there are texts.
    """
    kinds = classes[data]
    change = np.ones(len(data) + 1, dtype=bool)
    np.not_equal(kinds[1:], kinds[:-1], out=change[1:-1])
    change[bounds] = True
    edges = np.flatnonzero(change)
    inside = kinds[edges[:-1]] != 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word in a slice, and each text's first word."""
    starts, ends, first = words(data, bounds)
    return span_hashes(BYTE_CODES[data], starts, ends), first


def run_hashes(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each run of ``length`` consecutive words of one text."""
    last = np.repeat(first[1:], np.diff(first))
    starts = np.flatnonzero(np.arange(len(hashes)) + length <= last)
    return starts, span_hashes(hashes, starts, starts + length)
