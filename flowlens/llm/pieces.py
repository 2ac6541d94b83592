"""Texts cut into pieces that can be tokenised by themselves, each different one once.

The splitting pattern of byte-level tokenizers takes runs of letters, of digits, of
other signs and of white space, with one space before a run of the first three. Some
places thus always separate two matches, whatever else a text holds: those used here are
recognised by the bytes around them. Most pieces between them are words that occur often.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces remembered with their ids; the memory is emptied when it is full.
REMEMBERED_PIECES = 1_000_000
#: So many pieces are joined to one text for the tokenizer.
JOINED_PIECES = 500
_BYTES = np.arange(256)
WHITE = np.isin(_BYTES, [*b"\t\n\v\f\r\x1c\x1d\x1e\x1f "])
ALPHANUMERIC = np.array([chr(b).isalnum() and b < 128 for b in _BYTES])
SIGN = (_BYTES > 32) & (_BYTES < 127) & ~ALPHANUMERIC
#: First bytes of characters beyond ASCII that may be white space.
MAYBE_WHITE = np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Places in UTF-8 bytes where one match of the pattern surely ends and another starts."""
    before = np.concatenate([np.zeros(3, np.uint8), data])
    last, second, third = before[2:-1], before[1:-2], before[:-3]
    solid = ~WHITE[last] & ~((last >= 0x80) & (MAYBE_WHITE[second] | MAYBE_WHITE[third]))
    after_line = (last == 10) & ~WHITE[data] & ~MAYBE_WHITE[data]
    after_line[1:] &= solid[:-1]
    starts = (WHITE[data] & solid) | (SIGN[data] & ALPHANUMERIC[last]) | after_line
    return np.flatnonzero(starts)


def cut(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All pieces of the texts in order, and how many each text has; nulls and empty texts have none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    ends = offsets - offsets[0]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[piece_starts(data)] = True
    is_start[ends] = True
    bounds = np.flatnonzero(is_start) if len(data) else np.zeros(1, np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return pieces.dictionary_encode(), np.diff(np.searchsorted(bounds, ends))


class PieceTokens:
    """Ids of texts, by a function that gives the ids of each of several texts and the bytes that each id stands for."""

    def __init__(self, tokenise: Callable[[list[str]], list[list[int]]], sizes: np.ndarray):
        self.tokenise, self.sizes = tokenise, sizes
        self.known: dict[bytes, bytes] = {}

    def _learn(self, pieces: list[bytes]) -> None:
        """Remember the ids of pieces. Those that white space neither ends nor fills are tokenised many at a time.

        Where no space separates a piece from the one before, a line end does, which is a match of its own.
        """
        texts = [piece.decode() for piece in pieces]
        solid = [not text[-1].isspace() and not text[:2].isspace() and (text[0] == " " or not text[0].isspace()) for text in texts]
        alone = [k for k, is_solid in enumerate(solid) if not is_solid]
        self.known.update((pieces[k], np.array(ids, "<u4").tobytes()) for k, ids in zip(alone, self.tokenise([texts[k] for k in alone])))
        joined = [k for k, is_solid in enumerate(solid) if is_solid]
        for first in range(0, len(joined), JOINED_PIECES):
            some = joined[first:first + JOINED_PIECES]
            added = np.array([texts[k][0] != " " for k in some])
            ids = np.array(self.tokenise(["".join("\n" + texts[k] if line else texts[k] for k, line in zip(some, added))])[0], "<u4")
            ends = np.searchsorted(self.sizes[ids].cumsum(), np.cumsum([len(pieces[k]) for k in some] + added)) + 1
            starts = np.append(0, ends[:-1]) + added
            raw = ids.tobytes()
            self.known.update((pieces[k], raw[a:b]) for k, a, b in zip(some, (4 * starts).tolist(), (4 * ends).tolist()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids start, with the end last."""
        pieces, counts = cut(texts)
        different = pieces.dictionary.to_pylist()
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        self._learn([piece for piece in different if piece not in self.known])
        found = [self.known[piece] for piece in different]
        bounds = np.append(0, np.fromiter(map(len, found), np.int64, len(found)).cumsum()) // 4
        lists = pa.LargeListArray.from_arrays(bounds, np.frombuffer(b"".join(found), "<u4")).take(pieces.indices)
        ends = np.append(0, pc.list_value_length(lists).to_numpy().cumsum())
        return lists.flatten().to_numpy(), ends[np.append(0, counts.cumsum())].astype(np.int64)
