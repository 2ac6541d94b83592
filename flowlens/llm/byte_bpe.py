"""Byte-level BPE through a sentencepiece model built from a rank file.

Every byte is written as one character and every vocabulary entry becomes a piece
scored by its negative rank, so sentencepiece merges in rank order. The model's
normalisation is the identity. Texts are cut by the split pattern first and each
part is encoded by itself.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from flowlens.session import ship_package

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts of texts remembered with their ids; the memory is emptied when it is full.
REMEMBERED_PARTS = 300_000
#: Texts split before their new parts are encoded.
TEXTS_TOGETHER = 200
#: Characters that stand for the 256 bytes: letters that sentencepiece treats as plain.
BYTE_CHARACTERS = "".join(chr(0x4E00 + b) for b in range(256))


def read_ranks(lines: list[str]) -> list[bytes]:
    """Vocabulary entries in rank order from the lines of a .tiktoken file."""
    pairs = [line.split() for line in lines if line.strip()]
    entries = {int(rank): base64.b64decode(piece) for piece, rank in pairs}
    if sorted(entries) != list(range(len(entries))):
        raise ValueError("ranks must run from 0 without gaps")
    return [entries[rank] for rank in range(len(entries))]


def build_model(entries: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks."""
    model = model_format.ModelProto()
    for rank, entry in enumerate(entries):
        model.pieces.add(piece=entry.decode("latin-1").translate(BYTE_CHARACTERS), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=model_format.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_format.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    for name in ("unk_id", "bos_id", "eos_id", "pad_id"):
        setattr(model.trainer_spec, name, len(entries) if name == "unk_id" else -1)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Codec:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, entries: list[bytes]):
        self.entries = np.array(entries, dtype=object)
        self.whole = {entry: np.uint32(rank).tobytes() for rank, entry in enumerate(entries)}
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=build_model(entries))
        self.split = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}

    def _learn(self, parts: list[str]) -> None:
        """Remember the ids of parts. One that is itself an entry is that entry."""
        raw = [part.encode() for part in parts]
        rest = [k for k, r in enumerate(raw) if r not in self.whole]
        ids = self.pieces.encode([raw[k].decode("latin-1").translate(BYTE_CHARACTERS) for k in rest], num_threads=1)
        self.known.update(zip(parts, (self.whole.get(r) for r in raw)))
        self.known.update((parts[k], np.array(i, dtype="<u4").tobytes()) for k, i in zip(rest, ids))

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; parts not met before are encoded in one call for all texts."""
        split = [self.split.findall(text) for text in texts]
        if len(self.known) > REMEMBERED_PARTS:
            self.known.clear()
        if missing := set().union(*split).difference(self.known):
            self._learn(list(missing))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, parts)), dtype="<u4") for parts in split]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.entries[ids])


def _encode_batches(batches: Iterator[pa.RecordBatch], entries, text: str, ids: bool) -> Iterator[pa.RecordBatch]:
    codec = Codec(entries.value)
    for batch in batches:
        found = [tokens for first in range(0, len(batch), TEXTS_TOGETHER)
                 for tokens in codec.encode_all([value or "" for value in batch.column(text)[first:first + TEXTS_TOGETHER].to_pylist()])]
        counts = [len(tokens) for tokens in found]
        digests = [hashlib.sha256(tokens).hexdigest() for tokens in found]
        decoded = [hashlib.sha256(codec.decode(tokens)).hexdigest() for tokens in found]
        columns = [*batch.columns, pa.array(counts, pa.int64()), pa.array(digests), pa.array(decoded)]
        names = [*batch.schema.names, "n_tokens", "ids_sha256", "decoded_sha256"]
        if ids:
            ends = np.cumsum([0, *counts])
            flat = pa.array(np.concatenate([*found, np.zeros(0, "<u4")]).astype(np.int32))
            columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat))
            names.append("ids")
        yield pa.RecordBatch.from_arrays(columns, names)


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text", ids: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    Adds ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit integers),
    ``decoded_sha256`` (of the decoded bytes) and, if wanted, ``ids``. A null text
    is encoded as an empty one, which has no ids. Rows are independent, so equal
    rows get equal results. Columns of ``docs`` with the names added are replaced.
    ``ranks_path`` is a file on the machine of the Spark driver, which sends the
    vocabulary to the executors.
    """
    spark = docs.sparkSession
    ship_package(spark)
    added = ["n_tokens", "ids_sha256", "decoded_sha256", "ids"]
    docs = docs.select([f"`{c}`" for c in docs.columns if c not in added])
    with open(ranks_path) as lines:
        entries = spark.sparkContext.broadcast(read_ranks(lines.readlines()))
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema],
                        "n_tokens long, ids_sha256 string, decoded_sha256 string", *["ids array<int>"] * ids])
    return docs.mapInArrow(lambda batches: _encode_batches(batches, entries, text, ids), schema)
