"""Encoding is compared with tiktoken on the same rank file; decoding must give the text back."""

import hashlib
import os

import numpy as np
import pytest

tiktoken = pytest.importorskip("tiktoken")

from flowlens.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = ["", " ", "\n\n  x", "It's 12 o'clock", "naïve café 漢字 🙂", "a" * 3000, "don't!!! %%% \t\r\n end ", "<|endoftext|>", "  x", "\x00\x01"]


@pytest.fixture(scope="module")
def codec():
    with open(RANKS) as lines:
        return byte_bpe.Codec(byte_bpe.read_ranks(lines.readlines()))


def test_codec_equals_tiktoken_and_decodes_exactly(codec):
    ranks = {entry: rank for rank, entry in enumerate(codec.entries)}
    expected = tiktoken.Encoding("same", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in TEXTS:
        ids = codec.encode(text)
        assert ids.tolist() == expected.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_documents_with_nulls_and_clashing_columns(docs, codec):
    rows = byte_bpe.encode_documents(docs((1, None), (2, "hello world"), (2, "hello world"), (None, "")), RANKS).collect()
    by_text = {row.text: row for row in rows}
    assert len(rows) == 4 and by_text[None].n_tokens == by_text[""].n_tokens == 0 and by_text[None].ids == []
    assert by_text["hello world"].ids == codec.encode("hello world").tolist()
    assert by_text["hello world"].ids_sha256 == hashlib.sha256(np.array(by_text["hello world"].ids, "<u4").tobytes()).hexdigest()
    assert by_text["hello world"].size == "own"


def test_empty_table(docs):
    assert byte_bpe.encode_documents(docs(), RANKS).count() == 0


def test_ranks_with_gaps_are_refused():
    with pytest.raises(ValueError):
        byte_bpe.read_ranks(["YQ== 0", "Yg== 2"])
