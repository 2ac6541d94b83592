"""Token files against the tokenizer itself, and the pair grammar as an exact round trip."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from flowlens.llm import token_files
from flowlens.llm.pair_grammar import compress, decode
from flowlens.session import scratch_path

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", None, "The cat's hat.\n\nThe cat's hat.\tÉté à  la　plage ", "#", " ", "a   b \n c", "<|endoftext|> 12 345", "x\x1c y\u0085   z",
         "one two three " * 4000, "one two three " * 4000, "……… 😀😀 don't'll"]


@pytest.fixture
def files(spark, docs, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 5000)
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(docs(*[(7 * k % 11, text) for k, text in enumerate(TEXTS)], (None, "no id")), VOCABULARY, path, end_id=2)
    return path


@pytest.fixture
def expected():
    """(doc_id, ids) in order, each text tokenised as a whole."""
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    texts = sorted((7 * k % 11, text or "") for k, text in enumerate(TEXTS))
    return [(i, [*tokenizer.encode(text, add_special_tokens=False).ids, 2]) for i, text in [(None, "no id"), *texts]]


def test_documents_read_back_in_order(spark, files, expected):
    rows = sorted(token_files.read_documents(spark, files).collect(), key=lambda r: r.start)
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == expected
    assert [r.start for r in rows] == np.cumsum([0, *[len(ids) for _, ids in expected[:-1]]]).tolist()
    assert [r.n_tokens for r in rows] == [len(ids) for _, ids in expected]


def test_any_stretch_reads_alone(spark, files, expected):
    flat = [i for _, ids in expected for i in ids]
    for start, stop in ((0, 1), (3, 40), (20_000, 20_100), (len(flat) - 2, len(flat) + 9), (5, 5)):
        assert token_files.read_ids(spark, files, start, stop).tolist() == flat[start:stop]


def test_empty_table(spark, docs):
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(docs((1, "a")).limit(0), VOCABULARY, path, end_id=2)
    assert token_files.read_documents(spark, path).count() == 0


@pytest.mark.parametrize("kinds", [1, 2, 9, 3000])
def test_grammar_round_trip(kinds):
    random = np.random.default_rng(kinds)
    ids = random.integers(0, kinds, 20_000).astype(np.uint32)
    ends = np.append(np.unique(random.integers(1, 20_000, 300)), 20_000)
    grammar, symbol_ends = compress(ids, ends, kinds)
    assert (decode(grammar) == ids).all()
    assert len(grammar.symbols) < 0.8 * len(ids) or kinds == 3000
    lengths = np.append(np.ones(kinds, int), grammar.lengths)[grammar.symbols]
    assert (lengths.cumsum()[symbol_ends - 1] == ends).all(), "no symbol spans two texts"
    for start, stop in random.integers(0, 20_000, (50, 2)):
        assert (decode(grammar, start, stop) == ids[start:stop]).all()
