"""Tests for the compiled tokenizer and token counts, using the tokenizers library as the reference."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopstrata.llm import queries
from shopstrata.llm import tokenizer as tokenizer_module
from shopstrata.llm.token_counts import count_tokens
from shopstrata.llm.tokenizer import CompiledTokenizer, get_default_vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows
from tests.support import assert_rows

REFERENCE_TOKENIZER = Tokenizer.from_file(get_default_vocabulary_path())
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　'stmd1٣!é中😀́",
    "re",
    "ve",
    "ll",
    "the",
    "  ",
    "<|endoftext|>",
    "<|",
]


def library_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def assert_same_tokens(tokenizer: CompiledTokenizer, texts: list[str]) -> None:
    text_array = pa.array(texts, pa.string())
    expected = list(map(library_ids, texts))
    ids, offsets = tokenizer.encode(text_array, end_id=2)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets)[1:-1]] == [
        [*tokens, 2] for tokens in expected
    ]
    assert tokenizer.count(text_array).tolist() == list(map(len, expected))


@pytest.fixture(scope="module")
def compiled() -> CompiledTokenizer:
    """Return a tokenizer with a low state limit to force frequent state table resets."""
    return CompiledTokenizer(get_default_vocabulary_path(), max_states=2000)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=8,
    )
)
def test_tokens_match_reference_for_arbitrary_text(compiled, texts):
    assert_same_tokens(compiled, texts)


def test_tokens_match_reference_across_long_runs_and_slice_boundaries(
    compiled, monkeypatch
):
    monkeypatch.setattr(tokenizer_module, "SLICE_BYTES", 300)
    rng = random.Random(0)
    long_runs = [
        "a" * 70_001,
        " " * 999,
        "=" * 1001,
        "ab" * 500,
        "".join(rng.choices("etaoin", k=70_000)),
    ]
    assert_same_tokens(
        compiled,
        [*long_runs, generate_text(1, 500), "".join(rng.choices(FRAGMENTS, k=5000))],
    )


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="byte-level BPE"):
        CompiledTokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_edge_case_counts_match_reference_with_small_chunk_size(spark):
    rows = [*EDGE_CASE_ROWS, (20, "".join(random.Random(1).choices(FRAGMENTS, k=5000)))]
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in rows
    ]
    assert_rows(count_tokens(documents(spark, rows), chunk_size=16), expected)


def test_empty_input_returns_no_counts(spark):
    assert_rows(count_tokens(documents(spark, [])), [])


def test_sample_data_counts_match_reference(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            (n_tokens := len(library_ids(text))),
            n_tokens > 512,
        )
        for doc_id, text in rows
    ]
    assert_rows(queries.token_counts(spark, str(data_dir)), expected)
