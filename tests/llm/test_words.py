"""Test vectorized tokenization and hashing against plain Python string operations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlab.llm.corpus import SLICE_BYTES, iter_text_slices
from basketlab.llm.words import (
    WHITESPACE_TOKEN_CLASSES,
    WORD_PUNCT_TOKEN_CLASSES,
    WORD_TOKEN_CLASSES,
    TextBuffer,
)
from tests.llm.corpora import tokenize

TEXTS_STRATEGY = st.lists(st.none() | st.text("aAé\x00 \n", max_size=60), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    hashes = (
        TextBuffer.of(pa.array(texts, pa.string()))
        .tokens(WHITESPACE_TOKEN_CLASSES)
        .ngrams(ngram_size)
    )
    expected = [
        list(zip(*[tokenize(text)[offset:] for offset in range(ngram_size)]))
        for text in texts
    ]
    assert hashes.sizes.tolist() == list(map(len, expected))
    assert hashes.distinct().sizes.tolist() == [len(set(ngrams)) for ngrams in expected]
    ngrams = sum(expected, [])
    values = hashes.values.tolist()
    assert len(set(ngrams)) == len(set(values)) == len(set(zip(ngrams, values)))


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    a, b = "a" * 8, "b" * 8
    words = [
        a + b,
        b + a,
        a + a + b,
        a + b + a,
        a + b + "c",
        a + b + "d",
        a + "\x00",
        a,
    ]
    assert len(
        set(TextBuffer.of(pa.array(words)).tokens(WHITESPACE_TOKEN_CLASSES).values)
    ) == len(words)


def test_token_classes_keep_split_or_drop_punctuation():
    texts = TextBuffer.of(pa.array(["skipped", "Wait... what?!"]).slice(1))
    token_classes = (
        WHITESPACE_TOKEN_CLASSES,
        WORD_PUNCT_TOKEN_CLASSES,
        WORD_TOKEN_CLASSES,
    )
    assert [
        [texts.data[start:end] for start, end in zip(*texts.spans(classes))]
        for classes in token_classes
    ] == [
        [b"Wait...", b"what?!"],
        [b"Wait", b"...", b"what", b"?!"],
        [b"Wait", b"what"],
    ]


def test_text_slices_preserve_rows_and_have_bounded_size():
    texts = ["x" * (SLICE_BYTES // 3), None, "", "y" * (2 * SLICE_BYTES)] * 4
    batch = pa.record_batch({"text": texts})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in iter_text_slices([batch], "text")
    ]
    assert sum(slices, []) == texts
    assert all(
        sum(len(text or "") for text in slice_texts[:-1]) <= SLICE_BYTES
        for slice_texts in slices
    )
