"""Tests comparing the array kernels with pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.arrays import argsort_hashes, concat_ranges, run_sums
from panelcast.llm.tasks import chunk_slices
from panelcast.llm.words import Words
from tests.llm.corpus import reference_tokenize

property_test_settings = settings(max_examples=200, deadline=None, database=None)


def group_words_by_text(words):
    tokens = words.strings(np.arange(len(words.starts)))
    return [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@property_test_settings
@given(st.lists(st.text(" \t\n\x0b\x1c\x00aAbé\u00a0😀", max_size=90), min_size=1))
def test_tokens_match_reference_and_map_one_to_one_to_hashes(texts):
    words = Words.of(pa.array(["before", *texts])[1:]).lower_cased()
    assert group_words_by_text(words) == [reference_tokenize(text) for text in texts]
    tokens = sum(group_words_by_text(words), [])
    hashes = words.hashes().tolist()
    assert (
        len(set(tokens))
        == len(set(hashes))
        == len(set(zip(tokens, hashes, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * n + "b" + "a" * (149 - n) for n in range(150)]
    assert len(set(Words.of(pa.array(variants)).hashes().tolist())) == 150


def test_normalized_words_ignore_case_punctuation_and_unicode_form():
    texts = ["“Straße”—it's ＯＫ, e\u0301té_2!", "日本 語x", "..."]
    expected = [["strasse", "it", "s", "ok", "été", "2"], ["日", "本", "語", "x"], []]
    assert group_words_by_text(Words.normalized(pa.array(texts))) == expected


@property_test_settings
@given(st.lists(st.one_of(st.integers(0, 9), st.integers(0, 2**64 - 1))))
def test_argsort_hashes_matches_stable_argsort(values):
    hashes = np.array(values, np.uint64)
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()


def test_run_sums_and_concat_ranges_handle_empty_runs():
    assert run_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]
    assert concat_ranges(np.array([5, 0, 9]), np.array([2, 0, 1])).tolist() == [5, 6, 9]


def test_chunk_slices_cover_all_rows_within_size_and_row_limits():
    sizes = np.array([0, 0, 0, 0, 4, 50, 1, 9, 3])
    chunks = [sizes[row_slice].tolist() for row_slice in chunk_slices(sizes, 10, 3)]
    assert sum(chunks, []) == sizes.tolist()
    assert all(len(chunk) <= 3 and sum(chunk[:-1]) < 10 for chunk in chunks)
