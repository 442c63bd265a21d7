"""Test lookup-table token counts against tokenizing each text in full."""

import os
import random

import pytest
import sentencepiece
import tokenizers

from panelcast.llm import queries
from panelcast.llm.token_counts import TokenCounter
from tests.helpers import physical_plan, read_stored_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    collect_sorted,
    with_clashing_columns,
)


def reference_token_counts(tokenizer_file, texts):
    path, texts = f"{os.environ['TOKENIZER_DIR']}/{tokenizer_file}", [
        text or "" for text in texts
    ]
    if tokenizer_file.endswith(".model"):
        return list(map(len, sentencepiece.SentencePieceProcessor(path).encode(texts)))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_counts_match_reference_tokenizer(spark, name):
    whitespace = [" "] * 6 + [
        "\n",
        "\r\n",
        "\t",
        "▁",
        "\u00a0",
        "\u3000",
        "\u2003",
        "\x1c",
        "\x85",
    ]
    non_whitespace = [
        "the",
        "The",
        "'s",
        "'",
        "é",
        "\u0301",
        "12",
        ".",
        ";",
        "日本",
        "😀",
        "\x00",
        "ΟΣ",
    ]
    fragments = [
        *whitespace,
        *non_whitespace,
        "<s>",
        "</s>",
        "<unk>",
        "<0x0A>",
        "<|endoftext|>",
    ]
    rng = random.Random(name)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4000)]
    texts += [
        *EDGE_CASE_TEXTS,
        " " * 999,
        "é" * 5000,
        generate_text(1, 100_000),
        *["again and again"] * 50,
    ]
    docs = with_clashing_columns(create_documents(spark, texts), "n_tokens", "n_bytes")
    counter = TokenCounter.fit(
        docs, name, table_bits=9, sample_docs=500, cache_size=300
    )
    assert 0 < (counter.keys != 0).sum() < 2**9
    rows = collect_sorted(counter.count(docs))
    assert [row["n_tokens"] for row in rows] == reference_token_counts(name, texts)
    assert [row["n_bytes"] for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    assert "Exchange" not in physical_plan(counter.count(docs))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_counter_fitted_on_empty_corpus_matches_reference(spark, texts):
    counter = TokenCounter.fit(create_documents(spark, texts), queries.TOKENIZER_FILE)
    for input_texts in (texts, ["some words "]):
        rows = collect_sorted(counter.count(create_documents(spark, input_texts)))
        assert [row["n_tokens"] for row in rows] == reference_token_counts(
            queries.TOKENIZER_FILE, input_texts
        )


def test_rejects_tokenizer_that_merges_across_spaces(spark, tmp_path):
    bpe_model = tokenizers.models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])
    tokenizers.Tokenizer(bpe_model).save(str(tmp_path / "merging.json"))
    with pytest.raises(ValueError, match="across spaces"):
        TokenCounter.fit(create_documents(spark, []), str(tmp_path / "merging.json"))


def test_token_counts_flags_documents_over_limit(spark, small_market):
    texts = (
        read_stored_table(small_market, "documents")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        (count, count > 4096)
        for count in reference_token_counts(queries.TOKENIZER_FILE, texts)
    ]
    rows = collect_sorted(queries.token_counts(spark, small_market))
    assert [(row["n_tokens"], row["over_limit"]) for row in rows] == expected
