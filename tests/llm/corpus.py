"""Small synthetic text corpora for tests."""

import random
import re

from tests.helpers import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  two",
    "ONE two\nthree",
    " É é ß İ \u00a0 no\u2003break 日本語 😀 ",
    "nul \x00 inside \x00\x00",
    "x" * 300 + " " + "x" * 299 + "y",
]


def generate_text(seed, n_words, vocab_size=400):
    """Generate text with Zipf-distributed word frequencies, as in natural language."""
    ranks = range(1, vocab_size + 1)
    sampled_ranks = random.Random(seed).choices(
        ranks, [1 / rank for rank in ranks], k=n_words
    )
    return " ".join(f"w{rank}" for rank in sampled_ranks)


def create_documents(spark, texts):
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return create_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))


def with_clashing_columns(df, *names):
    """Add columns whose names collide with operators' output or internal columns."""
    internal_cols = (
        "_record",
        "_lookup0",
        "_table_key0",
        "_salt",
        "id",
        "key",
        "count",
        "a.b",
    )
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in (*internal_cols, *names)]
    )


def reference_tokenize(text):
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def collect_sorted(df, key="doc_id"):
    """Collect a DataFrame's rows as dictionaries, sorted by ``key`` with nulls last."""
    return df.toArrow().sort_by(key).to_pylist()
