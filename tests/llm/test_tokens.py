"""Encoding and counting against the libraries that the vocabulary files belong to."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slotwise.llm import bpe, pretokens, token_counts

SPECIAL = "<|endoftext|>"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of letters, blanks, signs and pieces of special strings, and some very long or repetitive ones."""
    rnd = random.Random(1)
    signs = [*" \n\t'a-bBésß!1²漢🙂́\x1c\x85", "  ", "'ll", "'s", SPECIAL, "<|endof", " the", "ing"]
    mixed = ["".join(rnd.choices(signs, k=rnd.randint(0, 40))) for _ in range(1500)]
    words = ["".join(rnd.choices("aeinorst", k=rnd.randint(1, 30))) for _ in range(500)]
    return [None, "", " ", "a" * 3000, " " * 500, "ab" * 2000, SPECIAL * 3, " ".join(words), *words, *mixed]


#: Made-up texts without blanks, as long lines of dashes or Chinese pages have them.
UNBROKEN = ["a" * 200_000, "-" * 50_001, "漢字" * 50_000, "ab漢c" * 20_000, "1" * 50_000 + "x", "\n" * 50_000 + "x", "a1" * 20_000]


@pytest.mark.parametrize("block_chars", [1, 1 << 20])
def test_encoding_equals_the_library_and_decodes_to_the_text(spark, texts, block_chars):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=pretokens.PATTERN, mergeable_ranks=bpe.Codec(ranks).ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "n_tokens long, text string").withColumn("id", F.col("n_tokens"))
    out = bpe.with_tokens(docs, ranks, block_chars=block_chars).withColumn("again", bpe.decoded(F.col("tokens"), ranks))
    for row in out.collect():
        want = library.encode_ordinary(texts[row.id] or "")
        assert np.frombuffer(row.tokens, "<u4").tolist() == want and row.n_tokens == len(want)
        assert row.again == row.decoded and bytes(row.decoded).decode() == (texts[row.id] or "")
    assert bpe.with_tokens(docs.limit(0), ranks).count() == 0


@pytest.mark.parametrize("budget", [0, 1, 7, 1024])
def test_counts_and_fitting_prefixes_equal_the_library(spark, texts, budget):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)

    def count(text):
        return len(library.encode(text, add_special_tokens=False).ids)

    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    for row in token_counts.with_token_counts(docs, token_counts.read_tokenizer(path), budget).collect():
        text = texts[row.id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), count(text))
        assert row.over_limit == (row.n_tokens > budget)
        fits = row.fitting_chars
        assert count(text[:fits]) <= budget
        assert fits == len(text) or text.startswith(SPECIAL, fits) or count(text[: fits + 1]) > budget


def test_unbroken_texts_equal_the_libraries():
    folder = os.environ["TOKENIZER_DIR"]
    codec = bpe.Codec(bpe.read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken")))
    encoding = tiktoken.Encoding("test", pat_str=pretokens.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    path = os.path.join(folder, "byte_bpe_50k.json")
    counter, library = token_counts.PrefixCounter(token_counts.read_tokenizer(path)), Tokenizer.from_file(path)
    assert [np.frombuffer(t, "<u4").tolist() for t in codec.encode(UNBROKEN)] == [encoding.encode_ordinary(t) for t in UNBROKEN]
    for text, (total, fits) in zip(UNBROKEN, counter.measure(UNBROKEN, 100), strict=True):
        assert total == len(library.encode(text, add_special_tokens=False).ids)
        sizes = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in (fits, fits + 1)]
        assert sizes[0] <= 100 < sizes[1]
