"""Quality of texts by the votes of their nearest labelled neighbours in a latent-semantic space.

A text is the counts of its words, hashed, of its adjacent pairs of characters, letters and digits taken as kinds, and
of repeated words, all weighted by rarity.  Truncated singular vectors of a labelled sample span the latent space.  The sample's vectors are broadcast, every text is compared with
all of them in exact blocked products, and the labels of the nearest are weighted by their cosine.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from operator import eq
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts that the model keeps, chosen by a hash of their id; it bounds what is collected and broadcast.
SAMPLE = 4_000
DIMENSIONS = 32
NEIGHBOURS = 15
BLOCK = 512

#: Printable ASCII other than letters and digits, each a kind of its own beside capitals, other letters, digits, rest.
SIGNS = "\n !\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
KINDS = len(SIGNS) + 4
#: Features of form; those of words come after them.
FORMS = KINDS**2 + 1
WORD_BINS = 4096


def _kind(character: str) -> int:
    if character in SIGNS:
        return SIGNS.index(character)
    return len(SIGNS) + (0 if character.isupper() else 1 if character.isalpha() else 2 if character.isdigit() else 3)


_KIND = np.array([_kind(chr(c)) for c in range(0x3000)], np.int32)


@lru_cache(1 << 16)
def _bin(word: str) -> int:
    """The feature of a word, whatever its case and the signs around it."""
    return crc32(word.strip(SIGNS).lower().encode("utf-8", "surrogatepass")) % WORD_BINS


def features(text: str | None) -> np.ndarray:
    """Damped shares of the pairs of adjacent character kinds, of words like the one before and of hashed words, of the whole text."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = np.where(codes < len(_KIND), _KIND[np.minimum(codes, len(_KIND) - 1)], len(SIGNS) + 1)
    counts = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS**2)
    words = (text or "").split()
    repeated = sum(map(eq, words, words[1:])) / max(1, len(words) - 1)
    tally = Counter(words)
    bins = np.fromiter(map(_bin, tally), np.int64, len(tally))
    terms = np.bincount(bins, np.fromiter(tally.values(), np.float64, len(tally)), WORD_BINS)
    return np.sqrt(np.concatenate([counts / max(1, counts.sum()), [repeated], terms / max(1, len(words))])).astype(np.float32)


def _packed(row: np.ndarray) -> bytes:
    """Numbers of the features that are not 0, then their values."""
    used = np.flatnonzero(row)
    return used.astype("<u2").tobytes() + row[used].astype("<f4").tobytes()


class QualityModel(NamedTuple):
    """Weights and latent axes of the features, and the sample's unit vectors with their labels."""

    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def latent_space(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted latent axes of the features and where the rows of ``counts`` lie on them.

    The axes are the first right singular vectors after each feature is weighted by its rarity, found by subspace
    iteration.  ``counts`` is overwritten, as a second matrix of this size is most of what the fit would need.
    """
    weights = (np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))) + 1).astype(np.float32)
    counts *= weights
    # Words are many and rare, so their weights would drown the form of a text.
    form, terms = (np.sqrt(np.einsum("ij,ij->", x, x)) for x in (counts[:, :FORMS], counts[:, FORMS:]))
    balance = np.float32(form / max(terms, 1e-9))
    weights[FORMS:] *= balance
    counts[:, FORMS:] *= balance
    span = np.random.default_rng(0).standard_normal((counts.shape[1], min(2 * DIMENSIONS, len(counts))), np.float32)
    for _ in range(8):
        span, _ = np.linalg.qr(counts.T @ (counts @ span))
    _, sizes, turned = np.linalg.svd(counts @ span, full_matrices=False)
    axes = span @ turned[:DIMENSIONS][sizes[:DIMENSIONS] > 1e-4 * sizes[0]].T
    return weights[:, None] * axes, counts @ axes


def fit(labelled: DataFrame, label_col: str = "quality", text_col: str = "text", id_col: str = "doc_id", sample: int = SAMPLE) -> QualityModel:
    """Learn from at most ``sample`` rows with a label of 0 or 1; others teach nothing.  Texts are read whole."""

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _packed(features(t)), na_action=None)

    rows = labelled.select(F.col(label_col).alias("label"), F.col(text_col).alias("text"), F.col(id_col).alias("id")).where("label in (0, 1)")
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("label", counted("text").alias("counts")).toPandas()
    if drawn.empty:
        return QualityModel(np.zeros((FORMS + WORD_BINS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.float32))
    counts = np.zeros((len(drawn), FORMS + WORD_BINS), np.float32)
    for row, packed in zip(counts, drawn["counts"], strict=True):
        used = len(packed) // 6
        row[np.frombuffer(packed, "<u2", used)] = np.frombuffer(packed, "<f4", used, 2 * used)
    axes, vectors = latent_space(counts)
    return QualityModel(axes, _unit(vectors), drawn["label"].to_numpy(np.float32))


def votes(texts: list[str | None], model: QualityModel) -> np.ndarray:
    """Share of label 1 among each text's nearest neighbours, weighted by cosine; 0.5 if there are none.

    A text without any feature of the sample is as near to one neighbour as to another, so all of them vote.
    """
    if not len(model.labels):
        return np.full(len(texts), 0.5)
    near, out = min(NEIGHBOURS, len(model.labels)), []
    for at in range(0, len(texts), BLOCK):
        block = _unit(np.stack([features(t) for t in texts[at : at + BLOCK]]) @ model.axes)
        cosines = block @ model.vectors.T
        nearest = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
        weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0) + 1e-6
        shares = (weights * model.labels[nearest]).sum(axis=1) / weights.sum(axis=1)
        out.append(np.where(block.any(axis=1), shares, model.labels.mean()))
    return np.clip(np.concatenate(out), 0, 1)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of a text column from 0 to 1: the higher, the likelier is label 1."""

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(votes(texts.tolist(), model) if len(texts) else [], dtype="float64")

    return of.asNondeterministic()(text)


def with_quality_score(docs: DataFrame, model: QualityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` of the whole text and ``predicted``, 1 if it reaches ``threshold``, else 0.

    Null and empty texts get the share of label 1 in the sample.  Repeated rows get the same score, an empty table stays empty,
    and input columns named like the new ones are replaced.
    """
    return docs.withColumn("score", quality_score(F.col(text_col), model)).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
