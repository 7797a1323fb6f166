"""Language of a text, by the probability of its words under all segmentations into pieces.

Every language has a probability for each piece of a fixed public vocabulary. A word's probability is the sum
over all ways to cut it into pieces, a text's is the product over its words. Piece probabilities are expected
counts over the labelled texts, with all segmentations weighed by the vocabulary's ranks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.llm.pieces import (SPACE_MARK, Lattice, Vocabulary, distinct_words, load_vocabulary,
                                   rank_probabilities, text_blocks, text_codes)
from breachlens.sources.tables import read_table

UNDETERMINED = "und"
BLOCK_CHARACTERS = 2_000_000
SMOOTHING = 0.1


@dataclass
class LanguageModel:
    """Languages in order, and the probability of each piece in each language."""

    languages: list[str]
    vocabulary: Vocabulary
    probabilities: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _words(texts: list[str]) -> tuple[list, np.ndarray]:
    """Distinct words of the texts by length, marked as word starts, and where each text ends."""
    texts = [t.lower() for t in texts]
    codes = text_codes("".join(texts))
    letter = np.zeros(len(codes) + 1, np.int8)
    letter[:-1] = _letters()[codes]
    ends = np.cumsum([len(t) for t in texts])
    steps = np.diff(letter, prepend=0)
    inner = ends[:-1][(ends[:-1] > 0) & (ends[:-1] < len(codes))]
    joined = inner[(letter[inner] == 1) & (letter[inner - 1] == 1)]  # words that touch across two texts
    starts = np.sort(np.append(np.flatnonzero(steps == 1), np.unique(joined)))
    stops = np.sort(np.append(np.flatnonzero(steps == -1), np.unique(joined)))
    return distinct_words(codes, starts, stops - starts), ends


def _marked(words: np.ndarray) -> np.ndarray:
    return np.concatenate([np.full((len(words), 1), SPACE_MARK, words.dtype), words], axis=1)


def train(docs: DataFrame, text: str = "text", language: str = "lang", vocabulary: str | None = None) -> LanguageModel:
    """Fit on all rows with a text and a language.

    Tasks return sums by language and piece, so what reaches the driver is bounded by the vocabulary times the
    number of languages. Without such a row the model has no languages and finds every text undetermined.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).cast("string").alias("language"))
    pieces = load_vocabulary(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((pieces, rank_probabilities(pieces)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, p = shared.value
        uses: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, labels = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, last in text_blocks(texts, BLOCK_CHARACTERS):
                names, of = np.unique(np.array(labels[first:last], dtype=object), return_inverse=True)
                groups, ends = _words(texts[first:last])
                for words in groups:
                    label = of[np.searchsorted(ends, words.starts, side="right")]
                    weights = np.bincount(words.which * len(names) + label, minlength=len(words.codes) * len(names))
                    found = Lattice(vocabulary, _marked(words.codes)).expected(p, weights.reshape(-1, len(names)))
                    for k, name in enumerate(names):
                        uses[name] = uses.get(name, 0.0) + found[:, k]
        for name, sums in uses.items():
            some = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(some), pa.string()), pa.array(some, pa.int32()), pa.array(sums[some])],
                                             ["language", "piece", "uses"])

    sums = (known.mapInArrow(count, "language string, piece int, uses double")
            .groupBy("language", "piece").agg(F.sum("uses").alias("uses")).toPandas())
    languages = sorted(sums["language"].unique())
    table = np.full((len(pieces.pieces) + 1, len(languages)), SMOOTHING)
    np.add.at(table, (sums["piece"].to_numpy(), np.searchsorted(languages, sums["language"])), sums["uses"].to_numpy())
    return LanguageModel(languages, pieces, table / table.sum(axis=0))


def text_scores(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Log probability of each text in each language; all 0 for a text without a letter."""
    scores = np.zeros((len(texts), len(model.languages)))
    for first, last in text_blocks(texts, BLOCK_CHARACTERS):
        groups, ends = _words(texts[first:last])
        for words in groups:
            each = Lattice(model.vocabulary, _marked(words.codes)).log_total(model.probabilities)
            text = np.searchsorted(ends, words.starts, side="right")
            for k in range(len(model.languages)):
                scores[first:last, k] += np.bincount(text, each[words.which, k], last - first)
    return scores


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The columns of ``docs`` in a struct ``row``, with lang_pred and score.

    ``score`` is the share of the best language in the sum over all languages. Texts that are null or without a
    letter, and all texts if the model has no languages, are ``und`` with score 0. Of equal languages the first by
    name is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    # Declared nondeterministic so that a filter on the language does not find it a second time.
    find = _finder(shared).asNondeterministic()
    return (docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), find(docs[text]).alias("found"))
            .select("row", "found.lang_pred", "found.score"))


def _finder(shared):
    @F.arrow_udf("lang_pred string, score double")
    def find(column: pa.Array) -> pa.Array:
        model, texts = shared.value, [t or "" for t in column.to_pylist()]
        names, score = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        if model.languages:
            logs = text_scores(model, texts)
            some = logs[:, 0] < 0
            best = logs.max(axis=1, keepdims=True)
            names[some] = np.array(model.languages, dtype=object)[logs.argmax(axis=1)][some]
            score[some] = (1 / np.exp(logs - best).sum(axis=1))[some]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang_pred", "score"])
    return find


def held_out(key: Column) -> Column:
    """A quarter of the rows by key, kept from training so that accuracy can be measured on them."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_of_documents(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Predicted language of every document, by a model fitted on the labelled documents that are not held out."""
    docs = read_table(spark, tables, "documents")
    model = train(docs.where(~held_out(docs["doc_id"])), vocabulary=vocabulary)
    return identify(docs.select("doc_id", "text"), model).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")
