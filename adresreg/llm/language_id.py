"""Language identification with a string kernel.

Two texts are as similar as the sets of short character sequences they hold:
the blended spectrum kernel |A & B| / sqrt(|A| |B|) over all sequences of one
to three bytes.  A bounded sample of labelled documents trains one ridge
regression per language in the feature space that a few landmark documents
span (Nystroem's method).  The kernel is linear in the sets' indicator vectors,
so the landmarks fold into one matrix, and a batch of texts is scored by one
matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adresreg.llm.tables import in_small_batches, read_table

BITS = 13                 # sequences are hashed to 2**13 places
SAMPLE = 400              # about so many documents of each language are learned from
LANDMARKS = 40            # of each language
RIDGE = 0.1
UNKNOWN = "und"
# ASCII letters in lower case, other ASCII characters as spaces, the rest as it is.
FOLD = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))


def has_letter(text: str) -> bool:
    """Whether ``text`` has a letter; figures such as 2, ½ or ² are none."""
    return any(map(str.isalpha, text))


def spectrum(text: str) -> np.ndarray:
    """Indicator of the byte sequences of length 1 to 3 in ``text``."""
    data = np.frombuffer(b" " + b" ".join(text.encode().translate(FOLD).split()) + b" ", np.uint8).astype(np.uint32)
    present = np.zeros(1 << BITS, np.float32)
    code = data
    for n in range(3):
        if n:
            code = code[:-1] << np.uint32(8) | data[n:]
        present[(code + np.uint32(n << 24)) * np.uint32(2654435761) >> np.uint32(32 - BITS)] = 1
    return present


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # [place, language]

    def score(self, spectra: np.ndarray) -> np.ndarray:
        return spectra @ self.weights / np.sqrt(np.maximum(spectra.sum(axis=1, keepdims=True), 1))


def fit_languages(spectra: np.ndarray, labels: list[str]) -> LanguageModel:
    """One-versus-rest kernel ridge regression on Nystroem features."""
    languages = sorted(set(labels))
    scaled = spectra / np.sqrt(np.maximum(spectra.sum(axis=1, keepdims=True), 1))
    chosen = [k for name in languages for k in [i for i, x in enumerate(labels) if x == name][:LANDMARKS]]
    landmarks = scaled[chosen]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    keep = values > 1e-6 * values.max()
    to_features = landmarks.T @ (vectors[:, keep] / np.sqrt(values[keep]))
    features = scaled @ to_features
    # Every language counts the same, however many documents it has.
    targets = np.array([[x == name for name in languages] for x in labels], float)
    weight = (1 / targets.sum(axis=0))[targets.argmax(axis=1)][:, None] * len(labels) / len(languages)
    ridge = features.T @ (weight * features) + RIDGE * np.eye(features.shape[1])
    return LanguageModel(languages, (to_features @ np.linalg.solve(ridge, features.T @ (weight * targets))).astype(np.float32))


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Fit on about ``sample`` documents (doc_id, text, lang) of each language,
    chosen by a hash of doc_id; None without labelled text."""
    known = labelled.filter("lang is not null and doc_id is not null and text is not null")
    counts = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.packbits(spectrum(t).astype(bool)).tobytes())

    part = F.element_at(F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n)))),
                        F.col("lang"))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part * 1_000_000
    rows = sorted(known.filter(chosen).select("lang", "doc_id", packed("text").alias("bits")).collect())
    if not rows:
        return None
    spectra = np.array([np.unpackbits(np.frombuffer(r.bits, np.uint8)) for r in rows], np.float32)
    return fit_languages(spectra, [r.lang for r in rows])


def predicted_language(text: Column, model: LanguageModel | None) -> Column:
    """A struct of the most likely language (lang) and its score from 0 to 1.

    Null texts and those without letters are ``und`` with score 0, as is every
    text if no language was learned.
    """
    @F.pandas_udf("lang string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            real = np.array([k for k, t in enumerate(texts) if model and t is not None and has_letter(t)], int)
            for at in range(0, len(real), 256):
                some = real[at:at + 256]
                scores = model.score(np.array([spectrum(texts.iloc[k]) for k in some]))
                lang[some] = np.array(model.languages, object)[scores.argmax(axis=1)]
                score[some] = scores.max(axis=1).clip(0, 1)
            yield pd.DataFrame({"lang": lang, "score": score})

    # Else the optimiser would run it once for a filter on the result and once more for its use.
    return predict.asNondeterministic()(text)


def held_out() -> Column:
    """Whether a document is kept out of training: a fixed quarter of all."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.filter(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), predicted_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def keep_known_languages(docs: DataFrame, least: float = 0.1) -> DataFrame:
    """``docs`` without those that have no language or score under ``least``;
    ``lang`` becomes the predicted language.  Null texts and those without
    letters have no language, so they go."""
    docs = in_small_batches(docs)
    model = learn_languages(docs.filter(~held_out()))
    found = docs.select(F.struct("*").alias("row"), predicted_language(F.col("text"), model).alias("found"))
    return (found.filter((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= least))
            .select(*(F.col("found.lang" if name == "lang" else f"row.`{name}`").alias(name) for name in docs.columns)))
