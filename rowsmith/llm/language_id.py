"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and everything but letters becomes a single space.  The
n-grams' counts per language are summed over all labelled documents; their
log-probabilities form one matrix of a size fixed by the number of languages,
which every task gets.  A text's score is the probability of the chosen
language given the text.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.sources.tables import read_table

FEATURES = 1 << 15
LENGTHS = (2, 3)
UNDETERMINED = "und"
# Characters of a text that are handled at a time.
PIECE = 1 << 20


def _letters(codes: np.ndarray) -> np.ndarray:
    """Which code points are letters, asking once for each distinct one."""
    known = np.zeros(int(codes.max(initial=0)) + 1, bool)
    used = np.flatnonzero(np.bincount(codes)) if len(known) < 1 << 16 else np.unique(codes)
    known[used] = [chr(c).isalpha() for c in used]
    return known[codes]


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of a text's hashed n-grams, or None if it has no letter."""
    total = None
    for start in range(0, len(text or ""), PIECE):
        codes = np.frombuffer(text[start:start + PIECE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = _letters(codes)
        if not letters.any():
            continue
        codes = np.where(letters, codes, 32)
        follows_space = np.concatenate([[False], codes[:-1] == 32])
        codes = codes[letters | ~follows_space]
        codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
        total = np.zeros(FEATURES, np.int64) if total is None else total
        rolling = codes
        for n in range(2, max(LENGTHS) + 1):
            rolling = rolling[:-1] * np.uint32(0x01000193) ^ codes[n - 1:]
            if n in LENGTHS:
                mixed = rolling * np.uint32(0x9E3779B1)
                total += np.bincount(mixed >> np.uint32(32 - FEATURES.bit_length() + 1), minlength=FEATURES)
    return total


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """(languages, log-probabilities) from the ``text`` and non-null ``lang`` of ``labelled``.

    The matrix has a row per language and a column per hashed n-gram, with add-one smoothing.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                found = ngram_counts(text.as_py())
                if found is not None:
                    totals[lang.as_py()] = totals.get(lang.as_py(), 0) + found
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used)), pa.array(used), pa.array(total[used])], ["lang", "feature", "n"])

    table = (labelled.where("lang IS NOT NULL").select("text", "lang")
             .mapInArrow(count, "lang string, feature bigint, n bigint")
             .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow())
    names = np.array(table.column("lang").to_pylist(), object)
    languages = sorted(set(names))
    counts = np.ones((len(languages), FEATURES))
    row = {lang: i for i, lang in enumerate(languages)}
    counts[[row[n] for n in names], table.column("feature").to_numpy()] += table.column("n").to_numpy()
    return languages, np.log(counts / counts.sum(1, keepdims=True)) if languages else counts


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    @F.arrow_udf("boolean")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([any(map(str.isalpha, t.as_py() or "")) for t in texts], pa.bool_())

    return found(text)


def predict(docs: DataFrame, languages: list[str], log_probabilities: np.ndarray) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, from ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if no language was learned.  Existing columns of these names are
    replaced.
    """
    weights = np.ascontiguousarray(log_probabilities.T)

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        chosen, scores = [], []
        for text in texts:
            counts = ngram_counts(text.as_py()) if languages else None
            if counts is None:
                chosen.append(UNDETERMINED)
                scores.append(0.0)
                continue
            used = np.flatnonzero(counts)
            likelihood = counts[used] @ weights[used]
            best = int(likelihood.argmax())
            chosen.append(languages[best])
            scores.append(float(1 / np.exp(likelihood - likelihood[best]).sum()))
        return pa.StructArray.from_arrays([pa.array(chosen), pa.array(scores, pa.float64())], ["lang", "score"])

    return (docs.withColumn("_identified", identify("text")).withColumn("lang_pred", F.col("_identified.lang"))
            .withColumn("score", F.col("_identified.score")).drop("_identified"))


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that is kept for measuring, by the CRC-32 of their ids."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def learn_from_labels(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """What :func:`learn` finds in the documents that aren't held out."""
    return learn(docs.where(~held_out(F.col("doc_id"))))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns of :func:`predict`, learned from the documents that aren't held out."""
    return predict(docs, *learn_from_labels(docs))


def language_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document in ``folder``."""
    docs = read_table(spark, folder, "documents")
    return identify_languages(docs).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
