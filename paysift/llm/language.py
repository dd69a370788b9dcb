"""Language identification with hyperdimensional letter-trigram profiles.

Every letter has a random vector of +1 and -1. A trigram's vector is the product of its
letters' vectors, each rotated by its place; a text's profile is the sum over its trigrams. A
language's prototype sums the unit profiles of its texts, and a text gets the language whose
prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.rows import kept_rows, table, texts_of

UNDETERMINED = "und"
DIMENSIONS = 512
#: Code 0 separates words, 1 to 26 are a to z, all other letters share the rest.
LETTERS = 64


@cache
def letter_codes() -> np.ndarray:
    codes = np.zeros(0x110000, np.uint8)
    for c in range(len(codes)):
        if (letter := chr(c)).isalpha():
            codes[c] = c - 96 if "a" <= letter <= "z" else 27 + c % (LETTERS - 27)
    return codes


@cache
def letter_vectors() -> np.ndarray:
    return np.random.default_rng(20).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))


class Profiles:
    """Profiles of texts; vectors of trigrams met so far are kept (at most 64 cubed)."""

    def __init__(self):
        self.slots = np.full(LETTERS**3, -1, np.int32)
        self.vectors = np.empty((0, DIMENSIONS), np.int8)
        self.used = 0

    def _vectors(self, trigrams: np.ndarray) -> np.ndarray:
        if len(new := trigrams[self.slots[trigrams] < 0]):
            if self.used + len(new) > len(self.vectors):
                room = np.empty((2 * self.used + len(new), DIMENSIONS), np.int8)
                room[: self.used] = self.vectors[: self.used]
                self.vectors = room
            letters = letter_vectors()
            first, second, third = new // LETTERS**2, new // LETTERS % LETTERS, new % LETTERS
            self.vectors[self.used : self.used + len(new)] = (
                np.roll(letters, 2, 1)[first] * np.roll(letters, 1, 1)[second] * letters[third]
            )
            self.slots[new] = np.arange(self.used, self.used + len(new))
            self.used += len(new)
        return self.vectors[self.slots[trigrams]]

    def of(self, text: str | None) -> tuple[np.ndarray | None, int]:
        """The text's profile as a unit vector, none without a letter; and how many different trigrams it has."""
        points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
        codes = letter_codes()[points].astype(np.int32)
        if not codes.any():
            return None, 0
        codes = np.concatenate(([0], codes, [0]))
        codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
        trigrams, counts = np.unique(
            (codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], return_counts=True
        )
        profile = counts.astype(np.float32) @ self._vectors(trigrams).astype(np.float32)
        return profile / max(float(np.linalg.norm(profile)), 1e-9), len(trigrams)


class LanguageModel:
    """Prototypes of languages, in the languages' order by name."""

    def __init__(self, languages: list[str], prototypes: np.ndarray):
        self.languages = languages
        self.prototypes = prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)

    def predictions(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float, int]]:
        """Language, cosine and number of different trigrams of each text.

        The cosine is cut to 0 to 1; ties go to the first name.
        """
        profiles = Profiles()
        for text in texts:
            profile, n_trigrams = profiles.of(text)
            if profile is None or not self.languages:
                yield UNDETERMINED, 0.0, n_trigrams
            else:
                cosines = self.prototypes @ profile
                best = int(np.argmax(cosines))
                yield self.languages[best], min(1.0, max(0.0, float(cosines[best]))), n_trigrams


def known_texts(documents: DataFrame, samples_per_language: int | None) -> DataFrame | None:
    """`lang` and `text` of all rows that have both, or of about so many of each language; none if no row has both.

    A sample is drawn by a hash of `doc_id`, evenly over all rows.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    if samples_per_language is None:
        return known.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, samples_per_language / n)])
    return known.where(chance < share[F.col("lang")]).select(F.col("lang").cast("string"), F.col("text").cast("string"))


def fit_languages(
    documents: DataFrame, eligible: Column | None = None, samples_per_language: int | None = None
) -> LanguageModel:
    """Prototypes from all texts, or from about `samples_per_language` of each language.

    `documents` has `doc_id`, `text` and `lang`; rows without text or language teach nothing.
    """
    sample = known_texts(documents if eligible is None else documents.where(eligible), samples_per_language)
    if sample is None:
        return LanguageModel([], np.zeros((0, DIMENSIONS)))

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles, sums = Profiles(), {}
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if (profile := profiles.of(text)[0]) is not None:
                    sums[language] = sums.get(language, 0) + profile.astype(np.float64)
        for language, total in sums.items():
            yield pa.RecordBatch.from_pydict(
                {"lang": [language] * DIMENSIONS, "place": list(range(DIMENSIONS)), "total": total}
            )

    rows = (
        sample.mapInArrow(bundled, "lang string, place long, total double")
        .groupBy("lang", "place")
        .agg(F.sum("total").alias("total"))
        .collect()
    )
    languages = sorted({row["lang"] for row in rows})
    prototypes = np.zeros((len(languages), DIMENSIONS))
    for row in rows:
        prototypes[languages.index(row["lang"]), row["place"]] = row["total"]
    return LanguageModel(languages, prototypes)


def identify_languages(
    documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: `id`, `lang_pred` and `score`, the cosine with that language's prototype.

    Null texts and texts without a letter are `und` with score 0. Repeated rows each get a
    result; other columns are ignored.
    """

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores, _ = zip(*model.predictions(batch.column(1).to_pylist())) if len(batch) else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["id", "lang_pred", "score"],
            )

    texts = texts_of(documents, id_column, text_column)
    return texts.mapInArrow(predicted, f"id {texts.schema['id'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that learns from four fifths of the ids."""
    documents = table(spark, folder, "documents")

    def held_out(doc_id: str) -> Column:
        return F.crc32(F.col(doc_id).cast("string")) % 5 == 0

    model = fit_languages(documents, ~held_out("doc_id"))
    return identify_languages(documents, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "lang_pred", "score"
    )


def size_class(n_trigrams: int) -> int:
    """Two classes for each doubling of the number of different trigrams."""
    return int(2 * np.log2(max(1, n_trigrams)))


#: Share of the usual cosine that a text in a language has at least. Texts in others stay below a third.
LEAST_SHARE = 0.4


def least_cosines(documents: DataFrame, model: LanguageModel, samples_per_language: int | None = None) -> dict[str, np.ndarray]:
    """For each language, the cosine that a text of each size class must have.

    It is a share of the median over all texts, or over a sample. More trigrams give a higher
    cosine, so a class's median is at most that of any larger class. Classes without a text take
    the limit of the next smaller one, or 0. Cosines count to four decimals, so that a class has a
    bounded number of different ones.
    """
    limits = {language: np.zeros(size_class(LETTERS**3) + 1) for language in model.languages}
    if (texts := known_texts(documents, samples_per_language)) is None:
        return limits

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.predictions(batch.column(1).to_pylist())
            rows = [{"lang": language, "size": size_class(n), "score": int(score * 1e4) / 1e4} for language, score, n in found]
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"lang": pa.string(), "size": pa.int64(), "score": pa.float64()}))

    counts = texts.mapInArrow(measured, "lang string, size long, score double").groupBy("lang", "size", "score").count()
    medians = counts.groupBy("lang", "size").agg(F.percentile("score", 0.5, F.col("count")))
    least = dict.fromkeys(limits, 1.0)
    for language, size, score in sorted(medians.where(F.col("lang") != UNDETERMINED).collect(), key=lambda row: -row["size"]):
        least[language] = min(least[language], LEAST_SHARE * score)
        unset = limits[language][size:] == 0
        limits[language][size:][unset] = least[language]
    return limits


def keep_known_languages(
    documents: DataFrame, samples_per_language: int | None = None, samples_for_limits: int | None = None
) -> DataFrame:
    """Documents in a language that the table's own `lang` values teach.

    Rejects texts without a letter, and texts that resemble their nearest language much less than is
    usual for texts of their size. Few different trigrams give a low cosine in any language.
    """
    model = fit_languages(documents, samples_per_language=samples_per_language)
    limits = least_cosines(documents, model, samples_for_limits)

    def known(texts: list[str | None]) -> list[bool]:
        return [
            language != UNDETERMINED and score >= limits[language][size_class(n_trigrams)] - 1e-6
            for language, score, n_trigrams in model.predictions(texts)
        ]

    return kept_rows(documents, "text", known)
