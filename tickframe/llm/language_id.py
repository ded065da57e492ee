"""Language identification in two steps: the family, then the language within it.

Close relatives are told apart by other letters than distant languages are.
Linear support vector machines first decide between families, one family
against another, and then between the languages of the winning family. All of
them read the same hashed character n-grams, so a text is scanned once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Languages by family, as ISO 639-1 codes. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indic": "bn gu hi mr ne pa ur",
}
FEATURES = 4096
_SLICE = 262_144


def _grams(text: str) -> Iterator[np.ndarray]:
    """Hashed runs of one to three characters, a slice of the text at a time."""
    text = " " + text.lower() + " "
    for at in range(0, len(text), _SLICE):
        codes = np.frombuffer(text[at : at + _SLICE + 2].encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint32)
        run = codes[:_SLICE].copy()
        yield (run * np.uint32(2654435761)) >> np.uint32(20)
        for n in (1, 2):
            size = min(_SLICE, len(codes) - n)
            run = run[:size] * np.uint32(1_000_003) + codes[n : n + size]
            yield (run * np.uint32(2654435761)) >> np.uint32(20)


def gram_shares(text: str) -> np.ndarray:
    """Share of each feature among the n-grams of a text."""
    counts = sum(np.bincount(g, minlength=FEATURES) for g in _grams(text))
    return counts / max(1, counts.sum())


@dataclass
class LanguageModel:
    """Pairwise separators: a positive margin speaks for the first of the pair."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    biases: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.families or text is None or not any(map(str.isalpha, text)):
            return "und", 0.0
        total, count = np.zeros(len(self.pairs)), 0
        for grams in _grams(text):
            if self.pairs:
                total += self.weights[np.minimum(grams, FEATURES - 1)].sum(axis=0, dtype=np.float64)
            count += len(grams)
        margins = dict(zip(self.pairs, total / count + self.biases))
        family, sure = self._winner(sorted(self.families), margins)
        language, sure_within = self._winner(self.families[family], margins)
        return language, sure * sure_within

    @staticmethod
    def _winner(names: list[str], margins: dict[tuple[str, str], float]) -> tuple[str, float]:
        """The name that wins most comparisons, then by margin; and how sure its closest comparison is."""
        own = {n: [m if a == n else -m for (a, b), m in margins.items() if n in (a, b) and a in names and b in names] for n in names}
        best = max(names, key=lambda n: (sum(m > 0 for m in own[n]), sum(own[n])))
        return best, 1 / (1 + math.exp(-2 * max(-20.0, min(20.0, *own[best], 20.0))))


def separate(rows: np.ndarray, first: np.ndarray, penalty: float = 1e-3, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine (squared hinge loss) that is positive where ``first``.

    Features are scaled to equal spread while fitting; accelerated gradient steps on all rows at once.
    """
    scale = 1 / np.maximum(rows.std(axis=0), 1e-6) / math.sqrt(rows.shape[1])
    x = np.hstack([(rows - rows.mean(axis=0)) * scale, np.ones((len(rows), 1), rows.dtype)])
    y = np.where(first, 1.0, -1.0).astype(rows.dtype)
    # Both classes weigh the same, however many rows each has.
    share = np.where(first, 0.5 / max(1, first.sum()), 0.5 / max(1, (~first).sum())).astype(rows.dtype)
    step = 1 / (2 * float((share * (x * x).sum(axis=1)).sum()) + penalty)
    weights = ahead = np.zeros(x.shape[1], rows.dtype)
    for i in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (penalty * ahead - 2 * ((share * y * slack) @ x))
        ahead = new + i / (i + 3) * (new - weights)
        weights = new
    found = weights[:-1].astype(np.float64) * scale
    return found, float(weights[-1] - found @ rows.mean(axis=0))


def train(labelled: DataFrame, sample_per_language: int = 300, id_column: str = "doc_id", text_column: str = "text",
          language_column: str = "lang") -> LanguageModel:
    """Fit the separators on at most ``sample_per_language`` documents of each language, chosen by a hash of id and text.

    Rows that repeat both id and text count once. The features of the sample,
    16 KB for each text, are gathered on Spark's driver. Without any labelled
    text that has letters, the model has no ``families``.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("key", F.xxhash64("id", "text"))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("key").alias("n")).collect()}  # one row per language
    if not counts:
        return LanguageModel({}, [], np.empty((FEATURES, 0)), np.empty(0))
    # The counts are estimates: more than needed pass the hash, and the smallest keys of each language are kept.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, (1.5 * sample_per_language + 20) / max(1, n)))])

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: gram_shares(t).astype("<f4").tobytes())

    place = F.pmod("key", F.lit(2**40))
    chosen = rows.where(place <= share[F.col("lang")] * 2.0**40).dropDuplicates(["lang", "key"])
    ranked = chosen.select("lang", "key", features("text").alias("features")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(place, "key")))
    sample = ranked.where(F.col("rank") <= sample_per_language).orderBy("lang", "rank").collect()
    languages = np.array([r["lang"] for r in sample], dtype=object)
    shares = np.stack([np.frombuffer(r["features"], "<f4") for r in sample]) if sample else np.empty((0, FEATURES), "f4")

    family_of = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
    families: dict[str, list[str]] = {}
    for language in sorted(set(languages)):
        families.setdefault("family " + family_of.get(language, language), []).append(language)
    own_family = np.array(["family " + family_of.get(x, x) for x in languages], dtype=object)
    pairs, fitted = [], []
    for labels, names in [(own_family, sorted(families)), *((languages, own) for own in families.values())]:
        for a, b in combinations(names, 2):
            used = (labels == a) | (labels == b)
            fitted.append(separate(shares[used], labels[used] == a))
            pairs.append((a, b))
    weights = np.stack([w for w, _ in fitted], axis=1) if fitted else np.empty((FEATURES, 0))
    return LanguageModel(families, pairs, weights, np.array([bias for _, bias in fitted]))


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text", name: str = "language") -> DataFrame:
    """``docs`` with a struct column ``name`` of ``lang`` and ``score`` (0 to 1).

    A text that is null or has no letters, or any text if the model learned
    no language, is ``und`` with score 0. An existing column ``name`` is replaced.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return docs.withColumn(name, predict(text_column))
