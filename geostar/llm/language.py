"""Language identification in two steps: first the family, then the language within it.

Each step is a set of one-versus-one linear support vector machines over
hashed letter trigrams.  Closely related languages are only ever told apart by
machines trained on nothing but their family.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, FloatType, StringType, StructField, StructType

#: Language families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ["da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
UNKNOWN = "und"
SIZE = 2048
PIECE = 1 << 20
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[*range(65), *range(91, 97), *range(123, 128)]] = 32  # all ASCII but letters counts as a gap


def trigrams(text: str | None) -> np.ndarray:
    """Square roots of hashed trigram counts over the whole text, scaled to length one; all zero without a letter.

    A gap stands before and after the text, so a single letter has a trigram too.
    """
    count = np.zeros(SIZE)
    if text and any(map(str.isalpha, text)):
        data = b" " + text.encode("utf-8", "surrogatepass") + b" "
        for i in range(0, len(data), PIECE):
            b = _FOLD[np.frombuffer(data[i : i + PIECE + 2], np.uint8)]
            code = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
            count += np.bincount((code * np.uint32(2654435761)) >> np.uint32(21), minlength=SIZE)
        count = np.sqrt(count)
        count /= np.linalg.norm(count) or 1.0
    return count


def support_vector_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights that separate ``y`` = 1 from -1: squared hinge loss, both sides weighing the same, by accelerated descent."""
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    w = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        slope = penalty * ahead - 2 * x.T @ (share * y * short)
        new = ahead - slope / (4 + penalty)
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


class Choice(NamedTuple):
    """One-versus-one machines between ``names``; ``weights`` follow their pairs."""

    names: list[str]
    weights: np.ndarray

    def decide(self, x: np.ndarray) -> tuple[str, float]:
        """The name with the most won pairs, and how sure its closest pair is, 0 to 1."""
        if len(self.names) == 1:
            return self.names[0], 1.0
        pairs, margin = list(combinations(range(len(self.names)), 2)), self.weights @ x
        won = np.zeros((len(self.names), 2))
        for (a, b), m in zip(pairs, margin):
            won[a if m >= 0 else b] += (1, abs(m))
        best = max(range(len(won)), key=lambda i: tuple(won[i]))
        own = [m if a == best else -m for (a, b), m in zip(pairs, margin) if best in (a, b)]
        return self.names[best], float(1 / (1 + np.exp(-4 * min(own))))


def _choice(x: np.ndarray, label: np.ndarray) -> Choice:
    names = sorted(set(label))
    weights = []
    for a, b in combinations(names, 2):
        among = (label == a) | (label == b)
        weights.append(support_vector_machine(x[among], np.where(label[among] == a, 1.0, -1.0)))
    return Choice(names, np.array(weights))


class LanguageModel(NamedTuple):
    family: Choice
    within: dict[str, Choice]

    def predict(self, text: str | None) -> tuple[str, float]:
        x = trigrams(text)
        if not x.any() or not self.family.names:
            return UNKNOWN, 0.0
        family, sure = self.family.decide(x)
        language, more = self.within[family].decide(x)
        return language, sure * more


def train(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", key_col: str = "doc_id", per_language: int = 500) -> LanguageModel:
    """Learns from ``labelled``; rows without language or letters teach nothing.

    Of each language about ``per_language`` rows are used, chosen by a hash of
    ``key_col``; only their trigram counts reach the driver.
    """
    known = labelled.where(F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not sizes:
        return LanguageModel(Choice([], np.empty((0, SIZE))), {})
    share = F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, per_language / n)])
    drawn = F.pmod(F.xxhash64(key_col), F.lit(1_000_000)) / 1_000_000 < F.element_at(share, F.col(lang_col))
    count = F.pandas_udf(lambda t: t.map(lambda x: trigrams(x).astype(np.float32)), ArrayType(FloatType()))
    rows = known.where(drawn).select(F.col(lang_col).alias("lang"), count(text_col).alias("x")).collect()
    x = np.array([r.x for r in rows], float).reshape(-1, SIZE)
    some = x.any(axis=1)
    x, lang = x[some], np.array([r.lang for r in rows], object)[some]
    of = {code: family for family, codes in FAMILIES.items() for code in codes}
    family = np.array([of.get(code, code) for code in lang], object)
    return LanguageModel(_choice(x, family), {f: _choice(x[family == f], lang[family == f]) for f in sorted(set(family))})


def has_letter(text: Column) -> Column:
    """Whether a text has a letter and so can be in a language; a null text has none."""
    return F.pandas_udf(lambda t: t.map(lambda x: any(map(str.isalpha, x or ""))).astype(bool), BooleanType())(text)


def predict(text: Column, model: LanguageModel) -> Column:
    """``struct<lang, score>`` of a whole text: ``und`` with score 0 if it is null or has no letter.

    A model that has learned no language answers that for every text.
    """
    kind = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])

    def batch(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return F.pandas_udf(batch, kind)(text)
