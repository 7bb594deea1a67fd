"""Predict the language of documents in two steps.

The language family is decided first, then linear support vector machines,
one for each pair of languages, tell the closely related languages of that
family apart.  Both see the frequencies of letters and of sequences of two and
three letters in the whole text.  A family is decided the same way, by a
machine for each pair of families.

Texts that are NULL or hold no letter are ``und`` with score 0.  Rows are
predicted one by one, so repeats, NULL ids and other columns change nothing.
With one known language every text with a letter gets it; with none, ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agency_metrics.llm.learning import in_fold, sigmoid
from agency_metrics.sources.tables import read_table

UNKNOWN = "und"

#: Families of closely related languages; a language not listed is a family by itself.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa ur",
    "turkic": "az kk ky tr tt uz",
}
FAMILY_OF = {language: family for family, names in FAMILIES.items() for language in names.split()}

#: Rows to learn from, at most, shared out among the languages; the folds of the ids and the one held out.
MAX_TRAINING_ROWS = 6_000
FOLDS, HELD_OUT = 4, 2
FEATURES = 1024
PENALTY = 1e-4


def _letters() -> np.ndarray:
    """UTF-8 bytes with everything but letters made 0: ASCII letters in lower case, all bytes above ASCII."""
    return np.array([b if b > 127 or chr(b).isalpha() else 0 for b in range(256)], dtype=np.uint32)


LETTERS = _letters()


def profile(text: str) -> np.ndarray:
    """Root frequencies of hashed sequences of one to three letters, of length 1."""
    a = LETTERS[np.frombuffer(f" {text} ".lower().encode(), dtype=np.uint8)]
    a = a[np.append(True, (a[1:] != 0) | (a[:-1] != 0))]  # one gap between words
    two = a[:-1] * np.uint32(257) + a[1:]
    three = two[:-1] * np.uint32(257) + a[2:]
    total = np.zeros(FEATURES)
    for size, grams in enumerate((a, two, three), 1):
        mixed = (grams + np.uint32(size)) * np.uint32(2654435761)
        total += np.bincount(mixed >> np.uint32(22), minlength=FEATURES)
    root = np.sqrt(total)
    return (root / np.linalg.norm(root)).astype(np.float32)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def fit_machine(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """A linear support vector machine with squared hinge loss; y is 1 or -1, the intercept comes last."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))  # both sides weigh the same
    w = np.zeros(x.shape[1])
    active = np.ones(len(x), dtype=bool)
    for _ in range(20):
        own = x[active] * share[active, None]
        w = np.linalg.solve(own.T @ x[active] + PENALTY * np.eye(x.shape[1]), own.T @ y[active])
        inside = y * (x @ w) < 1
        if (inside == active).all() or not inside.any():
            break
        active = inside
    return w


class Choice:
    """Chooses among classes by one machine for each pair."""

    def __init__(self, x: np.ndarray, names: np.ndarray):
        self.names = sorted(set(names))
        self.pairs = list(combinations(range(len(self.names)), 2))
        self.weights = []
        for a, b in self.pairs:
            first, second = names == self.names[a], names == self.names[b]
            self.weights.append(fit_machine(x[first | second], np.where(first, 1.0, -1.0)[first | second]))

    def best(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the class that wins most pairs, the larger sum of chances among ties; its lowest chance."""
        chances = np.ones((len(x), len(self.names), len(self.names)))
        for (a, b), w in zip(self.pairs, self.weights):
            chances[:, a, b] = sigmoid(3 * (x @ w[:-1] + w[-1]))
            chances[:, b, a] = 1 - chances[:, a, b]
        won = (chances > 0.5).sum(axis=2) + chances.sum(axis=2) / (2 * len(self.names))
        best = won.argmax(axis=1)
        return best, chances.min(axis=2)[np.arange(len(x)), best]


class LanguageModel:
    """A choice among families, and one among the languages of each family."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        families = np.array([FAMILY_OF.get(name, name) for name in languages])
        self.families = Choice(x, families)
        self.languages = [Choice(x[families == f], languages[families == f]) for f in self.families.names]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, chance = self.families.best(x)
        names = np.full(len(x), UNKNOWN, dtype=object)
        for i, choice in enumerate(self.languages):
            rows = np.flatnonzero(family == i)
            if len(rows):
                best, own = choice.best(x[rows])
                names[rows] = np.array(choice.names, dtype=object)[best]
                chance[rows] *= own
        return names, chance


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
                  max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel | None:
    """Learn from a sample of documents with a known language outside the held-out fold."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(language_col).alias("language"))
    rows = rows.where(F.col("language").isNotNull() & F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id"), FOLDS, HELD_OUT))
    # The most frequent languages, as many as the sample has room for.
    counts = rows.groupBy("language").count().orderBy(F.desc("count"), "language").limit(max_rows // 20).collect()
    if not counts:
        return None
    each = max_rows // len(counts)
    shares = F.create_map(*[F.lit(v) for r in counts for v in (r.language, each / r["count"])])
    chosen = rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < shares[F.col("language")] * 1_000_000)

    def profiled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["text"].map(has_letter).astype(bool)]
            yield pd.DataFrame({"language": batch["language"], "profile": [profile(t).tobytes() for t in batch["text"]]})

    found = chosen.select("text", "language").mapInPandas(profiled, "language string, profile binary").toPandas()
    if found.empty:
        return None
    return LanguageModel(np.stack([np.frombuffer(p, dtype=np.float32) for p in found["profile"]]), found["language"].to_numpy())


def language(text: Column, model: LanguageModel | None) -> Column:
    """Struct of ``language`` and ``score`` (0 to 1) of a text column."""

    @F.pandas_udf("language string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = np.full(len(batch), UNKNOWN, dtype=object), np.zeros(len(batch))
            rows = [i for i, t in enumerate(batch) if has_letter(t)]
            if model and rows:
                names[rows], scores[rows] = model.predict(np.stack([profile(batch.iloc[i]) for i in rows]))
            yield pd.DataFrame({"language": names, "score": scores})

    return predicted(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    found = docs.select("doc_id", language(F.col("text"), fit_languages(docs)).alias("found"))
    return found.select("doc_id", in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"),
                        F.col("found.language").alias("lang_pred"), "found.score")
