"""Score documents for toxicity after undoing disguises.

Abusive words are often disguised: ``1d10t``, ``s t u p i d``, ``i.d.i.o.t``,
``stuuupid``.  A noisy-channel model restores them: each character of a
suspicious token may stand for itself, for letters it resembles, or for
nothing (a separator or a repeated letter); a Viterbi search finds the most
likely letters under a character model counted over all documents.  Plain
words need no search, unless the lexicon below does not know them and they have
a doubled letter (``iddiot``) or closing signs that may be letters (``a$$``).

The restored words are scored with a lexicon of words and word beginnings that
labelled toxic documents use more than others do, weighted by a lower bound of
their log odds.  A logistic regression, fitted on rows the lexicon has not
seen, turns a document's strongest words into a score.

NULL and empty texts hold no word and get the score of a text without
evidence; rows are scored one by one, so repeats and NULL ids change nothing.
Without labels every score is that of the smoothed prior.
"""

from __future__ import annotations

import heapq
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agency_metrics.llm.learning import fit_logistic, fold, in_fold, labelled_texts, sigmoid
from agency_metrics.sources.tables import read_table

#: Letters that digits and signs are used for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¥": "y",
}

#: Log probabilities of the channel: a look-alike for a letter, a separator put in, a letter repeated.
LOOKALIKE, SEPARATOR, REPEATED, UNKNOWN = -1.5, -0.7, -2.0, -4.0

#: Rows to learn from, at most, and the folds of the ids: 0 is held out, 1 fits the logistic regression.
MAX_TRAINING_ROWS = 20_000
FOLDS = 5
#: The lowest weight of an entry of the lexicon; the lengths of word beginnings.
LEAST_WEIGHT = 1.0
BEGINNINGS = range(4, 9)

REMEMBERED_TOKENS = 500_000
SYMBOLS = 27  # a to z, and 0 for everything between words
#: Characters counted at once, which bounds a task's memory.
SLICE = 1 << 20

SPACED = re.compile(r"(?<!\S)\S(?:[ .*_-]{1,2}\S){2,}(?!\S)")
BETWEEN = re.compile(r"[ .*_-]")
#: One-letter words left out on either side of a spelled-out word; with more of them only words of four letters and up
#: are looked for, since shorter ones also stand inside other spelled-out words.
NEIGHBOURS = 2
TRIPLE = re.compile(r"(.)\1\1")
REPEATS = re.compile(r"(.)\1+")
TRAILING = re.compile(r"(?:[^\w\s]{2,}|[.,;:!?)\]\"'…]+)$")
#: Closing signs that resemble no letter, and letters for those that do and end no sentence.
CLOSING = re.compile(rf"[^\w\s{re.escape(''.join(LOOKALIKES))}]+$")
SIGN_LETTERS = str.maketrans({sign: letters[0] for sign, letters in LOOKALIKES.items() if not sign.isalnum() and sign != "!"})
OPENING = "\"'([¿¡«"


def _letter_codes() -> np.ndarray:
    """For each Latin-1 byte the number of its letter without accents, 0 for others."""
    codes = np.zeros(256, dtype=np.int32)
    for b in range(256):
        base = unicodedata.normalize("NFKD", chr(b).lower())[:1]
        codes[b] = ord(base) - 96 if "a" <= base <= "z" else 0
    return codes


def slices(texts: Iterable[str], size: int = SLICE) -> Iterator[str]:
    """All texts as one, with gaps that no sequence of four bridges, in slices that share every sequence once."""
    waiting, length = ["    "], 4
    for text in texts:
        for start in range(0, len(text), size):
            waiting.append(text[start:start + size])
            length += len(waiting[-1])
            if length >= size:
                part = "".join(waiting)
                yield part
                waiting, length = [part[-3:]], 3
        waiting.append("    ")
        length += 4
    yield "".join(waiting)


def character_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``gram, n``: how often each sequence of four letters or word gaps occurs in all documents."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, total = _letter_codes(), np.zeros(SYMBOLS**4, dtype=np.int64)
        for part in slices(text for batch in batches for text in batch["text"]):
            c = codes[np.frombuffer(part.lower().encode("latin-1", "replace"), dtype=np.uint8)]
            total += np.bincount(((c[:-3] * SYMBOLS + c[1:-2]) * SYMBOLS + c[2:-1]) * SYMBOLS + c[3:], minlength=len(total))
        found = np.flatnonzero(total)
        yield pd.DataFrame({"gram": found, "n": total[found]})

    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    return texts.mapInPandas(counted, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def character_model(counts: DataFrame) -> np.ndarray:
    """Log probability of each letter after three others; shorter contexts smooth longer ones.

    There are 27 to the fourth power sequences, however large the corpus.
    """
    rows = counts.toPandas()
    n = np.zeros(SYMBOLS**4)
    n[rows["gram"].to_numpy(dtype=np.int64)] = rows["n"]
    n = n.reshape((SYMBOLS,) * 4)
    p = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(4):
        seen = n.sum(axis=tuple(range(3 - order)))
        p = (seen + 5 * p) / (seen.sum(axis=-1, keepdims=True) + 5)
    return np.log(p).astype(np.float32).ravel()


def restore(token: str, model: np.ndarray) -> str:
    """The most likely letters behind a disguised lower-case token."""
    beam = {0: (0.0, "")}  # by the last three letters
    previous = ""
    for char in token:
        base = unicodedata.normalize("NFKD", char)[:1]
        if "a" <= base <= "z":
            readings, nothing = [(base, 0.0)], REPEATED if base == previous else None
        else:
            readings = [(c, LOOKALIKE) for c in LOOKALIKES.get(char, "")]
            nothing = UNKNOWN if char.isalnum() else SEPARATOR
        previous = base
        new: dict[int, tuple[float, str]] = {}
        for last, (score, text) in beam.items():
            if nothing is not None and score + nothing > new.get(last, (-1e9, ""))[0]:
                new[last] = score + nothing, text
            for letter, cost in readings:
                gram = last * SYMBOLS + ord(letter) - 96
                reached = score + cost + float(model[gram])
                state = gram % SYMBOLS**3
                if reached > new.get(state, (-1e9, ""))[0]:
                    new[state] = reached, text + letter
        beam = new
    return max((score + float(model[last * SYMBOLS]), text) for last, (score, text) in beam.items())[1]


def plain_word(token: str, model: np.ndarray) -> str:
    """One lower-case token as a word: trailing signs go, disguises are undone."""
    word = TRAILING.sub("", token).lstrip(OPENING)
    if word.isalpha() and not TRIPLE.search(word):
        return word
    return restore(word, model) if sum(c.isalpha() or c in LOOKALIKES for c in word) > 2 else ""


def hidden_words(token: str, model: np.ndarray) -> Iterator[str]:
    """Further readings of a token: repeated letters left out, closing signs as letters."""
    word = CLOSING.sub("", token).lstrip(OPENING)
    body = TRAILING.sub("", word)
    if sum(c.isalpha() or c in LOOKALIKES for c in word) > 2 and (word != body or body.isalpha() and REPEATS.search(body)):
        yield restore(word, model)
        if word != body:
            yield plain_word(word.translate(SIGN_LETTERS), model)


def tokens_of(text: str | None) -> set[str]:
    """The distinct lower-case tokens of a text, spelled-out words joined, with and without one-letter neighbours."""
    text = (text or "").lower()
    tokens = set(text.split())
    for run in SPACED.findall(text):
        letters = BETWEEN.sub("", run)
        tokens.add(run.replace(" ", ""))
        tokens |= {letters[i:len(letters) - k] for i in range(NEIGHBOURS + 1) for k in range(NEIGHBOURS + 1) if len(letters) - i - k > 2}
    return tokens


def entries(word: str) -> list[str]:
    """What the lexicon may list of a word: the word, and beginnings of longer words (with a star)."""
    return [word, *(word[:k] + "*" for k in BEGINNINGS if len(word) > k)]


def learn_lexicon(texts: DataFrame, model: np.ndarray) -> dict[str, float]:
    """Weights of words and beginnings that rows of ``doc_id, text, label`` with label 1 use more."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"]):
                words = {plain_word(t, model) for t in tokens_of(text)} - {""}
                seen[int(label)].update({e for w in words for e in entries(w)})
                seen[int(label)][""] += 1  # the number of documents
            names = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"entry": names, "clean": [seen[0][e] for e in names], "toxic": [seen[1][e] for e in names]})

    counts = texts.mapInPandas(counted, "entry string, clean bigint, toxic bigint").groupBy("entry").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic >= 3").checkpoint()
    total = counts.where("entry = ''").first()
    if total is None or not total.clean:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / (total.toxic + 1)) - F.log((F.col("clean") + 0.5) / (total.clean + 1))
    doubt = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    best = counts.where("entry <> ''").select("entry", (odds - doubt).alias("weight")).where(F.col("weight") > LEAST_WEIGHT)
    return {r.entry: r.weight for r in best.collect()}  # as many as the labelled sample has, at most


class Evidence:
    """Finds the strongest words of texts; remembers tokens it has seen."""

    def __init__(self, lexicon: dict[str, float], model: np.ndarray):
        self.lexicon, self.model = lexicon, model
        self.starts = {e.rstrip("*")[:4] for e in lexicon}
        self.single = {REPEATS.sub(r"\1", s) for s in self.starts}
        self.lengths = sorted({len(e) for e in lexicon if len(e) > 3})
        self.memory: dict[str, tuple[float, str]] = {}

    def _weigh(self, token: str) -> tuple[float, str]:
        known = self._look_up(plain_word(token, self.model))
        if not known[0] and self._may_hide(token):
            known = max(map(self._look_up, hidden_words(token, self.model)), default=known)
        return known

    def _look_up(self, word: str) -> tuple[float, str]:
        if word[:4] not in self.starts:
            return 0.0, ""
        return max((self.lexicon.get(e, 0.0), word) for e in entries(word))

    def _may_hide(self, token: str) -> bool:
        """False if no reading of a token can begin like an entry: readings keep the order of its letters."""
        token = token.lstrip(OPENING).rstrip("\"').,;:?…")
        if token.isalpha() and not REPEATS.search(token):
            return False
        if not token.isascii():
            token = "".join(unicodedata.normalize("NFKD", c)[:1] for c in token)
        letters = REPEATS.sub(r"\1", token)
        return not (letters[:4].isascii() and letters[:4].isalpha()) or any(letters[:n] in self.single for n in range(1, 5))

    def _inside(self, run: str) -> Iterator[tuple[float, str]]:
        """Words of four letters and up within a run of single letters, wherever they stand."""
        letters = plain_word(BETWEEN.sub("", run), self.model)
        for i in range(len(letters) - 3):
            if letters[i:i + 4] in self.starts:
                yield max((self._look_up(letters[i:i + n]) for n in self.lengths), default=(0.0, ""))

    def strongest(self, text: str | None, n: int = 3) -> list[tuple[float, str]]:
        """The weights and restored forms of up to ``n`` words."""
        if len(self.memory) > REMEMBERED_TOKENS:
            self.memory.clear()
        memory, found = self.memory, {}
        for token in tokens_of(text):
            known = memory.get(token)
            if known is None:
                known = memory[token] = self._weigh(token)
            if known[0]:
                found[known[1]] = known[0]
        for run in SPACED.findall((text or "").lower()):
            found |= {word: weight for weight, word in self._inside(run) if weight}
        return heapq.nlargest(n, ((weight, word) for word, weight in found.items()))


def measures(found: list[tuple[float, str]]) -> list[float]:
    """What the logistic regression sees of a document: its strongest word, and the next two."""
    weights = [w for w, _ in found]
    return [max(weights, default=0.0), sum(weights[1:])]


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> Column:
    """A column of ``docs``: struct of ``score`` (0 to 1) and ``words`` (the restored words behind it)."""
    model = character_model(character_counts(docs, text_col))
    texts = labelled_texts(docs, labels, label_col, ~in_fold(F.col("doc_id"), FOLDS, 0), max_rows, id_col, text_col)
    lexicon = learn_lexicon(texts.where(fold(F.col("doc_id"), FOLDS) > 1), model)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        evidence = Evidence(lexicon, model)
        for batch in batches:
            x = np.array([measures(evidence.strongest(t)) for t in batch["text"]], dtype=float).reshape(-1, 2)
            yield pd.DataFrame({"top": x[:, 0], "next": x[:, 1], "label": batch["label"]})

    rows = texts.where(fold(F.col("doc_id"), FOLDS) == 1).mapInPandas(measured, "top double, next double, label int").toPandas()
    weights = fit_logistic(rows[["top", "next"]].to_numpy(dtype=float), rows["label"].to_numpy(dtype=float))

    @F.pandas_udf("score double, words array<string>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        evidence = Evidence(lexicon, model)
        for batch in batches:
            found = [evidence.strongest(t) for t in batch]
            x = np.array([[*measures(f), 1.0] for f in found]).reshape(-1, 3)
            yield pd.DataFrame({"score": sigmoid(x @ weights), "words": [[w for _, w in f] for f in found]})

    return scored(docs[text_col])


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    return docs.where(toxicity(docs, labels)["score"] < threshold)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, with the words that show it."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", toxicity(docs, read_table(spark, tables_dir, "labels")).alias("found"))
    return found.select(
        "doc_id", in_fold(F.col("doc_id"), FOLDS, 0).alias("held_out"), "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.words")
