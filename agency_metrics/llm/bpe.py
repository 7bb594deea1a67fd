"""Encode documents with a word-level BPE tokenizer, and decode the ids again.

The tokenizer is a ``tokenizers`` JSON file of a lower-casing BPE model with
word ends.  Words are encoded by speculation: an Aho-Corasick automaton
proposes the greedy longest tokens, every pair of neighbouring tokens is
checked in one vectorised pass, and only words with a pair that the merge
rules would not leave standing are merged step by step.  A token sequence is
the model's encoding exactly when each neighbouring pair is its own encoding,
so the result equals plain merging.

NULL texts count as empty; an empty text has no tokens.  Special-token strings
in a text become their single ids, as the library does.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agency_metrics.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"

#: Words per vectorised pass, and words remembered by a task before it forgets them all.
WORDS_PER_PASS = 200_000
REMEMBERED_WORDS = 600_000

NONE = 1 << 30  # the rank of a pair that no rule merges

END = "\n"  # marks the end of a word; the byte alphabet below never contains it

#: What the split pattern of the tokenizer finds, in full and for texts whose characters are all in SIMPLE.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+")
SPLIT_SIMPLE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
NOT_SIMPLE = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ]")


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordBpe:
    """A tokenizer file, ready to encode lists of words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.token = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        marked = {i: t.removesuffix(suffix) + END if t.endswith(suffix) else t for t, i in model["vocab"].items()}
        self.text_of = marked
        self.id_of = {t: i for i, t in marked.items()}
        vocab, pairs = model["vocab"], [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        self.rank = {(vocab[a], vocab[b]): i for i, (a, b) in enumerate(pairs)}
        self.result = [vocab[a + b] for a, b in pairs]
        # A greedy token may leave the end mark over; as a token of its own it fits no neighbour.
        self.lone_end = max(marked) + 1
        self.closes = np.zeros(self.lone_end + 1, dtype=bool)
        self.closes[[self.lone_end, *(i for i, t in marked.items() if t.endswith(END))]] = True
        self.automaton = ahocorasick.Automaton()
        self.automaton.add_word(END, self.lone_end)
        for i, t in marked.items():
            self.automaton.add_word(t, i)
        self.automaton.make_automaton()
        self.bytes_to_text = str.maketrans(byte_alphabet())
        self.stands: dict[int, bool] = {}
        self.memory: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The words of one text without special tokens, normalised."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return (SPLIT if NOT_SIMPLE.search(text) else SPLIT_SIMPLE).findall(text)

    def merged(self, text: str) -> list[int]:
        """The tokens of one word (its end marked), by applying merges in order of rank."""
        ids = [self.id_of[c] for c in (*text[:-2], text[-2:])] if text.endswith(END) else [self.id_of[c] for c in text]
        rank = self.rank.get
        ranks = [rank(pair, NONE) for pair in zip(ids, ids[1:])]
        while ranks and (least := min(ranks)) < NONE:
            i = ranks.index(least)
            ids[i:i + 2] = [self.result[least]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), NONE)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), NONE)
        return ids

    def learn(self, words: list[str]) -> None:
        """Encode distinct words and remember their ids (as bytes) and token texts."""
        shown = [w.encode().decode("latin-1").translate(self.bytes_to_text) + END for w in words]
        ids = np.fromiter((i for _, i in self.automaton.iter_long("".join(shown))), dtype=np.int64)
        ends = np.flatnonzero(self.closes[ids])
        starts = np.concatenate([[0], ends[:-1] + 1])
        # A token is checked with its right neighbour, and a word's only token by itself (-1).
        alone = starts == ends
        right = np.append(ids[1:], -1)
        right[ends] = -1
        key = ids << 17 | (right + 1)
        distinct, where = np.unique(key, return_inverse=True)
        good = np.fromiter(map(self._stands, distinct.tolist()), dtype=bool, count=len(distinct))[where]
        good[ends[~alone]] = True
        fails = np.add.reduceat(~good, starts) > 0
        ids, memory = ids.tolist(), self.memory
        for word, text, a, b, wrong in zip(words, shown, starts.tolist(), (ends + 1).tolist(), fails.tolist()):
            own = self.merged(text) if wrong else ids[a:b]
            memory[word] = struct.pack(f"<{len(own)}I", *own)

    def _stands(self, key: int) -> bool:
        """Whether a pair of tokens (or a token by itself) is its own encoding."""
        if (known := self.stands.get(key)) is None:
            ids = [key >> 17] + [(key & 0x1FFFF) - 1] * bool(key & 0x1FFFF)
            known = self.stands[key] = self.lone_end not in ids and self.merged("".join(self.text_of[i] for i in ids)) == ids
        return known

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, packed as little-endian unsigned 32-bit integers."""
        waiting: list[list[str]] = []
        size = 0
        for text in texts:
            words: list[str] = []
            for part in self.special_split.split(text or ""):
                words += [part] if part in self.special else self.split(part)
            waiting.append(words)
            size += len(words)
            if size >= WORDS_PER_PASS:
                yield from self._packed(waiting)
                waiting, size = [], 0
        yield from self._packed(waiting)

    def _packed(self, texts: list[list[str]]) -> Iterator[bytes]:
        if len(self.memory) > REMEMBERED_WORDS:
            self.memory.clear()
        memory = self.memory
        memory.update((text, struct.pack("<I", i)) for text, i in self.special.items())
        if new := list({w for words in texts for w in words if w not in memory}):
            self.learn(new)
        for words in texts:
            yield b"".join([memory[w] for w in words])

    def decode(self, packed: bytes) -> str:
        """The tokens of packed ids as text, a space between them (the tokenizer file has no decoder)."""
        return " ".join([self.token[i] for i in np.frombuffer(packed, dtype="<u4").tolist()])


@functools.cache
def word_bpe(path: str) -> WordBpe:
    """One tokenizer, with the words it remembers, for each Python worker."""
    return WordBpe(path)


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``token_ids`` and ``decoded``.

    ``token_ids`` is binary, little-endian unsigned 32-bit integers, the form
    in which training jobs map token files into memory; ``decoded`` is the
    text the ids decode to.  Every row is encoded on its own, so repeated
    rows, NULL ids and other columns change nothing; an empty table gives an
    empty table.  The tokenizer file must be readable on every executor at
    the same path.
    """

    @F.pandas_udf("token_ids binary, decoded string")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = word_bpe(tokenizer_file)
        for texts in batches:
            ids = list(model.encode(texts))
            yield pd.DataFrame({"token_ids": ids, "decoded": [model.decode(x) for x in ids]})

    rows = docs.select(F.col(id_col).alias("doc_id"), encoded(F.col(text_col)).alias("encoded"))
    return rows.select("doc_id", "encoded.token_ids", "encoded.decoded")


def default_tokenizer_file() -> str:
    """The word-level tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encoded_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), default_tokenizer_file())
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
