"""Find documents that hold benchmark questions, also with changed figures.

Texts become templates: numbers, names (capitalised words) and units after a
number turn into typed placeholders.  A capital at the start of a sentence may
belong to a name or not, so each text is read both ways, and a third time
without names, so that exact copies match under headings and in capitals or
small letters.  Windows of template
words are hash-joined between documents and benchmark items, so a question
whose figures or names were replaced still matches.  To tell a
re-parameterised question from a text that only has the same shape, the slots
must be consistent: wherever the document follows the item, equal values of the
item stand for equal values of the document, and different ones for different
ones.  An item counts as leaked into a document when enough of its windows
match, or when the document repeats a passage of two windows' length word for
word, however long the item is.

Phrases that many items share, such as a common instruction, tell nothing about
any of them: windows found in more than ``COMMON_ITEMS`` items are left out of
the join and of the share, unless an item has no rarer ones.

A bitmap of fixed size holds the benchmark's window hashes, so documents emit
only windows that may match, whatever the number of items.

NULL and empty texts match nothing.  Rows that repeat a document id count as
one document, rows that repeat an item id as one item; rows without an id are
left out.  Ids may be of any type.  An item shorter than a window is one window,
and a document must hold all of it; below ``NAMED_WORDS`` words only figures and
units may differ, names may not.  Items of one or two words, which any text may
hold, are never reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agency_metrics.session import checkpoint_root
from agency_metrics.sources.tables import read_table

WINDOW = 10
#: Items with fewer words are not looked for; those with fewer than the second number only with their own names.
MIN_WORDS, NAMED_WORDS = 3, 6
#: Windows found in more items than this are shared phrases.
COMMON_ITEMS = 5
#: The share of an item's windows that a document must hold.
MIN_SHARE = 0.5

UNITS = frozenset(
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometers "
    "mg g kg t lb lbs oz gram grams kilogram kilograms ton tons pound pounds ounce ounces ml cl l liter liters litre litres "
    "gallon gallons s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years "
    "percent dollar dollars euro euros cent cents mph kmh degrees watts volts".split())

#: Words that are no names, also where they have a capital.
COMMON = frozenset(
    "a an the this that these those there here who whom whose what which when where why how i you he she it we they "
    "my your his her its our their me him us them and or but nor so yet if then than as while because since until unless "
    "although though after before during in on at by for from of off to into onto over under with without within between "
    "about against among through is are was were be been am do does did has have had can could will would shall should may "
    "might must not no yes all any both each every either neither some many much more most few several one two three four "
    "five six seven eight nine ten let given suppose assume find calculate compute determine name explain describe choose "
    "write solve show prove".split())

#: Log2 of the bits in the bitmap of benchmark windows: 2 MB.
BITMAP_BITS = 24
BASE = np.uint64(0x9E3779B97F4A7C15)
REMEMBERED_TOKENS = 500_000
#: Texts are read together in pieces of so many bytes, and one text more at most.
PIECE_BYTES = 1 << 22

#: Signs around most words; other edges take a regular expression.
MARKS = ".,;:!?\"'()[]{}<>*#%&$/-+=~^|@`\\"
SENTENCE_ENDS = tuple(".!?:;\"”)")
EDGES = re.compile(r"^\W+|\W+$")
POSSESSIVE = re.compile(r"['’]s$", re.IGNORECASE)
NUMBER = re.compile(r"\d(?:[\d.,:/]*\d)?")
NO_WORD = np.uint64(xxhash.xxh64_intdigest(b"", 1))
WORD, NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = range(4)
#: Readings of a text: names have their capital inside a sentence, or anywhere, or names are plain words.
INSIDE_CAPITALS, ALL_CAPITALS, NO_NAMES = range(3)


class Templates(dict):
    """Turns texts into arrays of word codes, remembering where the words of each token are kept.

    A text has a row of codes for each reading: capitals at the start of a
    sentence belong to plain words, or to names like all others, or no word is
    a name at all.
    """

    def __init__(self) -> None:
        super().__init__()
        self.words: list[str] = []
        self.codes = np.zeros(1024, dtype=np.uint64)
        self.kinds = np.zeros(1024, dtype=np.uint8)
        self.titled = np.zeros(1024, dtype=bool)
        self.ends = np.zeros(1024, dtype=bool)
        self.further = np.zeros(1024, dtype=np.int64)

    def __missing__(self, token: str) -> int:
        """The place of a new token's first word: a number and what is joined to it, as in 5kg, are words of their own."""
        first, rest = len(self.words), token.strip(MARKS)
        if not rest.isalpha():
            rest = POSSESSIVE.sub("", EDGES.sub("", token))
            while (number := NUMBER.match(rest)) and number.end() < len(rest):
                self._add_word(number[0])
                rest = EDGES.sub("", rest[number.end():])
        self._add_word(rest)
        last = len(self.words) - 1
        if last > first:
            self.further[first] = last - first
        if token.endswith(SENTENCE_ENDS):
            self.ends[last] = True
        self[token] = first
        return first

    def _add_word(self, word: str) -> None:
        i, lower = len(self.words), word.lower()
        if i == len(self.codes):
            self.codes, self.kinds, self.titled, self.ends, self.further = (
                np.concatenate([a, np.zeros_like(a)]) for a in (self.codes, self.kinds, self.titled, self.ends, self.further))
        self.words.append(lower)
        self.codes[i] = xxhash.xxh64_intdigest(lower, 1)
        if lower in UNITS:
            self.kinds[i] = UNIT_SLOT
        elif word != lower and lower not in COMMON:
            self.kinds[i], self.titled[i] = NAME_SLOT, word.istitle()
        elif word[:1].isdecimal() and NUMBER.fullmatch(word):
            self.kinds[i] = NUMBER_SLOT

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Codes and kinds for each reading, and remembered words of all texts in a row, and where each text starts and the last ends.

        Tokens without letters or digits are left out.  Each different token is looked up once.
        """
        if len(self.words) > REMEMBERED_TOKENS:
            self.clear()
            self.__init__()
        split = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
        tokens, bounds = split.flatten().dictionary_encode(), split.offsets.to_numpy() - split.offsets[0].as_py()
        places = np.fromiter(map(self.__getitem__, tokens.dictionary.to_pylist()), dtype=np.int64, count=len(tokens.dictionary))
        at = places[tokens.indices.to_numpy()]
        further = self.further[at]
        if further.any():
            words = further + 1
            ends = np.cumsum(words)
            at, bounds = np.repeat(at - ends + words, words) + np.arange(ends[-1]), np.append(0, ends)[bounds]
        codes, plain = self.codes[at], self.kinds[at]
        starts, after_number = np.ones(len(at) + 1, dtype=bool), np.zeros(len(at) + 1, dtype=bool)
        starts[1:], after_number[1:] = self.ends[at], plain == NUMBER_SLOT
        starts[bounds], after_number[bounds] = True, False
        plain[(plain == UNIT_SLOT) & ~after_number[:-1]] = WORD
        names = plain == NAME_SLOT
        kinds = np.stack([plain] * 3)
        kinds[INSIDE_CAPITALS, names & (starts[:-1] | ~self.titled[at])] = WORD
        kinds[NO_NAMES, names] = WORD
        full = codes != NO_WORD
        if not full.all():
            codes, kinds, at, bounds = codes[full], kinds[:, full], at[full], np.append(0, np.cumsum(full))[bounds]
        return np.where(kinds == WORD, codes, kinds), kinds, at, bounds

    def slots(self, kinds: np.ndarray, at: np.ndarray) -> list[str]:
        return [self.words[i] for i in at[kinds != WORD].tolist()]


def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in turn, cut where another ``PIECE_BYTES`` of text are full."""
    filled = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64) // PIECE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(batch)]
    return (batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:]) if end > start)


def window_hashes(codes: np.ndarray, sizes: Iterable[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each size with a hash of every window and reading, and whether no earlier reading has the same."""
    hashes = np.zeros((len(codes), codes.shape[1] + 1), dtype=np.uint64)
    for i in range(max(sizes, default=0)):
        hashes = hashes[:, :-1] * BASE
        hashes += codes[:, i:]
        if i + 1 in sizes:
            mixed = hashes >> np.uint64(29)
            mixed ^= hashes
            mixed *= BASE
            new = np.ones(mixed.shape, dtype=bool)
            for k in range(1, len(mixed)):
                new[k] = (mixed[:k] != mixed[k]).all(axis=0)
            yield i + 1, mixed, new


def passage_hashes(hashes: np.ndarray, window: int) -> np.ndarray:
    """A hash of every passage of two windows' length, from those of the windows."""
    plain = hashes[NO_NAMES]
    joined = plain[:-window] * BASE + plain[window:]
    return (joined ^ joined >> np.uint64(29)) * BASE


def windows_of(codes: np.ndarray, sizes: Iterable[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Window hashes as above; short windows have a single reading, in which names are plain words."""
    for size, hashes, new in window_hashes(codes, sizes):
        if size < NAMED_WORDS:
            new[:] = False
            new[NO_NAMES] = True
        yield size, hashes, new


def _type_of(rows: DataFrame, column: str) -> str:
    return rows.schema[column].dataType.simpleString()


def item_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW,
                 common_items: int = COMMON_ITEMS) -> DataFrame:
    """``item_id, place, window, size, slots, passage, windows`` (how many the item has) for each telling window of every item.

    A place has a row for each reading.  Where most words would be names, as
    in a title, only capitals inside a sentence count as names: such a template
    would fit any other title.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        templates = Templates()
        for batch in batches:
            rows = []
            all_codes, all_kinds, words, bounds = templates.read(pa.array(batch["text"], pa.string()))
            for item, start, end in zip(batch["item_id"], bounds[:-1], bounds[1:]):
                codes, kinds, at = all_codes[:, start:end], all_kinds[:, start:end], words[start:end]
                size = min(window, len(at))
                if size < MIN_WORDS:
                    continue
                same = xxhash.xxh64_intdigest(codes[NO_NAMES].tobytes()) >> 1
                _, hashes, new = next(windows_of(codes, [size]))
                rows += [(item, same, i, int(hashes[k, i].view(np.int64)), size, templates.slots(kinds[k, i:i + size], at[i:i + size]), False)
                         for k, i in np.argwhere(new).tolist()
                         if k != ALL_CAPITALS or 2 * np.count_nonzero(kinds[k, i:i + size] == WORD) >= size]
                rows += [(item, same, i, h, 2 * window, templates.slots(kinds[NO_NAMES, i:i + 2 * window], at[i:i + 2 * window]), True)
                         for i, h in enumerate(passage_hashes(hashes, window).view(np.int64).tolist())]
            yield pd.DataFrame(rows, columns=["item_id", "same", "place", "window", "size", "slots", "passage"])

    items = benchmark.select(F.col(id_col).alias("item_id"), F.col(text_col).cast("string").alias("text")).where(
        "item_id is not null and text is not null")
    found = items.mapInPandas(split, f"item_id {_type_of(items, 'item_id')}, same bigint, place int, window bigint, size int, "
                                     "slots array<string>, passage boolean").distinct()
    spread = found.groupBy("window", "size").agg(F.count_distinct("same").alias("items"))
    rarest = F.min(F.when(~F.col("passage"), F.col("items"))).over(Window.partitionBy("item_id"))
    # A passage tells as little as the more common of its two halves.
    halves = Window.partitionBy("item_id").orderBy("place")
    shared = F.greatest(*[F.max(F.when(~F.col("passage"), F.col("items"))).over(halves.rangeBetween(at, at)) for at in (0, window)])
    placed = found.join(spread, ["window", "size"]).withColumns({"rarest": rarest, "shared": shared})
    telling = placed.where(F.when(F.col("passage"), F.col("shared") <= common_items)
                           .otherwise((F.col("items") <= common_items) | (F.col("items") == F.col("rarest"))))
    places = F.size(F.collect_set(F.when(~F.col("passage"), F.col("place"))).over(Window.partitionBy("item_id")))
    return telling.select("item_id", "place", "window", "size", "slots", "passage", places.alias("windows"))


def _bitmap(windows: DataFrame) -> tuple[np.ndarray, list[int]]:
    """One bit for each value of the first bits of the window hashes, and the window sizes in use."""

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, sizes = np.zeros(1 << BITMAP_BITS, dtype=bool), set()
        for batch in batches:
            bits[batch["window"].to_numpy(dtype=np.int64).view(np.uint64) >> np.uint64(64 - BITMAP_BITS)] = True
            sizes |= set(batch["size"])
        yield pd.DataFrame({"bits": [np.packbits(bits).tobytes()], "sizes": [sorted(sizes)]})

    parts = windows.select("window", "size").repartition(8).mapInPandas(marked, "bits binary, sizes array<int>").collect()
    bits = np.zeros(1 << BITMAP_BITS - 3, dtype=np.uint8)
    for part in parts:
        bits |= np.frombuffer(part.bits, dtype=np.uint8)
    return bits, sorted({s for part in parts for s in part.sizes})


def possible_windows(docs: DataFrame, bits: np.ndarray, sizes: list[int], id_col: str = "doc_id", text_col: str = "text",
                     window: int = WINDOW) -> DataFrame:
    """``doc_id, held_at, window, size, slots`` of document windows and passages whose bit is set."""
    passage = 2 * window

    def matching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates, marked = Templates(), np.unpackbits(bits).view(bool)
        for piece in (piece for batch in batches for piece in pieces(batch)):
            codes, kinds, at, bounds = templates.read(piece["text"])
            hits = []
            for size, hashes, new in windows_of(codes, [s for s in sizes if s <= window]):
                k, i = np.nonzero(marked[hashes >> np.uint64(64 - BITMAP_BITS)] & new)
                hits.append((size, k, i, hashes[k, i]))
                if size == window and passage in sizes:
                    joined = passage_hashes(hashes, window)
                    i = np.flatnonzero(marked[joined >> np.uint64(64 - BITMAP_BITS)])
                    hits.append((passage, np.full(len(i), NO_NAMES), i, joined[i]))
            for size, k, i, hashes in hits:
                text = np.searchsorted(bounds, i, side="right") - 1
                # Windows that reach into the next text are none.
                inside = i + size <= bounds[text + 1]
                k, i, text = k[inside], i[inside], text[inside]
                slots = [templates.slots(kinds[r, j:j + size], at[j:j + size]) for r, j in zip(k.tolist(), i.tolist())]
                yield pa.record_batch({
                    "doc_id": piece["doc_id"].take(pa.array(text)), "held_at": pa.array(i - bounds[text], pa.int32()),
                    "window": pa.array(hashes[inside].view(np.int64)), "size": pa.array(np.full(len(i), size, dtype=np.int64)),
                    "slots": pa.array(slots, pa.list_(pa.string()))})

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).where(
        "doc_id is not null and text is not null")
    return texts.mapInArrow(matching, f"doc_id {_type_of(texts, 'doc_id')}, held_at int, window bigint, size bigint, slots array<string>").distinct()


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
          min_share: float = MIN_SHARE) -> DataFrame:
    """``doc_id, item_id, matched, windows, changed`` for every item that a document holds.

    ``changed`` tells whether a number, name or unit differs from the item's.
    """
    checkpoint_root(docs.sparkSession)
    items = item_windows(benchmark, item_id_col, item_text_col, window).checkpoint()
    held = possible_windows(docs, *_bitmap(items), id_col, text_col, window)
    # Where a document follows an item, places in both grow alike: their distance names the stretch.
    met = items.join(held, ["window", "size"]).where(F.size(items.slots) == F.size(held.slots)).select(
        "doc_id", "item_id", "windows", "passage", "place", (F.col("held_at") - F.col("place")).alias("stretch"),
        F.arrays_zip(items.slots.alias("x"), held.slots.alias("y")).alias("pairs"), (items.slots == held.slots).alias("same"))
    stretches = met.where("not passage or same").groupBy("doc_id", "item_id", "stretch").agg(
        F.max("windows").alias("windows"), F.max("passage").alias("passage"),
        F.collect_set(F.when(~F.col("passage"), F.col("place"))).alias("places"),
        F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
    best = F.max(F.struct(F.size("places"), F.forall("pairs", lambda p: p["x"] == p["y"]).alias("same")))
    return (
        stretches.where(one_to_one(F.col("pairs")) | F.col("passage")).groupBy("doc_id", "item_id").agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("matched"),
            F.max("windows").cast("long").alias("windows"), (~best["same"]).alias("changed"), F.max("passage").alias("passage"))
        .where((F.col("matched") >= min_share * F.col("windows")) | F.col("passage")).drop("passage")
    )


def one_to_one(pairs: Column) -> Column:
    """Whether each value on either side of distinct pairs ``x, y`` has one partner."""
    sides = [F.size(F.array_distinct(F.transform(pairs, side))) for side in (lambda p: p["x"], lambda p: p["y"])]
    return (sides[0] == F.size(pairs)) & (sides[1] == F.size(pairs))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; rows without an id stay."""
    gone = leaks(docs, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["leaked_id"], "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark items, and which."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return leaks(docs, read_table(spark, tables_dir, "benchmark"))
