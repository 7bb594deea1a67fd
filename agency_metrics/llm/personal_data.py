"""Find e-mail addresses, IP addresses, card numbers and phone numbers in documents.

Identifiers in their usual form are found by pattern and check: parts of an IP
address up to 255, the Luhn digit of a card, the digits of a phone number.
They are also the seeds for finding others.  The words around a seed make a
lexical pattern, such as ``card number _`` or ``call _ after``; anything else
of a similar shape that stands in a pattern is a candidate.  Over a few rounds
a pattern is worth the mean of the values found in it, and a value as much as
its best pattern, so that patterns which mostly hold card numbers reveal
mistyped ones, phone numbers without a country code or ``name (at) host``.
Values are counted once per pattern, whatever the number of copies.  An
identifier that the usual forms miss because it runs into its neighbour needs
no pattern: it passes its own check.

Everything is built-in column functions; only what looks like an identifier
leaves the scan of the texts.  Positions count code points, ends are
exclusive.  NULL and empty texts hold nothing.  Every row is a document of its
own, also where ids repeat or are NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agency_metrics.session import checkpoint_root
from agency_metrics.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

NAME, HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
#: The usual forms.  Each match starts where a run of its characters does, or where the last match ended, and takes all
#: it can: the same matches as without these guards, in time that grows with the text only.
EMAIL = rf"(?:\G|(?<!{NAME})){NAME}++@{HOST}++(?:\.{HOST}++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
FORMS = dict(zip(KINDS, (EMAIL, IP, CARD, PHONE)))

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Whatever may be an identifier: addresses with signs spelled out, long numbers, and groups of digits or hex digits.
LIKENESS = "|".join((
    rf"(?:\G|(?<!{NAME})){NAME}++ ?(?:@|[(\[]at[)\]]) ?{HOST}++(?:(?:\.| ?[(\[]dot[)\]] ?){HOST}++)*+",
    r"(?<![0-9A-Za-z:])(?=[A-Fa-f:]*[0-9])(?:[0-9A-Fa-f]{1,4}:){3,7}+:?[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])",
    IP,
    r"(?<![0-9A-Za-z])[0-9]{12,19}+(?![0-9A-Za-z])",
    r"(?<![0-9A-Za-z])[0-9]{4}(?:[ -][0-9]{4}){2}[ -][0-9]{1,7}(?![0-9A-Za-z])",
    r"(?<![0-9A-Za-z])\+?\(?[0-9]{1,5}\)?(?:[ .-]?\(?[0-9]{2,5}\)?){2,5}(?![0-9A-Za-z])",
))
#: A text without these signs holds nothing; some searches need one of their own.
SIGNS, NEEDED = r"[0-9@(\[]", {"email": "@", "phone": "+"}
#: Which kinds a value may be of besides the usual forms.
SHAPES = {"email": r"@|at[)\]]", "ip": r":|^[0-9]+(?:\.[0-9]+){3}$", "card": r"^[0-9](?:[ -]?[0-9]){11,18}$", "phone": r"^[+(]?[0-9][ ().0-9-]{5,18}$"}

#: Rounds of scoring, the least worth of a pattern that counts, and of a value that is taken.
ROUNDS = 3
LEAST_PATTERN, LEAST_VALUE = 0.5, 0.8
#: Characters on either side in which the words of a pattern are looked for.
NEARBY = 60
#: Long lists are summed in parts of this size.
PART = 256

#: Within the texts' scan a span is one number, kind first, then start, then length, so that lists sort and compare fast.
KIND_UNIT, START_UNIT = 1 << 60, 1 << 29


def running_totals(numbers: str) -> Column:
    """The sums of the beginnings of a list column, shortest first; long lists are summed in parts."""

    def totals(start: Column, part: Column) -> Column:
        return F.aggregate(part, F.array(start), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))

    parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / PART).cast("int")), lambda i: F.slice(numbers, i * PART + 1, PART))
    sums = F.aggregate(parts, F.array(F.array(F.lit(0))), lambda done, part: F.concat(
        done, F.array(totals(F.element_at(F.element_at(done, -1), -1), part))))
    return F.flatten(F.transform(F.slice(sums, 2, F.size(numbers)), lambda part: F.slice(part, 2, PART)))


def span(kind: Column, start: Column, value: Column) -> Column:
    return kind.cast("bigint") * KIND_UNIT + start.cast("bigint") * START_UNIT + F.length(value)


def no_spans() -> Column:
    return F.array().cast("array<bigint>")


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes(kind: str, value: Column) -> Column:
    """Whether a value in the usual form of a kind is one."""
    n = F.length(digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": n.between(13, 19) & F.call_function("luhn_check", digits(value)),
        "phone": n.between(9, 15),
    }[kind]


def words_near(before: Column, after: Column) -> Column:
    """The lexical patterns of a place: two words before it, and one on either side."""
    plain = lambda words: F.trim(F.regexp_replace(F.lower(words), r"\P{L}+", " "))
    last = lambda n: plain(F.regexp_extract(F.right(before, F.lit(NEARBY)), rf"((?:\p{{L}}+\P{{L}}+){{{n - 1}}}\p{{L}}+)\P{{L}}*$", 1))
    following = plain(F.regexp_extract(F.left(after, F.lit(NEARBY)), r"^\P{L}*(\p{L}+)", 1))
    two = F.when(last(2) != "", F.concat(last(2), F.lit(" _")))
    around = F.when((last(1) != "") & (following != ""), F.concat(last(1), F.lit(" _ "), following))
    return F.array_compact(F.array(two, around))


def identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans, likely`` of every row: the usual forms, and whatever is like them with its value, place and patterns."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    searches = {**FORMS, "like": LIKENESS}
    found = texts.withColumn("signs", F.col("text").rlike(SIGNS)).select("*", *[
        F.when(F.col("signs") & F.contains("text", F.lit(NEEDED.get(kind, ""))), F.regexp_extract_all("text", F.lit(form), F.lit(0)))
        .otherwise(F.array().cast("array<string>")).alias(kind) for kind, form in searches.items()])
    any_of = lambda kind, column: F.when(F.size(kind) > 0, column)
    found = found.select("*", *[any_of(kind, F.split("text", form, -1)).alias(f"{kind}_between") for kind, form in searches.items()])
    # From one match to the next are the first one's length and that of the text between them.
    steps = lambda kind: F.zip_with(F.concat(F.array(F.lit("")), F.slice(kind, 1, F.size(kind) - 1)), F.slice(f"{kind}_between", 1, F.size(kind)),
                                    lambda match, between: F.length(match) + F.length(between))
    found = found.select("*", *[any_of(kind, steps(kind)).alias(f"{kind}_steps") for kind in searches])
    found = found.select("*", *[any_of(kind, running_totals(f"{kind}_steps")).alias(f"{kind}_start") for kind in searches])

    def spans(kind: str) -> Column:
        known = F.zip_with(kind, f"{kind}_start", lambda value, start: F.when(passes(kind, value), span(F.lit(KINDS.index(kind)), start, value)))
        return F.coalesce(any_of(kind, F.array_compact(known)), no_spans())

    near = F.zip_with("like_between", F.slice("like_between", 2, F.size("like")),
                      lambda before, after: F.when(after.isNotNull(), words_near(before, after)))
    likely = F.slice(F.arrays_zip(F.col("like").alias("value"), F.col("like_start").alias("start"), near.alias("patterns")), 1, F.size("like"))
    return found.select("doc_id", F.concat(*map(spans, KINDS)).alias("spans"), any_of("like", likely).alias("likely"))


def own_kind(value: Column) -> Column:
    """The kind whose usual form a whole value has and whose check it passes."""
    return F.coalesce(*[F.when(value.rlike(f"^(?:{form})$") & passes(kind, value), F.lit(KINDS.index(kind))) for kind, form in FORMS.items()])


def _most(columns: list[Column]) -> Column:
    return reduce(F.greatest, columns)


def discovered(values: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``value, kind`` of values that patterns reveal.

    ``values`` has ``value``, its ``own`` kind or NULL, and ``pattern``.
    """
    edges = values.select("pattern", "value", "own").distinct().checkpoint()
    unknown = edges.where("own is null").select("pattern", "value")
    seen = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("n"), *[F.count(F.when(F.col("own") == i, 1)).alias(k) for i, k in enumerate(KINDS)])
    scores = None
    for _ in range(rounds):
        worth = seen
        if scores is not None:
            more = unknown.join(scores, "value").groupBy("pattern").agg(*[F.sum(k).alias(f"more_{k}") for k in KINDS])
            worth = seen.join(more, "pattern", "left").select("pattern", "n", *[(F.col(k) + F.coalesce(f"more_{k}", F.lit(0.0))).alias(k) for k in KINDS])
        worth = worth.select("pattern", *[(F.col(k) / (F.col("n") + 1)).alias(k) for k in KINDS]).where(_most([F.col(k) for k in KINDS]) >= LEAST_PATTERN)
        best = unknown.join(worth, "pattern").groupBy("value").agg(*[F.max(k).alias(k) for k in KINDS])
        scores = best.select("value", *[F.when(F.col("value").rlike(SHAPES[k]), F.col(k)).otherwise(0.0).alias(k) for k in KINDS]).checkpoint()
    most = _most([F.col(k) for k in KINDS])
    return scores.where(most >= LEAST_VALUE).select("value", F.coalesce(*[F.when(F.col(k) == most, F.lit(i)) for i, k in enumerate(KINDS)]).alias("kind"))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans, more`` of every row: identifiers in their usual forms, and those found besides.

    Both are sorted lists of ``kind`` (the place in ``KINDS``), ``start`` and ``stop``.
    """
    checkpoint_root(docs.sparkSession)
    found = identifiers(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    likely = found.where("likely is not null").select("row", F.explode("likely").alias("it")).select(
        "row", "it.*", own_kind(F.col("it.value")).alias("own"))
    revealed = discovered(likely.select(F.explode("patterns").alias("pattern"), "value", "own"))
    places = likely.where("own is not null").select("row", "start", "value", F.col("own").alias("kind")).unionByName(
        likely.where("own is null").join(revealed, "value").select("row", "start", "value", "kind"))
    more = places.groupBy("row").agg(F.collect_list(span(F.col("kind"), F.col("start"), F.col("value"))).alias("more"))
    both = found.select("row", "doc_id", "spans").join(more, "row", "left")
    return both.select("doc_id", _read("spans").alias("spans"), _read(F.array_except(F.coalesce("more", no_spans()), "spans")).alias("more"))


def _read(spans: str | Column) -> Column:
    start = lambda s: F.shiftright(s, 29).bitwiseAND(F.lit((1 << 31) - 1)).cast("int")
    return F.transform(F.array_sort(spans), lambda s: F.struct(
        F.shiftright(s, 60).cast("int").alias("kind"), start(s).alias("start"), (start(s) + s.bitwiseAND(F.lit(START_UNIT - 1))).cast("int").alias("stop")))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:stop``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many identifiers of each kind every document holds, and where they and further ones stand."""
    found = personal_data(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(i).__eq__)).cast("bigint").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(F.col("spans")), 256).alias("base_sha256"),
                        written(F.array_sort(F.concat("spans", "more"))).alias("spans"))
