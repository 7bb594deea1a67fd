"""Pseudonyms that only the holder of a secret can recompute.

A pseudonym is the start of the HMAC-SHA256 of a kind of value and the text.
Codes are short enough to try them all, which a plain hash would not withstand.
The hashing runs as column functions; the keys reach them as columns of a
one-row table, since a literal would show in query plans and event logs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Shortest secret accepted, in bytes; shorter ones can be guessed.
MIN_SECRET_BYTES = 16
#: Texts that name nobody and stay as they are.
KEPT_TEXTS = ("", "0", "DIRECT")
_BLOCK_BYTES = 64
_INNER, _OUTER = "_inner_key", "_outer_key"


def _with_keys(spark: SparkSession, rows: DataFrame, secret: bytes) -> DataFrame:
    key = (hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret).ljust(_BLOCK_BYTES, b"\0")
    # HMAC pads the key with repeated bytes 0x36 for the inner hash and 0x5c for the outer one.
    pads = bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)
    derive = F.udf(lambda _: pads, f"{_INNER} binary, {_OUTER} binary").asNondeterministic()
    keys = spark.range(1, numPartitions=1).select(derive("id").alias("k")).select("k.*")
    return rows.crossJoin(F.broadcast(keys))  # one row, so no row is repeated


def _pseudonym(column: str, kind: str) -> Column:
    text = F.col(column)
    inner = F.sha2(F.concat(F.col(_INNER), F.concat(F.lit(kind + ":"), text).cast("binary")), 256)
    code = F.sha2(F.concat(F.col(_OUTER), F.unhex(inner)), 256)
    # The letter in front keeps spreadsheets from reading a code as a number.
    return F.when(text.isNull() | text.isin(*KEPT_TEXTS), text).otherwise(F.concat(F.lit("p"), F.substring(code, 1, 32)))


def with_pseudonyms(rows: DataFrame, kinds: dict[str, str], secret: bytes) -> DataFrame:
    """``rows`` with the texts of some columns replaced; ``kinds`` maps each such column to its kind.

    Equal texts of one kind get equal pseudonyms, also in other tables, and
    different texts (case and spaces count) different ones.  NULL and texts that
    name nobody stay.  Columns keep their order, and no row is added or lost.
    """
    if len(secret) < MIN_SECRET_BYTES:
        raise ValueError(f"the secret must have at least {MIN_SECRET_BYTES} bytes")
    keyed = _with_keys(rows.sparkSession, rows, secret)
    return keyed.select(*[_pseudonym(c, kinds[c]).alias(c) if c in kinds else F.col(f"`{c}`") for c in rows.columns])
