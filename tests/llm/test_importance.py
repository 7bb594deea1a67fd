"""Importance resampling against a plain version that hashes every run of words itself."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from agency_metrics.llm import importance


def _runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]).encode() for n in (1, 2) for i in range(len(words) - n + 1)]


def _plain(docs, target, buckets, min_words):
    counts = [Counter(zlib.crc32(r) % buckets for text in texts for r in _runs(text)[1]) for texts in ([t for _, t in docs], target)]
    total = [sum(c.values()) for c in counts]
    gain = lambda b: math.floor(1000 * math.log((counts[1][b] + 1) * (total[0] + buckets) / ((counts[0][b] + 1) * (total[1] + buckets))))
    rows = []
    for doc, text in docs:
        n_words, runs = _runs(text)
        weight = sum(gain(zlib.crc32(r) % buckets) for r in runs) // max(1, len(runs))
        u = (int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        rows.append([doc, n_words, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log(u))), None])
    usable = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0] is not None, r[0], r[1], r[2]))
    for i, r in enumerate(usable[:25 * len(usable) // 100]):
        r[5] = i + 1
    return Counter(map(tuple, rows))


def test_crcs_of_runs_equal_those_of_their_bytes():
    random.seed(4)
    texts = ["", None, " .,", "one", "Öl ÄÖ a", "x" * 70_000 + " y", " ".join("".join(random.choices("aBç9é-", k=random.randrange(1, 200))) for _ in range(300))]
    for text in texts:
        for run_words in (1, 2, 5):
            n_words, crcs = importance.run_crcs(text, run_words)
            words = [w.encode() for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
            assert n_words == len(words)
            assert crcs.tolist() == [zlib.crc32(b" ".join(words[i:i + n])) for n in range(1, run_words + 1) for i in range(len(words) - n + 1)]


def test_draws_equal_a_plain_version(spark):
    random.seed(9)
    words = [f"w{i}" for i in range(60)] + ["Äpfel", "e-mail", "x" * 3000]
    rows = [(i, " ".join(random.choices(words[i % 7 * 5:], k=random.randrange(0, 60)))) for i in range(300)]
    rows += [(None, None), (None, " ".join(words)), (5, ""), (7, " ".join(words)), (7, " ".join(words)), (8, "long " * 200_000)]
    target = [" ".join(random.choices(words[:20], k=30)) for _ in range(20)] + [None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, rank string").repartition(5)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for wanted in (target, []):
        got = importance.drawn(docs, goal if wanted else goal.limit(0), buckets=500).collect()
        assert Counter(map(tuple, got)) == _plain(rows, wanted, 500, importance.MIN_WORDS)
    assert importance.drawn(docs.limit(0), goal).count() == 0
