"""Personal data against the plain forms applied by hand, and identifiers found by their surroundings.

All names, addresses and numbers are made up for these tests.
"""

import hashlib
import random
import re

from agency_metrics.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(number):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


def _plain(text):
    spans = []
    for kind, form in PLAIN.items():
        for m in re.finditer(form, text or ""):
            number = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(number) <= 19 and _luhn(number), "phone": 9 <= len(number) <= 15}[kind]:
                spans.append(f"{kind}:{m.start()}:{m.end()}")
    return spans


def _found(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, spans string").repartition(3)
    rows = personal_data.personal_data(docs).select(
        "doc_id", personal_data.written("spans").alias("spans"), personal_data.written("more").alias("more")).collect()
    return {r.doc_id: (r.spans, r.more) for r in rows}


def test_usual_forms_equal_the_plain_ones(spark):
    random.seed(2)
    parts = ["a", "b.c", "@", "@x.org", ".", "-", " ", "+", "(", ")", "1", "22", "255", "256", "007", "4111111111111111", "4111 1111 1111 1111",
             "+1 (017) 555-0199", "10.0.0.1", "é😀", "\n", "_", "5", "5500-0000-0000-0004", "jo@mail.example.com", "12345678901234567890"]
    texts = ["".join(random.choices(parts, k=random.randrange(1, 25))) for _ in range(1500)]
    texts += [None, "", "a@b.cd@e.fg", "a@b.c_x@d.e", "1.2.3.4.5.6.7.8", "7" * 20_000, "x" * 20_000, "1 " * 30_000, "jo@a.example " * 3000]
    found = _found(spark, texts)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i][0] == ",".join(_plain(text)), text[:300]


def test_surroundings_reveal_other_forms(spark):
    random.seed(6)
    card = lambda: next(n for n in iter(lambda: str(random.randrange(4 * 10**15, 5 * 10**15)), "") if _luhn(n))
    texts = [f"Please charge my card number {card()} today" for _ in range(12)]
    texts += [f"For help call me at +49 30 {random.randrange(10**6, 10**7)} after lunch" for _ in range(12)]
    texts += [f"Write an email to user{i}@mail.example.com please" for i in range(12)]
    hidden = {"Please charge my card number 4111111111111112 today": "card", "For help call me at 030 5550 199 after lunch": "phone",
              "Write an email to jo (at) mail (dot) example (dot) com please": "email"}
    plain = ["The year had 4111111111111113 seconds", "Order 030 5550 198 was late", "Meet jo (at) noon"]
    neighbours = f"{card()} {card()}"
    found = _found(spark, [*texts, *hidden, *plain, neighbours])
    assert all(found[i] == (",".join(_plain(t)), "") for i, t in enumerate(texts))
    for i, (text, kind) in enumerate(hidden.items(), len(texts)):
        value = re.search(r"4\d{15}|030 5550 199|jo.*com", text)
        assert found[i] == ("", f"{kind}:{value.start()}:{value.end()}")
    assert all(found[len(texts) + 3 + i] == ("", "") for i in range(3))
    assert found[len(texts) + 6] == ("", "card:0:16,card:17:33")


def test_query_columns_and_empty_tables(spark, sf_small):
    rows = personal_data.documents_with_personal_data(spark, sf_small).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        spans = _plain(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in spans) for k in PLAIN]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest() and set(spans) <= set(r.spans.split(","))
    assert personal_data.personal_data(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
