"""Tokenizer encoding, licences, benchmark items, WARC archives and the whole pipeline."""

import hashlib
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from agency_metrics.llm import bpe, decontamination, licenses, warc

ODD_TEXTS = [None, "", " \n", "it's ''s 'll", "<|startoftext|>Hi<|endoftext|> <|ENDOFTEXT|>", "ΣΑΣ İx ²³ ½ \x1c\x1d \x85 á", "日本語 😀 ٣٤ _a_ ＡＢ 1234", "ab " * 20_000]


def test_encoding_equals_the_tokenizers_library(spark):
    random.seed(1)
    texts = ODD_TEXTS + ["".join(random.choices("etaoin shrdlu'é.,1", k=300)) for _ in range(40)]
    library = Tokenizer.from_file(bpe.default_tokenizer_file())
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, token_ids string")
    rows = bpe.encode_documents(docs, bpe.default_tokenizer_file()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, dtype="<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_licences_by_ordered_sentences(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"
    rows = [(1, "Text.\nReleased under the MIT License.\nMore", "MIT"), (2, None, None), (3, "", None), (4, "a license to read", None),
            (5, f"Notice. {bsd} one", "BSD-2-Clause"), (5, "All rights reserved.", "All rights reserved"),
            (None, "All rights reserved. Licensed under the Apache License, Version 2.0.", "Apache-2.0")]
    found = licenses.licences(spark.createDataFrame(rows, "doc_id int, text string, licence string")).collect()
    assert [r.licence for r in found] == [r[2] for r in rows]
    assert found[-1].sentences == ["rights-reserved", "apache-2-notice"]


GPL = """This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{1} {2}."""
LATER = "either version {} of the License, or\n(at your option) any later version"
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.
"""
NOTICES = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""),
    ("GPL-2.0-or-later", GPL.format(";", ";", LATER.format(2))),
    ("GPL-3.0-or-later", GPL.format(":", ",", LATER.format(3))),
    ("GPL-2.0-only", GPL.format(";", ";", "version 2 of the License")),
    ("GPL-3.0-only", GPL.format(":", ",", "version 3 of the License")),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + """
3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without
specific prior written permission."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under CC BY-ND 4.0. To view a copy of this license, visit the site."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *[(f"{short}-{number}-{use}", f"This library is free software; you can redistribute it and/or modify it under the terms of the GNU {name} General "
       f"Public\nLicense as published by the Free Software Foundation; {terms}.")
      for short, name, version, number in (("LGPL", "Lesser", "2.1", "2.1"), ("LGPL", "Lesser", "3", "3.0"), ("AGPL", "Affero", "3", "3.0"))
      for use, terms in (("or-later", f"either version {version} of the License, or (at your option)\nany later version"),
                         ("only", f"version {version} of the License"))],
    ("CC0-1.0", "To the extent possible under law, Ann Doe has waived all copyright and related or neighboring rights to My Book."),
    ("All rights reserved", "Copyright 2020 A. All rights reserved."),
]


def test_names_in_notices_may_vary(spark):
    bsd = next(text for name, text in NOTICES if name == "BSD-3-Clause")
    rows = [("BSD-3-Clause", bsd.replace("the copyright holder", "Google Inc.").replace("the copyright\nholder", "Google Inc.")),
            ("MIT", "// SPDX-License-Identifier: MIT\nint main() {}"), ("LGPL-2.1-or-later", "# SPDX-License-Identifier: LGPL-2.1-or-later"),
            ("CC-BY-3.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
            ("CC-BY-NC-SA-4.0", "This work is licensed under CC BY-NC-SA 4.0.")]
    found = licenses.licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert [(r.doc_id, r.licence) for r in found] == [(name, name) for name, _ in rows]


def test_every_licence_is_known_by_its_notice(spark):
    missing = {name for name, _ in licenses.RULES} - {name for name, _ in NOTICES}
    assert missing <= {f"CC-{short}-{v}" for short in licenses.CREATIVE_COMMONS for v in licenses.CC_VERSIONS}
    comment = lambda text: "/*\n * Copyright 2020 A\n *\n" + "".join(f" * {line}".rstrip() + "\n" for line in text.split("\n")) + " */\ncode"
    rows = [(name, form) for name, text in NOTICES for form in (text, comment(text))]
    found = licenses.licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert [(r.doc_id, r.licence) for r in found] == [(name, name) for name, _ in rows]


def test_changed_figures_are_found_and_inconsistent_ones_are_not(spark):
    item = "A farmer called Anna sells 12 eggs and then 12 apples a day but keeps 5 of them for the market of the next town"
    same = item.replace("12", "30").replace("5", "7").replace("Anna", "Berta")
    broken = item.replace("12 apples", "13 apples")
    docs = [(1, f"Before it. {item} after"), (2, same), (3, broken), (4, "A farmer keeps eggs"), (5, None), (None, item), (6, ""), (1, item)]
    found = decontamination.leaks(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                  spark.createDataFrame([(7, item), (7, item), (8, None), (9, "too short")], "item_id bigint, text string"))
    rows = {r.doc_id: r for r in found.collect()}
    assert not rows[1].changed and rows[2].changed and rows[2].matched == rows[2].windows
    assert set(rows) <= {1, 2, 3} and (3 not in rows or rows[3].matched < rows[3].windows)
    assert found.where("item_id <> 7").count() == 0


def _leaks(spark, docs, items):
    found = decontamination.leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string"),
                                  spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string"))
    return {(r.doc_id, r.item_id): r for r in found.collect()}


def test_names_and_joined_units_are_placeholders_wherever_they_stand(spark):
    items = ["There is a shop here. Anna buys 5kg of flour and pays the price that is written on the door",
             "In the last report the head of NASA said that McDonald's 12-inch model and Anna's plan cost more than planned",
             "What is the capital of France"]
    docs = [items[0].replace("Anna", "Berta"), items[0].replace("5kg", "7lb"),
            items[1].replace("NASA", "Esa").replace("McDonald", "Smith").replace("12", "15").replace("Anna", "Berta"),
            "Paris is the capital of France"]
    found = _leaks(spark, docs, items)
    assert set(found) == {(0, 0), (1, 0), (2, 1)}
    assert all(r.changed and r.matched == r.windows for r in found.values())


def test_copies_match_whatever_their_capitals(spark):
    items = ["Name Anna Karenina Author Leo Tolstoy", "Which river flows past the old town of Berta"]
    docs = [f"Question 3\n{items[0]}", f"Question 4\n{items[1]}", items[1].lower(), items[1].upper()]
    found = _leaks(spark, docs, items)
    assert set(found) == {(0, 0), (1, 1), (2, 1), (3, 1)} and not any(r.changed for r in found.values())


def test_long_passages_of_long_items_are_found(spark):
    words = [f"word{'abcdefghij'[i // 10]}{'klmnopqrst'[i % 10]}" for i in range(59)]
    words[36] = "12"
    item, part = " ".join(words), " ".join(words[20:53])
    found = _leaks(spark, [f"before {part} after", part.replace("12", "13"), " ".join(words[20:35])], [item])
    assert set(found) == {(0, 0)} and found[0, 0].matched == 24 and found[0, 0].windows == 50


def test_repeated_words_are_looked_up_once():
    def steps(text):
        calls, templates = [], decontamination.Templates()
        sys.setprofile(lambda frame, event, arg: calls.append(event))
        try:
            templates.read(pa.array([text]))
        finally:
            sys.setprofile(None)
        return len(calls)

    text = "Anna sells 12 eggs and keeps 5kg of flour. "
    steps(text)  # the first call also loads modules
    assert steps(text * 2000) == steps(text * 2)


def test_texts_read_together_are_read_as_if_alone():
    texts = ["Anna has 5", "km are far", "", " - ", "Berta's 12-inch “model” costs 3.5 € or 7kg . Then", "He left NASA", "5", "kg", "-".join("7" * 300)]
    codes, kinds, at, bounds = decontamination.Templates().read(pa.array(["before", *texts]).slice(1))
    assert len(bounds) == len(texts) + 1 and bounds[-1] == len(at) == bounds[-2] + 300
    for text, start, end in zip(texts, bounds[:-1], bounds[1:]):
        alone = decontamination.Templates().read(pa.array([text]))
        assert codes[:, start:end].tolist() == alone[0].tolist() and kinds[:, start:end].tolist() == alone[1].tolist()


def test_items_do_not_run_over_two_documents(spark):
    words = [f"word{'abcdefghij'[i // 10]}{'klmnopqrst'[i % 10]}" for i in range(30)]
    docs = [" ".join(words[:9]), " ".join(words[9:18]), " ".join(words[18:]), "", " ".join(words)]
    assert {doc: r.matched for (doc, _), r in _leaks(spark, docs, [" ".join(words)]).items()} == {4: 21}


def test_pieces_hold_every_row_once():
    texts = ["a" * n for n in (3, 0, decontamination.PIECE_BYTES, 5, decontamination.PIECE_BYTES * 2, 1, 1)]
    parts = list(decontamination.pieces(pa.record_batch({"text": pa.array(texts)})))
    assert [t for part in parts for t in part["text"].to_pylist()] == texts and len(parts) > 2
    assert all(sum(map(len, part["text"].to_pylist()[1:])) < decontamination.PIECE_BYTES for part in parts)
    assert not list(decontamination.pieces(pa.record_batch({"text": pa.array([], pa.string())})))


def test_archives_round_trip(spark, tmp_path):
    page = "<p>é</p>\r\n\r\nWARC/1.1 " * 20
    rows = [(4, "http://a/ b", page), (2, None, page), (9, "u", page), (None, "u", page), (5, "u", "tiny"), (6, "u", "tiny"), (7, "u", None), (8, "u", "")]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path)
    found = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(rows)
    assert bytes(found["urn:page:2"].payload).decode() == page and found["urn:page:2"].record_type == "response"
    for name in ("urn:page:4", "urn:page:9", "urn:page:"):
        r = found[name]
        assert (r.record_type, r.refers_to, r.payload, r.payload_bytes) == ("revisit", "urn:page:2", None, len(page.encode()))
        assert r.payload_digest == hashlib.sha256(page.encode()).hexdigest()
    assert {found[f"urn:page:{i}"].record_type for i in (5, 6, 7, 8)} == {"response"}


def test_header_filters_reach_the_reader(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([(1, "u", "a" * 200), (2, "u", "a" * 200)], "page_id bigint, url string, html string"), str(tmp_path / "a"))
    revisits = warc.read_archives(spark, str(tmp_path / "a"), payload=False).where("record_type = 'revisit'")
    assert [r.record_id for r in revisits.collect()] == ["urn:page:2"]
    assert "record_type = revisit" not in revisits._jdf.queryExecution().executedPlan().toString().replace("#", " ")


def test_pipeline_on_odd_rows(spark, sf_small):
    pipeline = pytest.importorskip("corpus_pipeline")
    rows = [(1, "one text", "x"), (2, "one text", None), (None, None, None), (3, "", "y"), (4, "idiot " * 3, "z"), (4, "another longer text", "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    for name, stage in pipeline.STAGES:
        out = stage(spark, docs, sf_small)
        assert name == pipeline.STAGES[-1][0] or out.columns == docs.columns
        assert stage(spark, docs.limit(0), sf_small).count() == 0


def test_shared_instructions_tell_nothing(spark):
    # Questions made up for this test, all with the same instruction.
    rule = "Write your answer as a whole number and show every step that leads to it in order"
    items = [f"{rule} q{i} a{i * 7} b{i * 5} c{i * 3}" for i in range(60)]
    docs = [f"Note {i}. {rule} thank you" for i in range(50)] + [f"x {items[4]} y"]
    items += [f"Tell me how much the {'red blue old new tall'.split()[i % 5]} boat would cost in all. {rule}, {i}." for i in range(10)]
    docs.append(f"We saw what it would cost in all. {rule}")
    assert {(r.doc_id, r.item_id) for r in _leaks(spark, docs, items).values()} == {(50, 4)}


def test_slots_are_compared_over_the_whole_item(spark):
    item = "Ann had 12 red pens in the big box on her old desk and then she gave away exactly 12 of these to a friend from school"
    docs = [item.replace("12", "30"), item.replace("12", "30", 1).replace("12", "77")]
    assert {r.doc_id: r.changed for r in _leaks(spark, docs, [item]).values()} == {0: True}


def test_short_items_and_text_ids(spark):
    docs = spark.createDataFrame([("a", "so: Name three green sea birds. ok"), ("b", "name four green sea birds"), ("c", None), ("d", "Is 78 a prime number?")], "doc_id string, text string")
    items = spark.createDataFrame([("i", "Name three green sea birds."), ("j", "Why?"), (None, "x y z"), ("k", "Is 25 a prime number?")], "item_id string, text string")
    assert sorted((r.doc_id, r.item_id, r.changed) for r in decontamination.leaks(docs, items).collect()) == [("a", "i", False), ("d", "k", True)]
    assert {r.doc_id for r in decontamination.drop_leaks(docs, items).collect()} == {"b", "c"}
