"""Token counts, quality rules, contamination and licences."""

import os
import re
from collections import Counter

import pytest
import sentencepiece

from taxilake.llm import licenses, quality
from taxilake.llm.contamination import with_contamination
from taxilake.llm.token_counts import with_token_counts
from tests.llm.texts import SCHEMA, corpus, frame

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_token_counts_equal_whole_text_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [r[1] for r in corpus()] + [" a", "a ", "  ", " ", "a  b", "\u2581", "\u2581a \u2581", "\n \n"]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    found = with_token_counts(spark, frame(spark, rows), path, limit=100).collect()
    assert [(r.n_tokens, r.n_bytes) for r in sorted(found)] == [
        (len(model.encode(t or "")), len((t or "").encode())) for t in texts]
    assert all(r.over_limit == (r.n_tokens > 100) for r in found)
    assert with_token_counts(spark, frame(spark, []), path).count() == 0


def measures(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    times = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) for k in range(3) if times[tuple(words[i:i + 3])] > 1}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_and_rule_bits(spark):
    ledger = quality.with_ledger(frame(spark))
    found = ledger.withColumn("kept", quality.passes("v1")).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted(tuple(r[n] for n in names) for r in found) == sorted(measures(r[1]) for r in corpus())
    short, repetitive = quality.mask(["too_short"]), quality.mask(["repetitive"])
    for r in found:
        assert bool(r.failures & short) == (r.n_words < 50)
        assert bool(r.failures & repetitive) == (100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (r.failures == 0)
    effect = {r.rule: (r.failed, r.only_this) for r in quality.ablation(ledger, "v1").collect()}
    assert effect["too_short"] == (sum(bool(r.failures & short) for r in found),
                                   sum(r.failures == short for r in found))
    assert quality.with_ledger(frame(spark, [])).count() == 0


@pytest.mark.parametrize("part_bytes", [64_000_000, 70])
def test_contamination_equals_brute_force(spark, part_bytes):
    plain = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                                    re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    letters = "abcdefghijklmnopqrst"
    question = " ".join(c * 2 for c in letters)
    items = [(1, question), (2, "Short, answer!"), (3, question.upper() + " zz"), (4, None), (5, " ?"),
             (None, "nameless item"), (7, "ab ab ab ab ab ab ab ab ab ab ab ab ab ab ab")]
    texts = [r[1] for r in corpus()] + [
        f"é– {question[:-6]}, end", question[3:41], question[3:38], "a short -- ANSWER here", "short answers",
        "nameless item", "ab " * 13, "ab " * 12, f"{question} {question}", "é " * 400 + question]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    windows = {}
    for number, text in items:
        words = plain(text)
        size = min(13, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[at:at + size]), set()).add(number)
    found = with_contamination(spark, frame(spark, rows), spark.createDataFrame(
        items, "item_id long, text string"), part_bytes=part_bytes).collect()
    assert len(found) == len(rows)
    for r in found:
        words, hit, ids = plain(texts[r.doc_id]), set(), set()
        for window, numbers in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    ids |= numbers
        assert (r.n_words, r.n_hit, r.item_ids) == (len(words), len(hit), sorted(ids - {None})), r.doc_id
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
        assert sum((plain(r.text[s.start:s.end]) for s in r.hit_spans), []) == [words[i] for i in sorted(hit)]


def test_large_benchmark_is_searched_whole(spark):
    items = [(n, f"item {n} " + "filler " * 60_000) for n in range(10)] + [(10, "the last answer")]
    found = with_contamination(spark, frame(spark, [(1, "It is the last answer.", None, None, None)]),
                               spark.createDataFrame(items, "item_id long, text string")).first()
    assert (found.n_hit, found.item_ids) == (3, [10])


def test_licences(spark):
    mit = ("Copyright (c) 2020 Jo Doe\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files, to deal\nin the Software without restriction.\n\n"
           "The above copyright notice and this permission notice shall be included in all\ncopies of the Software.\n\n"
           'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.')
    gpl = (" * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU "
           "General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n"
           " * (at your option) any later version.")
    cases = {mit: ["MIT"], gpl: ["GPL-3.0-or-later"],
             "Some | table\nReleased under the MIT License.": ["MIT"],
             "Text. Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
             "Licensed under the Apache License, Version 2.0.\nAll rights reserved.": ["Apache-2.0", "Proprietary"],
             "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0-only"],
             "This is licensed under the GNU Lesser General Public License v2.1 or later.": ["LGPL-2.1-or-later"],
             "He lost his driving licence.": [], "Nothing here.": [], "": [], None: []}
    rows = [(i, t, None, None, None) for i, t in enumerate(cases)]
    found = sorted(licenses.with_licences(frame(spark, rows)).collect())
    assert [r.licences for r in found] == list(cases.values())
    assert found[-4].licence_sentences == ["unknown"] and found[-1].licence_sentences == []
    assert SCHEMA.count(",") + 3 == len(found[0])


def test_usual_notice_of_each_licence(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that "
           "the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.\n"
           "2. Redistributions in binary form must reproduce the above copyright notice.\n")
    fsf = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
    cases = [
        ("Released under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was "
         "not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.", "MPL-2.0"),
        (bsd, "BSD-2-Clause"),
        (bsd + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
         "promote products derived from this software.", "BSD-3-Clause"),
        ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
         'granted.\n\nTHE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES.', "ISC"),
        ("Licensed under the ISC License.", "ISC"), ("Licensed under the Apache 2.0 license.", "Apache-2.0"),
        ("Released under the BSD 3-Clause License.", "BSD-3-Clause"),
        ("Released under the Simplified BSD License.", "BSD-2-Clause"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense"),
        (fsf.format("General Public License") + "; either version 2 of the License, or (at your option) any later version.",
         "GPL-2.0-or-later"),
        (fsf.format("General Public License version 2") + ".", "GPL-2.0-only"), ("Distributed under GPLv3+.", "GPL-3.0-or-later"),
        ("All rights reserved.", "Proprietary")]
    kinds = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
             "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivs"}
    cases += [(f"This work is under a Creative Commons {words} {version} International License.", f"CC-{kind}-{version}")
              for kind, words in kinds.items() for version in ("1.0", "2.0", "2.5", "3.0", "4.0")]
    cases += [(f"# SPDX-License-Identifier: {name}\nimport os", name)
              for name in dict.fromkeys(name for name, _ in licenses.RULES) if name != "Proprietary"]
    rows = [(i, text, None, None, None) for i, (text, _) in enumerate(cases)]
    found = sorted(licenses.with_licences(frame(spark, rows)).collect())
    assert [(r.text, r.licences) for r in found] == [(text, [name]) for text, name in cases]


def test_rule_spans_very_many_legal_sentences(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.\n"
    text = grant + "This licence is a legal matter.\n" * 20_000 + "Released under the MIT License."
    found = licenses.with_licences(frame(spark, [(1, text, None, None, None)])).first()
    assert found.licences == ["MIT"] and len(found.licence_sentences) > 20_000
