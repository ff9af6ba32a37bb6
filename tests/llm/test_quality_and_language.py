"""Classifiers by held-out accuracy on invented rows, counts by brute force, licences by example."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from panelkit.llm.language_id import fit_language_model, identify_language
from panelkit.llm.licences import scan_licences
from panelkit.llm.quality_trees import FALLING, apply_quality_rules, fit_quality_trees
from panelkit.llm.rule_ensemble import fit_rule_ensemble, score_quality
from panelkit.llm.samples import is_held_out
from panelkit.llm.statistics import FEATURES, text_statistics
from panelkit.llm.trees import fit_boosted
from tests.llm.conftest import words

# Letter groups of made-up languages; the labels only choose the family.
_SOUNDS = {"en": "th ing he er on at".split(), "de": "sch ung ein er ch ü".split(),
           "fr": "eau ou é que ai tion".split(), "es": "ción os ñ que ll ado".split()}


def _sentence(language: str, seed: int, n: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(_SOUNDS[language]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_languages_are_told_apart_on_held_out_rows(spark, make_docs, odd_rows):
    rows = [(k, _sentence(lang, k), lang) for k, lang in enumerate(list(_SOUNDS) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs)
    assert model.families == {"germanic": ("de", "en"), "romance": ("es", "fr")}
    truth = {i: lang for i, _, lang in rows}
    held = identify_language(docs, model).filter(is_held_out("doc_id")).collect()
    assert len(held) > 20 and sum(r["lang_pred"] == truth[r["doc_id"]] for r in held) >= 0.97 * len(held)
    odd = identify_language(make_docs(odd_rows), model).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r["score"] <= 1 for r in odd)
    assert {r["doc_id"] for r in odd if r["lang_pred"] == "und"} == {2, 3, 4, 9}
    nothing = fit_language_model(make_docs([]))
    assert {r["lang_pred"] for r in identify_language(make_docs(odd_rows), nothing).collect()} == {"und"}


def test_counts_match_brute_force(make_docs, odd_rows):
    texts = odd_rows + [(30, "a b c a b c\na b c\n\n x\na b c\n x"), (31, "#one | two <b>\r\n  \n  \n"), (32, "a a a a a")]
    got = text_statistics(make_docs(texts)).collect()
    want = []
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        seen = Counter(zip(w, w[1:], w[2:]))
        inside = {k + j for k in range(len(w) - 2) if seen[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if x.strip(" \t\r\v\f")]
        want.append((str(i), len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(inside)))
    assert sorted((str(r[0]), *r[1:6]) for r in got) == sorted(want)


def _labelled(spark):
    """Clean and noisy made-up texts with their quality labels."""
    rows = []
    for k in range(300):
        clean = words(k, 90)
        rows.append((k, clean if k % 3 else (clean.replace(" ", "### ") if k % 2 else " ".join([words(k, 3)] * 40)), int(k % 3 > 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return table.select("doc_id", "text"), table.select("doc_id", "quality"), {i: q for i, _, q in rows}


def test_quality_models_are_right_on_held_out_rows(spark, make_docs, odd_rows):
    docs, labels, truth = _labelled(spark)
    ensemble = fit_rule_ensemble(docs, labels)
    assert 0 < len(ensemble.rules) == len(ensemble.describe())
    held = score_quality(docs, ensemble).filter(is_held_out("doc_id")).collect()
    assert sum(r["predicted"] == truth[r["doc_id"]] for r in held) >= 0.97 * len(held)
    trees = fit_quality_trees(docs, labels)
    held = apply_quality_rules(docs, trees).filter(is_held_out("doc_id")).collect()
    assert sum(r["kept"] == (truth[r["doc_id"]] == 1) for r in held) >= 0.97 * len(held)
    odd = make_docs(odd_rows)
    assert all(0 <= r["score"] <= 1 for r in score_quality(odd, ensemble).collect())
    decided = apply_quality_rules(odd, trees).collect()
    assert len(decided) == len(odd_rows) and all(r["base_failed"] and not r["kept"] for r in decided if r["n_words"] < 50)


def test_quality_models_without_labels(spark, make_docs, odd_rows):
    docs, none = make_docs(odd_rows), spark.createDataFrame([], "doc_id long, quality int")
    assert len({r["score"] for r in score_quality(docs, fit_rule_ensemble(docs, none)).collect()}) == 1
    assert apply_quality_rules(docs, fit_quality_trees(docs, none)).count() == len(odd_rows)


def test_constrained_features_only_lower_the_score():
    rng = np.random.default_rng(1)
    x = rng.random((2000, len(FEATURES)))
    y = (np.sin(9 * x[:, 0]) + x[:, 5] + rng.normal(0, 0.3, 2000) > 0.8).astype(float)
    falling = {FEATURES.index(f): -1 for f in FALLING}
    trees = fit_boosted(x, y, np.ones(2000), 40, 3, monotone=falling)
    for f in falling:
        grid = np.repeat(x[:50, None], 30, axis=1)
        grid[:, :, f] = np.linspace(0, 1, 30)
        scores = trees.margins(grid.reshape(-1, x.shape[1])).reshape(50, 30)
        assert (np.diff(scores, axis=1) <= 1e-12).all()


def test_licence_sentences_make_up_licences(make_docs, odd_rows):
    notice = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
              "documentation files (the \"Software\"), to deal in it.\nThe above copyright notice and this permission notice shall be "
              "included in all copies or substantial portions of the Software.\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND.")
    texts = {40: ["MIT"], 41: ["Apache-2.0", "CC-BY-NC"], 42: [], 43: []}
    rows = [(40, f"Intro.\n{notice}"), (41, "Text. Licensed under the Apache License, Version 2.0.\nLicensed under CC BY-NC 4.0."),
            (42, "A driving licence is needed."), (43, notice.split("\n")[1])]
    found = {r["doc_id"]: r for r in scan_licences(make_docs(rows + odd_rows)).collect()}
    assert {i: found[i]["licences"] for i in texts} == texts
    assert found[43]["unmatched"] == ["mit-notice"] and found[2]["licences"] == []


#: The usual notices as they stand in source files, wrapped and partly in comments.
NOTICES = {
    "GPL": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
""",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
""",
    "Apache-2.0": """# Copyright 2020 The Authors
#
# Licensed under the Apache License, Version 2.0 (the "License"); you may
# not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
""",
    "MIT": """// Permission is hereby granted, free of charge, to any person obtaining a copy
// of this software and associated documentation files (the "Software"), to deal
// in the Software without restriction, subject to the following conditions:
//
// The above copyright notice and this permission notice shall be included in all
// copies or substantial portions of the Software.
//
// THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
// IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY.
""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
""",
}


def test_wrapped_licence_notices_are_recognised(make_docs):
    names = list(NOTICES)
    rows = [(k, f"A title\n{NOTICES[name]}\nint main;") for k, name in enumerate(names)]
    rows.append((len(names), NOTICES["GPL"].replace("software:", "software;")))
    found = {r["doc_id"]: r for r in scan_licences(make_docs(rows)).collect()}
    assert [found[k]["licences"] for k in range(len(rows))] == [[name] for name in [*names, "GPL"]]
    assert all(not r["unmatched"] for r in found.values())
