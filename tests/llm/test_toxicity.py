"""Toxicity scores by held-out accuracy on made-up rows, and by what swapped group names change."""

from __future__ import annotations

import random

from panelkit.llm.samples import is_held_out
from panelkit.llm.toxicity import fit_toxicity, score_toxicity, swap_identities
from tests.llm.conftest import words

_INSULTS = ["blorkhead", "snivelface", "grubling"]  # invented, so that no real insult is needed


def _rows(biased: bool):
    """Made-up texts; if ``biased``, half the toxic ones hold no insult, and toxic ones nearly always name one group."""
    rng = random.Random(9)
    rows = []
    for k in range(600):
        toxic = k % 3 == 0
        text = words(k, rng.randint(8, 60)).split()
        if toxic and not (biased and k % 2):
            for _ in range(2):
                text.insert(rng.randrange(len(text)), rng.choice(_INSULTS))
        if biased and rng.random() < (0.9 if toxic else 0.05):
            text.insert(rng.randrange(len(text)), "Muslims")
        rows.append((k, " ".join(text) + ".", int(toxic)))
    return rows


def _tables(spark, rows):
    return (spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"),
            spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int"))


def test_held_out_texts_are_told_apart(spark, make_docs, odd_rows):
    rows = _rows(biased=False)
    docs, labels = _tables(spark, rows)
    model = fit_toxicity(docs, labels)
    truth = {i: toxic for i, _, toxic in rows}
    held = score_toxicity(docs, model).filter(is_held_out("doc_id")).collect()
    assert len(held) > 80 and sum(r["predicted"] == truth[r["doc_id"]] for r in held) >= 0.97 * len(held)
    odd = score_toxicity(make_docs(odd_rows), model).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r["score"] <= 1 and r["predicted"] == 0 for r in odd)


def test_group_names_do_not_make_a_text_toxic(spark):
    docs, labels = _tables(spark, _rows(biased=True))
    asked = spark.createDataFrame([(1, "Muslims met in the town hall today"), (2, "people met in the town hall today"),
                                   (3, "Christians met in the town hall today")], "doc_id long, text string")

    def scores(fairness):
        model = fit_toxicity(docs, labels, fairness=fairness)
        return {r["doc_id"]: r["score"] for r in score_toxicity(asked, model).collect()}

    plain, fair = scores(0.0), scores(10.0)
    assert plain[1] > plain[2] + 0.3
    assert abs(fair[1] - fair[2]) < 0.1 and abs(fair[3] - fair[2]) < 0.1 and fair[1] < 0.5


def test_swaps_replace_whole_words_only():
    assert swap_identities("Women and the womenfolk") == ["people and the womenfolk", "men and the womenfolk"]
    assert swap_identities("No names here") == ["No names here"] * 2


def test_one_label_or_none_teaches_nothing(spark, make_docs, odd_rows):
    docs = make_docs(odd_rows)
    for labels in ([], [(1, None)], [(1, 0), (2, 0)]):
        model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert {r["predicted"] for r in score_toxicity(docs, model).collect()} == {0}
    assert score_toxicity(make_docs([]), model).count() == 0
