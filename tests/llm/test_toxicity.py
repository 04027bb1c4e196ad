"""Toxicity scores: folding, the lexicon's matches, and labels that were not learnt from."""

from __future__ import annotations

import pytest

from geotrends.llm import tables, toxicity
from geotrends.llm.toxicity import automaton, document_toxicity, folded, learnt_lexicon, matches, measures, with_toxicity
from tests.conftest import data_folder


@pytest.fixture(autouse=True)
def prepared(spark):
    tables.prepared(spark)


def test_lookalikes_and_digits_fold_to_one_spelling():
    assert len({folded(word) for word in ("idiot", "IDIOT", "1d10t", "іdіоt", "ídiöt", "ｉｄｉｏｔ", "id­iot", "!idiot!")}) == 1
    assert folded("") == "  " and folded(" a,b\n") == " a b "


def test_longer_entries_and_phrases_decide():
    lexicon = automaton({" troi": 2.0, " troiiey ": 0.0, " oid troii ": 0.0})
    found = lambda text: measures(lexicon, text)
    # Made-up texts.
    assert found("a troll trolls") == (4.0, 3)
    assert found("a trolley") == (0.0, 2)
    assert found("old troll troll") == (2.0, 3)
    assert found("") == (0, 1)


def test_pieces_of_a_long_text_give_the_same_as_the_whole(monkeypatch):
    lexicon = automaton({" ab": 1.0, " c ab ": 0.0, " abd ": 5.0})
    text = "ab c ab abd, x\nab c\tab abcdefghijklmnopqrstuvwxyz ab c ab " * 7 + "c"
    whole = measures(lexicon, text)
    for size in (30, 37, 64, 101):
        monkeypatch.setattr(toxicity, "PIECE", size)
        assert measures(lexicon, text) == whole


def labelled(spark, rows):
    return spark.createDataFrame([(i, text, "x") for i, (text, _) in enumerate(rows)], "doc_id long, text string, score string"), \
        spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(rows)], "doc_id long, toxic int")


def test_lexicon_learns_words_and_their_exceptions(spark):
    # Made-up sentences: a word that only toxic texts use, save in one harmless phrase.
    toxic = [(f"you are a grunk{'le' * (i % 3)} number{i}", 1) for i in range(60)]
    harmless = [(f"we like the weather of day{i} and the red grunk{i % 2}" if i % 10 == 0 else f"we like day{i} and the sun", 0)
                for i in range(600)]
    docs, labels = labelled(spark, toxic + harmless)
    weights = learnt_lexicon(docs.join(labels, "doc_id").select("text", "toxic"))
    assert weights[" grunki"] > 0 and weights[" red grunko "] == 0
    lexicon = automaton(weights)
    assert measures(lexicon, "a grunkle")[0] > 0 and measures(lexicon, "the red grunk0")[0] == 0
    assert not matches(lexicon, folded("we like the sun"), 0, 100)
    scores = {row.doc_id: row.score for row in with_toxicity(docs, labels).collect()}
    assert min(scores[i] for i in range(60)) > 0.3 > max(scores[i] for i in range(60, 660))


def test_scores_without_labels_and_odd_rows(spark):
    docs, labels = labelled(spark, [(None, 0), ("", 0), ("a b", 0)])
    assert [row.score for row in with_toxicity(docs, labels).collect()] == [0, 0, 0]
    assert [row.score for row in with_toxicity(docs, labels.limit(0)).collect()] == [0, 0, 0]
    assert with_toxicity(docs.limit(0), labels).collect() == []


def test_labels_that_were_not_learnt_from(spark):
    sf01 = data_folder("sf0.1")
    got = document_toxicity(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id")
    rows = got.filter("held_out and toxic is not null").select("predicted", "toxic", "score").collect()
    toxic = [row.predicted for row in rows if row.toxic]
    harmless = [row.predicted for row in rows if not row.toxic]
    assert sum(toxic) / len(toxic) > 0.9 and sum(harmless) / len(harmless) < 0.02
    assert all(0 <= row.score <= 1 for row in rows)
