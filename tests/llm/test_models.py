"""The text models on small samples made up for the tests, odd texts included."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from ridecohort.llm.language import fit_language, identify_languages, language_shares, language_weights
from ridecohort.llm.language_model import STRENGTH, Model, sample_tables, score_documents
from ridecohort.llm.quality import fit_quality, quality_scores
from ridecohort.llm.samples import LONGEST_SAMPLED, PIECES, labelled_sample, sample_of_each
from ridecohort.llm.toxicity import fit_toxicity, toxicity_scores

GOOD, BAD = "a calm river runs by the old mill ", "##$$ %%&& **## $$%% "


def test_quality_tells_prose_from_junk_wherever_it_stands_in_a_batch():
    weights = fit_quality([(GOOD * n, 1) for n in range(1, 40)] + [(BAD * n, 0) for n in range(1, 40)])
    scores = quality_scores(weights, pa.array([GOOD * 9, BAD * 9, None, "", BAD * 9]))
    assert scores[0] > 0.7 > scores[1]
    assert np.allclose(scores[[1, 2]], scores[[4, 3]], rtol=1e-9)  # sums may round differently by place


def test_language_shares_add_up():
    names, weights = fit_language([("the cat and the dog " * 9, "en"), ("über straße schön größe " * 9, "de")])
    shares = language_shares(weights, pa.array(["the dog and the cat", "schöne straße über", None, ""]))
    assert [names[i] for i in shares[:2].argmax(axis=1)] == ["en", "de"]
    assert np.allclose(shares[:2].sum(axis=1), 1, atol=1e-4) and not shares[2:].any()


def test_a_rare_language_is_learned(spark):
    # made up for the test: one document in a thousand is German
    texts = [(i, "über straße schön größe " * 9, "de") if i % 1000 == 7 else (i, "the cat and the dog " * 9, "en") for i in range(3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    languages, weights = language_weights(docs, docs, 20)
    assert languages == ["de", "en"]
    assert identify_languages(docs, languages, weights).filter("lang_pred = 'de'").count() == 3


@pytest.mark.parametrize("sample", [labelled_sample, sample_of_each])
def test_samples_hold_every_part_of_a_long_text(spark, sample):
    # made up for the test: twenty stretches of different letters, and a text that is just short enough
    texts = ["".join(chr(97 + i) * 20_000 for i in range(20)), "é" * LONGEST_SAMPLED, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(t for t, _ in sample(docs, docs.selectExpr("doc_id", "1 as label"), 9))
    assert found[0] == "" and found[2] == texts[1] and len(found) == 3
    pieces = found[1].split(" ")
    assert [len(p) for p in pieces] == [LONGEST_SAMPLED // PIECES] * PIECES
    assert all(set(p) <= {chr(97 + 2 * i), chr(98 + 2 * i)} for i, p in enumerate(pieces))


def test_toxicity_finds_a_learned_word_and_takes_empty_texts():
    rng = np.random.default_rng(0)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 200, 30)) for _ in range(240)]
    model = fit_toxicity([(t + " blorgface" * (i % 4 == 0), int(i % 4 == 0)) for i, t in enumerate(texts)])
    scores = toxicity_scores(model, pa.array([texts[0] + " Blorgface!", texts[1], None, ""]))
    assert scores[0] > 0.5 > scores[1] and scores[2] == scores[3]
    assert toxicity_scores(fit_toxicity([]), pa.array(["x", None])).tolist() == [0.5, 0.5]


def test_next_word_probabilities_are_distributions():
    counts = np.random.default_rng(1).poisson(3, (12, 12)) * np.eye(12, k=1, dtype=int) * 50 + np.eye(12, k=-1, dtype=int) + np.eye(12, k=-11, dtype=int)
    context, word = np.nonzero(counts)
    n = counts[context, word]
    first = np.ones(len(n))
    model = Model(12, len(n), 0.5)
    tables, _ = sample_tables(np.random.default_rng(0), model, (context, word, n, first), np.bincount(context)[context], np.bincount(word)[word], 12)
    assert (tables >= 1).all() and (tables <= n).all()
    model = model._replace(tables=tables.sum())
    opened, sent = np.bincount(context, tables), np.bincount(word, tables)
    found = np.tile(model.parent(sent), (12, 1))
    found[context, word] *= 10 ** model.gain(n, tables, opened[context], sent[word])
    backing = (STRENGTH + model.discount * opened) / (STRENGTH + counts.sum(axis=1))
    found *= backing[:, None]
    assert np.allclose(found.sum(axis=1) + backing * model.unseen(), 1) and (found > 0).all() and found[0].argmax() == 1


@pytest.mark.parametrize("common", [400_000, 100, 0])
def test_language_model_knows_successions_of_rare_words(spark, monkeypatch, common):
    monkeypatch.setattr("ridecohort.llm.language_model.COMMON_WORDS", common)
    monkeypatch.setattr("ridecohort.llm.language_model.COMMON_SUCCESSIONS", common)
    # 600 pairs of words that always stand together, each as rare as the others
    training = [(i, f"left{i} right{i} left{i} right{i}") for i in range(600)]
    texts = [(i, f"left{i} right{i}") for i in range(600)] + [(1000 + i, f"left{i} right{(i + 1) % 600}") for i in range(600)] + [(None, None), (7000, "new")]
    schema = "doc_id long, text string"
    rows = score_documents(spark.createDataFrame(texts, schema), spark.createDataFrame(training, schema)).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts)
    assert all(found[i].score > found[1000 + i].score + 1 for i in range(600))
    assert all(abs(found[i].base_score - found[1000 + i].base_score) < 1e-9 for i in range(600))
    assert {(r.n_tokens, r.n_known) for i, r in found.items() if i not in (None, 7000)} == {(3, 3)}
    assert [(found[i].n_tokens, found[i].n_known, found[i].train_tokens) for i in (None, 7000)] == [(1, 1, 3000), (2, 1, 3000)]


def test_language_model_without_training_texts(spark):
    texts = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    (row,) = score_documents(texts, texts.limit(0)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score == row.base_score == 0
