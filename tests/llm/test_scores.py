"""Toxicity and quality scores on texts made up for these tests."""

import numpy as np
import pytest

from corpus_pipeline import drop_toxic
from termjury.llm import quality, toxicity
from termjury.llm.jobs import table, toxicity_scores
from termjury.llm.labelled import LabelledTexts
from tests.conftest import data_dir

PLAIN = "the river runs past old mills where farmers bring grain every autumn and children watch boats".split()
NOISE = "click here buy now cheap deal free offer best price win cash subscribe today".split()


def sample(rng: np.random.Generator, n: int, marked: list[str], share: float) -> LabelledTexts:
    """Half of the texts have a share of their words replaced by marked ones, and label 1."""
    labels = rng.permutation(np.arange(n) % 2)
    texts = []
    for label in labels:
        words = rng.choice(PLAIN, 60)
        swapped = rng.random(60) < share * label
        texts.append(" ".join(np.where(swapped, rng.choice(marked, 60), words)))
    return LabelledTexts(texts, labels, np.ones(n))


@pytest.mark.parametrize(("module", "marked", "share"), [(toxicity, ["scumbag", "moron"], 0.2), (quality, NOISE, 0.9)])
def test_held_out_texts_get_their_label(module, marked, share):
    rng = np.random.default_rng(3)
    model = module.train(sample(rng, 400, marked, share))
    unseen = sample(rng, 200, marked, share)
    scores = model.score(unseen.texts)
    assert ((scores >= 0.5) == unseen.labels).mean() > 0.9
    odd = model.score([None, "", "x" * 300_000, "\x00 \ud800"])
    assert ((odd >= 0) & (odd <= 1)).all() and odd[0] == odd[1]


def test_misspelt_insults_score_higher_than_plain_words():
    model = toxicity.train(sample(np.random.default_rng(4), 400, ["scumbag", "moron"], 0.2))
    plain, misspelt = model.score([" ".join(PLAIN), " ".join([*PLAIN[:6], "scumbagg", "morron", "scumbagz", *PLAIN[6:]])])
    assert misspelt > plain


@pytest.mark.parametrize("module", [toxicity, quality])
def test_without_labels_scores_are_still_defined(module):
    model = module.train(LabelledTexts([], np.zeros(0, np.int64), np.zeros(0)))
    assert 0 <= model.score(["some text"])[0] <= 1


def test_cleaning_keeps_no_document_predicted_toxic(spark):
    folder = data_dir("sf0.01")
    toxic = toxicity_scores(spark, folder).where("predicted = 1").select("doc_id")
    kept = drop_toxic(spark, table(spark, folder, "documents"), folder)
    assert toxic.count() > 0 and kept.join(toxic, "doc_id").count() == 0


def test_toxicity_with_few_or_wordless_texts():
    """Small samples give the share of toxic texts, not an error."""
    import numpy as np

    from termjury.llm.labelled import LabelledTexts
    from termjury.llm.toxicity import train

    def score(texts, labels):
        return train(LabelledTexts(texts, np.array(labels, np.int64), np.ones(len(labels))), epochs=2).score(["any words", ""])

    assert np.allclose(score(["", " ", "", "\n"], [1, 0, 0, 0]), 0.25)
    assert np.allclose(score(["some words"] * 3 + ["other words"], [0, 0, 0, 1]), 0.25)
    assert (score([], []) < 0.01).all()
