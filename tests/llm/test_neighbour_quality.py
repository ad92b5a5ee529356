import numpy as np
import pytest
from pyspark.sql import functions as F

from shop_helpers import data_dir
from tendero.llm.neighbour_quality import NEIGHBOURS, QualityModel, counts, fit_quality, run_neighbour_quality, score_quality

# Made-up texts: plain sentences, and lines of repeated or decorated words.
GOOD = [f"The {a} stood by the {b} and waited for rain. Nobody in the {b} knew why the {a} had come." for a in ("dog", "boy", "horse", "clerk") for b in ("gate", "mill", "town", "river")]
BAD = [f"{a} " * 20 + f"$$${b}%%% " * 9 for a in ("buy", "now", "free", "win") for b in ("Cash", "cash", "GOLD", "x1")]


@pytest.fixture(scope="module")
def model():
    texts = GOOD + BAD
    return QualityModel.fit(np.array([counts(t.encode()) for t in texts]), np.array([1] * len(GOOD) + [0] * len(BAD)))


def test_scores_are_the_weighted_votes_of_the_nearest(model):
    texts = ["A dog ran. The dog ran on!", "WIN WIN WIN $$$", "Plain words here, and more words there.", "ab", "???"]
    found = np.array([counts(t.encode()) for t in texts])
    for score, vector in zip(model.scores(found), model.vectors_of(found)):
        near = sorted(((float(vector @ v), vote) for v, vote in zip(model.vectors, model.votes)), reverse=True)[:NEIGHBOURS]
        weights = [max(0.0, s) for s, _ in near]
        want = sum(w * vote for w, (_, vote) in zip(weights, near)) / sum(weights) if sum(weights) else 0.0
        assert score == pytest.approx(want, abs=1e-4)


def test_odd_rows(spark, model):
    rows = [(1, GOOD[0]), (1, GOOD[0]), (2, BAD[0]), (3, None), (4, ""), (None, GOOD[1]), (5, BAD[3] * 20_000), (6, "\n\n")]
    docs = spark.createDataFrame([(*r, 0.5, 1) for r in rows], "doc_id long, text string, score double, quality int")
    got = sorted((r.doc_id or 0, round(r.score, 2), r.predicted) for r in score_quality(docs, model).collect())
    assert got == [(0, 1.0, 1), (1, 1.0, 1), (1, 1.0, 1), (2, 0.0, 0), (3, 0.0, 0), (4, 0.0, 0), (5, 0.0, 0), (6, 0.0, 0)]
    assert score_quality(docs.limit(0), model).count() == 0


def test_fit_ignores_unusable_labels_and_keeps_its_bound(spark):
    docs = spark.createDataFrame(list(enumerate(GOOD + BAD)) + [(0, "another text"), (None, "x")], "doc_id long, text string")
    labels = [(i, int(i < len(GOOD))) for i in range(len(GOOD + BAD))]
    given = spark.createDataFrame([*labels, *labels, (1, None), (999, 1), (None, 1), (2, 7)], "doc_id long, quality int")
    model = fit_quality(docs, given, per_label=5)
    assert len(model.vectors) <= 10 and set(model.votes) == {0, 1}
    nothing = fit_quality(docs, given.limit(0))
    assert {r.score for r in score_quality(docs, nothing).collect()} == {0.0}


def test_held_out_documents_are_told_apart(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    scored = run_neighbour_quality(spark, folder)
    got = scored.where("held_out").join(labels, "doc_id").groupBy("quality").agg(F.avg("predicted").alias("kept"), F.count("*").alias("n"))
    kept = {r.quality: r.kept for r in got.collect() if r.n > 50}
    assert kept[1] > 0.99 and kept[0] < 0.05
