"""Rule behaviour of the lexicon sentiment score (made-up headlines)."""

import pytest

from stockyard.functions.sentiment import score_sentiment


@pytest.fixture()
def lexicon(spark):
    return spark.createDataFrame([("gain", 2.0), ("loss", -2.1), ("strong", 2.2), ("weak", -1.9)],
                                 "token string, valence double")


def score(spark, lexicon, texts):
    df = spark.createDataFrame([(t,) for t in texts], "headline string")
    got = {r.headline: float(r.sentiment_score) for r in score_sentiment(df, lexicon).collect()}
    return [got[t] for t in texts]


def test_rules(spark, lexicon):
    plain, booster, negated, caps, excl, neutral, but = score(spark, lexicon, [
        "Acme gain", "Acme very gain", "Acme not gain", "Acme GAIN today", "Acme gain!!",
        "Acme names a new chair", "Acme weak but strong"])
    assert 0 < plain < booster < 1
    assert negated < 0
    assert caps > plain
    assert excl > plain
    assert neutral == 0.0
    assert but > 0


def test_known_value_and_empty_rows_kept(spark, lexicon):
    # One word of valence 2.0: 2 / sqrt(4 + 15) = 0.4588
    assert score(spark, lexicon, ["Acme gain"]) == [0.4588]
    df = spark.createDataFrame([("",), ("  ",)], "headline string")
    assert sorted(float(r.sentiment_score) for r in score_sentiment(df, lexicon).collect()) == [0.0, 0.0]


def test_contractions_negate_with_and_without_apostrophe(spark, lexicon):
    vals = score(spark, lexicon, ["Acme didn't gain", "Acme wont gain", "Acme can\u2019t gain", "Acme want gain"])
    assert [v < 0 for v in vals] == [True, True, True, False]


def test_scores_stay_in_range(spark, lexicon):
    vals = score(spark, lexicon, ["gain gain gain gain gain strong strong!!!!", "loss loss weak weak"])
    assert all(-1 <= v <= 1 for v in vals)
