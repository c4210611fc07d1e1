import numpy as np
from pyspark.sql import functions as F

from larder.llm import language_id
from larder.llm.bidirectional import STRETCH, ByteLabeller

WORDS = {
    "aa": "kato miru sano teka hiro nami sora yuki".split(),
    "bb": "grund strebt wachs schlicht kraft sprung herbst pfund".split(),
    "cc": "élan çédez où été forêt âgé naïf hôte".split(),
}


def made_up(rng, lang, words):
    return " ".join(rng.choice(WORDS[lang], words))


def test_slopes_equal_small_differences():
    rng = np.random.default_rng(1)
    network = ByteLabeller.new(3, units=4)
    x, label = rng.integers(0, 5, (9, 6)).astype(np.uint8), rng.integers(0, 3, 6)
    _, slopes = network.slopes(x, label)
    for weights, slope in zip(network.parts(), slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        was, around = weights[at], []
        for weights[at] in (was + 0.02, was - 0.02):
            around.append(network.slopes(x, label)[0])
        weights[at] = was
        assert np.isclose(slope[at], (around[0] - around[1]) / 0.04, rtol=0.02, atol=1e-5)


def test_every_byte_of_long_texts_counts_once():
    network = ByteLabeller.new(2, units=3)
    text = bytes(np.random.default_rng(2).integers(97, 123, 2 * STRETCH + 10).astype(np.uint8))
    odds = [network._odds(network._states(np.frombuffer(text[a : a + STRETCH], np.uint8)[:, None]))[:, 0] for a in (0, STRETCH, STRETCH + 10)]
    expected = np.concatenate((odds[0], odds[1], odds[2][-10:])).mean(axis=0)
    assert np.allclose(network.pooled([b"", text, b"x"])[1], expected, atol=1e-5)
    assert np.allclose(network.pooled([text])[0], expected, atol=1e-5)
    assert not network.pooled([b""]).any()


def test_held_out_texts_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(i, made_up(rng, lang, int(rng.integers(5, 60))), lang) for i, lang in enumerate(sorted(WORDS) * 120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs)
    assert sorted(model.languages) == sorted(WORDS)
    odd = [(1, None), (1, ""), (None, "12 + 3!"), (2, "× €"), (3, "Да"), (4, made_up(rng, "bb", 30_000))]
    unseen = [(1000 + i, made_up(rng, lang, 12), lang) for i, lang in enumerate(sorted(WORDS) * 30)]
    more = spark.createDataFrame([(*r, None) for r in odd] + unseen, "doc_id long, text string, lang string").withColumn("LANG_PRED", F.lit("x"))
    found = language_id.label_languages(more, model).collect()
    assert [(r.lang_pred, r.lang_score) for r in found[:4]] == [("und", 0.0)] * 4
    assert found[4].lang_pred in WORDS and found[5].lang_pred == "bb"
    assert np.mean([r.lang_pred == r.lang for r in found[6:]]) > 0.97
    assert all(0 <= r.lang_score <= 1 for r in found)


def test_nothing_and_one_language_to_learn(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "aa")], "doc_id long, text string, lang string")
    assert language_id.label_languages(docs, language_id.train(docs)).first().lang_pred == "und"
    one = spark.createDataFrame([(1, "some text", "aa")], docs.schema)
    assert tuple(language_id.label_languages(one, language_id.train(one), keep=[]).first()) == ("aa", 1.0)
