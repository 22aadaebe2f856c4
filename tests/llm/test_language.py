import numpy as np

from eventlake.llm import language as L

# Made-up word lists that stand in for two languages.
WORDS = {"aa": ["taka", "kata", "mata", "tamaka"], "bb": ["öluß", "ßülo", "lüöl", "ulöß"]}


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")


def made_up(count, seed):
    random = np.random.default_rng(seed)
    return [(i, " ".join(random.choice(WORDS[name], 12)), name)
            for i, name in enumerate(random.choice(sorted(WORDS), count).tolist())]


def test_held_out_accuracy(spark):
    rows = made_up(300, 1)
    docs = table(spark, [(*r, 0) for r in rows])
    found = {r.doc_id: r for r in L.predict_languages(docs, L.fit_language_model(docs)).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows]) > 0.99


def test_ngrams_of_one_text_do_not_depend_on_its_neighbours():
    alone = np.sort(L.gram_buckets(["Taka mata"])[1])
    owner, buckets = L.gram_buckets(["x", "Taka mata", "ö"])
    assert set(alone) <= set(buckets[owner == 1]) and len(buckets[owner == 1]) - len(alone) <= 3


def test_odd_rows(spark):
    docs = table(spark, [(*r, 0) for r in made_up(60, 2)])
    model = L.fit_language_model(docs)
    odd = table(spark, [(1, None, None, 0), (2, "", "aa", 0), (3, "12 ½ ²!", "aa", 0), (None, "kata", None, 0),
                        (4, "TAKA " * 100_000, None, 0), (4, "TAKA " * 100_000, None, 0)])
    found = sorted((r.doc_id or 0, r.lang_pred, r.score > 0.5) for r in L.predict_languages(odd, model).collect())
    assert found == [(0, "aa", True), (1, "und", False), (2, "und", False), (3, "und", False),
                     (4, "aa", True), (4, "aa", True)]
    nothing = L.fit_language_model(odd.limit(0))
    assert [r.lang_pred for r in L.predict_languages(odd.limit(1), nothing).collect()] == ["und"]
    assert L.predict_languages(odd.limit(0), model).count() == 0
