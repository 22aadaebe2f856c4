from itertools import product

import numpy as np
import pytest

from eventlake.llm import toxicity as T

# Made-up texts: nonsense syllables, and mild insults that mark a text as toxic.
SYLLABLES = ["ta", "ren", "mo", "lis", "tion", "ka", "ver", "os"]
INSULTS = ["idiot", "stupid", "loser", "clown"]
DISGUISED = {"1d10t": "idiot", "i d i o t": "idiot", "stuuuupid": "stupid", "l.o.s.e.r": "loser", "cl0wn!!!": "clown",
             "$tup1d": "stupid", "l-0-s-3-r": "loser"}


def made_up(count, seed):
    random = np.random.default_rng(seed)
    rows = []
    for i in range(count):
        words = ["".join(random.choice(SYLLABLES, random.integers(1, 4))) for _ in range(40)]
        toxic = int(random.random() < 0.25)
        if toxic:
            words[5], words[20] = random.choice(INSULTS, 2)
        rows.append((i, " ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def trained(spark):
    rows = made_up(600, 1)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    return T.fit_toxicity(docs, labels)


def test_new_texts_are_told_apart(spark, trained):
    rows = made_up(200, 2)
    docs = spark.createDataFrame([(i, t, "own") for i, t, _ in rows], "doc_id long, text string, score string")
    found = {r.doc_id: r.score >= T.TOXIC_FROM for r in T.score_toxicity(docs, trained).collect()}
    assert [found[i] for i, _, _ in rows] == [bool(y) for *_, y in rows]


@pytest.mark.parametrize("written, plain", DISGUISED.items())
def test_disguised_words_are_restored_and_count(trained, written, plain):
    words = T.WordToxicity(trained)
    [span] = T.text_words(f"taren {written}") - {"taren", *written.split()} or {written}
    assert T.restored_words(span, words.characters) == [plain]
    text = "taren mo lis verka " * 50
    assert words.score([f"{text} {written} {text} {written}"]) == words.score([f"{text} {plain} {text}"])


@pytest.mark.parametrize("span", ["1d10t", "l0$3r", "aa1!", "c 1 0 w", "s5s"])
def test_restored_text_is_the_best_of_all_readings(trained, span):
    """Every way to read each sign, tried one after another."""
    logs = trained.characters

    def readings(char, before):
        if char in T.LOOKALIKES:
            return [(c, T.LOOKALIKE) for c in T.LOOKALIKES[char]] + [("", T.EXTRA_SIGN)]
        if char == " ":
            return [(" ", T.NEW_WORD), ("", 0.0)]
        return [(char, T.NOT_REPEATED), ("", T.REPEATED)] if char == before else [(char, 0.0)]

    costs = {}
    for path in product(*map(readings, span, " " + span)):
        text = "".join(c for c, _ in path)
        coded = [0, 0, *map(T._symbol, text), 0]
        cost = sum(p for _, p in path) - sum(logs[t] for t in zip(coded, coded[1:], coded[2:]))
        costs[text] = min(cost, costs.get(text, np.inf))
    assert T.restore(span, logs.tolist()) == min(costs, key=costs.get)


def test_odd_rows(spark, trained):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "1 2 3 4 5 !!! $$$"), (None, "idiot stupid"), (4, "a1" * 200_000),
                                 (5, "x " * 200_000 + "idiot loser"), (5, "x " * 200_000 + "idiot loser")],
                                "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.score >= T.TOXIC_FROM) for r in T.score_toxicity(odd, trained).collect())
    assert found == [(0, True), (1, False), (2, False), (3, False), (4, False), (5, True), (5, True)]
    nothing = T.fit_toxicity(odd.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score < T.TOXIC_FROM for r in T.score_toxicity(odd.limit(1), nothing).collect()] == [True]
    assert T.score_toxicity(odd.limit(0), trained).count() == 0
