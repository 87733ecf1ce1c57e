from revscore.llm import language

# Invented one-line texts in three languages.
LEARN = {"en": "the cat and the dog were in the house with the others when it rained",
         "de": "der hund und die katze waren in dem haus mit den anderen als es regnete",
         "es": "el perro y el gato estaban en la casa con los otros cuando llovía mucho"}


def test_predicts_and_marks_texts_without_letters(spark, documents):
    learn = spark.createDataFrame([(t, k) for k, t in LEARN.items()] + [(None, "en"), ("x", None)],
                                  "text string, lang string")
    profiles = language.learn_profiles(learn)
    docs = documents([(1, "the house and the cat"), (2, "die katze und das haus"),
                      (3, "la casa y el gato"), (4, None), (5, ""), (6, "12 !!"), (None, "the"),
                      (1, "the house and the cat"), (7, LEARN["de"])])
    rows = language.predict(docs, profiles).collect()
    assert [r.lang_pred for r in rows] == ["en", "de", "es", "und", "und", "und", "en", "en", "de"]
    assert all(0 <= r.score <= 1 for r in rows) and rows[-1].score == 1 and rows[3].score == 0


def test_nothing_learned(documents):
    docs = documents([(1, "the house")])
    row = language.predict(docs, language.learn_profiles(docs)).first()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_rank_order_equals_plain_counting():
    from collections import Counter
    numbers = language.grams("Ab ab, ba!")
    counts = Counter(numbers.tolist())
    assert language.ranked("Ab ab, ba!").tolist() == sorted(counts, key=lambda g: (-counts[g], g))
    # _ab_ab_ba_: 6 letters, 9 pairs, 8 triples
    assert len(numbers) == 6 + 9 + 8
