import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm import language
from martkit.llm.chain_field import ChainField


def test_field_equals_search_over_all_labellings():
    rng = np.random.default_rng(2)
    field = ChainField(rng.normal(size=(5, 3)), rng.normal(size=(3, 3)), rng.normal(size=3))
    scores, lengths = rng.normal(size=(2, 4, 3)), np.array([4, 2])
    odds, best = field.label_odds(scores, lengths), field.best_labels(scores, lengths)
    for n, length in enumerate(lengths):
        paths = {}
        for path in np.ndindex(*[3] * length):
            moves = sum(field.transitions[a, b] for a, b in zip(path, path[1:]))
            paths[path] = field.first[path[0]] + moves + sum(scores[n, t, k] for t, k in enumerate(path))
        total = sum(np.exp(list(paths.values())))
        for t in range(length):
            for k in range(3):
                assert odds[n, t, k] == pytest.approx(sum(np.exp(s) for p, s in paths.items() if p[t] == k) / total)
        assert tuple(best[n, :length]) == max(paths, key=paths.get)
        assert not odds[n, length:].any()


@pytest.fixture(scope="module")
def trained(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").withColumn("held", language.in_fold(F.col("doc_id"), 4, 2))
    return docs, language.train_languages(docs.where("not held"))


def test_held_out_accuracy(trained):
    docs, model = trained
    got = language.identify_languages(docs.where("held").select("doc_id", "lang", "text"), model).collect()
    assert sum(r.lang == r.lang_pred for r in got) / len(got) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_code_switched_text_changes_labels(trained):
    docs, model = trained
    first = {r.lang: language.bare_words(r.text)[:40] for r in docs.where("held and n_chars > 900").select("lang", "text").collect()}
    one, two = sorted(first)[:2]
    odds = model.word_odds([first[one] + first[two]])
    labels = [model.languages[k] for k in odds.argmax(axis=1)]
    assert labels[:35].count(one) > 30 and labels[-35:].count(two) > 30


def test_odd_texts(spark, trained):
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate([None, "", "123 !!", "a" * 100_000, "the that with"])], "id long, text string, score int")
    got = sorted(language.identify_languages(df, trained[1]).collect())
    assert [r.lang_pred for r in got][:3] == ["und"] * 3 and got[4].lang_pred == "en" and got[3].lang_pred != "und"
    assert language.identify_languages(df.limit(0), trained[1]).count() == 0
    with pytest.raises(ValueError):
        language.train_languages(spark.createDataFrame([(None, "x")], "lang string, text string"))


def test_text_without_spaces_is_judged_as_a_whole(trained):
    docs, model = trained
    first = {r.lang: language.bare_words(r.text)[:60] for r in docs.where("held and n_chars > 900").select("lang", "text").collect()}
    one, two = sorted(first)[:2]
    text = "".join(first[one][:5] + first[two][:55])  # one long word that changes its language early on
    assert "".join(piece[: 9 if k else None] for k, piece in enumerate(language.bare_words(text[:11]))) == text[:11]
    grams = {piece[i : i + 3] for piece in language.bare_words(text) for i in range(len(piece) - 2)}
    assert grams == {text[i : i + 3] for i in range(len(text) - 2)}
    assert model.languages_of([text])[0][0] == two


def test_cuts_of_long_texts_change_little(trained):
    docs, model = trained
    words = [w for r in docs.limit(40).select("text").collect() for w in language.bare_words(r.text or "")][:900]
    assert np.abs(model.word_odds([words]) - model.word_odds([words], run=10_000)).max() < 0.02


def test_table_without_labelled_texts(spark, tmp_path):
    for name, rows in (("none", []), ("unlabelled", [(1, "some text", None)])):
        spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        assert {r.lang_pred for r in language.document_languages(spark, f"{tmp_path}/{name}").collect()} == ({"und"} if rows else set())
