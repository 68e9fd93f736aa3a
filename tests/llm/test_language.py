"""Test language scores against a reference implementation, and accuracy on held-out documents."""

import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from loanlens.llm import language, queries
from loanlens.runtime import create_small_table
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import sample_dir, sample_table


def gain(frequency, max_total):
    return math.log(frequency * max_total / language.UNSEEN_COUNT) if frequency else 0


def scores(spark, model, *texts, **options):
    scored = language.language_gains(
        make_documents(spark, enumerate(texts)), model, **options
    )
    return [row.gains for row in sorted(scored.collect())]


def features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[k : k + order] for k in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_language_scores(rows, languages, texts):
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for word in re.findall("[a-z]+", text.lower()):
            for order in range(6):
                counts[lang, order].update(features(word, order))
    totals = {key: counter.total() for key, counter in counts.items()}

    def score_word(word, lang):
        for order in (0, 5, 4, 3, 2, 1):
            ngrams = features(word, order)
            if known := [
                f for f in ngrams if any(counts[other, order][f] for other in languages)
            ]:
                frequencies = [
                    counts[lang, order][f] / totals[lang, order] for f in known
                ]
                max_total = max(totals[other, order] for other in languages)
                return sum(
                    gain(frequency, max_total) for frequency in frequencies
                ) / len(known)
        return 0

    tokenized = [re.findall("[a-z]+", text.lower()) for text in texts]
    return [
        [sum(score_word(word, lang) for word in doc) for lang in languages]
        for doc in tokenized
    ]


@pytest.fixture(scope="module")
def tiny(spark):
    rows = [(1, "The cat, the HAT", "en"), (2, "le chat;the", "fr")]
    rows += [(3, "zzz", None), (4, None, "de")]
    return language.fit_language_model(
        with_clashing_columns(make_documents(spark, rows))
    )


def test_known_word_is_scored_by_frequency(spark, tiny):
    assert tiny.languages == ["en", "fr"]
    the_scores, chat_scores = scores(spark, tiny, "the", "chat")
    assert the_scores == pytest.approx([gain(2 / 4, 4), gain(1 / 3, 4)])
    assert chat_scores == pytest.approx([0, gain(1 / 3, 4)])


def test_unseen_word_backs_off_to_longest_known_ngrams(spark, tiny):
    # French has three 5-grams, including " chat". For "oco", only the unigram "c" is known.
    chats_scores, oco_scores, zzz_scores = scores(spark, tiny, "chats", "oco", "zzz")
    assert chats_scores == pytest.approx([0, gain(1 / 3, 4)])
    assert oco_scores == pytest.approx([gain(1 / 12, 12), gain(1 / 9, 12)])
    assert zzz_scores == [0, 0]


def test_rare_words_contribute_to_score(spark):
    rows = [
        ("en", "the", 10**12),
        ("fr", "le", 10**12),
        ("fr", "once", 1),
        ("fr", "twice", 2),
    ]
    model = language.fit_from_word_counts(
        create_small_table(spark, rows, "lang string, word string, n long")
    )
    once, twice = scores(spark, model, "once", "twice")
    assert once == pytest.approx([0, math.log(100)]) and twice == pytest.approx(
        [0, math.log(200)]
    )


def test_handles_ties_and_texts_without_letters(spark, tiny):
    docs = make_documents(
        spark, enumerate(["the", "漢字", "12 ²_ \u0301", None, "LE 7chat"])
    )
    _, labels, probs = zip(*sorted(language.identify_languages(docs, tiny).collect()))
    assert labels == ("en", "en", "und", "und", "fr")
    assert probs == pytest.approx(
        [0.6, 0.5, 0, 0, 1 / (1 + math.exp(-2 * gain(1 / 3, 4)))]
    )


def test_handles_edge_case_rows(spark, tiny):
    rows = [*edge_case_rows(), (1, "chat" * 100_000)]
    docs = with_clashing_columns(make_documents(spark, rows))
    predictions = language.identify_languages(docs, tiny, carry=docs.columns).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (row.lang_pred != "und") == any(map(str.isalpha, row.text or ""))
        assert 0 <= row.score <= 1


def test_scores_are_independent_of_cache_size(spark, many_partitions):
    alphabets = {"en": "etaoinsh", "xx": "etaokuvz"}
    rows = [
        (n, prose(n, 500, alphabets[lang]), lang)
        for n in range(10)
        for lang in alphabets
    ]
    rows.append((10, "tao" * 30, "xx"))
    texts = [prose(99, 20, letters) for letters in alphabets.values()]
    texts += [rows[0][1], rows[-1][1], "qhq qhq qq"]
    model = language.fit_language_model(make_documents(spark, rows))

    uncached, *cached = (
        scores(spark, model, *texts, cached_gains=n) for n in (0, 400, 10**6)
    )
    assert cached == [uncached, uncached]
    assert uncached == [
        pytest.approx(gains)
        for gains in reference_language_scores(rows, model.languages, texts)
    ]
    assert [model.languages[gains.index(max(gains))] for gains in uncached[:2]] == list(
        alphabets
    )


def test_held_out_accuracy(spark):
    result = queries.language_predictions(spark, sample_dir("sf0.01")).toPandas()
    result = result.merge(sample_table("sf0.01", "documents").to_pandas())
    assert result["held_out"].equals(
        result["doc_id"].map(lambda n: zlib.crc32(b"%d" % n) % 3 == 1)
    )
    assert (result["lang_pred"] == result["lang"])[result["held_out"]].mean() >= 0.99


def test_handles_empty_training_and_prediction_input(spark, tiny):
    empty_docs = make_documents(spark, [])
    untrained_model = language.fit_language_model(empty_docs)
    assert language.identify_languages(empty_docs, tiny).collect() == []
    predictions = language.identify_languages(
        make_documents(spark, [(1, "a")]), untrained_model
    )
    assert predictions.collect() == [(1, "und", 0)]
