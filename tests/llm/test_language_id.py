"""Tests for character n-gram models against reference Kneser-Ney, and for language ID accuracy."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    add_edge_cases,
    create_documents_df,
    create_df,
    collect_sorted,
    generate_prose,
)
from tickerlake.llm.jobs import predicted_languages
from tickerlake.llm.kneser_ney import count_ngrams, build_suffix_keys, fit_models
from tickerlake.llm.language_id import train_identifier
from tickerlake.llm.tables import DOCUMENTS_SCHEMA, read_table

TEXTS = [
    generate_prose(1, 60),
    generate_prose(2, 30, "de"),
    "",
    "A",
    " 12 a-b ",
    "ab\x00",
]


def trigrams(text):
    text = "^^" + re.sub(r"[\W\d_]+", " ", text.lower()).lstrip()
    return [text[i : i + 3] for i in range(len(text) - 2)]


def reference_probability(ngram, counts):
    if not ngram:
        return 1e-5
    lower_order_prob = reference_probability(
        ngram[1:], Counter(key[1:] for key in counts)
    )
    context_counts = [count for key, count in counts.items() if key[:-1] == ngram[:-1]]
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - 0.75, 0) + 0.75 * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def fit_trigram_models(spark, max_grams):
    train_df = create_df(
        spark, [("x", text) for text in TEXTS], "label string, text string"
    )
    return fit_models(count_ngrams(train_df.coalesce(2), 3), 3, max_grams)


def to_code_points(ngrams):
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def test_probabilities_match_reference(spark):
    counts = Counter(ngram for text in TEXTS for ngram in trigrams(text))
    query_ngrams = [*counts, *trigrams(generate_prose(3, 40)), *trigrams("жа th ко")]
    model = fit_trigram_models(spark, 10_000).held["x"]
    expected = [reference_probability(ngram, counts) for ngram in query_ngrams]
    np.testing.assert_allclose(
        model.probabilities(build_suffix_keys(to_code_points(query_ngrams))), expected
    )
    assert (model.grams[1:] > model.grams[:-1]).all()


def test_in_memory_model_probabilities_sum_to_one(spark):
    model = fit_trigram_models(spark, 80).held["x"]
    assert 0 < len(model.grams) <= 80
    for context in "th", "^^", "zz":
        ngrams = to_code_points([context + "?"]).repeat(100_000, axis=0)
        ngrams[:, 2] = np.arange(100_000)
        assert model.probabilities(build_suffix_keys(ngrams)).sum() == pytest.approx(1)


def test_model_too_large_to_broadcast_matches_reference_scores(spark):
    counts = Counter(ngram for text in TEXTS for ngram in trigrams(text))
    test_texts = [*TEXTS, generate_prose(3, 40), "жа th ко", "A"]
    models = fit_trigram_models(spark, 80)
    scored = models.score(
        create_documents_df(spark, test_texts).select("doc_id", "text")
    )
    expected = [
        -sum(np.log2(reference_probability(g, counts)) for g in trigrams(t))
        for t in test_texts
    ]
    assert models.stored.count() > 80
    assert [
        bits for _, (bits,) in collect_sorted(scored, "doc_id", "bits")
    ] == pytest.approx(expected)
    with pytest.raises(ValueError, match="single characters"):
        fit_trigram_models(spark, 3)


def test_broadcast_limit_does_not_affect_results(spark):
    rows = [
        (n, generate_prose(n, 3 + n, lang), lang, None)
        for lang in SYLLABLES
        for n in range(40)
    ]
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA)
    test_docs = add_edge_cases(
        create_documents_df(
            spark,
            [*(generate_prose(99, 9, lang) for lang in SYLLABLES), *EDGE_CASE_TEXTS],
        )
    )
    in_memory = train_identifier(docs)
    spilled = train_identifier(docs, max_grams=3000)
    assert in_memory.models.stored is None and spilled.models.stored is not None
    assert (spilled.limits, spilled.temperature) == (
        pytest.approx(in_memory.limits),
        in_memory.temperature,
    )
    assert collect_sorted(spilled.identify(test_docs)) == list(
        map(pytest.approx, collect_sorted(in_memory.identify(test_docs)))
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, generate_prose(n, 3 + n, lang), lang, None)
        for lang in SYLLABLES
        for n in range(100)
    ]
    rows += [
        (500, "qqq xyx " * 50, None, None),
        (501, None, "en", None),
        (502, "12", "xx", None),
    ]
    return train_identifier(
        add_edge_cases(
            create_df(spark, rows, DOCUMENTS_SCHEMA), "label", "gram", "count"
        )
    )


def test_identifies_known_languages_and_rejects_unknown(spark, identifier):
    known = [
        (generate_prose(900 + n, n, lang), lang)
        for lang in SYLLABLES
        for n in (5, 50, 60_000)
    ]
    unknown = ["αυτό δεν είναι καμία από τις τρεις", "qqq xyx " * 50]
    predictions = identifier.identify(
        create_documents_df(spark, [text for text, _ in known] + unknown)
    )
    rows = collect_sorted(predictions, "doc_id", "lang_pred", "rejected", "score")
    assert [row[1:3] for row in rows[:-2]] == [(lang, False) for _, lang in known]
    assert all(0.9 < row[3] <= 1 for row in rows[:-2])
    assert all(row[1] in SYLLABLES and row[2] for row in rows[-2:])


def test_texts_without_letters_are_undetermined(spark, identifier):
    docs = create_documents_df(spark, [None, "", " \n", "12 + 3 = ½ 😀", "́"])
    predictions = identifier.identify(
        add_edge_cases(docs, "score", "best", "entropies")
    )
    assert collect_sorted(predictions) == [
        (n, "und", 0.0, None, True) for n in [0, *range(5)]
    ]


def test_breaks_ties_alphabetically(spark):
    docs = create_df(
        spark,
        [(0, "same text", "b", None), (1, "same text", "a", None)],
        DOCUMENTS_SCHEMA,
    )
    assert (
        collect_sorted(train_identifier(docs).identify(docs), "lang_pred", "score")
        == [("a", 0.5)] * 2
    )


def test_handles_empty_training_set_and_empty_input(spark, identifier):
    predictions = train_identifier(create_documents_df(spark, [])).identify(
        create_documents_df(spark, ["text"])
    )
    assert collect_sorted(predictions) == [(0, "und", 0.0, None, True)]
    assert identifier.identify(create_documents_df(spark, [])).collect() == []


def test_predicts_held_out_rows_without_label_leakage(spark, sample_dir, tmp_path):
    docs = read_table(spark, sample_dir, "documents")
    masked_lang = "if(crc32(string(doc_id)) % 3 = 1, 'leak', lang) AS lang"
    docs.selectExpr("doc_id", "text", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = predicted_languages(spark, str(tmp_path)).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
    assert np.mean([row.rejected for row in rows]) <= 0.02
