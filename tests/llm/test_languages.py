"""Test language identification on synthetic languages, and its accuracy on held-out sample documents."""

import random
import string

import numpy as np
import pytest

from closebell.llm.corpus import read_corpus_table
from closebell.llm.languages import (
    design_codewords,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from closebell.llm.reports import document_languages
from tests.builders import values
from tests.llm.texts import create_documents_df, generate_text

SCRIPTS = [string.ascii_lowercase] * 7 + [
    "абвгдежзиклмнопрст",
    "天地玄黄宇宙洪荒日月盈昃",
]
LANGUAGES = {
    f"l{index}": [
        "".join(random.Random(100 * index + n).choices(script, k=2)) for n in range(25)
    ]
    for index, script in enumerate(SCRIPTS)
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 60, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(20)
    ]
    return train_language_model(
        create_documents_df(
            spark, [*rows, (None, None, "l0"), (1, "", "l1"), (2, "unlabelled", None)]
        )
    )


def test_classifies_unseen_texts_even_with_corrupted_classifiers(spark, model):
    rows = [
        (1, generate_text(seed, 15, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(50, 60)
    ]
    corrupted_weights = (
        model.weights
        * np.where(np.arange(len(model.weights)) < 3, -1, 1).astype(np.float32)[:, None]
    )
    for weights in (model.weights, corrupted_weights):
        predictions_df = identify_languages(
            create_documents_df(spark, rows), model._replace(weights=weights)
        )
        assert predictions_df.filter(
            "lang = lang_pred AND NOT ambiguous AND score BETWEEN 0.5 AND 1"
        ).count() == len(rows)


def test_handles_edge_case_texts(spark, model):
    mostly_l1_text = f"{generate_text(1, 20_000, LANGUAGES['l0'])} {generate_text(2, 200_000, LANGUAGES['l1'])}"
    noisy_uppercase_text = (
        generate_text(3, 20, LANGUAGES["l7"]).upper().replace(" ", "!! 12 ")
    )
    docs_df = create_documents_df(
        spark,
        [
            (0, None),
            (1, ""),
            (2, "12 + 3 😀 \0"),
            (3, mostly_l1_text),
            (4, noisy_uppercase_text),
            (4, noisy_uppercase_text),
        ],
    )
    predictions = values(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "ambiguous", "score"
    )
    assert predictions[:3] == [(doc_id, "und", True, 0) for doc_id in range(3)]
    assert [row[:3] for row in predictions[3:5]] == [
        (3, "l1", False),
        (4, "l7", False),
    ] and predictions[4] == predictions[5]


def test_filter_drops_evenly_mixed_text_and_unknown_script(spark):
    first_text = generate_text(1, 300, ["ab", "cd"])
    second_text = generate_text(1, 300, ["wx", "yz"])
    model = train_language_model(
        create_documents_df(spark, [(1, first_text, "one"), (2, second_text, "other")])
    )
    docs_df = create_documents_df(
        spark,
        [
            (1, first_text),
            (2, f"{first_text} {second_text}"),
            (3, "αβγ δεζ"),
            (None, second_text),
        ],
    )
    assert values(filter_by_language(docs_df, model), "doc_id", "lang_pred") == [
        (None, "other"),
        (1, "one"),
    ]
    assert values(filter_by_language(docs_df, model, wanted=["one"]), "doc_id") == [1]


@pytest.mark.parametrize(
    "labelled, verdict", [([], ("und", 0)), ([(1, "abc", "only")], ("only", 1))]
)
def test_handles_fewer_than_two_languages(spark, labelled, verdict):
    model = train_language_model(create_documents_df(spark, labelled))
    assert values(
        identify_languages(create_documents_df(spark, [(1, "xyz")]), model),
        "lang_pred",
        "score",
    ) == [verdict]
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "count, least_distance", [(2, 1), (4, 4), (6, 16), (7, 12), (200, 18)]
)
def test_codewords_meet_minimum_hamming_distance(count, least_distance):
    codewords = design_codewords(count)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(count, 1)
    ].min() >= least_distance


def test_accuracy_on_held_out_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    joined_df = document_languages(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    count, accuracy = (
        joined_df.filter("held_out")
        .selectExpr("count(*)", "avg(int(lang = lang_pred))")
        .first()
    )
    assert 200 < count < 300 and accuracy > 0.98
