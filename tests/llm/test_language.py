"""Tests for language profiles and predictions against a pure-Python n-gram reference."""

import unicodedata
from collections import Counter
from zlib import crc32

import pytest

from dockcast.llm import tables
from dockcast.llm.language import (
    LanguageProfiles,
    identify_language,
    fit_language_profiles,
)
from dockcast.llm.queries import predicted_languages
from tests.builders import create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    build_edge_case_texts,
    collect_sorted_dicts,
    get_unchanged_columns,
    with_conflicting_columns,
)

PROFILE_SIZE = 60
EXAMPLES = [
    ("en", "The weather was fine, and the children rode their bikes through the town."),
    ("en", "They thought that nothing would happen."),
    (
        "de",
        "Das Wetter war schön, und die Kinder fuhren mit ihren Rädern durch die Stadt.",
    ),
    ("ru", "Погода была хорошая, и дети катались на велосипедах по городу."),
    ("hi", "मौसम अच्छा था और बच्चे शहर में साइकिल चला रहे थे"),
    ("xx", build_edge_case_texts()[-1]),
]


def build_reference_profile(text: str) -> list[str]:
    normalized_chars = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in text
    )
    padded_words = [f" {word} " for word in "".join(normalized_chars).split()]
    counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return sorted(counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :PROFILE_SIZE
    ]


def compute_expected_prediction(
    text: str | None, profiles: LanguageProfiles
) -> tuple[str, float]:
    if not any(map(str.isalpha, text or "")):
        return "und", 0
    doc_profile = build_reference_profile(text)
    distance, language = min(
        (
            sum(
                (
                    abs(lang_profile.index(ngram) - rank)
                    if ngram in lang_profile
                    else PROFILE_SIZE
                )
                for rank, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, lang_profile in profiles.ngrams.items()
    )
    return language, pytest.approx(1 - distance / (PROFILE_SIZE * len(doc_profile)))


@pytest.fixture(scope="module")
def profiles(spark) -> LanguageProfiles:
    rows = [*EXAMPLES, (None, "unlabelled"), ("fr", None), ("es", "123")]
    return fit_language_profiles(
        create_df(spark, rows, "lang STRING, text STRING").repartition(3), PROFILE_SIZE
    )


def test_profiles_rank_ngrams_across_all_texts_per_language(profiles):
    assert profiles.ngrams == {
        language: build_reference_profile(
            " ".join(text for label, text in EXAMPLES if label == language)
        )
        for language, _ in EXAMPLES
    }


def test_predictions_use_out_of_place_distance(spark, profiles):
    cjk_text = "".join(map(chr, range(0x4E00, 0x6000)))
    texts = ["the other town", "die schöne Stadt", "хороший город", "́", cjk_text]
    rows = collect_sorted_dicts(
        identify_language(
            documents(spark, [*texts, *build_edge_case_texts()]), profiles
        )
    )
    assert [row["lang_pred"] for row in rows[:4]] == ["en", "de", "ru", "und"]
    for row in rows:
        assert (row["lang_pred"], row["score"]) == compute_expected_prediction(
            row["text"], profiles
        )


def test_predictions_are_accurate_on_held_out_sample_data(spark, sample_data):
    docs_df = tables.documents(spark, sample_data)
    rows = collect_sorted_dicts(
        predicted_languages(spark, sample_data).join(docs_df, "doc_id")
    )
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    is_correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_handles_ties_null_ids_duplicates_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, ["a"] * 3, [1, 1, None]))
    rows = collect_sorted_dicts(
        identify_language(
            docs_df, LanguageProfiles({"second": ["a"], "first": ["a"]}, PROFILE_SIZE)
        )
    )
    assert [row["lang_pred"] for row in rows] == ["first"] * 3
    assert get_unchanged_columns(rows) == set(CONFLICTING_COLUMN_NAMES) - {"score"}


def test_fit_and_predict_handle_empty_input(spark, profiles):
    empty_profiles = fit_language_profiles(documents(spark, []))
    assert (
        identify_language(documents(spark, ["text"]), empty_profiles).first().lang_pred
        == "und"
    )
    assert identify_language(documents(spark, []), profiles).collect() == []


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_profiles(
            create_df(spark, EXAMPLES, "lang STRING, text STRING"), max_languages=2
        )
