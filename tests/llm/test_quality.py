"""Tests for the quality filtering rules. The low-quality texts are synthetic."""

from base64 import encodebytes
from collections import Counter
from random import Random

import numpy as np
import pytest
from zstandard import ZstdCompressor

from dockcast.llm import tables
from dockcast.llm.quality import (
    PROSE_BANDS,
    drop_low_quality,
    fit_bands,
    evaluate_quality,
)
from dockcast.llm.queries import quality_verdicts
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    build_edge_case_texts,
    prose,
    collect_sorted_dicts,
    get_unchanged_columns,
    with_conflicting_columns,
    split_words,
)


def compute_expected_counts(text: str | None) -> dict:
    words = split_words(text)
    lines = (text or "").split("\n")
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": sum(
            line in lines[:i] for i, line in enumerate(lines) if split_words(line)
        ),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_counts_match_reference(spark):
    unique_words = [f"w{i}" for i in range(100)]
    texts = [
        *build_edge_case_texts(),
        "a <b>\n\n \n \na <b>\na <b>\r\n#$%&*|",
        "x y z x y z x",
    ]
    texts += [" ".join(unique_words[:count]) for count in (49, 50)]
    texts += [" ".join(unique_words[:25] + unique_words[:count]) for count in (74, 75)]
    for row, text in zip(
        collect_sorted_dicts(evaluate_quality(documents(spark, texts))),
        texts,
        strict=True,
    ):
        assert row.items() >= compute_expected_counts(text).items()
        assert not (row["base_failed"] and row["kept"])


def test_compression_filter_rejects_low_quality_texts_that_pass_count_rules(spark):
    noise = encodebytes(Random(1).randbytes(9000)).decode()
    template = " ".join(f"catalogue-entry-without-description-{i}" for i in range(300))
    expected_reasons = {
        prose(60, 1): None,
        prose(5000, 2): None,
        prose(10, 3): "few_words",
        prose(40, 4) + " " + prose(40, 4): "repeated_words",
        template: "repetitive",
        noise: "incompressible",
        f"{template} {noise}": "odd_chunks",
    }
    rows = collect_sorted_dicts(
        evaluate_quality(documents(spark, list(expected_reasons)))
    )
    assert [row["reason"] for row in rows] == list(expected_reasons.values())
    assert [row["kept"] for row in rows] == [
        reason is None for reason in expected_reasons.values()
    ]


def test_fitted_bands_are_narrower_than_defaults_even_at_unseen_lengths(spark):
    docs_df = documents(
        spark, [prose(80 + 2 * seed, seed) for seed in range(100)] + [None, ""]
    )
    fitted = {length: band for length, *band in fit_bands(docs_df, docs_df).bands}
    defaults = {length: band for length, *band in PROSE_BANDS}
    assert defaults[1024][0] < fitted[1024][0] < fitted[1024][1] < defaults[1024][1]
    assert defaults[16384][0] < fitted[16384][0] < fitted[16384][1] < defaults[16384][1]


def add_symbol_noise(text: str) -> str:
    """Append a run of one random symbol to each word to simulate low-quality text."""
    rng = Random(1)
    return " ".join(word + 5 * rng.choice("#*$") for word in text.split())


@pytest.mark.parametrize(
    "counts",
    [range(80, 1280, 10), [int(60 * 1.11**n) for n in range(45)]],
    ids=["dense", "sparse"],
)
def test_rejects_noise_and_keeps_prose_at_unseen_lengths(spark, counts):
    train_df = documents(spark, [prose(count, count) for count in counts])
    noisy_texts = [
        add_symbol_noise(prose(90_000, 1))[:size] for size in (45_000, 1_000_000)
    ]
    clean_texts = [prose(count, 2) for count in (50, 6_500, 400_000)]
    rows = collect_sorted_dicts(
        evaluate_quality(
            documents(spark, noisy_texts + clean_texts), fit_bands(train_df, train_df)
        )
    )
    assert not any(row["base_failed"] for row in rows)
    assert [row["kept"] for row in rows] == [False, False, True, True, True]


def test_bands_extrapolate_to_texts_shorter_than_training_examples(spark):
    train_df = documents(spark, [prose(count, count) for count in range(400, 1200, 10)])
    docs_df = documents(
        spark, [add_symbol_noise(prose(80, 1)), *(prose(60 + n, n) for n in range(80))]
    )
    rows = collect_sorted_dicts(
        evaluate_quality(docs_df, fit_bands(train_df, train_df))
    )
    assert [row["reason"] for row in rows] == ["repetitive"] + [None] * 80


def test_downsampling_preserves_examples_of_rare_lengths(spark):
    long_texts = [prose(3500 + 60 * seed, seed) for seed in range(40)]
    docs_df = documents(
        spark, long_texts + [prose(80 + seed % 50, seed) for seed in range(2000)]
    )
    sampled_bands, full_bands = (
        {
            length: band
            for length, *band in fit_bands(docs_df, docs_df, max_examples=count).bands
        }
        for count in (200, 3000)
    )
    assert sampled_bands[32768] == pytest.approx(full_bands[32768])


def compute_expected_compression_ratios(texts: list[str]) -> np.ndarray:
    compressor = ZstdCompressor(level=3)
    return np.array(
        [len(compressor.compress(text.encode())) / len(text) for text in texts]
    )


def test_band_is_fitted_on_all_deduplicated_clean_texts(spark):
    clean_texts = [prose(28 + seed % 25, seed) for seed in range(21_000)]
    docs_df = documents(
        spark,
        [
            *clean_texts,
            *clean_texts[:1] * 500,
            *(add_symbol_noise(text) for text in clean_texts[:500]),
        ],
    )
    rules = fit_bands(docs_df, docs_df.filter("doc_id < 21500"))
    log_lengths = np.log2([len(text) / 256 for text in clean_texts])
    ratios = compute_expected_compression_ratios(clean_texts)
    assert np.abs(log_lengths).max() <= 1
    detrended = ratios - np.polyfit(log_lengths, ratios, 1)[0] * log_lengths
    expected_bounds = np.quantile(
        detrended, [0.005, 0.995]
    ) + detrended.std() * np.array([-0.75, 4])
    assert rules.bands[2] == pytest.approx((256, *expected_bounds), abs=1e-9)


def test_chunk_band_is_fitted_on_all_chunks_with_equal_document_weights(spark):
    texts = [prose(6000, seed)[: 1024 * (32 if seed % 2 else 16)] for seed in range(31)]
    chunks_per_doc = [
        [text[start : start + 1024] for start in range(0, len(text), 1024)]
        for text in texts
    ]
    ratios = np.array(
        [
            compute_expected_compression_ratios(chunks * (32 // len(chunks)))
            for chunks in chunks_per_doc
        ]
    )
    quantiles = np.quantile(ratios, [0.005, 0.995], method="inverted_cdf")
    expected_bounds = quantiles + ratios.std() * np.array([-0.75, 4])
    docs_df = documents(spark, texts)
    assert fit_bands(docs_df, docs_df).chunk_band == pytest.approx(
        tuple(expected_bounds), abs=1e-9
    )


def test_fitted_bands_separate_held_out_documents_by_quality(spark, sample_data):
    docs_df = tables.documents(spark, sample_data)
    labels_df = tables.labels(spark, sample_data)
    rules = fit_bands(docs_df, labels_df.filter("quality = 1 AND doc_id % 2 = 0"))
    held_out_df = evaluate_quality(docs_df, rules).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    predictions_df = held_out_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    pass_rates = dict(predictions_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.6


def test_counts_match_reference_for_every_sample_document(spark, sample_data):
    docs = collect_sorted_dicts(tables.documents(spark, sample_data))
    for row, doc in zip(
        collect_sorted_dicts(quality_verdicts(spark, sample_data)), docs, strict=True
    ):
        assert row.items() >= compute_expected_counts(doc["text"]).items()


def test_handles_null_ids_duplicates_and_conflicting_columns(spark):
    clean_text = prose(100, 1)
    docs_df = with_conflicting_columns(
        documents(spark, [clean_text, clean_text, clean_text, None], [1, 1, None, 2])
    )
    assert get_unchanged_columns(
        collect_sorted_dicts(evaluate_quality(docs_df))
    ) == set(CONFLICTING_COLUMN_NAMES) - {"kept", "n_words"}
    filtered_rows = collect_sorted_dicts(
        drop_low_quality(docs_df, fit_bands(docs_df, docs_df))
    )
    assert [row["doc_id"] for row in filtered_rows] == [1, 1, None]
    assert get_unchanged_columns(filtered_rows) == set(CONFLICTING_COLUMN_NAMES)


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert evaluate_quality(docs_df, fit_bands(docs_df, docs_df)).collect() == []
