"""Tests for quality filtering with base rules and perplexity bands."""

import random
from statistics import median

import numpy as np
import pytest

from tests.llm.brute_force import KneserNey, text_statistics
from tests.llm.corpus import (
    create_documents_df,
    generate_foreign_text,
    check_and_collect_texts,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
    read_document_rows,
)
from tests.support import assert_same_rows
from twinshelf.llm.documents import read_labels
from twinshelf.llm.kneser_ney import train_model
from twinshelf.llm.quality_rules import (
    PerplexityBandConfig,
    drop_low_quality,
    evaluate_quality,
)
from twinshelf.llm.queries import quality_verdicts


def expected_base_rule_rows(rows):
    for doc_id, text in rows:
        counts = text_statistics(text)
        yield doc_id, *counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0]


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}{number}" for number in range(count))


def test_base_rules_on_edge_cases_and_threshold_boundaries(spark):
    rows = make_edge_case_rows() + [
        (60, make_numbered_words("w", 19)),
        (61, make_numbered_words("w", 20)),
        (
            62,
            f"{make_numbered_words('r', 15)} {make_numbered_words('w', 70)} {make_numbered_words('r', 15)}",
        ),
        (
            63,
            f"{make_numbered_words('r', 15)} {make_numbered_words('w', 69)} {make_numbered_words('r', 15)}",
        ),
        (
            64,
            f"{make_numbered_words('r', 8)} #1 <b>50%</b> {make_numbered_words('R', 8)} "
            + "ha " * 9,
        ),
    ]
    verdicts = evaluate_quality(create_documents_df(spark, rows)).collect()
    assert_same_rows([row[:7] for row in verdicts], expected_base_rule_rows(rows))
    assert not any(row.kept for row in verdicts if row.base_failed)
    assert all(row.kept is not None for row in verdicts)


def test_perplexity_band_is_computed_per_language(spark):
    def generate_simple_text(seed):
        return " ".join(
            f"s{number}" for number in random.Random(seed).choices(range(12), k=150)
        )

    large_vocab = [(seed, generate_text(seed, 150), "rich") for seed in range(40)]
    small_vocab = [(100 + seed, generate_simple_text(seed), None) for seed in range(40)]
    # Deliberately low-quality documents: gibberish, and valid text with the wrong language label.
    low_quality = [
        (200, make_numbered_words("zq", 150), "rich"),
        (201, generate_text(77, 150), None),
    ]
    rare_language = [(300, generate_text(78, 150), "rare")]
    docs_df = create_documents_df(
        spark, large_vocab + small_vocab + low_quality + rare_language
    )
    assert_same_rows(
        check_and_collect_texts(drop_low_quality(docs_df), docs_df),
        [row[:2] for row in large_vocab + small_vocab + rare_language],
    )


def test_thresholds_and_verdicts_match_brute_force_and_retain_rare_languages(spark):
    rows = [(generate_text(seed, 80), "large") for seed in range(400)]
    rare_languages = [
        (generate_foreign_text(f"{size}x", seed, 80), f"of {size}")
        for size in (1, 5, 19, 20)
        for seed in range(size)
    ]
    # Deliberately low-quality documents: gibberish, repeated words, and texts that are too short.
    repetitive_text = " ".join(
        word for word in make_numbered_words("st", 14).split() for _ in range(7)
    )
    low_quality = [
        (make_numbered_words("zq", 80), "large"),
        (repetitive_text, "large"),
        ("few words", "large"),
        ("too few", "all short"),
    ]
    rows += rare_languages + low_quality

    model = KneserNey([text for text, _ in rows], order=2, min_count=2)
    base_passed = rows[:-2]
    log_perplexities = {
        text: -scores[3] / scores[0]
        for text, _ in rows
        for scores in [model.scores(text)]
    }
    by_language = {
        name: [
            round(log_perplexities[text], 3)
            for text, lang in base_passed
            if lang == name
        ]
        for _, name in base_passed
    }
    spreads = {
        name: np.percentile(lang_scores, 75) - median(lang_scores)
        for name, lang_scores in by_language.items()
    }
    pooled_spread = np.mean([spreads[lang] for _, lang in base_passed])

    verdicts = evaluate_quality(
        create_documents_df(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    ).collect()
    for row, (text, lang) in zip(sorted(verdicts), rows, strict=True):
        assert row.kept == ((text, lang) not in low_quality)
        if lang_scores := by_language.get(lang):
            spread = (len(lang_scores) * spreads[lang] + 20 * pooled_spread) / (
                len(lang_scores) + 20
            )
            low = 0.45 * median(lang_scores) - 15 / (len(text.split()) + 1)
            high = median(lang_scores) + max(4 * spread, np.log10(5))
            assert np.log10(row[-3:]) == pytest.approx(
                [log_perplexities[text], low, high]
            )
            assert row.kept == (
                low <= log_perplexities[text] <= high and (text, lang) in base_passed
            )
        else:
            assert row[-2:] == (None, None)


@pytest.mark.parametrize("language, changes", [("large", 0), ("small", 2)])
def test_large_duplicate_cluster_does_not_affect_other_verdicts(
    spark, language, changes
):
    clean = [
        (seed, generate_text(seed, 150), "large" if seed < 300 else "small")
        for seed in range(340)
    ]
    # Synthetic gibberish.
    low_quality = [
        (400, make_numbered_words("zq", 150), "large"),
        (401, make_numbered_words("xj", 150), "small"),
    ]
    duplicates = [
        (
            1000 + seed,
            replace_random_words(generate_text(500, 150), changes, seed),
            language,
        )
        for seed in range(171)
    ]
    baseline, with_duplicates = (
        {
            row.doc_id: row
            for row in evaluate_quality(
                create_documents_df(spark, clean + low_quality + extra_rows)
            ).collect()
        }
        for extra_rows in ([], duplicates)
    )
    assert len(with_duplicates) == 3 * len(duplicates)
    assert {doc_id for doc_id, row in baseline.items() if not row.kept} == {400, 401}
    for doc_id, row in baseline.items():
        assert with_duplicates[doc_id].kept == row.kept
    headroom = [
        median(
            rows[doc_id].max_perplexity / rows[doc_id].perplexity
            for doc_id, _, lang in clean
            if lang == language
        )
        for rows in (baseline, with_duplicates)
    ]
    assert headroom[1] == pytest.approx(headroom[0], rel=0.03)


def test_drops_templated_text_but_retains_exact_and_near_duplicates(spark):
    def generate_templated_text(seed):
        randrange = random.Random(seed).randrange
        return " ".join(
            f"field{slot} is{slot} now{slot} value{randrange(12)}" for slot in range(25)
        )

    clean = [(seed, generate_text(seed, 150)) for seed in range(200)]
    # Synthetic data: templated forms, duplicates, and a few heavily edited variants of one text.
    templated = [(300 + seed, generate_templated_text(seed)) for seed in range(40)]
    duplicates = [
        (1000 + seed, replace_random_words(generate_text(500, 150), seed % 2, seed))
        for seed in range(600)
    ]
    variants = [
        (2000 + seed, replace_random_words(make_numbered_words("rare", 150), 20, seed))
        for seed in range(8)
    ]
    docs_df = create_documents_df(spark, clean + templated + duplicates + variants)
    assert_same_rows(
        check_and_collect_texts(drop_low_quality(docs_df), docs_df),
        clean + duplicates + variants,
    )


def test_pretrained_model_with_fixed_thresholds_rejects_low_and_high_perplexity(
    spark, tmp_path
):
    template = make_numbered_words("t", 40)
    training_rows = [(seed, generate_text(seed, 200)) for seed in range(30)] + [
        (99, template)
    ] * 30
    model = train_model(
        create_documents_df(spark, training_rows), str(tmp_path / "model"), order=2
    )
    docs_df = create_documents_df(
        spark,
        [
            (1, template, "xx"),
            (2, generate_text(50, 200), "xx"),
            (3, make_numbered_words("zq", 50), "xx"),
        ],
    )
    verdicts_df = evaluate_quality(
        docs_df, model, PerplexityBandConfig(fixed={"xx": (5.0, 2000.0)})
    )
    assert_same_rows(
        verdicts_df.select("doc_id", "kept"), [(1, False), (2, True), (3, False)]
    )


def test_empty_input_without_language_column_returns_no_rows(spark):
    assert evaluate_quality(create_documents_df(spark, []).drop("lang")).collect() == []


def test_retains_high_quality_documents_in_sample_corpus(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir)
    assert_same_rows(
        [row[:7] for row in verdicts_df.collect()],
        expected_base_rule_rows(read_document_rows(sample_dir)),
    )
    high_quality_df = verdicts_df.join(read_labels(spark, sample_dir), "doc_id").filter(
        "quality = 1 AND NOT base_failed"
    )
    assert high_quality_df.selectExpr("avg(int(kept))").first()[0] > 0.98
