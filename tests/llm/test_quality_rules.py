import base64
import math
import random
from collections import Counter
from dataclasses import asdict

import pyarrow as pa
import pytest
import sentencepiece

from ogive.llm import queries, texts
from ogive.llm.fertility import (
    FERTILITY_METRICS,
    FertilityMeter,
    detect_dominant_scripts,
)
from ogive.llm.quality_rules import (
    DEFAULT_THRESHOLDS,
    QualityThresholds,
    apply_rules,
    fit_thresholds,
    measure_quality,
)
from ogive.llm.texts import TextBatch
from ogive.llm.vocabularies import get_fertility_tokenizer_files
from tests.llm import brute_force
from tests.llm.stories import STORIES_BY_LANGUAGE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_sorted_by_id,
    column,
    documents,
    prose,
)

ENGLISH_TEXT = """The harbour was quiet when the first boats came back, and the people who had waited on the pier since dawn
went down to meet them. Nobody said much. The catch was smaller than last year, but prices had risen, so most families
expected to get through the winter. By noon the market had opened, children were running between the stalls, and an old
man was mending his nets in the sun."""
RUSSIAN_TEXT = """Утром над рекой стоял густой туман, и рыбаки долго не решались выйти из дома. Когда солнце поднялось выше,
они спустили лодки на воду и медленно поплыли к дальнему берегу. Старик рассказывал внуку, как раньше здесь работала
мельница, а по вечерам собиралась вся деревня. Мальчик слушал внимательно, хотя знал эту историю почти наизусть."""


def test_text_counts_match_brute_force(spark, corpus):
    input_texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c d a b",
        "a a a",
        "a a a a",
        *(row["text"] for row in corpus),
    ]
    for text, row in zip(
        input_texts,
        collect_sorted_by_id(
            apply_rules(documents(spark, input_texts), get_fertility_tokenizer_files())
        ),
        strict=True,
    ):
        assert row.items() >= brute_force.compute_text_counts(text).items()
        assert row["kept"] == (row["reason"] is None) and not (
            row["kept"] and row["base_failed"]
        )


@pytest.mark.parametrize("cached_words", [5, 1000])
def test_fertility_metrics_match_reference_tokenizer(monkeypatch, cached_words):
    monkeypatch.setattr(texts, "MAX_CACHED_WORDS", cached_words)
    tokenizer_file = get_fertility_tokenizer_files()[0]
    meter = FertilityMeter([tokenizer_file])
    processor = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file.content)
    for text in (ENGLISH_TEXT, RUSSIAN_TEXT, "𓀀𓀁 and ꙮ", ENGLISH_TEXT):
        words = WORD_PATTERN.findall(text)
        token_ids = processor.encode(" ".join(words))
        counts, n_tokens = Counter(token_ids).values(), len(token_ids)
        expected = [
            sum(map(len, words)) / n_tokens,
            sum(processor.is_byte(token_ids)) / n_tokens,
            -sum(count / n_tokens * math.log2(count / n_tokens) for count in counts),
            -math.log2(
                (sum(count * (count - 1) for count in counts) + 1)
                / (n_tokens * (n_tokens - 1) + 1)
            ),
        ]
        assert meter(TextBatch(pa.array(["", text]))).T.tolist() == [
            [0] * 4,
            pytest.approx(expected),
        ]


def test_word_cache_does_not_store_very_long_words():
    requested_words = []

    def encode(words):
        requested_words.extend(words)
        return texts.to_token_id_array([[len(word)] for word in words])

    cache = texts.WordCache(encode)
    words = TextBatch(pa.array(["梦" * 500 + " a", "𓀀𓀁 a"])).words
    for _ in range(2):
        assert cache.tokens(words.distinct, words.codes, words.offsets).to_pylist() == [
            [500, 1],
            [2, 1],
        ]
    assert Counter(requested_words) == {"梦" * 500: 2, "a": 1, "𓀀𓀁": 1}


def test_batch_encoding_matches_per_word_encoding():
    vocabulary = get_fertility_tokenizer_files()[1].vocabulary()
    words = ["it's", "a ", " b", "12%", "梦😀", "<|endoftext|>"]
    assert vocabulary.encode(words).to_pylist() == [
        vocabulary.encode([word])[0].as_py() for word in words
    ]


def test_detects_dominant_script_by_letter_count():
    input_texts = [
        "",
        "12 + 3",
        RUSSIAN_TEXT + " and Latin",
        "一二三 a",
        "Ελλάδα",
        "😀😀 a",
        "ᚠᚢᚦ",
    ]
    assert detect_dominant_scripts(TextBatch(pa.array(input_texts))) == [
        "latin",
        "latin",
        "cyrillic",
        "cjk",
        "greek",
        "symbols",
        "other",
    ]


def test_rules_accept_prose_and_report_rejection_reasons(spark):
    rng = random.Random(0)
    # Synthetic text, deliberately corrupted for this test.
    base64_text = " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(80)
    )
    garbled_text = " ".join(
        word + chr(rng.randrange(0x13000, 0x13400)) * (i % 4 == 0)
        for i, word in enumerate(ENGLISH_TEXT.split())
    )
    input_texts = [
        ENGLISH_TEXT,
        RUSSIAN_TEXT,
        " | ".join(ENGLISH_TEXT.split()),
        base64_text,
        garbled_text,
        ENGLISH_TEXT * 2,
        "Too short.",
    ]
    reasons = column(
        apply_rules(documents(spark, input_texts), get_fertility_tokenizer_files()),
        "reason",
    )
    assert reasons == [
        None,
        None,
        "token_entropy",
        "chars_per_token",
        "fallback_share",
        "repetitive",
        "too_short",
    ]


@pytest.mark.parametrize("key", STORIES_BY_LANGUAGE)
def test_prose_in_every_script_is_within_default_thresholds(key):
    batch = TextBatch(pa.array([STORIES_BY_LANGUAGE[key]]))
    script = key.split("/")[1]
    thresholds = asdict(DEFAULT_THRESHOLDS.get(key, DEFAULT_THRESHOLDS[script]))
    assert detect_dominant_scripts(batch) == [script]
    for metric, (value,) in zip(
        FERTILITY_METRICS,
        FertilityMeter(get_fertility_tokenizer_files())(batch),
        strict=True,
    ):
        assert thresholds[metric][0] <= value <= thresholds[metric][1], metric


def test_language_thresholds_override_script_thresholds(spark):
    docs = documents(spark, [ENGLISH_TEXT] * 3, lang=["en", "de", None])
    thresholds = {
        "de/latin": QualityThresholds(chars_per_token=(1, 2), fallback_share=(0, 1))
    }
    assert column(
        apply_rules(docs, get_fertility_tokenizer_files(), thresholds), "kept"
    ) == [True, False, True]


def test_fitted_thresholds_reject_outliers_within_language(spark):
    docs = documents(
        spark,
        [ENGLISH_TEXT, *(prose(100 + 10 * i, i) for i in range(30))],
        lang=["xx"] * 31,
    )
    thresholds = fit_thresholds(
        measure_quality(docs, get_fertility_tokenizer_files(), ["lang"]),
        min_documents=20,
    )
    assert list(thresholds) == ["xx/latin"]
    assert (
        column(apply_rules(docs, get_fertility_tokenizer_files(), thresholds), "kept")
        == [False] + [True] * 30
    )


def test_job_agrees_with_quality_labels_for_documents_passing_base_rules(
    spark, small_data_dir
):
    base_passed_df = queries.quality_verdicts(spark, small_data_dir).where(
        "NOT base_failed"
    )
    rows = collect_sorted_by_id(
        base_passed_df.join(
            spark.read.parquet(f"{small_data_dir}/labels.parquet"), "doc_id"
        )
    )
    assert sum(row["kept"] == row["quality"] for row in rows) >= 0.95 * len(rows) > 0
