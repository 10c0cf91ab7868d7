import base64
import math
import random
from collections import Counter

import pytest
import sentencepiece

from gasalloc.llm import jobs
from gasalloc.llm.fertility import (
    FilterRules,
    Vocabulary,
    apply_filter_rules,
    measure_fertility,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.tables import collect_sorted_tuples

ENGLISH = """the a of and to in is was for with on that by from river house garden market window letter morning winter
    people children teacher doctor village country travel answer question history music paper table water light
    small large early quiet bright walked opened wrote found carried listened between through before after""".split()
SENTENCES = {
    "Cyrillic": "Утром дети пошли в школу через старый парк, а вечером вся семья собралась за большим столом у окна.",
    "Greek": "Το πρωί τα παιδιά πήγαν στο σχολείο μέσα από το παλιό πάρκο και το βράδυ όλη η οικογένεια έφαγε μαζί.",
    "Arabic": "في الصباح ذهب الأطفال إلى المدرسة عبر الحديقة القديمة وفي المساء اجتمعت العائلة حول مائدة كبيرة",
    "Devanagari": "सुबह बच्चे बगीचे से होकर स्कूल गए और शाम को पूरा परिवार खिड़की के पास बड़ी मेज़ पर इकट्ठा हुआ",
    "Han": "早上孩子们穿过古老的公园去上学，晚上全家人围坐在窗边的大桌子旁吃饭，谈论这一天发生的事情。",
    "Hangul": "아침에 아이들은 오래된 공원을 지나 학교에 갔고 저녁에는 온 가족이 창가의 큰 식탁에 모였다",
    "Other": "დილით ბავშვები ძველი პარკის გავლით სკოლაში წავიდნენ, საღამოს კი მთელი ოჯახი დიდ მაგიდასთან შეიკრიბა",
}


@pytest.fixture(scope="module")
def vocabularies():
    names = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
    return [Vocabulary.from_file(jobs.resolve_tokenizer_path(name)) for name in names]


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_base_counts_match_reference(session, vocabularies):
    rng = random.Random(2)
    fragments = ["a", "b", "c", "<d>", "É", "f|", " ", " ", " ", "\n", "\r\n", "\n \n"]
    rows = [
        *enumerate(
            "".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(80)
        ),
        *make_edge_case_rows(),
    ]
    results = apply_filter_rules(
        documents(session, rows), vocabularies, language_column=None
    ).collect()
    assert sort_rows(row[:7] for row in results) == sort_rows(
        (doc_id, *compute_reference_counts(text)) for doc_id, text in rows
    )
    assert all(
        row.kept is (row.reason is None) and not (row.kept and row.base_failed)
        for row in results
    )


def test_fertility_metrics_cover_full_text(spark, vocabularies):
    text = f"{generate_text(random.Random(1), 400)} \U0001d11e ᚠᚢᚦ"
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=vocabularies[0].content
    )
    ids = tokenizer.encode(text)
    entropy = -sum(
        count / len(ids) * math.log2(count / len(ids))
        for count in Counter(ids).values()
    )
    row = measure_fertility(documents(spark, [(1, text)]), vocabularies[:1]).first()
    assert row.chars_per_token == pytest.approx(len(text.replace(" ", "")) / len(ids))
    assert (
        row.fallback_share == pytest.approx(sum(map(tokenizer.is_byte, ids)) / len(ids))
        and row.fallback_share > 0
    )
    assert row.token_entropy == pytest.approx(entropy / 8)


def test_filter_thresholds_are_per_language(spark, vocabularies):
    rng = random.Random(4)
    clean = [(" ".join(rng.choices(ENGLISH, k=80)), "en", None) for _ in range(30)]
    clean += [
        (generate_text(rng, 80), language, None)
        for language in ["xx"] * 30 + [None, "alone"]
    ]
    # Synthetic low-quality texts, each with its expected rejection reason.
    low_quality = [
        (
            " ".join(base64.b64encode(rng.randbytes(9)).decode() for _ in range(60)),
            "en",
            "short_tokens",
        ),
        (generate_text(rng, 80), "en", "short_tokens"),
        (" ".join(rng.choices(ENGLISH, k=80)), "xx", "long_tokens"),
        (
            " ".join(f"{word}" for word in rng.choices(ENGLISH, k=80)),
            "en",
            "byte_fallback",
        ),
        (
            " ".join(f"sale sale {word}" for word in rng.sample(ENGLISH, 30)),
            "en",
            "low_entropy",
        ),
        (" ".join(map(str, range(60))), "en", "no_letters"),
        ("over and over " * 20, "en", "repetitive"),
        (None, "en", "too_short"),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(clean + low_quality)]
    result_df = apply_filter_rules(
        documents(spark, rows, "lang string, expected string"), vocabularies
    )
    assert collect_sorted_tuples(result_df, "doc_id", "reason") == [
        (row[0], row[3]) for row in rows
    ]


def test_non_latin_prose_passes_filters(spark, vocabularies):
    docs = documents(spark, list(enumerate(SENTENCES.values())))
    result_df = apply_filter_rules(
        docs, vocabularies, FilterRules(min_words=1), language_column=None
    )
    assert collect_sorted_tuples(result_df, "script", "reason") == sorted(
        (script, None) for script in SENTENCES
    )


def test_handles_empty_input_and_null_text(spark, vocabularies):
    assert (
        apply_filter_rules(documents(spark, [], "lang string"), vocabularies).collect()
        == []
    )
    result_df = apply_filter_rules(
        documents(spark, [(1, None, None)], "lang string"), vocabularies
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 0, 0, 0, 0, 0, True, False, "too_short", "None", 0.0, 0.0, 0.0)
    ]
