"""Tests for toxic stem mining. All texts and abusive words are synthetic."""

import random
from string import ascii_lowercase

from tablemill.frames import create_local_dataframe
from tablemill.llm import stem_mining
from tests.llm.samples import generate_text

TOXIC_TEXTS = [
    f"{generate_text(n)} zork{'aeiou'[n % 5]}n zork{'lmr'[n % 3]}" for n in range(10)
]


def mine(spark, toxic_texts, clean_texts):
    labelled_texts = [
        *((text, 1) for text in toxic_texts),
        *((text, 0) for text in clean_texts),
    ]
    rows = [(index, *row) for index, row in enumerate(labelled_texts)]
    return stem_mining.mine_stems(
        create_local_dataframe(spark, rows, "draw long, text string, label int")
    )


def generate_clean_texts(count):
    return [generate_text(n) for n in range(1000, 1000 + count)]


def generate_rare_words(count):
    rng = random.Random(0)
    return ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(count)]


def test_heavily_duplicated_toxic_text_counts_once(spark):
    duplicates = [" ".join(generate_rare_words(2000))] * 300
    assert mine(spark, TOXIC_TEXTS + duplicates, generate_clean_texts(590)) == ["zork"]


def test_finds_stem_despite_many_candidates_from_near_duplicates(spark):
    base_text = " ".join(generate_rare_words(2000))
    stems = mine(
        spark,
        TOXIC_TEXTS + [f"{base_text} {n}" for n in range(300)],
        generate_clean_texts(590),
    )
    assert "zork" in stems and len(stems) < 10


def test_duplicate_texts_use_majority_label_and_resolve_ties_as_toxic(spark):
    assert mine(spark, TOXIC_TEXTS, TOXIC_TEXTS + generate_clean_texts(90)) == ["zork"]
    assert mine(spark, TOXIC_TEXTS, TOXIC_TEXTS * 2 + generate_clean_texts(90)) == []


def test_stems_are_independent_of_batch_size(spark, monkeypatch):
    rng = random.Random(1)
    words = generate_rare_words(6)
    toxic_texts = [
        " ".join([generate_text(n), *rng.choices(words, k=3)]) for n in range(40)
    ]
    baseline = mine(spark, toxic_texts, generate_clean_texts(300))
    monkeypatch.setattr(stem_mining, "_STEMS_AT_ONCE", 8)
    assert mine(spark, toxic_texts, generate_clean_texts(300)) == baseline and set(
        baseline
    ) == set(words)


def test_mines_one_stem_per_word_in_large_toxic_vocabulary(spark):
    words = [
        f"q{second}{third}"
        for second in ascii_lowercase[:10]
        for third in ascii_lowercase
    ]
    toxic_texts = [
        f"{generate_text(n, 20)} {word} {word}" for n, word in enumerate(words * 4)
    ]
    assert sorted(mine(spark, toxic_texts, generate_clean_texts(4000))) == [
        f"{word} " for word in words
    ]
