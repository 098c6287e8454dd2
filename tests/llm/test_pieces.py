import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tablemill.llm import piece_lattice
from tablemill.llm.piece_lattice import PieceSampler, PieceTables
from tablemill.llm.pieces import (
    DEFAULT_MODEL,
    PieceVocabulary,
    decode_pieces,
    encode_pieces,
)
from tablemill.llm.queries import sampled_pieces
from tests.llm.samples import documents, generate_text

SMOOTHING = 0.15


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.load()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def sample(vocabulary):
    weights = SMOOTHING * vocabulary.log_probabilities
    sampler = PieceSampler(
        PieceTables(vocabulary.spellings, weights, vocabulary.byte_ids)
    )

    def sample_piece_ids(texts: list[str]) -> list[list[int]]:
        seeds = np.random.default_rng(0).integers(0, 2**64, len(texts), np.uint64)
        return sampler.sample(pa.array(texts, pa.large_binary()), seeds).to_pylist()

    return sample_piece_ids


def test_sampled_pieces_are_lossless_and_decode_with_sentencepiece(data, library):
    texts = {row["doc_id"]: row["text"] for row in data.records("documents")}
    rows = data.run(sampled_pieces)
    assert len(rows) == len(texts) and all(row["lossless"] for row in rows)
    for row in (row for row in rows if row["piece_ids"]):
        assert library.decode(row["piece_ids"]) == texts[row["doc_id"]]


def test_sampled_segmentations_match_exact_distribution(vocabulary, sample):
    fallback_ids = set(vocabulary.byte_ids.tolist())
    piece_to_id = {
        text: piece_id
        for piece_id, text in enumerate(vocabulary.spellings)
        if piece_id not in fallback_ids
    }

    def enumerate_segmentations(text: bytes) -> list[tuple[int, ...]]:
        if not text:
            return [()]
        prefix_lengths = [
            length for length in range(1, len(text) + 1) if text[:length] in piece_to_id
        ]
        return [
            (piece_to_id[text[:n]], *suffix)
            for n in prefix_lengths
            for suffix in enumerate_segmentations(text[n:])
        ]

    weights = {
        path: math.exp(SMOOTHING * vocabulary.log_probabilities[list(path)].sum())
        for path in enumerate_segmentations(" thé other".encode())
    }
    observed = Counter(map(tuple, sample([" thé other"] * 100_000)))
    assert len(observed) > 30 and set(observed) <= set(weights)
    for path, weight in weights.items():
        expected = observed.total() * weight / sum(weights.values())
        assert abs(observed[path] - expected) < 5 * math.sqrt(expected) + 2


@settings(deadline=None)
@given(texts=st.lists(st.text() | st.text(" ▁\r\nab<s>"), min_size=1, max_size=4))
def test_arbitrary_text_round_trips(vocabulary, sample, texts):
    for text, piece_ids in zip(texts, sample(texts), strict=True):
        assert (
            b"".join(vocabulary.spellings[piece_id] for piece_id in piece_ids)
            == text.encode()
        )


def test_sampling_is_independent_of_block_size(sample, monkeypatch):
    texts = [generate_text(1, 2000), "", "=" * 500, generate_text(2)]
    baseline = sample(texts)
    monkeypatch.setattr(piece_lattice, "BYTES_AT_ONCE", 100)
    assert sample(texts) == baseline


def test_sampling_depends_on_key_and_seed_not_partitioning(spark, vocabulary):
    docs = documents(spark, [(n, generate_text(1)) for n in range(20)])

    def collect_piece_ids(df, **options):
        return dict(
            encode_pieces(df, vocabulary, **options)["doc_id", "piece_ids"].collect()
        )

    baseline = collect_piece_ids(docs)
    assert (
        baseline
        == collect_piece_ids(docs.repartition(3))
        != collect_piece_ids(docs, seed=1)
    )
    assert len(set(map(tuple, baseline.values()))) == 20


def test_high_smoothing_uses_no_more_pieces_than_sentencepiece(
    spark, vocabulary, library
):
    text = "Reproducible segmentations make models more robust to unusual spellings."
    row = encode_pieces(documents(spark, [(1, text)]), vocabulary, smoothing=50).first()
    assert len(row.piece_ids) <= len(library.encode(text))


def test_edge_case_rows_round_trip(spark, vocabulary):
    texts = [
        None,
        "",
        " ",
        "  a ",
        "▁x\0<s>\U0001f9ec",
        "a" * 20_000,
        generate_text(1, 500_000),
        "a",
        "a",
    ]
    docs = documents(spark, [(None, text) for text in texts]).coalesce(1)
    encoded = encode_pieces(docs, vocabulary, output="size")
    rows = decode_pieces(encoded, vocabulary, "size", "sample").collect()
    assert encoded.columns == docs.columns
    assert [row.sample for row in rows] == texts
    assert [row.size for row in rows[:2]] == [None, []] and rows[-1].size == rows[
        -2
    ].size
    assert (
        decode_pieces(encode_pieces(docs.limit(0), vocabulary), vocabulary).count() == 0
    )


def test_undecodable_ids_become_replacement_characters(spark, vocabulary):
    piece_ids = [1, None, -5, 10**6, int(vocabulary.byte_ids[0xFF]), 2]
    df = documents(spark, [(piece_ids,)], "piece_ids array<int>")
    assert decode_pieces(df, vocabulary).first().text == "�" * 4
