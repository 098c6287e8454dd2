"""Mine labelled documents for toxic word stems that are missing from the fixed lexicons.

A stem's presence in a document is its occurrences per hundred words, capped at 1 overall and at 0.5
for a single occurrence. The caps prevent incidental occurrences or one highly repetitive document
from making a stem look toxic.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.llm.toxicity_voters import STEM_LENGTHS, Evidence, Words
from tablemill.storage.workspace import cached

_STEMS_AT_ONCE = 5_000
_MIN_PRECISION = 0.5
_MIN_LOG_LIKELIHOOD_RATIO = 5.0


def mine_stems(labelled_df: DataFrame) -> list[str]:
    """Return the word prefixes that best separate toxic from non-toxic training documents.

    Spark ranks all stems, excluding documents with two or more hits in the fixed lexicons. Texts
    are deduplicated and labelled toxic if at least half of their copies are. Stems are then
    selected greedily until none meets the minimum score. Each selection halves the weight of the
    toxic documents it covers, so that near-duplicates of one document cannot fill the lexicon with
    that document's benign words.
    """

    @F.arrow_udf("long")
    def count_lexicon_hits(texts: pa.Array) -> pa.Array:
        hits = [Evidence.of(words, ()).hits for _, words in Words.in_parts(texts)]
        return pa.array(np.concatenate(hits).sum(axis=1))

    deduplicated_df = labelled_df.groupBy("text").agg(
        F.min("draw").alias("draw"), (F.avg("label") >= 0.5).cast("int").alias("label")
    )
    with cached(deduplicated_df.filter(count_lexicon_hits("text") < 2)) as low_hit_df:
        return _select_stems(low_hit_df)


def _select_stems(labelled_df: DataFrame) -> list[str]:
    """Select greedily from the top stems, re-ranking once an uncollected stem could be the best."""
    (toxic_rate,) = labelled_df.agg(F.avg("label")).first()
    if toxic_rate in (None, 0, 1):
        return []
    toxic_df = labelled_df.filter("label = 1")
    draws = np.unique(toxic_df.select("draw").toArrow()["draw"].to_numpy())
    weights, selected_stems = np.ones(len(draws)), []
    while True:
        ranked_df = _rank_stems(labelled_df, toxic_rate, draws, weights, selected_stems)
        candidates = ranked_df.limit(_STEMS_AT_ONCE + 1).toArrow()
        if len(candidates):
            new_stems, weights = _greedy_cover(
                candidates,
                _collect_candidate_occurrences(candidates, toxic_df),
                draws,
                weights,
            )
            selected_stems += new_stems
        if len(candidates) <= _STEMS_AT_ONCE:
            return selected_stems


def _rank_stems(
    labelled_df: DataFrame,
    toxic_rate: float,
    draws: np.ndarray,
    weights: np.ndarray,
    selected_stems: Sequence[str],
) -> DataFrame:
    """Rank the remaining eligible stems associated with toxic documents by ``merit`` score.

    The score is the log-likelihood ``ratio`` against the base rate, multiplied by the
    presence-weighted mean weight of the toxic documents containing the stem. ``draws`` identifies
    the toxic documents and ``weights`` holds their corresponding weights.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _iter_stem_occurrences(batches):
            stems, presence = batch["stem"].dictionary, batch["presence"].to_numpy()
            toxic = presence * batch["label"].to_numpy()
            weight = weights.take(
                np.searchsorted(draws, batch["draw"].to_numpy()), mode="clip"
            )
            terms = {"total": presence, "toxic": toxic, "weighted": toxic * weight}
            sums = {
                k: np.bincount(batch["stem"].indices, v, len(stems))
                for k, v in terms.items()
            }
            is_eligible = (sums["total"] > 0) & ~_has_prefix_overlap(
                stems, selected_stems
            )
            yield pa.record_batch({"stem": stems, **sums}).filter(is_eligible)

    partial_sums_df = labelled_df.mapInArrow(
        compute_partial_sums, "stem string, total double, toxic double, weighted double"
    )
    toxic, total = F.sum("toxic"), F.sum("total")
    ratio = sum(
        F.coalesce(observed * F.log(observed / (total * base_rate)), F.lit(0.0))
        for observed, base_rate in (
            (toxic, toxic_rate),
            (total - toxic, 1 - toxic_rate),
        )
    )
    # Round so that the order of tied stems does not depend on floating-point summation order.
    # Scores use NumPy-style rounding because ``_greedy_cover`` compares them with its own.
    score = F.round(ratio, 6) * F.try_divide(F.sum("weighted"), toxic)
    stem_stats_df = partial_sums_df.groupBy("stem").agg(
        F.round(ratio, 6).alias("ratio"),
        F.round(toxic / total, 6).alias("precision"),
        (F.rint(score * 1e6) / 1e6).alias("merit"),
    )
    high_precision_df = stem_stats_df.filter(
        f"precision >= {max(_MIN_PRECISION, toxic_rate)}"
    )
    candidates_df = high_precision_df.filter(
        F.col("merit") >= _MIN_LOG_LIKELIHOOD_RATIO
    )
    return candidates_df.orderBy(
        F.desc("merit"), F.desc("ratio"), F.length("stem").desc(), "stem"
    )


def _collect_candidate_occurrences(candidates: pa.Table, toxic: DataFrame) -> pa.Table:
    """Collect the ``presence`` per ``candidate`` index and toxic document containing that stem."""
    stems = candidates["stem"].combine_chunks()

    def match_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_stem_occurrences(batches):
            indices = pc.index_in(batch["stem"].dictionary, stems).take(
                batch["stem"].indices
            )
            indexed_batch = batch.select(["draw", "presence"]).append_column(
                "candidate", indices
            )
            yield indexed_batch.drop_null()

    occurrences_df = toxic.mapInArrow(
        match_candidates, "draw long, presence double, candidate int"
    )
    return occurrences_df.toArrow().sort_by(
        [("candidate", "ascending"), ("draw", "ascending")]
    )


def _iter_stem_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``presence``, ``draw`` and ``label``, with one row per stem and document."""
    for batch in batches:
        for chunk, words in Words.in_parts(batch["text"]):
            presence_per_occurrence = 100 / np.maximum(words.count(), 200)
            for length in STEM_LENGTHS:
                stems = words.stems(length)
                is_full_length = (pc.utf8_length(stems).to_numpy() == length)[
                    words.word
                ]
                if not is_full_length.any():
                    continue
                encoded = stems.dictionary_encode()
                pair_keys = (
                    words.text * len(stems) + encoded.indices.to_numpy()[words.word]
                )
                pair_keys, counts = np.unique(
                    pair_keys[is_full_length], return_counts=True
                )
                doc_indices, stem_indices = np.divmod(pair_keys, len(stems))
                yield pa.record_batch(
                    {
                        "stem": pa.DictionaryArray.from_arrays(
                            stem_indices, encoded.dictionary
                        ),
                        "presence": np.minimum(
                            1, counts * presence_per_occurrence[doc_indices]
                        ),
                        "draw": batch["draw"][chunk].take(doc_indices),
                        "label": batch["label"][chunk].take(doc_indices),
                    }
                )


def _greedy_cover(
    candidates: pa.Table, occurrences: pa.Table, draws: np.ndarray, weights: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Greedily select the top-scoring stems and return them with the updated document weights.

    The candidate at index ``_STEMS_AT_ONCE`` is a sentinel for all uncollected stems. Scores only
    decrease, so its score at ranking time is an upper bound on theirs. Each selection is therefore
    the best of all stems until the sentinel ranks first, at which point selection stops.
    """
    stems = candidates["stem"].combine_chunks()
    ratios = candidates["ratio"].to_numpy()
    stem_strings = stems.to_pylist()
    initial_scores = candidates["merit"].to_numpy()
    tie_break_order = np.lexsort(
        [stem_strings, -pc.utf8_length(stems).to_numpy(), -ratios]
    )
    stem_indices = occurrences["candidate"].to_numpy()
    presence = occurrences["presence"].to_numpy()
    doc_indices = np.searchsorted(draws, occurrences["draw"].to_numpy())
    toxic_presence = np.bincount(stem_indices, presence, len(stems))
    scores = initial_scores
    weights = weights.copy()
    selected_stems = []
    while True:
        best_index = tie_break_order[scores[tie_break_order].argmax()]
        if (
            best_index == _STEMS_AT_ONCE
            or scores[best_index] < _MIN_LOG_LIKELIHOOD_RATIO
        ):
            return selected_stems, weights
        selected_stems.append(stem_strings[best_index])
        weights[doc_indices[stem_indices == best_index]] /= 2
        ratios = np.where(
            _has_prefix_overlap(stems, [stem_strings[best_index]]), 0, ratios
        )
        weighted_presence = np.bincount(
            stem_indices, presence * weights[doc_indices], len(stems)
        )
        scores = (ratios * (weighted_presence / toxic_presence)).round(6)
        scores[_STEMS_AT_ONCE:] = initial_scores[_STEMS_AT_ONCE:]


def _has_prefix_overlap(stems: pa.Array, selected_stems: Sequence[str]) -> np.ndarray:
    """Return a mask of the stems that are a prefix of a selected stem or start with one."""
    selected_prefixes = pa.array(
        [stem[:length] for stem in selected_stems for length in STEM_LENGTHS],
        stems.type,
    )
    has_overlap = pc.is_in(stems, selected_prefixes)
    for length in set(map(len, selected_stems)):
        prefixes = pc.utf8_slice_codeunits(stems, 0, length)
        has_overlap = pc.or_(
            has_overlap, pc.is_in(prefixes, pa.array(selected_stems, stems.type))
        )
    return has_overlap.to_numpy(zero_copy_only=False)
