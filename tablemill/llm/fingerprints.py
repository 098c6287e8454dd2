"""Document fingerprints using consistent weighted sampling, built from native Spark expressions.

A document is a set of terms weighted by term frequency. For every signature slot, each term draws
``r`` and ``c`` from Gamma(2, 1) and ``b`` from U(0, 1), seeded by the term and the slot. Its
quantised level is ``t = floor(ln(weight) / r + b)`` and its sample is ``c / exp(r * (t - b + 1))``.
The slot keeps the minimum sample (Ioffe, "Improved Consistent Sampling", 2010). Two documents match
in a slot with probability ``sum(min(weights)) / sum(max(weights))``, their generalised Jaccard
similarity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column, let
from tablemill.llm.documents import WORD_PATTERN, text_or_empty

SIGNATURE_LENGTH = 64

# Pruning threshold, as a multiple of a slot's expected minimum sample. The minimum is exponentially
# distributed with the document's total weight as its rate, so it exceeds this once in 26 billion
# slots. Skipping samples that are guaranteed to exceed it avoids most of the logarithms.
_HORIZON = 24.0


def fingerprint_texts(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    slots: int = SIGNATURE_LENGTH,
    term_words: int = 1,
    output: str = "signature",
) -> DataFrame:
    """Return each document's ``keys`` and a weighted MinHash signature of ``slots`` integers.

    Terms are shingles of ``term_words`` lower-cased words, and the text is never truncated. A text
    with fewer words is a single term, so null, empty and blank texts have the same signature. Null
    is a valid key. Rows with equal keys are merged into one document using each term's maximum
    weight, so duplicate rows have no effect. Other columns are ignored, and empty input returns no
    rows. Only each document's minimum sample per slot is shuffled, and there is no shuffle if
    ``docs`` is already partitioned by a subset of the keys.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    terms_df = docs.select(
        *(column(key).alias(alias) for key, alias in zip(keys, key_aliases)),
        F.inline_outer(_weighted_terms(text_or_empty(text_col), term_words)),
    )
    term_slots_df = terms_df.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1)))
    )
    samples_df = term_slots_df.filter(_is_min_candidate()).select(
        *key_aliases, "slot", _weighted_sample_value().alias("sample")
    )
    min_samples_df = (
        samples_df.groupBy(key_aliases).pivot("slot", list(range(slots))).min("sample")
    )
    # The sample value identifies the (term, level) pair that produced it.
    signature = F.expr(
        f"array({', '.join(f'hash(`{slot}`)' for slot in range(slots))})"
    )
    return min_samples_df.select(*key_aliases, signature).toDF(*keys, output)


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots in two signatures, or null if either is null."""
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.array_size(matches) / F.array_size(left)


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a string with eight lower-case hex digits per slot."""
    digits = F.transform(
        signature, lambda slot: F.lpad(F.hex(slot.bitwiseAND(2**32 - 1)), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))


def _weighted_terms(text: Column, term_words: int) -> Column:
    """Return each distinct term's hash, frequency and pruning threshold, without a shuffle."""

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - term_words + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, term_words))
        )

    def count_terms(terms: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(terms))
        run_boundaries = F.filter(
            indices, lambda i: ~F.get(terms, i).eqNullSafe(F.get(terms, i - 1))
        )

        def encode_run(start: Column, end: Column) -> Column:
            return F.struct(
                terms[start].alias("term"),
                (end - start).cast("double").alias("weight"),
                (_HORIZON / F.size(terms)).alias("horizon"),
            )

        def encode_runs(boundaries: Column) -> Column:
            ends = F.slice(boundaries, 2, F.size(boundaries))
            return F.transform(ends, lambda end, i: encode_run(boundaries[i], end))

        return let(run_boundaries, encode_runs)

    words = F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
    return let(F.sort_array(let(words, hash_shingles)), count_terms)


def _uniform_draws() -> tuple[Column, Column, Column]:
    """Return ``exp(-r * b)``, ``exp(-r * (1 - b))`` and ``exp(-c)`` for a row's term and slot.

    The first two are independent uniform variates, and the third is the product of two more. The
    second determines the smallest samples, so it is allocated the most hash bits.
    """
    hash_bits = F.xxhash64("term", "slot")

    def draw_uniform(offset: int, width: int) -> Column:
        return (
            F.shiftrightunsigned(hash_bits, offset).bitwiseAND(2**width - 1) + 0.5
        ) * 2.0**-width

    return (
        draw_uniform(0, 14),
        draw_uniform(14, 22),
        draw_uniform(36, 14) * draw_uniform(50, 14),
    )


def _weighted_sample_value() -> Column:
    u1, u2, exp_neg_c = _uniform_draws()
    weight, exp_neg_r = F.col("weight"), u1 * u2
    level = F.floor(F.log(u1 / weight) / F.log(exp_neg_r))
    return (
        -F.log(exp_neg_c)
        * u2
        * F.when(weight * u2 < 1, 1.0).otherwise(F.pow(exp_neg_r, level))
    )


def _is_min_candidate() -> Column:
    """Check whether a logarithm-free lower bound on the sample is within the pruning threshold."""
    u1, u2, exp_neg_c = _uniform_draws()
    weight = F.col("weight")
    # -ln(x) >= 2 (1 - x) / (1 + x), and the level factor exp(-r * t) >= u1 / weight.
    bound = 2.0 * (1.0 - exp_neg_c) * u2
    threshold = F.col("horizon") * (1.0 + exp_neg_c)
    return (bound * u1 <= threshold * weight) & (
        (bound <= threshold) | (weight * u2 >= 1)
    )
