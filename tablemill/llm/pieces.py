"""SentencePiece encoding with reproducibly sampled segmentations, and lossless decoding."""

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StructField,
    StructType,
)
from sentencepiece import SentencePieceProcessor

from tablemill.functions.columns import column, make_unique_name
from tablemill.llm.documents import iter_batch_slices
from tablemill.llm.piece_lattice import BYTES_AT_ONCE, PieceSampler, PieceTables

DEFAULT_MODEL = "piece_bpe_32k.model"
SMOOTHING = 0.3

_ENCODED_FIELDS_SCHEMA = (
    StructType().add("ids", ArrayType(IntegerType())).add("text", BinaryType())
)


@dataclass(frozen=True)
class PieceVocabulary:
    """The bytes and log-probability of each piece id, plus the byte fallback ids."""

    spellings: list[bytes]
    log_probabilities: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, model_path: str | None = None) -> "PieceVocabulary":
        """Load a SentencePiece model with byte fallback, by default from ``TOKENIZER_DIR``.

        Executors do not need the file. A unigram model's scores are its log-probabilities. A BPE
        model only ranks its pieces, so probabilities are derived from the ranks using Zipf's law.
        """
        model_path = model_path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_MODEL
        )
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{model_path} has no byte fallback, so it cannot be lossless."
            )

        def get_piece_bytes(piece_id: int) -> bytes:
            if model.is_byte(piece_id):
                return bytes([byte_ids.index(piece_id)])
            is_text = not (model.is_control(piece_id) or model.is_unknown(piece_id))
            return (
                model.id_to_piece(piece_id).replace("▁", " ").encode()
                if is_text
                else b""
            )

        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        return cls(
            list(map(get_piece_bytes, ids)), scores, np.array(byte_ids, np.int32)
        )

    def spelling_table(self) -> pa.BinaryArray:
        """Return the id-to-bytes lookup table, with a final entry for out-of-vocabulary ids."""
        return pa.array(
            [*self.spellings, "\N{REPLACEMENT CHARACTER}".encode()], pa.binary()
        )


def encode_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    smoothing: float = SMOOTHING,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
    output: str = "piece_ids",
    decoded: str | None = None,
) -> DataFrame:
    """Tokenize each text without truncation and add the piece ids as the column ``output``.

    A segmentation is sampled in proportion to its probability raised to ``smoothing``: 0 samples
    uniformly, and a large value picks the most likely one. Sampling depends only on the seed, the
    row's key and its text, so the ids are deterministic across partitionings and retries.
    To verify them, set ``decoded`` to a column name to get the decoded text in the same pass.

    As in SentencePiece, a space is prepended to the text. No normalization is applied, and
    characters without a piece, including U+2581, use byte fallback. Null text yields null, and
    empty text an empty array. Null keys are valid, and rows with the same key and text get the
    same ids. All rows and columns are preserved, except that an existing ``output`` column is
    overwritten. Empty input yields empty output. No shuffle is required.
    """
    log_weights = smoothing * vocabulary.log_probabilities
    tables = PieceTables(vocabulary.spellings, log_weights, vocabulary.byte_ids)
    piece_bytes = vocabulary.spelling_table()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = PieceSampler(tables)
        for batch in batches:
            for rows in (
                batch[chunk]
                for chunk in iter_batch_slices(batch["text"], BYTES_AT_ONCE)
            ):
                texts = rows["text"].cast(pa.large_binary())
                seeds = rows["seed"].to_numpy()
                sampled = sampler.sample(texts.fill_null(b""), seeds.view(np.uint64))
                ids = pa.ListArray.from_arrays(
                    sampled.offsets, sampled.values, mask=texts.is_null()
                )
                decoded_texts = (
                    _decode_ids(ids, piece_bytes)
                    if decoded
                    else pa.nulls(len(ids), pa.binary())
                )
                result_struct = pa.StructArray.from_arrays(
                    [ids, decoded_texts], _ENCODED_FIELDS_SCHEMA.names
                )
                yield rows.drop_columns(["text", "seed"]).append_column(
                    "added", result_struct
                )

    # Rename passthrough columns by position, because mapInArrow does not support all column names.
    passthrough_fields = [
        StructField(str(i), field.dataType) for i, field in enumerate(docs.schema)
    ]
    text = column(text_col)
    prefixed_text = F.when(text == "", text).otherwise(F.concat(F.lit(" "), text))
    input_df = docs.select("*", prefixed_text, F.xxhash64(F.lit(seed), column(key_col)))
    input_df = input_df.toDF(
        *(field.name for field in passthrough_fields), "text", "seed"
    )
    encoded_df = input_df.mapInArrow(
        encode, StructType(passthrough_fields).add("added", _ENCODED_FIELDS_SCHEMA)
    )

    temp_col = make_unique_name("added", [*docs.columns, output, decoded or output])
    output_cols = {output: F.col(temp_col).ids}
    if decoded:
        output_cols[decoded] = F.col(temp_col).text.cast("string")
    return (
        encoded_df.toDF(*docs.columns, temp_col).withColumns(output_cols).drop(temp_col)
    )


def decode_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    ids_col: str = "piece_ids",
    output: str = "text",
) -> DataFrame:
    """Losslessly decode each array of piece ids and add the text as the column ``output``.

    A null array yields null, and an empty array an empty string. Control pieces produce no text.
    Null ids, out-of-vocabulary ids and invalid UTF-8 decode to U+FFFD. All rows and columns are
    preserved, except that an existing ``output`` column is overwritten. Empty input yields empty
    output. No shuffle is required.
    """
    piece_bytes = vocabulary.spelling_table()

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        chunks = iter_batch_slices(ids, BYTES_AT_ONCE)
        return pa.concat_arrays(
            [_decode_ids(ids[chunk], piece_bytes) for chunk in chunks]
        )

    return docs.withColumn(
        output, F.make_valid_utf8(decode(column(ids_col).cast("array<int>")))
    )


def _decode_ids(ids: pa.ListArray, piece_bytes: pa.BinaryArray) -> pa.BinaryArray:
    """Decode each list of ids to bytes, stripping the space prepended during encoding."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
    pieces = piece_bytes.take(np.minimum(flat_ids, len(piece_bytes) - 1))
    end_offsets = np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
    piece_lists = pa.ListArray.from_arrays(
        np.append(0, end_offsets), pieces, mask=ids.is_null()
    )
    texts = pc.binary_join(piece_lists, b"")
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )
