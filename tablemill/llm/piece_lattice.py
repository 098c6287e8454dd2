"""Vectorized sampling of subword segmentations from lattices of vocabulary pieces.

A segmentation's probability is proportional to the product of its pieces' weights. The forward pass
sums those products over all paths to each position, and the backward pass samples one piece at a
time, starting from the end (Kudo, "Subword Regularization", 2018).

Every path passes through the positions that no piece can span. Texts are split at those positions
into segments, mostly single words, and the forward pass runs once per distinct segment.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tablemill.llm.documents import iter_batch_slices

BYTES_AT_ONCE = 2**20
_DEAD, _ROOT = 0, 1


class PieceTables:
    """Lookup tables for matching vocabulary pieces, compact enough to serialize with a task."""

    def __init__(
        self, spellings: list[bytes], log_weights: np.ndarray, byte_ids: np.ndarray
    ):
        fallback_ids = set(byte_ids.tolist())
        piece_to_id = {
            text: i
            for i, text in enumerate(spellings)
            if text and i not in fallback_ids
        }
        self.log_weights = log_weights
        self.byte_ids = byte_ids
        self.lengths = np.array([len(text) for text in spellings], np.int32)

        self.spanned = np.zeros((256, 256), bool)
        self.spanned[
            tuple(zip(*{pair for text in piece_to_id for pair in pairwise(text)}))
        ] = True

        # Build a trie of the reversed pieces, with transitions keyed by state and byte.
        transitions, state_to_piece = {}, {}
        for text, piece_id in piece_to_id.items():
            state = _ROOT
            for byte in reversed(text):
                state = transitions.setdefault(
                    256 * state + byte, len(transitions) + _ROOT + 1
                )
            state_to_piece[state] = piece_id
        self.step_keys = np.array(list(transitions), np.int32)
        self.piece_at = np.full(len(transitions) + _ROOT + 1, -1, np.int32)
        self.piece_at[list(state_to_piece)] = list(state_to_piece.values())

        # Every piece that ends at a position is a suffix of the longest piece that ends there.
        suffix_ids = [
            [
                piece_id,
                *(
                    piece_to_id[text[i:]]
                    for i in range(1, len(text))
                    if text[i:] in piece_to_id
                ),
            ]
            for piece_id, text in enumerate(spellings)
        ]
        self.endings = np.array(
            [piece_id for ids in suffix_ids for piece_id in ids], np.int32
        )
        self.ending_counts = np.array([len(ids) for ids in suffix_ids], np.int32)
        self.ending_starts = np.cumsum(self.ending_counts) - self.ending_counts


@dataclass(frozen=True)
class _Lattice:
    """The edges ending at each byte, indexed from ``first_edge``, with sampling probabilities."""

    first_edge: np.ndarray
    pieces: np.ndarray
    chances: np.ndarray


class PieceSampler:
    """Segmentation sampler. It expands the trie into a dense table, so create one per task."""

    def __init__(self, tables: PieceTables):
        self.tables = tables
        self.steps = np.zeros(
            256 * len(tables.piece_at), np.min_scalar_type(len(tables.piece_at))
        )
        self.steps[tables.step_keys] = np.arange(_ROOT + 1, len(tables.piece_at))

    def sample(self, texts: pa.LargeBinaryArray, seeds: np.ndarray) -> pa.ListArray:
        """Sample piece ids for each text, determined only by the text and its unsigned seed."""
        data, text_offsets = _get_bytes_and_offsets(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.tables.spanned[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )

        # Each piece's random number is derived from its text's seed and its offset in that text.
        segments_per_text = np.diff(np.searchsorted(boundaries, text_offsets))
        rng_bases = np.repeat(
            seeds - text_offsets[:-1].astype(np.uint64), segments_per_text
        )
        piece_ending_at = np.full(len(data), -1, np.int32)
        for chunk in iter_batch_slices(segments, BYTES_AT_ONCE) if len(data) else ():
            self._draw(
                segments[chunk],
                boundaries[1:][chunk],
                rng_bases[chunk],
                piece_ending_at,
            )

        piece_ends = np.flatnonzero(piece_ending_at >= 0)
        offsets = np.searchsorted(piece_ends, text_offsets).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, piece_ending_at[piece_ends])

    def _draw(
        self,
        segments: pa.Array,
        ends: np.ndarray,
        rng_bases: np.ndarray,
        piece_ending_at: np.ndarray,
    ) -> None:
        """Run backward sampling on all segments at once, one piece per iteration."""
        encoded = segments.dictionary_encode()
        data, offsets = _get_bytes_and_offsets(encoded.dictionary)
        lattice = self._filter_forward(data, offsets)
        segment_ids = encoded.indices.to_numpy()
        node = offsets[1:][segment_ids] - 1
        start = offsets[segment_ids]
        shift = ends - 1 - node
        while len(node):
            position = node + shift
            edge = lattice.first_edge[node]
            residual = (
                _splitmix64_uniform(rng_bases + position.view(np.uint64))
                - lattice.chances[edge]
            )
            pending = np.flatnonzero(residual >= 0)
            while len(pending):
                edge[pending] += 1
                residual[pending] -= lattice.chances[edge[pending]]
                pending = pending[residual[pending] >= 0]
            piece_ending_at[position] = piece_ids = lattice.pieces[edge]
            node = node - self.tables.lengths[piece_ids]
            active = np.flatnonzero(node >= start)
            node = node[active]
            start = start[active]
            shift = shift[active]
            rng_bases = rng_bases[active]

    def _filter_forward(self, data: np.ndarray, offsets: np.ndarray) -> _Lattice:
        """Sum the path weights ending at each byte, advancing all segments one byte at a time."""
        tables = self.tables
        segment_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        depth = np.arange(len(data)) - offsets[segment_ids]
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        longest_ids = self._longest_pieces(data, depth)[order]

        edge_counts = tables.ending_counts[longest_ids]
        edge_offsets = np.concatenate([[0], np.cumsum(edge_counts)])
        suffix_shifts = np.repeat(
            tables.ending_starts[longest_ids] - edge_offsets[:-1], edge_counts
        )
        piece_ids = tables.endings[suffix_shifts + np.arange(len(suffix_shifts))]
        # Reserve an extra node at the front of each segment for its start state.
        target_nodes = order + segment_ids[order] + 1
        source_nodes = np.repeat(target_nodes, edge_counts) - tables.lengths[piece_ids]

        log_sums = np.zeros(len(data) + len(offsets))
        edge_scores = tables.log_weights[piece_ids]
        for low, high in pairwise([0, *np.cumsum(np.bincount(depth)).tolist()]):
            edges = slice(edge_offsets[low], edge_offsets[high])
            starts = edge_offsets[low:high] - edges.start
            in_degrees = edge_counts[low:high]
            path_scores = log_sums[source_nodes[edges]] + edge_scores[edges]
            max_scores = np.maximum.reduceat(path_scores, starts)
            weights = np.exp(path_scores - max_scores.repeat(in_degrees))
            totals = np.add.reduceat(weights, starts)
            log_sums[target_nodes[low:high]] = max_scores + np.log(totals)
            edge_scores[edges] = weights / totals.repeat(in_degrees)

        # Each position's last edge absorbs any probability mass lost to rounding.
        edge_scores[edge_offsets[1:] - 1] = np.inf
        first_edge = np.empty(len(data), np.int64)
        first_edge[order] = edge_offsets[:-1]
        return _Lattice(first_edge, piece_ids, edge_scores)

    def _longest_pieces(self, data: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Return the id of the longest piece ending at each byte, or else its byte fallback id."""
        longest_ids = self.tables.byte_ids[data]
        ends = np.arange(len(data))
        states = np.full(len(data), _ROOT, np.int32)
        lookback = 0
        while len(ends):
            states = self.steps[256 * states + data[ends - lookback]].astype(np.int32)
            piece_ids = self.tables.piece_at[states]
            matched = np.flatnonzero(piece_ids >= 0)
            longest_ids[ends[matched]] = piece_ids[matched]
            lookback += 1
            active = np.flatnonzero((states != _DEAD) & (depth[ends] >= lookback))
            ends, states = ends[active], states[active]
        return longest_ids


def _get_bytes_and_offsets(
    values: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their ``len(values) + 1`` offsets."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _splitmix64_uniform(counters: np.ndarray) -> np.ndarray:
    """Map each counter to a uniform value in [0, 1) using the SplitMix64 generator."""
    bits = counters * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((bits ^ (bits >> 31)) >> 11).view(np.int64) * 2.0**-53
