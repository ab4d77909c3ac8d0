"""Task-local segmentation lattices for summing over all the ways to split words into vocabulary pieces."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tunefold.llm.ragged import (
    lengths_to_offsets,
    lengths_to_row_ids,
    slice_by_budget,
    concat_ranges,
    unpack_bytes,
)

Trie = tuple[np.ndarray, np.ndarray]

_DEAD_END, _ROOT = 0, 1

# Size limit for one lattice, measured as word bytes times languages.
_MAX_LATTICE_CELLS = 1 << 18

# A product of probabilities does not underflow a normal double as long as its log is above this.
_MIN_LOG_PRODUCT = -600

# Pieces up to this many bytes match at nearly every position, so their edges are stored densely.
_DENSE_BYTES = 2


def build_trie(pieces: Sequence[bytes]) -> Trie:
    """Build a nibble trie, returning each node's 16 children and the id of the piece that ends there, or -1."""
    children, terminal_nodes = {}, []
    for piece in pieces:
        node = _ROOT
        for digit in piece.hex():
            node = children.setdefault(16 * node + int(digit, 16), len(children) + 2)
        terminal_nodes.append(node)
    table = np.full(16 * (len(children) + 2), _DEAD_END, np.int32)
    piece_at = np.full(len(children) + 2, -1, np.int32)
    table[list(children)] = list(children.values())
    piece_at[terminal_nodes] = np.arange(len(pieces))
    return table, piece_at


class Lattice:
    """Segmentation lattice for a batch of words, with a node per byte boundary and an edge per matching piece.

    Each word is prefixed with a space, as byte-level vocabularies expect.
    """

    def __init__(self, words: pa.Array, trie: Trie):
        data, sizes = unpack_bytes(words)
        # Each word has a node for the leading space, one per byte, and a final node with no byte to read.
        self._firsts = lengths_to_offsets(sizes + 2)
        self._depth = concat_ranges(0, sizes + 2)
        self._word = lengths_to_row_ids(sizes + 2)
        self._left = sizes[self._word] + 1 - self._depth
        symbols = np.full(len(self._depth), ord(" "), np.uint8)
        symbols[concat_ranges(self._firsts[:-1] + 1, sizes)] = data

        children, piece_at = trie
        starts = np.flatnonzero(self._left)
        positions, nodes, edges = starts, np.full(len(starts), _ROOT), []
        while len(starts):
            positions, nodes = positions + 1, _advance_trie(
                children, nodes, symbols.take(positions)
            )
            pieces = piece_at.take(nodes)
            edges.append(
                [column.compress(pieces >= 0) for column in (starts, positions, pieces)]
            )
            active = np.flatnonzero(
                (nodes != _DEAD_END) & (self._left.take(positions) > 0)
            )
            starts, positions, nodes = (
                starts.take(active),
                positions.take(active),
                nodes.take(active),
            )
        self._starts, self._stops, self._pieces = map(np.concatenate, zip(*edges))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word in each language, marginalized over all segmentations."""
        forward = self._sweep(
            self._starts, self._stops, self._depth, self._pieces, log_probabilities
        )
        return forward[self._firsts[1:] - 1]

    def expected_counts(
        self, log_probabilities: np.ndarray, languages: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece in each language, given each word's language and count."""
        words = self._word.take(self._starts)
        log_probs = log_probabilities.ravel()
        cells = self._pieces * np.intp(log_probabilities.shape[1]) + languages.take(
            words
        )
        forward = self._sweep(self._starts, self._stops, self._depth, cells, log_probs)
        backward = self._sweep(self._stops, self._starts, self._left, cells, log_probs)
        edge_log_probs = (
            forward.take(self._starts)
            + log_probs.take(cells)
            + backward.take(self._stops)
        )
        edge_counts = counts.take(words) * np.exp(
            edge_log_probs - backward.take(self._firsts.take(words))
        )
        return np.bincount(cells, edge_counts, len(log_probs)).reshape(
            log_probabilities.shape
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depth: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Run the forward algorithm in log space, advancing all words together one byte at a time."""
        order = np.lexsort(
            (targets, depth.take(targets).astype(np.min_scalar_type(depth.max())))
        )
        sources = sources.take(order)
        targets = targets.take(order)
        labels = labels.take(order)
        edge_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        nodes = targets.take(edge_offsets[:-1])
        totals = np.zeros((len(depth), *weights.shape[1:]))
        for low, high in pairwise(
            np.flatnonzero(np.diff(depth.take(nodes), prepend=-1, append=-1))
        ):
            edges = slice(edge_offsets[low], edge_offsets[high])
            incoming = totals.take(sources[edges], axis=0) + weights.take(
                labels[edges], axis=0
            )
            totals[nodes[low:high]] = np.logaddexp.reduceat(
                incoming, edge_offsets[low:high] - edges.start
            )
        return totals


class GridLattice:
    """Lattices for short words of equal length, stored with a row of nodes per position and a column per word.

    Sums need neither log space nor sorting. The last row of a probability table must be 0, meaning no piece matched.
    """

    def __init__(self, words: pa.Array, trie: Trie):
        (children, piece_at), (data, sizes), n_words = (
            trie,
            unpack_bytes(words),
            len(words),
        )
        symbols = np.append(
            np.full(n_words, ord(" "), np.uint8), data.reshape(n_words, sizes[0]).T
        )
        self._shape = sizes[0] + 2, n_words
        # Each edge is (start position, stop position, word indices, piece ids).
        self._edges = []
        nodes, length = np.full(len(symbols), _ROOT, np.int32), 0
        while length < _DENSE_BYTES and len(nodes):
            nodes = _advance_trie(children, nodes, symbols)
            pieces, length = piece_at.take(nodes).reshape(-1, n_words), length + 1
            self._edges += [
                (pos, pos + length, slice(None), piece_ids)
                for pos, piece_ids in enumerate(pieces)
            ]
            nodes = nodes[:-n_words]
            symbols = symbols[n_words:]
        starts = np.arange(len(nodes))
        while len(starts):
            nodes, length = (
                _advance_trie(children, nodes, symbols.take(starts)),
                length + 1,
            )
            active = np.flatnonzero(nodes != _DEAD_END)
            starts = starts.take(active)
            nodes = nodes.take(active)
            pieces = piece_at.take(nodes)
            matches, pieces = starts.compress(pieces >= 0), pieces.compress(pieces >= 0)
            bounds = np.searchsorted(
                matches, np.arange(0, len(symbols) + 1, n_words)
            ).tolist()
            for pos, (low, high) in enumerate(pairwise(bounds)):
                if low < high:
                    self._edges.append(
                        (
                            pos,
                            pos + length,
                            matches[low:high] - pos * n_words,
                            pieces[low:high],
                        )
                    )
            symbols = symbols[n_words:]
            n_active = np.searchsorted(starts, len(symbols))
            starts = starts[:n_active]
            nodes = nodes[:n_active]
        self._edges.sort(key=lambda edge: edge[:2])

    def likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the likelihood of each word in each language, marginalized over all segmentations."""
        forward = np.zeros((*self._shape, probabilities.shape[1]))
        forward[0] = 1
        for start, stop, words, pieces in self._edges:
            forward[stop][words] += forward[start][words] * probabilities.take(
                pieces, axis=0
            )
        return forward[-1]

    def add_uses(
        self,
        out: np.ndarray,
        probabilities: np.ndarray,
        languages: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Add the expected count of each piece in each language to ``out``, given each word's language and count."""
        forward = np.zeros(self._shape)
        backward = np.zeros(self._shape)
        weighted_edges = []
        forward[0] = 1
        for start, stop, words, pieces in self._edges:
            cells = pieces * np.intp(probabilities.shape[1]) + languages[words]
            weights = probabilities.take(cells)
            forward[stop][words] += forward[start][words] * weights
            weighted_edges.append((start, stop, words, cells, weights))
        backward[-1] = counts / forward[-1]
        for start, stop, words, cells, weights in reversed(weighted_edges):
            outgoing = weights * backward[stop][words]
            backward[start][words] += outgoing
            np.add.at(out.ravel(), cells, forward[start][words] * outgoing)


class SegmentationScorer:
    """Scores words of any length over all their segmentations, using a piece-by-language probability table.

    Every single byte must be a piece. Words long enough to risk underflow are scored in log space.
    """

    def __init__(self, trie: Trie, log_probabilities: np.ndarray):
        self._trie, self._logs = trie, log_probabilities
        self._plain = np.zeros((len(log_probabilities) + 1, log_probabilities.shape[1]))
        np.exp(log_probabilities, out=self._plain[:-1], dtype=np.float64)
        self._long = int(_MIN_LOG_PRODUCT / log_probabilities.min(initial=-1))

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return log-likelihoods as in :meth:`Lattice.log_likelihoods`, in single precision."""
        scores = np.empty((len(words), self._logs.shape[1]), np.float32)
        for rows, is_short in self._portions(words, scores.shape[1]):
            if is_short:
                scores[rows] = np.log(
                    GridLattice(words.take(rows), self._trie).likelihoods(self._plain)
                )
            else:
                scores[rows] = Lattice(words.take(rows), self._trie).log_likelihoods(
                    self._logs
                )
        return scores

    def expected_counts(
        self, words: pa.Array, languages: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts as in :meth:`Lattice.expected_counts`."""
        piece_counts = np.zeros(self._plain.shape)
        for rows, is_short in self._portions(words, 1):
            batch_words = words.take(rows)
            batch_args = (languages[rows], counts[rows])
            if is_short:
                GridLattice(batch_words, self._trie).add_uses(
                    piece_counts, self._plain, *batch_args
                )
            else:
                piece_counts[:-1] += Lattice(batch_words, self._trie).expected_counts(
                    self._logs, *batch_args
                )
        return piece_counts[:-1]

    def _portions(
        self, words: pa.Array, n_columns: int
    ) -> Iterator[tuple[np.ndarray, bool]]:
        """Yield the row indices of each size-bounded batch, and whether it holds short words of equal length."""
        sizes = unpack_bytes(words)[1]
        buckets = sizes.clip(max=self._long)
        for size in np.flatnonzero(np.bincount(buckets)):
            bucket_rows = np.flatnonzero(buckets == size)
            for batch_slice in slice_by_budget(
                sizes[bucket_rows] + 2, _MAX_LATTICE_CELLS // n_columns
            ):
                yield bucket_rows[batch_slice], size < self._long


def _advance_trie(
    children: np.ndarray, nodes: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    return children.take(
        16 * children.take(16 * nodes + (symbols >> 4)) + (symbols & 15)
    )
