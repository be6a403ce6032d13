"""A minimal acyclic transducer from words to id sequences (Mihov and Maurel, 2000), stored in flat arrays.

Ids are emitted on the earliest arc that determines them. The rest of a word then often has no output, or the same
output as in other words, which lets words share suffix states as well as prefix states.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, takewhile

import numpy as np
import pyarrow as pa

from motionsift.llm.arrays import RaggedArray

# An arc label is either a byte or the end-of-word marker.
_END_LABEL = 256
_N_LABELS = 257

Entry = tuple[bytes, tuple[int, ...]]


def _longest_common_prefix(outputs: Sequence[tuple[int, ...]]) -> tuple[int, ...]:
    low, high = min(outputs), max(outputs)
    return (
        low
        if low is high
        else tuple(
            a for a, _ in takewhile(lambda pair: pair[0] == pair[1], zip(low, high))
        )
    )


@dataclass(frozen=True)
class Transducer:
    """``arcs`` holds ``state * 257 + label`` in ascending order. The last state is the initial state."""

    arcs: np.ndarray
    targets: np.ndarray
    outputs: RaggedArray

    @classmethod
    def compile(cls, entries: Iterable[Entry]) -> Transducer:
        """Build a transducer from distinct short words. States are created bottom-up and deduplicated."""
        states: dict[tuple, int] = {(): 0}

        def build_state(group: list[Entry], depth: int) -> tuple[int, tuple[int, ...]]:
            """Return the state reached after the group's shared ``depth`` bytes, and its common output prefix."""
            arcs = [
                (
                    (byte[0], *build_state(list(subgroup), depth + 1))
                    if byte
                    else (_END_LABEL, 0, next(subgroup)[1])
                )
                for byte, subgroup in groupby(
                    group, key=lambda entry: entry[0][depth : depth + 1]
                )
            ]
            common_prefix = (
                _longest_common_prefix([ids for _, _, ids in arcs]) if depth else ()
            )
            state = tuple(
                sorted(
                    (label, target, ids[len(common_prefix) :])
                    for label, target, ids in arcs
                )
            )
            return states.setdefault(state, len(states)), common_prefix

        build_state(sorted(entries), 0)
        outputs = [ids for state in states for _, _, ids in state]
        return cls(
            np.array(
                [
                    idx * _N_LABELS + label
                    for idx, state in enumerate(states)
                    for label, _, _ in state
                ],
                np.int64,
            ),
            np.array([target for state in states for _, target, _ in state], np.int32),
            RaggedArray.of_sizes(
                np.fromiter(chain.from_iterable(outputs), np.int32),
                [len(ids) for ids in outputs],
            ),
        )

    @property
    def n_states(self) -> int:
        return int(self.arcs[-1]) // _N_LABELS + 1 if len(self.arcs) else 1

    def to_bytes(self) -> bytes:
        """Serialize to an uncompressed, single-row Arrow IPC file."""
        arrays = {
            "arcs": self.arcs,
            "targets": self.targets,
            "ids": self.outputs.values,
            "cuts": self.outputs.offsets,
        }
        batch = pa.record_batch({name: [values] for name, values in arrays.items()})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def memory_map(cls, path: str) -> Transducer:
        """Memory-map a file serialized with ``to_bytes``, so all workers on a machine share one copy."""
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        arcs, targets, ids, offsets = (
            column.values.to_numpy() for column in batch.columns
        )
        return cls(arcs, targets, RaggedArray(ids, offsets))

    def translate(self, words: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Look up all words in one vectorized traversal. Returns a mask of the known words, and their ids."""
        is_known = np.zeros(len(words), bool)
        sizes = words.sizes
        active = np.arange(len(words) if len(self.arcs) else 0)
        state = np.full(len(active), self.n_states - 1)
        depth = 0
        word_indices = [active[:0]]
        output_arcs = [active[:0]]
        while len(active):
            at_end = sizes[active] == depth
            arc_keys = state * np.int64(_N_LABELS) + _END_LABEL * at_end
            arc_keys[~at_end] += words.values[words.offsets[active[~at_end]] + depth]
            arc = np.minimum(np.searchsorted(self.arcs, arc_keys), len(self.arcs) - 1)
            found = self.arcs[arc] == arc_keys
            has_output = found & (
                self.outputs.offsets[arc + 1] > self.outputs.offsets[arc]
            )
            word_indices.append(active[has_output])
            output_arcs.append(arc[has_output])
            is_known[active[found & at_end]] = True
            active = active[found & ~at_end]
            state = self.targets[arc[found & ~at_end]]
            depth = depth + 1
        paths = RaggedArray.of_owners(
            np.concatenate(output_arcs), np.concatenate(word_indices), len(words)
        )
        return is_known, self.outputs.joined(paths.take(np.flatnonzero(is_known)))
