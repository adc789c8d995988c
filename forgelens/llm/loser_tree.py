"""Front coding and k-way merging of sorted runs (Ng and Kakehi 2008, Bingmann et al. 2017).

Keys are fixed-width rows of bytes. A key's LCP is the length of its longest common prefix with the
previous key, or 0 for the first key of a run.
"""

import numpy as np


def compute_lcps(keys: np.ndarray) -> np.ndarray:
    """Return the LCP of each key."""
    differs = np.ones((len(keys), keys.shape[1] + 1), bool)
    differs[1:, :-1] = keys[1:] != keys[:-1]
    return differs.argmax(axis=1)


def front_encode(keys: np.ndarray, lcps: np.ndarray) -> np.ndarray:
    """Return the concatenated suffixes that remain after removing each key's common prefix."""
    return keys[np.arange(keys.shape[1]) >= lcps[:, None]]


def front_decode(suffixes: bytes, lcps: list[int], width: int) -> list[bytes]:
    keys, key, position = [], b"", 0
    for lcp in lcps:
        end = position + width - lcp
        key = key[:lcp] + suffixes[position:end]
        position = end
        keys.append(key)
    return keys


def merge_runs(
    keys: list[bytes], lcps: list[int], lengths: list[int]
) -> tuple[list[int], list[int]]:
    """Merge concatenated sorted runs, returning the key indices in sorted order and their new LCPs.

    Each node of the loser tree stores the loser of its match and that key's LCP with the winner.
    When the overall winner is emitted, its successor replays the same path, where every stored LCP
    is relative to the emitted key. Of two such keys, the one with the longer LCP is smaller. Bytes
    are compared only when the LCPs are equal, and only after the known common prefix.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    losers = [None] * num_leaves
    loser_lcps = [0] * num_leaves
    # An exhausted run uses a sentinel LCP of -1, so it loses to any key.
    exhausted_lcp = -1

    def replay_matches(node: int, index: int, lcp: int) -> tuple[int, int] | None:
        while node := node >> 1:
            other_index = losers[node]
            other_lcp = loser_lcps[node]
            if other_index is None:
                # During initialization, the first key to reach a node is stored there.
                losers[node], loser_lcps[node] = index, lcp
                return None
            if other_lcp > lcp:
                losers[node], loser_lcps[node], index, lcp = (
                    index,
                    lcp,
                    other_index,
                    other_lcp,
                )
            elif other_lcp == lcp != exhausted_lcp:
                suffix = keys[index][lcp:]
                other_suffix = keys[other_index][lcp:]
                xor_bit_length = (
                    int.from_bytes(suffix) ^ int.from_bytes(other_suffix)
                ).bit_length()
                loser_lcps[node] = lcp + len(suffix) - (xor_bit_length + 7) // 8
                if other_suffix < suffix:
                    losers[node], index = index, other_index
        return index, lcp

    leaf_by_index = []
    for run, length in enumerate([*lengths, *[0] * (num_leaves - len(lengths))]):
        winner = replay_matches(
            num_leaves + run, len(leaf_by_index), 0 if length else exhausted_lcp
        )
        leaf_by_index += [num_leaves + run] * length
    leaf_by_index.append(None)

    order, merged_lcps = [], []
    for _ in keys:
        index, lcp = winner
        order.append(index)
        merged_lcps.append(lcp)
        leaf = leaf_by_index[index]
        winner = replay_matches(
            leaf,
            index + 1,
            lcps[index + 1] if leaf_by_index[index + 1] == leaf else exhausted_lcp,
        )
    return order, merged_lcps
