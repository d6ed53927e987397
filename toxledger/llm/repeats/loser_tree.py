"""K-way merge of sorted string runs with a longest-common-prefix (LCP) aware loser tree.

Based on Bingmann, Eberle and Sanders, "Engineering parallel string sorting" (2017).
"""

import sys
from collections.abc import Sequence
from itertools import pairwise


def merge_runs(
    strings: Sequence[bytes], lcp_lengths: Sequence[int], run_offsets: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Return the indices of ``strings`` in sorted order and the LCP array for that order.

    ``run_offsets`` delimits non-empty sorted runs, and ``lcp_lengths`` gives each string's LCP with
    its predecessor in the same run.

    Each node stores the loser of its comparison and that loser's LCP with the winner. Along the
    path of the last output string, all stored LCPs are relative to that string, as is the LCP of
    the incoming string. The longer LCP therefore wins without a string comparison. Bytes are only
    compared on a tie, starting after the known common prefix.
    """
    n_runs = len(run_offsets) - 1
    exhausted = -1
    entry_nodes, next_lcps = [], []
    for run, (start, end) in enumerate(pairwise(run_offsets)):
        entry_nodes += [(n_runs + run) // 2] * (end - start)
        next_lcps += [*lcp_lengths[start + 1 : end], exhausted]

    # Start with sentinels that beat every string. Inserting each run's first string displaces them.
    losers = [0] * n_runs
    loser_lcps = [sys.maxsize - n_runs + node for node in range(n_runs)]

    def replay(winner: int, winner_lcp: int, node: int) -> tuple[int, int]:
        while node:
            node_lcp = loser_lcps[node]
            if node_lcp > winner_lcp:
                losers[node], winner = winner, losers[node]
                loser_lcps[node], winner_lcp = winner_lcp, node_lcp
            elif node_lcp == winner_lcp != exhausted:
                winner_string = strings[winner]
                node_string = strings[losers[node]]
                try:
                    while winner_string[node_lcp] == node_string[node_lcp]:
                        node_lcp += 1
                    should_swap = winner_string[node_lcp] > node_string[node_lcp]
                except IndexError:
                    should_swap = len(winner_string) > len(node_string)
                loser_lcps[node] = node_lcp
                if should_swap:
                    losers[node], winner = winner, losers[node]
            node >>= 1
        return winner, winner_lcp

    for start in run_offsets[:-1]:
        winner, winner_lcp = replay(start, 0, entry_nodes[start])
    order, merged_lcps = [], []
    for _ in strings:
        order.append(winner)
        merged_lcps.append(winner_lcp)
        winner, winner_lcp = replay(winner + 1, next_lcps[winner], entry_nodes[winner])
    return order, merged_lcps
