"""Brute-force reference implementations of the library's distributed algorithms."""

import itertools
from fractions import Fraction


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def within(a, b, max_edits):
    """Return whether the edit distance is at most ``max_edits``, checking cheap bounds first."""
    if abs(len(a) - len(b)) > max_edits or len(set(a) ^ set(b)) > 2 * max_edits:
        return False
    return edit_distance(a, b) <= max_edits


def components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in component_by_node.values()}


def sigma_clip(values):
    """Apply iterative 3-sigma clipping using exact rational arithmetic.

    Return the total count, inlier count, number of passes, and the inliers' mean, min and max.
    """
    inliers = [Fraction(repr(float(value))) for value in values]
    for passes in itertools.count():
        mean = sum(inliers) / len(inliers)
        sq_devs = [(value - mean) ** 2 for value in inliers]
        threshold = 9 * sum(sq_devs) / max(1, len(inliers) - 1)
        remaining = [
            value
            for value, sq_dev in zip(inliers, sq_devs, strict=True)
            if sq_dev <= threshold
        ]
        if remaining == inliers:
            return (
                len(values),
                len(inliers),
                passes,
                float(mean),
                float(min(inliers)),
                float(max(inliers)),
            )
        inliers = remaining
