"""Edit distance of word sequences by Myers's bit-parallel method."""

from __future__ import annotations

from collections.abc import Sequence


def word_masks(pattern: Sequence[int]) -> dict[int, int]:
    """For each different word, the bits of the places where it stands in the pattern."""
    masks: dict[int, int] = {}
    for n, word in enumerate(pattern):
        masks[word] = masks.get(word, 0) | 1 << n
    return masks


def best_match(masks: dict[int, int], length: int, text: Sequence[int]) -> tuple[int, int]:
    """The least edit distance of a pattern to any part of `text`, and where that part ends.

    `length` is the pattern's word count, at least 1. One column of the distance table is held as
    two integers of vertical steps up and down, and advances by a few operations for each word of
    the text. Of equally near parts the first is taken; the empty part counts.
    """
    full, top = (1 << length) - 1, 1 << length - 1
    up, down, distance = full, 0, length
    best = (length, 0)
    for n, word in enumerate(text, 1):
        equal = masks.get(word, 0)
        zero = (((equal & up) + up) ^ up) | equal | down
        right, left = down | ~(zero | up) & full, up & zero
        distance += bool(right & top) - bool(left & top)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(zero | right) & full, right & zero
        if distance < best[0]:
            best = (distance, n)
    return best


def edit_distance(a: Sequence[int], b: Sequence[int]) -> int:
    """The least number of words to insert, delete or replace that turns `a` into `b`."""
    if not a or not b:
        return len(a) + len(b)
    masks, full, top = word_masks(a), (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = full, 0, len(a)
    for word in b:
        equal = masks.get(word, 0)
        zero = (((equal & up) + up) ^ up) | equal | down
        right, left = down | ~(zero | up) & full, up & zero
        distance += bool(right & top) - bool(left & top)
        right, left = right << 1 & full | 1, left << 1 & full
        up, down = left | ~(zero | right) & full, right & zero
    return distance
