"""Exact edit distance for texts that are expected to be similar (Ukkonen, 1985; Landau and Vishkin, 1989)."""


def _common_prefix_length(left: str, right: str, pos: int, offset: int) -> int:
    """Return the common prefix length of `left[pos:]` and `right[pos + offset:]`, using galloping search."""
    start = pos
    end = min(len(left), len(right) - offset)
    stride = 1
    while stride := min(stride, end - pos):
        if right.startswith(left[pos : pos + stride], pos + offset):
            pos, stride = pos + stride, 2 * stride
        else:
            stride //= 2
    return pos - start


def edit_distance(left: str, right: str, max_edits: int) -> int | None:
    """Return the Levenshtein distance between two full texts, or None if it exceeds `max_edits`.

    For each edit count, only the furthest position in `left` is stored per diagonal (offset between the texts). Memory
    use therefore depends only on `max_edits`, and matching substrings are skipped by direct comparison.
    """
    end_diag = len(right) - len(left)
    furthest = {0: -1}
    for edits in range(max_edits + 1):
        budget, next_furthest = max_edits - edits, {}
        min_diag = max(-edits, -len(left), end_diag - budget)
        max_diag = min(edits, len(right), end_diag + budget)
        for diag in range(min_diag, max_diag + 1):
            transitions = ((diag, 1), (diag - 1, 0), (diag + 1, 1))
            pos = max(
                furthest[prev_diag] + step
                for prev_diag, step in transitions
                if prev_diag in furthest
            )
            pos = min(pos, len(left), len(right) - diag)
            next_furthest[diag] = pos + _common_prefix_length(left, right, pos, diag)
        if next_furthest.get(end_diag) == len(left):
            return edits
        furthest = next_furthest
    return None
