"""Brute-force reference implementations of corpus operators, written directly from their definitions."""

from collections import Counter, defaultdict
from collections.abc import Sequence


def runs(words: Sequence, min_words: int) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of every run by checking each period at each position."""
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i + period - start >= max(min_words, 2 * period):
                    periods.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words: Sequence[str], repeat_runs: list[tuple[int, int, int]]) -> str:
    dropped_indices = {
        i
        for start, length, period in repeat_runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def spelling_variants(
    word_counts: Counter, min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    """Return (word, preferred form, root, count, neighbour count, form count) by enumerating single-character edits."""
    counts = {
        word: n
        for word, n in word_counts.items()
        if word and len(word) >= min_length and n >= min_count
    }
    neighbours = defaultdict(set)
    substitution_groups = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            substitution_groups[word[:i], word[i + 1 :]].add(word)
            if (deletion := word[:i] + word[i + 1 :]) in counts:
                neighbours[word].add(deletion)
                neighbours[deletion].add(word)
    for group in substitution_groups.values():
        for word in group:
            neighbours[word] |= group - {word}
    candidates = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbours[word]
    }
    preferred_forms = {
        word: form
        for word, form in candidates.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    ]
