"""Brute-force reference implementations of the operators, for corpora that fit in memory."""

import re
from collections import Counter

from tests.llm.corpora import rank

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return _WORD.findall(text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def terms(text: str | None) -> list[str]:
    return _TERM.findall(ascii_lower(text))


def sliding_windows(items, length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def shingles(tokens: list[str], length: int) -> set[tuple]:
    return set(sliding_windows(tokens, min(length, len(tokens)))) if tokens else set()


def covered_positions(starts, length: int) -> set[int]:
    return {start + offset for start in starts for offset in range(length)}


def compute_quality_counts(text: str | None) -> tuple[int, ...]:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = sliding_windows(doc_words, 8)
    counts = Counter(ngrams)
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(
            covered_positions(
                (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1), 8
            )
        ),
    )


def components(
    rows: list, threshold_pct: int = 75, shingle_size: int = 5
) -> list[tuple]:
    shingle_sets = [
        shingles(words(ascii_lower(text)), shingle_size) for _, text in rows
    ]
    neighbors = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j
            and left
            and 100 * (overlap := len(left & right))
            >= threshold_pct * (len(left) + len(right) - overlap)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    result = []
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = {i}, {i}
        while frontier := {j for k in frontier for j in neighbors[k]} - visited:
            visited |= frontier
        component_id = min((rows[j][0] for j in visited), key=rank)
        result.append((doc_id, len(shingle_sets[i]), component_id, len(neighbors[i])))
    return result


def remove_duplicate_passages(rows: list, length: int = 50) -> list[tuple]:
    min_rank: dict[tuple, float] = {}
    for doc_id, text in rows:
        for window in sliding_windows(words(text), length):
            min_rank[window] = min(min_rank.get(window, rank(None)), rank(doc_id))
    result = []
    for doc_id, text in rows:
        doc_words = words(text)
        starts = (
            i
            for i, window in enumerate(sliding_windows(doc_words, length))
            if min_rank[window] < rank(doc_id)
        )
        removed_positions = covered_positions(starts, length)
        remaining_words = [
            word for i, word in enumerate(doc_words) if i not in removed_positions
        ]
        result.append((doc_id, len(doc_words), len(removed_positions), remaining_words))
    return result


def remove_duplicate_substrings(rows: list, length: int = 400) -> list[tuple]:
    encoded = [(text or "").encode() for _, text in rows]
    counts = Counter(
        raw[i : i + length] for raw in encoded for i in range(len(raw) - length + 1)
    )
    result = []
    for (doc_id, _), raw in zip(rows, encoded):
        duplicate_mask = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if counts[raw[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_duplicate in zip(raw, duplicate_mask) if not is_duplicate
        )
        result.append(
            (
                doc_id,
                len(raw),
                sum(duplicate_mask),
                len(re.findall(b"\1+", duplicate_mask)),
                remaining,
            )
        )
    return result


def copied_spans(rows: list, length: int) -> list[list[tuple]]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_rank: dict[bytes, float] = {}
    for doc_id, raw in sorted(encoded, key=lambda row: rank(row[0])):
        for i in range(len(raw) - length + 1):
            min_rank.setdefault(raw[i : i + length], rank(doc_id))
    result = []
    for doc_id, raw in encoded:
        copied_mask = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if min_rank[raw[i : i + length]] < rank(doc_id):
                copied_mask[i : i + length] = b"\1" * length
        spans = (run.span() for run in re.finditer(b"\1+", copied_mask))
        result.append(
            [(start, end, len(raw[start:end].split())) for start, end in spans]
        )
    return result


def remove_duplicate_line_runs(
    rows: list, length: int = 3, min_words: int = 5, min_copies: int = 10
) -> list[tuple]:
    def get_nonblank_lines(text: str | None) -> list[tuple]:
        lines = [
            (line.strip(" \t\v\f\r"), i)
            for i, line in enumerate((text or "").split("\n"))
        ]
        return [line for line in lines if line[0]]

    line_counts = Counter(
        (line,) for _, text in set(rows) for line, _ in get_nonblank_lines(text)
    )

    def is_dedup_candidate(run: tuple) -> bool:
        is_long = len(run) == length or len(words(" ".join(run))) >= min_words
        return is_long or line_counts[run] >= min_copies

    def get_candidate_runs(text: str | None) -> list[tuple]:
        lines = get_nonblank_lines(text)
        runs = [
            tuple(zip(*run))
            for size in range(length)
            for run in sliding_windows(lines, size + 1)
        ]
        full_document = (None, *(line for line, _ in lines)), [
            number for _, number in lines
        ]
        return [*(run for run in runs if is_dedup_candidate(run[0])), full_document]

    min_rank: dict[tuple, float] = {}
    for doc_id, text in rows:
        for run, _ in get_candidate_runs(text):
            min_rank[run] = min(min_rank.get(run, rank(None)), rank(doc_id))
    result = []
    for doc_id, text in rows:
        removed_lines, seen_runs = set(), set()
        for run, line_numbers in get_candidate_runs(text):
            if min_rank[run] < rank(doc_id) or run in seen_runs:
                removed_lines.update(line_numbers)
            seen_runs.add(run)
        remaining = text and "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in removed_lines
        )
        result.append((doc_id, remaining, sorted(removed_lines)))
    return result


def contamination(
    rows: list, benchmark_items: list, length: int = 13, slop: int = 0
) -> list[tuple]:
    phrases_by_first_term: dict[str, list] = {}
    for item_id, text in benchmark_items:
        for phrase in shingles(terms(text), length):
            phrases_by_first_term.setdefault(phrase[0], []).append((item_id, phrase))
    result = []
    for doc_id, text in rows:
        doc_terms = terms(text)
        covered = set()
        matched_ids = set()
        for start, word in enumerate(doc_terms):
            for item_id, phrase in phrases_by_first_term.get(word, []):
                lookahead = enumerate(
                    doc_terms[start : start + len(phrase) + slop], start
                )
                positions = [
                    next((i for i, token in lookahead if token == term), None)
                    for term in phrase
                ]
                if None not in positions:
                    covered.update(range(start, positions[-1] + 1))
                    matched_ids.add(item_id)
        is_contaminated = bool(covered) and 20 * len(covered) >= len(doc_terms)
        result.append(
            (
                doc_id,
                len(doc_terms),
                len(covered),
                sorted(matched_ids - {None}),
                is_contaminated,
            )
        )
    return result
