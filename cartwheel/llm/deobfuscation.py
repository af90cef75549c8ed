"""Text deobfuscation using a noisy-channel model.

Handles three filter evasion techniques: leetspeak (``1d10t``), letter spacing (``i d i o t``) and
repetition (``idiooot``). Each candidate span is expanded into a lattice of possible characters,
with a cost for each edit. Viterbi decoding finds the most likely text given those costs and a
character language model trained on the corpus. The unchanged span is always a candidate.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import arrays
from cartwheel.llm.batches import Columns, map_batches

# Maps each leetspeak symbol to the letters it can represent.
LEET = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}

ORDER = 4

# Model alphabet: word boundary, a to z, one class for digits and one for non-ASCII characters.
_GAP, _DIGIT, _OTHER = 0, 27, 28
_LETTERS = 29
_CONTEXTS = _LETTERS ** (ORDER - 1)
_ASCII_CLASSES = bytes(
    ord(c.lower()) - ord("a") + 1 if c.isalpha() else _DIGIT if c.isdigit() else _GAP
    for c in map(chr, range(128))
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Channel costs in nats for substituting a letter, deleting a repeat and keeping a literal symbol.
_SWAP_COST = 2.0
_REPEAT_COST = 1.0
_SIGN_COST = 6.0
# The spacing cost applies once per span. A word boundary at the span's most common separator is
# penalized, but less so next to the first or last letter, which may be a single-letter word.
_SPACING_COST = 1.0
_HIDDEN_END_COST = 14.0
_LONE_LETTER_COST = 3.0
# Double letters also occur in normal words, so collapsing a pair requires more evidence.
_DOUBLE_COST = 8.0

_SIGNS = re.escape("".join(LEET).replace("!", ""))
_SPACERS = " .-_*"
_INSIDE = r"(?:[^\W_]|[@$])"
_UNIT = f"[a-z{_SIGNS}!]"
_START = f"(?<!{_INSIDE}|!)"
_END = f"(?!{_INSIDE})"
# Any _UNIT can end a spaced run. A match that could fail at its end would take quadratic time.
_SUSPECT = re.compile(
    rf"""{_START}(?:
        (?P<spaced> {_UNIT}(?:[{re.escape(_SPACERS)}]+{_UNIT}){{2,}}{_END} )
        | (?:{_INSIDE}|!)*?
          (?: [a-z][{_SIGNS}] | [{_SIGNS}!][a-z] | (?P<letter>[a-z])(?P=letter) )
          (?:!?{_INSIDE})*
    )""",
    re.IGNORECASE | re.VERBOSE,
)
_REPEATS = re.compile(r"(.)\1{2,}", re.IGNORECASE)
_GAPS = re.compile(f"[{re.escape(_SPACERS)}]+")
# Check whether a spaced run can start at a word's last character or end at its first.
_OPENS = re.compile(rf"{_START}{_UNIT}\Z", re.IGNORECASE)
_CLOSES = re.compile(f"{_UNIT}{_END}", re.IGNORECASE)
_BETWEEN_WORDS = bytes(
    byte for byte in range(128) if not re.match(f"{_INSIDE}|!", chr(byte))
)
_REMEMBERED_BYTES = 2**22


def fit_language_model(documents: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model on all words and return negative log probabilities in nats.

    The alphabet is fixed, so the driver collects at most ``_LETTERS**ORDER`` counts.
    Witten-Bell smoothing backs off to shorter contexts and finally to a uniform distribution.
    """
    partial_counts = map_batches(
        documents.select("text"), "text", _count_grams, "gram int, count long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_LETTERS**ORDER)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()

    probs = np.full(_LETTERS, 1 / _LETTERS)
    for order in range(1, ORDER + 1):
        ngram_counts = counts.reshape(-1, *[_LETTERS] * order).sum(axis=0)
        n_types = np.maximum(np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1)
        probs = (ngram_counts + n_types * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_types
        )
    return -np.log(probs).astype(np.float32).ravel()


def _count_grams(_: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    separators = bytes(byte for byte in range(128) if _ASCII_CLASSES[byte] == _GAP)
    words = arrays.split_words(batch["text"], separators, lower=True)
    padding = b" " * (ORDER - 1)
    padded_words = b"".join([padding, padding.join(words.vocabulary.to_pylist()), b" "])
    classes = padded_words.translate(
        _ASCII_CLASSES + bytes([_OTHER]) * 128, _CONTINUATION_BYTES
    )
    char_ids = np.frombuffer(classes, np.uint8).astype(np.int64)
    num_ngrams = len(char_ids) - ORDER + 1
    ngrams = sum(
        char_ids[i : i + num_ngrams] * _LETTERS ** (ORDER - 1 - i) for i in range(ORDER)
    )

    # A word has one n-gram ending at each of its characters and one at its trailing boundary.
    is_char = char_ids[ORDER - 1 :] != _GAP
    prev_is_char = char_ids[ORDER - 2 : -1] != _GAP
    in_word = is_char | prev_is_char
    word_ids = np.cumsum(is_char & ~prev_is_char)[in_word] - 1
    counts = np.bincount(ngrams[in_word], np.bincount(words.codes)[word_ids])
    observed = np.flatnonzero(counts)
    yield {"gram": observed, "count": counts[observed].astype(np.int64)}


class Restorer:
    """Decodes potentially obfuscated spans, keeping results in a size-limited cache."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs
        self._known: dict[bytes, tuple[bytes | None, bool, bool]] = {}
        self._known_bytes = 0

    def __reduce__(self) -> tuple:
        return Restorer, (self.costs,)

    @cached_property
    def _costs(self) -> memoryview:
        return memoryview(self.costs)

    def restore(self, text: str) -> str:
        return _SUSPECT.sub(self._reading, text)

    def restore_all(self, texts: pa.Array) -> pa.Array:
        """Apply ``restore`` to a batch, decoding each distinct word once. Nulls become empty."""
        data, offsets = arrays.flatten_texts(texts)
        words = arrays.split_words(texts, _BETWEEN_WORDS)
        vocabulary = words.vocabulary.to_pylist()
        word_info = [
            self._known.get(word) or self._describe(word) for word in vocabulary
        ]
        flags = [
            (decoded is not None, can_start, can_end)
            for decoded, can_start, can_end in word_info
        ]
        is_changed, can_start, can_end = (
            np.array(flags, bool).reshape(-1, 3).T[:, words.codes]
        )

        joins_next = np.append(can_start[:-1] & can_end[1:], False)
        joins_next[words.bounds[1:] - 1] = False
        first_idx, last_idx = arrays.true_runs(joins_next, np.zeros(1, np.int64))
        first_idx, last_idx = (
            first_idx[last_idx - first_idx > 1],
            last_idx[last_idx - first_idx > 1],
        )
        standalone_idx = np.flatnonzero(
            is_changed & ~arrays.interval_mask(len(is_changed), first_idx, last_idx + 1)
        )
        first_idx, last_idx = (
            np.sort(np.append(idx, standalone_idx)) for idx in (first_idx, last_idx)
        )

        word_lengths = np.diff(arrays.flatten_texts(words.vocabulary)[1])
        starts = words.starts[first_idx]
        ends = words.starts[last_idx] + word_lengths[words.codes[last_idx]]
        spans = (
            data[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        replacements = [
            (self._known.get(span) or self._describe(span))[0] or span for span in spans
        ]
        return arrays.replace_intervals(data, offsets, starts, ends, replacements).view(
            pa.large_string()
        )

    def _describe(self, span: bytes) -> tuple[bytes | None, bool, bool]:
        """Cache and return a span's replacement, if any, and its spaced-run start and end flags."""
        if self._known_bytes > _REMEMBERED_BYTES:
            self._known, self._known_bytes = {}, 0
        text = span.decode(errors="replace")
        replacement = (
            None if (restored := self.restore(text)) == text else restored.encode()
        )
        self._known[span] = (
            replacement,
            bool(_OPENS.search(text)),
            bool(_CLOSES.match(text)),
        )
        self._known_bytes += len(span)
        return self._known[span]

    def _reading(self, match: re.Match) -> str:
        span = match[0]
        if not any(map(str.isalpha, span)):
            return span
        candidates = [self.viterbi(build_lattice(span, spaced=False))]
        if match["spaced"]:
            cost, joined = self.viterbi(build_lattice(span, spaced=True))
            candidates.append((cost + _SPACING_COST, joined))
        return min(candidates)[1]

    def viterbi(self, lattice: Iterator[list[tuple[str, float]]]) -> tuple[float, str]:
        """Return the cost and text of the best path. A state encodes the last three characters."""
        best = {_GAP: (0.0, None)}
        for choices in lattice:
            next_best = {}
            for state, (cost, path) in best.items():
                for output, edit_cost in choices:
                    next_state, lm_cost = self._step(state, output)
                    total = cost + edit_cost + lm_cost
                    if next_state not in next_best or total < next_best[next_state][0]:
                        next_best[next_state] = total, (output, path)
            best = next_best

        totals = {
            state: cost + self._step(state, " ")[1] for state, (cost, _) in best.items()
        }
        final_state = min(totals, key=totals.get)
        path, output = best[final_state][1], []
        while path:
            char, path = path
            output.append(char)
        return totals[final_state], "".join(reversed(output))

    def _step(self, state: int, char: str) -> tuple[int, float]:
        if not char:
            return state, 0.0
        char_id = _ASCII_CLASSES[ord(char)] if char.isascii() else _OTHER
        ngram = state * _LETTERS + char_id
        if char_id == _GAP:
            return _GAP, self._costs[ngram] if state != _GAP else 0.0
        return ngram % _CONTEXTS, self._costs[ngram]


def build_lattice(span: str, spaced: bool) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate (output, edit cost) pairs for each character in a span."""
    repeats = {
        i for run in _REPEATS.finditer(span) for i in range(run.start() + 1, run.end())
    }
    gaps = {gap.start(): gap[0] for gap in _GAPS.finditer(span)} if spaced else {}
    gap_counts = Counter(gaps.values())
    most_common_gap = max(
        gap_counts, key=lambda gap: (gap_counts[gap], -len(gap)), default=""
    )
    suffix_start = len(span.rstrip(f"!{_SPACERS}"))
    prev_char = ""
    for pos, char in enumerate(span):
        if pos in gaps:
            is_outer = pos == 1 or pos + len(gaps[pos]) >= suffix_start - 1
            boundary_cost = _LONE_LETTER_COST if is_outer else _HIDDEN_END_COST
            yield [
                (" ", boundary_cost if gaps[pos] == most_common_gap else 0.0),
                ("", 0.0),
            ]
        elif pos >= suffix_start:
            yield [(char, 0.0)]
        elif not spaced or char not in _SPACERS:
            is_symbol = char in LEET and not char.isdigit()
            choices = [(char, _SIGN_COST if is_symbol and pos not in repeats else 0.0)]
            choices += [(letter, _SWAP_COST) for letter in LEET.get(char, "")]
            if pos in repeats:
                choices.append(("", _REPEAT_COST))
            elif char.lower() == prev_char:
                choices.append(("", _DOUBLE_COST))
            prev_char = char.lower()
            yield choices
