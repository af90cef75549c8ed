"""Detect credentials in text with a keyword prefilter, regex matching and checksum validation.

A single Aho-Corasick automaton scans each batch once for the keywords of all rules. A rule's regex
is tried only where one of its keywords starts, and a match is reported only if its embedded
checksum is valid. The cost of scanning clean text is therefore independent of the number of rules,
and no shuffle is needed.

The automaton runs on normalized text, which is lowercased and has every hex digit mapped to ``0``.
This gives even a plain run of digits a keyword, and can only add candidate hits.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwheel.llm import arrays, checksums
from cartwheel.llm.batches import Columns, batch_to_columns, extend_schema, map_batches

_FOLD = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"123456789abcdef", b"0" * 15))
)
_STRETCH_BYTES = 2**16
_OFFSET_FIELDS = ("start", "end", "value_start", "value_end")
_SECRETS_SCHEMA = (
    f"secrets array<struct<kind: string, {': long, '.join(_OFFSET_FIELDS)}: long>>"
)


@dataclass(frozen=True)
class Rule:
    """Rule for one kind of secret. The value is the regex group ``value``, or else the full match.

    Every valid match must start with one of the ``keywords``, in which ``0`` stands for any hex
    digit. A match is valid if its value has at least ``shortest`` bytes and passes any ``check``.

    With ``overlaps``, a match consumes no text and every start offset is tried. This suits short
    values written in groups, where only the check can tell the first group from a preceding number.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    shortest: int = 1
    check: Callable[[bytes], bool] | None = None
    overlaps: bool = False

    def accepts(self, value: bytes) -> bool:
        return len(value) >= self.shortest and (not self.check or self.check(value))


GENERIC_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        shortest=8,
    ),
    Rule("access", ("AKIA",), r"AKIA[A-Z0-9]+", shortest=16),
    Rule("hex", ("0" * 32,), r"[0-9a-f]+", shortest=32),
)

# Countries whose IBANs end in a full four-character group, keyed by the number of groups after the
# first. Without that count, a short uppercase word after the IBAN would match as its last group.
_FULL_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    7: "LC",
}
_GROUP = "(?: ?[A-Z0-9]{4})"
_ACCOUNT_FORMS = (
    *(
        rf"(?:{countries})\d\d{_GROUP}{{{count}}}"
        for count, countries in _FULL_GROUPS.items()
    ),
    r"[A-Z]{2}\d\d" + _GROUP + "{2,7}(?: ?[A-Z0-9]{1,3})?",
)

# Issuer-specific rules based on published formats.
ISSUER_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}\b",
        check=checksums.has_crc32,
    ),
    Rule("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}\b", check=checksums.has_crc32),
    Rule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        r"[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}\b",
        check=checksums.has_double_sha256,
    ),
    Rule(
        "age",
        ("AGE-SECRET-KEY-1",),
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}\b",
        check=checksums.has_bech32,
    ),
    Rule(
        "card",
        (
            "0" * 15,
            "0000 0000 0000 0000",
            "0000-0000-0000-0000",
            "0000 000000 00000",
            "0000-000000-00000",
        ),
        r"\b(?<!\d[.,-])(?:3[47]\d\d([ -]?)\d{6}\1\d{5}|[2-6]\d{3}([ -]?)\d{4}\2\d{4}\2\d{4})\b",
        check=checksums.has_luhn_digit,
        overlaps=True,
    ),
    Rule(
        "iban",
        ("IBAN",),
        r"(?i:IBAN):? {0,3}(?P<value>" + "|".join(_ACCOUNT_FORMS) + r")\b",
        check=checksums.has_mod97,
    ),
    Rule(
        "jwt",
        ("eyJ",),
        r"(?<![\w-])eyJ[\w-]+\.eyJ[\w-]+\.[\w-]{16,}",
        check=checksums.names_an_algorithm,
    ),
    Rule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ((?:[A-Z]{2,12} )?PRIVATE KEY(?: BLOCK)?)-----"
        # Allow a few hyphens for header lines, and escaped newlines for keys embedded in JSON.
        r"(?:[^-]{1,80}-){0,8}[A-Za-z0-9+/=\s\\:,.()]{32,}-----END \1-----",
    ),
    Rule(
        "url_password",
        ("://",),
        r"://[\w.%+-]{0,256}:(?P<value>[\w.%+!$&*=~-]{3,256})@\w",
    ),
)
RULES = GENERIC_RULES + ISSUER_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    mask: str | None = None,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``secrets``: each match's ``kind``, ``start`` and ``end``, sorted by start, then rule.

    Offsets are zero-based code point positions with exclusive ends. A rule's matches are leftmost
    and non-overlapping, and a match that fails validation still consumes its text. Matches from
    different rules may overlap, as may those of a rule with ``overlaps`` set. ``value_start`` and
    ``value_end`` exclude labels such as ``token=``. If ``mask`` is given, ``masked_text`` holds the
    text with each merged span of values replaced by the mask.

    Each row is scanned in full, independently and in linear time, so ids, duplicates and empty
    input need no special handling. Null and empty texts yield no secrets and an empty
    ``masked_text``. Other columns pass through unless an output column has the same name. ``text``
    is dropped if ``keep_text`` is false.
    """
    scanner = Scanner(rules)
    passthrough = documents if keep_text else documents.drop("text")
    schema = extend_schema(
        passthrough.schema,
        _SECRETS_SCHEMA if mask is None else f"{_SECRETS_SCHEMA}, masked_text string",
    )

    def scan_batch(_: int, batch: pa.RecordBatch) -> Iterator[Columns]:
        data, bounds = arrays.flatten_texts(batch["text"])
        matches = np.array(sorted(scanner.matches(data.tobytes(), bounds)), np.int64)
        starts, rule_ids, ends, *value_bounds = matches.reshape(-1, 5).T
        kinds = pa.array([rule.kind for rule in rules]).take(rule_ids)
        results = {
            "secrets": _spans(
                data, bounds, kinds, np.stack([starts, ends, *value_bounds])
            )
        }
        if mask is not None:
            results["masked_text"] = _mask_intervals(
                data, bounds, *value_bounds, mask.encode()
            )
        yield {**batch_to_columns(batch), **results}

    return map_batches(documents, "text", scan_batch, schema)


class Scanner:
    """Keyword automaton and compiled regexes for a set of rules."""

    def __init__(self, rules: Sequence[Rule]):
        if not rules or not all(rule.keywords and all(rule.keywords) for rule in rules):
            raise ValueError("a scan needs rules, and each rule needs keywords")
        self._rules = rules
        self._patterns = [re.compile(rule.pattern.encode()) for rule in rules]
        rule_ids_by_keyword = defaultdict(set)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[_fold_bytes(keyword.encode())].add(rule_id)
        self._automaton = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), sorted(rule_ids)))
        self._automaton.make_automaton()
        self._longest_keyword = max(map(len, rule_ids_by_keyword))

    def matches(self, data: bytes, bounds: np.ndarray) -> Iterator[tuple[int, ...]]:
        """Yield (start, rule index, end, value start, value end) per secret in concatenated texts.

        A long run of digits has a keyword hit at every byte, so hits are collected one chunk at a
        time. Regexes still see the full text, and a match may span any number of chunks.
        """
        cursors = [0] * len(self._rules)
        view = memoryview(data)
        for start in range(0, len(data), _STRETCH_BYTES):
            for rule_id, hits in self._hits(data, start, start + _STRETCH_BYTES):
                rule = self._rules[rule_id]
                pattern = self._patterns[rule_id]
                group = pattern.groupindex.get("value", 0)
                hits = hits[hits >= cursors[rule_id]]
                for hit, base, end in _with_text_bounds(hits, bounds):
                    match = hit >= cursors[rule_id] and pattern.match(
                        view[base:end], hit - base
                    )
                    if match and not rule.overlaps:
                        cursors[rule_id] = base + match.end()
                    if match and rule.accepts(match[group] or b""):
                        offsets = match.end(), *match.span(group)
                        yield hit, rule_id, *(base + offset for offset in offsets)

    def _hits(
        self, data: bytes, start: int, end: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index and sorted keyword start offsets of each rule with hits in a chunk."""
        hits = defaultdict(list)
        normalized = _fold_bytes(data[start : end + self._longest_keyword])
        for last_index, (length, rule_ids) in self._automaton.iter(normalized):
            for rule_id in rule_ids:
                hits[rule_id].append(last_index + 1 - length)
        for rule_id, chunk_offsets in hits.items():
            offsets = start + np.unique(chunk_offsets)
            yield rule_id, offsets[offsets < end]


def _with_text_bounds(
    hits: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Pair each hit with the start and end offsets of the text that contains it."""
    text_indices = arrays.segment_indices(bounds, hits)
    return zip(
        hits.tolist(), bounds[text_indices].tolist(), bounds[text_indices + 1].tolist()
    )


def _fold_bytes(raw: bytes) -> str:
    """Normalize to one character per byte, so that automaton positions are byte offsets."""
    return raw.translate(_FOLD).decode("latin-1")


def _spans(
    data: np.ndarray, bounds: np.ndarray, kinds: pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Build each text's list of secrets, converting byte offsets to per-text code point offsets."""
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    char_offsets = to_char_offsets(offsets) - to_char_offsets(
        bounds[arrays.segment_indices(bounds, offsets[0])]
    )
    spans = pa.StructArray.from_arrays(
        [kinds, *char_offsets], ["kind", *_OFFSET_FIELDS]
    )
    return arrays.list_array(spans, np.searchsorted(offsets[0], bounds))


def _mask_intervals(
    data: np.ndarray,
    bounds: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    mask: bytes,
) -> pa.Array:
    starts, ends = arrays.merge_intervals(starts, ends)
    return arrays.replace_intervals(
        data, bounds, starts, ends, [mask] * len(starts)
    ).view(pa.large_string())
