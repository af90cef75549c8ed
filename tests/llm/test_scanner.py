"""Tests for the secret scanner on long texts. All credentials are fake."""

import random
import re
import tracemalloc

import numpy as np
import pytest

from cartwheel.llm import secret_scan
from cartwheel.llm.secret_scan import RULES, Scanner

FRAGMENTS = [
    "token",
    "PASSWORD",
    " = ",
    ":",
    "AKIA",
    "Q7" * 5,
    "9f" * 9,
    "é",
    " 4111111111111111 ",
]


def scan_brute_force(texts: list[bytes], offsets: np.ndarray) -> list[tuple]:
    matches = []
    for offset, text in zip(offsets, texts):
        for rule_idx, rule in enumerate(RULES):
            for match in re.finditer(rule.pattern.encode(), text):
                value = match.groupdict().get("value", match[0])
                if len(value) >= rule.shortest and (
                    not rule.check or rule.check(value)
                ):
                    matches.append(
                        (offset + match.start(), rule_idx, offset + match.end())
                    )
    return sorted(matches)


@pytest.mark.parametrize("stretch", [1, 7, 33, 2**16])
def test_matches_are_independent_of_chunk_boundaries(monkeypatch, stretch):
    monkeypatch.setattr(secret_scan, "_STRETCH_BYTES", stretch)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(60))).encode() for _ in range(80)
    ]
    offsets = np.cumsum([0, *map(len, texts)])
    actual = sorted(
        match[:3] for match in Scanner(RULES).matches(b"".join(texts), offsets)
    )
    assert {RULES[rule_idx].kind for _, rule_idx, _ in actual} == {
        "assign",
        "access",
        "hex",
        "card",
    }
    assert actual == scan_brute_force(texts, offsets)


def test_hex_dump_scan_has_no_per_hit_memory_overhead(monkeypatch):
    monkeypatch.setattr(secret_scan, "_STRETCH_BYTES", 2**10)
    scanner = Scanner(RULES)
    hex_dump = b"0123456789abcdef" * 10_000
    assert len(list(scanner.matches(hex_dump[:40], np.array([0, 40])))) == 1
    tracemalloc.start()
    try:
        (match,) = scanner.matches(hex_dump, np.array([0, len(hex_dump)]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (match[0], RULES[match[1]].kind, match[2]) == (0, "hex", len(hex_dump))
    assert peak_bytes < 5 * len(hex_dump)
