"""Compare the secret scanner with a brute-force scan using every pattern.

All credentials are fake. They have valid checksums for testing but grant no access.
"""

import base64
import hashlib
import random
import re
import time
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwheel.llm import arrays, checksums, queries
from cartwheel.llm.secret_scan import ISSUER_RULES, RULES, Rule, Scanner, find_secrets
from tests.llm.corpora import (
    assert_columns_preserved,
    create_df,
    make_edge_case_corpus,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.llm.tables import read_sample_rows, sha256

SCANNER = Scanner(RULES)


def encode_base_n(number: int, alphabet: bytes, width: int) -> str:
    base = len(alphabet)
    return bytes(
        alphabet[number // base**i % base] for i in reversed(range(width))
    ).decode()


def with_crc32(prefix: str, body: str = "MadeUp" * 5) -> str:
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), checksums.BASE62, 6)


def make_wallet_key() -> str:
    raw = bytes.fromhex("0488ade4") + b"\1" * 74
    raw += hashlib.sha256(hashlib.sha256(raw).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(raw, "big"), checksums.BASE58, 111)


def make_iban(country: str, n_groups: int) -> str:
    country_digits = "".join(str(int(letter, 36)) for letter in country)
    return f"{country}{98 - int(f'1{country_digits}00') % 97:02d}{' 0000' * (n_groups - 1)} 0001"


def make_jwt(header: bytes) -> str:
    parts = (header, b'{"sub":"nobody"}', b"made up signature")
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


SECRETS_WITH_CHECKSUM = {
    "github": with_crc32("ghp_"),
    "npm": with_crc32("npm_"),
    "wallet": make_wallet_key(),
    "age": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    "card": "4000 0000 0000 0002",
    "iban": "IBAN: XX90 0000 0000 0000 0000 00",
}
SECRETS_WITHOUT_CHECKSUM = {
    "jwt": make_jwt(b'{"alg":"none"}'),
    "private_key": f"-----BEGIN EC PRIVATE KEY-----\n{'MadeUp' * 9}\n-----END EC PRIVATE KEY-----",
    "url_password": "db://nobody:made-up@host.invalid",
}
KEY_BODY = "MadeUp" * 9
PRIVATE_KEY_FORMATS = {
    "in JSON": ("PRIVATE KEY", f"\\n{KEY_BODY}\\n"),
    "locked": (
        "RSA PRIVATE KEY",
        f"\nProc-Type: 4,ENCRYPTED\nDEK-Info: A-1-B,0\n\n{KEY_BODY}\n",
    ),
    "armoured": (
        "PGP PRIVATE KEY BLOCK",
        f"\nVersion: Made up 1.0 (test)\n\n{KEY_BODY}\n=Made\n",
    ),
}
FRAGMENTS = [
    *(
        "token",
        "ToKeN",
        "secret",
        "passwd",
        "password",
        "api_key",
        "APIKEY",
        "toKen",
        "ſecret",
    ),
    *(
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "-",
        "é",
        "😀",
        "AKIA",
        "akia",
        "Z" * 6,
        "12345678",
        "A",
    ),
    *("0123456789abcdef", "deadbeefdeadbeef", "DEADBEEFDEADBEEF"),
    *("2027 ", " BIC", "IBAN " + make_iban("BE", 3), "3400 000000 00009"),
    *SECRETS_WITH_CHECKSUM.values(),
    *SECRETS_WITHOUT_CHECKSUM.values(),
]


def scan_brute_force(text: str | None, rules=RULES) -> list[tuple]:
    matches = []
    for rule_idx, rule in enumerate(rules):
        pattern = re.compile(rule.pattern, re.ASCII)
        search_pattern = f"(?={rule.pattern})" if rule.overlaps else rule.pattern
        for candidate in re.finditer(search_pattern, text or "", re.ASCII):
            match = pattern.match(text, candidate.start())
            value = match[match.re.groupindex.get("value", 0)].encode()
            if len(value) >= rule.shortest and (rule.check or bool)(value):
                matches.append((match.start(), rule_idx, match.end()))
    return [
        (rules[rule_idx].kind, start, end) for start, rule_idx, end in sorted(matches)
    ]


def find_secret_values(text: str) -> list[str]:
    matches = SCANNER.matches(text.encode("ascii"), np.array([0, len(text)]))
    return [text[start:end] for *_, start, end in matches]


def find_secret_kinds(text: str) -> list[str]:
    matches = SCANNER.matches(text.encode(), np.array([0, len(text.encode())]))
    return [RULES[rule_idx].kind for _, rule_idx, *_ in matches]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_keyword_prefilter_keeps_all_matches_and_respects_text_boundaries(texts):
    encoded_texts = [text.encode() for text in texts]
    offsets = arrays.lengths_to_offsets(
        np.array([len(text) for text in encoded_texts], np.int64)
    )
    actual = sorted(SCANNER.matches(b"".join(encoded_texts), offsets))
    assert [
        (RULES[rule_idx].kind, start, end) for start, rule_idx, end, *_ in actual
    ] == [
        (kind, offset + start, offset + end)
        for offset, text in zip(offsets, encoded_texts)
        for kind, start, end in scan_brute_force(text.decode("latin-1"))
    ]


def test_finds_and_masks_secrets_in_edge_case_rows(spark):
    rng = random.Random(0)
    secret_texts = [
        " ".join(rng.choices(FRAGMENTS, k=40)).replace(" = ", "=") for _ in range(40)
    ]
    secret_texts.append(f"{generate_text(rng, 200_000)} token=made-up-value")
    rows = [*make_edge_case_corpus(), *enumerate(secret_texts), (0, secret_texts[0])]
    actual = find_secrets(
        create_df_with_conflicting_columns(spark, rows), mask="…"
    ).collect()
    assert_columns_preserved(actual)
    assert len(actual) == len(rows)
    for row in actual:
        assert [secret[:3] for secret in row.secrets] == scan_brute_force(row.text)
        masked_positions = {
            pos for *_, start, end in row.secrets for pos in range(start, end)
        }
        unmasked = "".join(
            c for pos, c in enumerate(row.text or "") if pos not in masked_positions
        )
        assert row.masked_text.replace("…", "") == unmasked
    assert {s.kind for row in actual for s in row.secrets} >= {
        rule.kind for rule in ISSUER_RULES
    }


def test_offsets_count_code_points_and_rejected_match_consumes_input(spark):
    rows = [(1, f"😀 TOKEN' : '{'ab12' * 8}' é"), (2, "token=secret:abcdefgh")]
    first, second = sorted(
        find_secrets(create_df(spark, rows), mask="*", keep_text=False).collect()
    )
    assert first.secrets == [("assign", 2, 44, 12, 44), ("hex", 12, 44, 12, 44)]
    assert first.masked_text == "😀 TOKEN' : '*' é"
    assert second.secrets == []


@pytest.mark.parametrize("kind", SECRETS_WITH_CHECKSUM)
def test_one_wrong_character_fails_checksum(kind):
    secret = SECRETS_WITH_CHECKSUM[kind]
    assert find_secret_kinds(f"({secret})") == [kind]
    assert (
        find_secret_kinds(f"({secret[:-1]}{'3' if secret[-1] != '3' else '4'})") == []
    )


@pytest.mark.parametrize(
    "card", [SECRETS_WITH_CHECKSUM["card"], "3400 000000 00009", "3400-000000-00009"]
)
def test_detects_card_preceded_by_another_number(card):
    assert all(
        card in find_secret_values(f"until {year} {card} 123")
        for year in range(2020, 2040)
    )


@pytest.mark.parametrize("after", ["", " BIC MADEUPXX", " BANK NAME", " 2027 EUR"])
def test_detects_iban_with_trailing_text(after):
    for iban in (
        make_iban("BE", 3),
        make_iban("AT", 4),
        make_iban("ES", 5),
        make_iban("PL", 6),
    ):
        assert find_secret_values(f"IBAN {iban}{after}") == [iban]
        assert find_secret_values(f"IBAN {iban[:-1]}2{after}") == []


@pytest.mark.parametrize("form", PRIVATE_KEY_FORMATS)
def test_detects_private_key_in_each_format(form):
    label, body = PRIVATE_KEY_FORMATS[form]
    key = f"-----BEGIN {label}-----{body}-----END {label}-----"
    assert find_secret_values(f'"{key}", "{key}"') == [key, key]
    assert (
        find_secret_values(f"-----BEGIN {label}----- ... -----END {label}-----") == []
    )


def test_detects_url_password_without_username():
    assert find_secret_values("cache://:made-up@host.invalid") == ["made-up"]


def test_ignores_jwt_without_alg_header():
    assert find_secret_kinds(make_jwt(b'{"note":"none"}')) == []


@pytest.mark.parametrize(
    "unit",
    [
        *("a", "A", "AKIA", "token ", "token=", "eyJ", "-----BEGIN ", "://"),
        *("4000 ", "IBAN XX00 ", f"-----BEGIN PRIVATE KEY-----a-b-{KEY_BODY}"),
    ],
)
def test_scans_megabyte_of_keywords_in_linear_time(unit):
    start_time = time.monotonic()
    find_secret_kinds(unit * (2**20 // len(unit)))
    assert time.monotonic() - start_time < 30


def test_rejects_rule_without_keywords(spark):
    with pytest.raises(ValueError, match="needs keywords"):
        find_secrets(create_df(spark, []), [Rule("any", (), ".+")])


def test_secrets_report_matches_brute_force_on_sample_corpus(spark, large_shop):
    def format_spans(secrets: list[tuple]) -> str:
        return ",".join(":".join(map(str, secret)) for secret in secrets)

    texts = dict(read_sample_rows(large_shop, "documents", "doc_id", "text"))
    report = queries.leaked_secrets(spark, large_shop).collect()
    assert len(report) == len(texts) and any(row.n_assign for row in report)
    for doc_id, *counts, digest, spans in report:
        generic_matches = scan_brute_force(texts[doc_id], RULES[:3])
        assert counts == [
            sum(match[0] == rule.kind for match in generic_matches)
            for rule in RULES[:3]
        ]
        assert digest == sha256(format_spans(generic_matches))
        assert set(format_spans(generic_matches).split(",")) <= {"", *spans.split(",")}
