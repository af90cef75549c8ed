"""Checksum and format validators that reduce false positives when scanning for credentials."""

import base64
import binascii
import hashlib
import string
import zlib
from functools import reduce

# Encoding alphabets ordered by digit value, and the Bech32 checksum generator (BIP 173).
BASE62 = (string.digits + string.ascii_uppercase + string.ascii_lowercase).encode()
BASE58 = BASE62.translate(None, b"0OIl")
BECH32 = b"qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32(token: bytes) -> bool:
    """Check that the last six characters are the base62 CRC-32 of the payload after the prefix."""
    body = token.partition(b"_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6])


def has_double_sha256(key: bytes) -> bool:
    """Validate Base58Check: the last four bytes must match the payload's double SHA-256 prefix."""
    number = _decode_base_n(key, BASE58)
    raw = number.to_bytes(-(-number.bit_length() // 8), "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def has_bech32(key: bytes) -> bool:
    """Validate the Bech32 checksum over the prefix and the data after the last ``1``."""
    prefix, _, data = key.lower().rpartition(b"1")
    symbols = [
        *(c >> 5 for c in prefix),
        0,
        *(c & 31 for c in prefix),
        *map(BECH32.index, data),
    ]
    remainder = 1
    for symbol in symbols:
        overflow, remainder = divmod(remainder << 5 | symbol, 2**30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def has_luhn_digit(number: bytes) -> bool:
    """Validate the Luhn check digit, ignoring spaces and hyphens."""
    digits = [digit - ord("0") for digit in reversed(number.translate(None, b" -"))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def has_mod97(account: bytes) -> bool:
    """Validate an IBAN's ISO 7064 mod-97 checksum, ignoring spaces."""
    iban = account.replace(b" ", b"").decode()
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def names_an_algorithm(token: bytes) -> bool:
    """Check whether a JWT's decoded header contains ``"alg"``, the signing algorithm key."""
    try:
        return b'"alg"' in base64.urlsafe_b64decode(token.partition(b".")[0] + b"==")
    except binascii.Error:
        return False


def _decode_base_n(text: bytes, alphabet: bytes) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), text, 0
    )
