"""Checksum validators that distinguish real credentials from random strings."""

import base64
import binascii
import hashlib
import string
import zlib
from functools import reduce

# Standard encoding alphabets, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

# Bech32 generator (BIP 173) and CRC-24 parameters for OpenPGP ASCII armour (RFC 4880).
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)
_CRC24_START = 0xB704CE
_CRC24_POLYNOMIAL = 0x1864CFB


def has_crc32_tail(token: str) -> bool:
    """Check that the last six characters are the Base62 CRC-32 of the payload after the prefix."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def is_base58_check(token: str) -> bool:
    """Check that the last four decoded bytes match the start of the payload's double SHA-256."""
    number = _decode_base_n(token, BASE58)
    leading_zeros = len(token) - len(token.lstrip(BASE58[0]))
    data = number.to_bytes(leading_zeros + (number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def is_bech32(token: str) -> bool:
    """Verify the Bech32 checksum over the human-readable part (HRP) and the data part."""
    hrp, _, data = token.lower().rpartition("1")
    high_bits, low_bits = zip(*(divmod(ord(char), 32) for char in hrp))
    remainder = 1
    for value in (*high_bits, 0, *low_bits, *map(BECH32.index, data)):
        top_bits = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (top_bits >> bit & 1)
    return remainder == 1


def has_armour_crc(body: str) -> bool:
    """Check that a Base64 body ends with '=' followed by the CRC-24 of the decoded payload."""
    payload, _, checksum = body.rpartition("=")
    try:
        return crc24(base64.b64decode(payload)).to_bytes(3) == base64.b64decode(
            checksum
        )
    except binascii.Error:
        return False


def crc24(data: bytes) -> int:
    remainder = _CRC24_START
    for byte in data:
        remainder ^= byte << 16
        for _ in range(8):
            remainder = remainder << 1 ^ _CRC24_POLYNOMIAL * (remainder >> 23)
    return remainder


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
