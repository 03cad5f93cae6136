"""SQL expressions that decode ABI-encoded values from log data and call results.

Contracts can emit or return arbitrary bytes, so these expressions never fail on malformed input.
"""

from __future__ import annotations

from chainmill.columns import ADDRESS, I32, I256, U128, U256
from chainmill.functions.literals import sql_literal

ZERO_ADDRESS = sql_literal(bytes(20))

# SQL templates to decode each field type from a 32-byte word. Narrow types use the low-order bytes.
FIELD_TYPES = {
    ADDRESS: "substring({word}, 13, 20)",
    U256: "{word}",
    I256: "{word}",
    U128: "lpad(substring({word}, 17, 16), 32, X'00')",
    I32: "int(shiftright(shiftleft(bigint(conv(hex(substring({word}, 29, 4)), 16, 10)), 32), 32))",
}


def word(index: int, data: str = "data") -> str:
    """Extract the word at ``index``, left-padded with zeros if truncated. A missing word is 0."""
    return f"lpad(substring({data}, {32 * index + 1}, 32), 32, X'00')"


def last_word(data: str = "data") -> str:
    """Extract the last 32 bytes of the data, left-padded with zeros."""
    return f"lpad(substring({data}, -32, 32), 32, X'00')"


def decode_size(data: str, offset: str) -> str:
    """Decode the offset or length at a byte offset. Null if out of bounds or at least 2^31."""
    limit = sql_literal((2**31).to_bytes(32, "big"))
    return f"""CASE
        WHEN {offset} + 32 > length({data}) THEN NULL
        WHEN substring({data}, {offset} + 1, 32) < {limit}
            THEN bigint(conv(hex(substring({data}, {offset} + 29, 4)), 16, 10))
        END"""


def returned_text(result: str) -> str:
    """Decode a ``string`` return value. Null if out of bounds or not valid UTF-8."""
    offset = decode_size(result, "0")
    length = decode_size(result, offset)
    return f"""CASE WHEN {offset} + 32 + {length} <= length({result})
        THEN try_validate_utf8(string(substring({result}, {offset} + 33, {length})))
        END"""


def _decode_return_bytes(result: str, num_bytes: int) -> str:
    padding = 32 - num_bytes
    return f"""CASE
        WHEN length({result}) >= 32
            AND substring({result}, 1, {padding}) = {sql_literal(bytes(padding))}
        THEN substring({result}, {padding + 1}, {num_bytes})
        END"""


def returned_uint8(result: str) -> str:
    """Decode a ``uint8`` return value. Null if truncated or out of range."""
    return f"smallint(conv(hex({_decode_return_bytes(result, 1)}), 16, 10))"


def returned_address(result: str) -> str:
    """Decode an ``address`` return value. Null if it is truncated or has non-zero padding."""
    return _decode_return_bytes(result, 20)
