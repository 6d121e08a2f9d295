"""TFRecord framing: length-delimited records with masked checksums.

Each record consists of the payload length (8 bytes), the length checksum (4 bytes), the payload and
the payload checksum (4 bytes). Integers are little-endian, and checksums are masked CRC-32C.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np

from tickmart.llm import arrays

_HEADER_BYTES, _FOOTER_BYTES = 12, 4

# The reflected Castagnoli polynomial, and the constant that TFRecord adds to a rotated checksum.
_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK_DELTA = np.uint32(0xA282EAD8)
# This prefix advances a zeroed register to the CRC-32C initial value (all ones).
_PRESET = bytes.fromhex("54641f64")
_LANE_BYTES = 32


class CorruptRecordError(ValueError):
    """Raised when a record's length or payload does not match its checksum."""


def encode_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload as a TFRecord record."""
    length_crcs = masked_crc32c(
        [len(payload).to_bytes(8, "little") for payload in payloads]
    )
    fields = zip(
        payloads, length_crcs.tolist(), masked_crc32c(payloads).tolist(), strict=True
    )
    return [
        struct.pack("<QI", len(payload), length_crc)
        + payload
        + struct.pack("<I", payload_crc)
        for payload, length_crc, payload_crc in fields
    ]


def decode_records(records: Sequence[bytes], locations: Sequence[str]) -> list[bytes]:
    """Validate records and return their payloads. ``locations`` identify records in errors."""
    payloads = [record[_HEADER_BYTES:-_FOOTER_BYTES] for record in records]
    for record, expected, location in zip(
        records, encode_records(payloads), locations, strict=True
    ):
        if record != expected:
            raise CorruptRecordError(f"The record at {location} is damaged.")
    return payloads


def masked_crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute masked CRC-32C checksums, which stay reliable on data with embedded checksums."""
    crcs = crc32c(messages)
    return ((crcs >> 15) | (crcs << 17)) + _MASK_DELTA


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message.

    CRCs are linear, so messages are split into short lanes for vectorised processing. Each lane's
    register is then advanced past the remaining lanes of its message in power-of-two steps.
    """
    padded = [
        bytes(-(len(msg) + len(_PRESET)) % _LANE_BYTES) + _PRESET + msg
        for msg in messages
    ]
    offsets = arrays.counts_to_offsets([len(msg) // _LANE_BYTES for msg in padded])
    lanes = np.frombuffer(b"".join(padded), "<u4").reshape(-1, _LANE_BYTES // 4)
    registers = np.zeros(len(lanes), np.uint32)
    word_table = _zero_bits_table(32)
    for words in lanes.T:
        registers = _advance_registers(word_table, registers ^ words)
    remaining_lanes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        1, len(lanes) + 1
    )
    lane_table = _zero_bits_table(8 * _LANE_BYTES)
    while remaining_lanes.any():
        odd_idx = np.flatnonzero(remaining_lanes & 1)
        registers[odd_idx] = _advance_registers(lane_table, registers[odd_idx])
        remaining_lanes >>= 1
        lane_table = _advance_registers(lane_table, lane_table.ravel()).reshape(4, 256)
    return ~np.bitwise_xor.reduceat(registers, offsets[:-1])


def _zero_bits_table(n_bits: int) -> np.ndarray:
    """Build a per-byte lookup table that advances a CRC register by ``n_bits`` zero bits."""
    table = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(n_bits):
        table = (table >> 1) ^ (table & 1) * _POLYNOMIAL
    return table


def _advance_registers(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    byte0, byte1, byte2, byte3 = registers.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return table[0][byte0] ^ table[1][byte1] ^ table[2][byte2] ^ table[3][byte3]
