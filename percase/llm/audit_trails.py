"""Persistent append-only strings that share prefixes and can be compared without copying.

Each character is a node with jump pointers to its ancestors 1, 2, 4, ... positions back and the
rolling hash of its prefix. Appending and comparing take time logarithmic in the length.
"""

from __future__ import annotations

_BASE, _MODULUS = 1_000_003, 2**61 - 1


class AuditTrail:
    """An immutable string. ``AuditTrail()`` creates an empty trail, and ``+`` appends characters."""

    __slots__ = "letter", "length", "hash", "jumps"

    def __init__(self, parent: AuditTrail | None = None, letter: str = "") -> None:
        self.letter = letter
        self.length = 0
        self.hash = 0
        self.jumps = []
        if parent is not None:
            self.length = parent.length + 1
            self.hash = (parent.hash * _BASE + ord(letter)) % _MODULUS
            self.jumps.append(parent)
            for level in range(self.length.bit_length() - 1):
                self.jumps.append(self.jumps[level].jumps[level])

    def __add__(self, letters: str) -> AuditTrail:
        node = self
        for letter in letters:
            node = AuditTrail(node, letter)
        return node

    def __str__(self) -> str:
        letters, node = [], self
        while node.jumps:
            letters.append(node.letter)
            node = node.jumps[0]
        return "".join(reversed(letters))

    def __lt__(self, other: AuditTrail) -> bool:
        min_length = min(self.length, other.length)
        self_letter, other_letter = _first_difference(
            self._prefix(min_length), other._prefix(min_length)
        )
        return (self_letter, self.length) < (other_letter, other.length)

    def _prefix(self, length: int) -> AuditTrail:
        node = self
        while node.length > length:
            node = node.jumps[(node.length - length).bit_length() - 1]
        return node


def _first_difference(one: AuditTrail, other: AuditTrail) -> tuple[str, str]:
    """Return the first differing characters of equal-length trails, or two empty strings if equal."""
    for level in reversed(range(len(one.jumps))):
        if level < len(one.jumps) and one.jumps[level].hash != other.jumps[level].hash:
            one, other = one.jumps[level], other.jumps[level]
    # Hashes can collide, so compare the characters back to the common ancestor.
    mismatch = "", ""
    while one is not other and one.jumps:
        if one.letter != other.letter:
            mismatch = one.letter, other.letter
        one, other = one.jumps[0], other.jumps[0]
    return mismatch
