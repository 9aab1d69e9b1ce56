"""Pack integer columns into one compact binary value to reduce shuffle size.

A shuffled row uses eight bytes per column. This encoding uses half a byte per digit, sign or separator.
"""

from collections.abc import Sequence


def pack_ints(columns: Sequence[str]) -> str:
    """Return SQL that packs nullable 32-bit integer columns into one binary value."""
    string_casts = ", ".join(f"string({column})" for column in columns)
    return f"unhex(replace(array_join(array('', {string_casts}), 'A', ''), '-', 'B'))"


def unpack_ints(packed: str, columns: Sequence[str]) -> dict[str, str]:
    """Return SQL that decodes each column packed by :func:`pack_ints`. The first field is only padding."""
    fields = f"split(replace(hex({packed}), 'B', '-'), 'A')"
    return {
        column: f"try_cast({fields}[{index}] AS int)"
        for index, column in enumerate(columns, start=1)
    }
