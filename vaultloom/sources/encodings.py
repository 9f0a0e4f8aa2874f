"""Decode bytes to text, returning null instead of failing on content that is invalid in its codepage."""

from __future__ import annotations

import codecs
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vaultloom.functions.sql import literal

_BUILT_IN_CODEPAGES = {"UTF_8", "ISO_8859_1", "UTF_16"}
_BYTE_ORDER_MARK = "\ufeff"

# Byte-level regexes for valid UTF-16: complete code units with no unpaired surrogates.
_UTF_16_PATTERNS = {
    "UTF-16BE": r"(?s)\A(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+\z",
    "UTF-16LE": r"(?s)\A(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z",
}


def decode(content_col: str, codepage_col: str, codepages: Collection[str]) -> Column:
    """Decode ``content_col`` to a string, stripping any byte order mark (BOM).

    ``codepages`` lists the possible values of ``codepage_col``. Falls back to Python codecs in an
    Arrow UDF only if Spark does not support one of them.
    """
    if _BUILT_IN_CODEPAGES.issuperset(codepages):
        return F.expr(_decode_built_in(content_col, codepage_col))

    def decode_value(data: bytes, codepage: str | None) -> str | None:
        if codepage is None:
            return None
        codec, bom_length = detect_codec_and_bom(codepage, data[:4])
        try:
            return data[bom_length:].decode(codec)
        except UnicodeError:
            return None

    def decode_batch(contents: pa.Array, codepage_names: pa.Array) -> pa.Array:
        return pa.array(
            map(decode_value, contents.to_pylist(), codepage_names.to_pylist()),
            pa.string(),
        )

    return F.arrow_udf(decode_batch, "STRING")(content_col, codepage_col)


def detect_codec_and_bom(codepage: str, first_bytes: bytes) -> tuple[str, int]:
    """Return the Python codec and BOM length for a file that starts with ``first_bytes``.

    Without a BOM, UTF-16/32 is assumed big-endian if it starts with a zero byte, as an ASCII letter would.
    """
    codec = codecs.lookup(codepage).name.removesuffix("-sig")
    if codec in ("utf-16", "utf-32"):
        codec += (
            "-be" if first_bytes.startswith((b"\x00", codecs.BOM_UTF16_BE)) else "-le"
        )
    bom = _BYTE_ORDER_MARK.encode(codec, "ignore")
    return codec, len(bom) if first_bytes.startswith(bom) else 0


def is_separator_unambiguous(codec: str, separator: str) -> bool:
    """Return whether the separator's bytes, aligned to a code unit, identify it regardless of preceding bytes."""
    if codec.startswith(("iso2022", "hz", "utf-7")):
        return False
    # In East Asian codepages, the trail bytes of a character can collide with ASCII from "0" upward.
    is_multibyte = len("\u3000".encode(codec, "ignore")) > 1 and not codec.startswith(
        "utf"
    )
    return not is_multibyte or max(separator) < "0"


def _decode_built_in(content_col: str, codepage_col: str) -> str:
    latin1_sql = f"decode({content_col}, 'ISO-8859-1')"

    def strip_bom(bom_hex: str) -> str:
        stripped_sql = f"substr({content_col}, {len(bom_hex) // 2 + 1})"
        return f"IF(startswith({content_col}, X'{bom_hex}'), {stripped_sql}, {content_col})"

    def decode_utf_16(charset: str, bom_hex: str) -> str:
        is_valid = f"{latin1_sql} RLIKE {literal(_UTF_16_PATTERNS[charset])}"
        return f"IF({is_valid}, decode({strip_bom(bom_hex)}, '{charset}'), NULL)"

    is_big_endian = (
        f"startswith({content_col}, X'FEFF') OR startswith({content_col}, X'00')"
    )
    return f"""
        CASE {codepage_col}
            WHEN 'UTF_8' THEN try_validate_utf8(CAST({strip_bom("EFBBBF")} AS STRING))
            WHEN 'ISO_8859_1' THEN {latin1_sql}
            WHEN 'UTF_16'
            THEN IF({is_big_endian}, {decode_utf_16("UTF-16BE", "FEFF")}, {decode_utf_16("UTF-16LE", "FFFE")})
        END"""
