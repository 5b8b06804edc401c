"""Decoding, hashing and line counting of file contents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_REPLACEMENT_CHARACTER = "\ufffd"

# Line terminators other than LF: VT, FF, the three ASCII separators, NEL, LS and PS.
_OTHER_LINE_ENDS = "[\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029]"


def _replace(text: Column, *replacements: tuple[str, str]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def drop_invalid_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid sequences.

    Spark can only replace invalid bytes with U+FFFD, so any U+FFFD characters already in the
    file are escaped first and restored once the replacements have been removed.
    """
    raw = content.cast("string")
    escaped = _replace(raw, ("~", "~0"), (_REPLACEMENT_CHARACTER, "~1"))
    cleaned = _replace(
        F.make_valid_utf8(escaped),
        (_REPLACEMENT_CHARACTER, ""),
        ("~1", _REPLACEMENT_CHARACTER),
        ("~0", "~"),
    )
    return F.coalesce(F.try_validate_utf8(raw), cleaned)


def source_text(content: Column) -> Column:
    """Decode content for the parser, dropping invalid UTF-8 and normalizing CRLF and CR to LF."""
    return _replace(drop_invalid_utf8(content), ("\r\n", "\n"), ("\r", "\n"))


def sha256(value: Column | str) -> Column:
    """Return the lowercase hex SHA-256 digest of bytes or a UTF-8 string."""
    return F.sha2(value, 256)


def count_lf_lines(text: Column) -> Column:
    """Count LF-terminated lines, plus the last line if it is unterminated."""
    newline_count = F.octet_length(text) - F.octet_length(_replace(text, ("\n", "")))
    is_unterminated = (text != "") & ~text.endswith("\n")
    return newline_count + is_unterminated.cast("int")


def count_all_lines(text: Column) -> Column:
    """Count lines like ``count_lf_lines``, treating every Unicode line boundary as a terminator."""
    return count_lf_lines(F.regexp_replace(text, _OTHER_LINE_ENDS, "\n"))
