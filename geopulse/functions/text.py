"""Text expressions: UTF-8 repair, white-space trimming, hashtags, strict integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts, as one Java regex class:
# ASCII controls \t \n \v \f \r, the separators \x1c-\x1f, space, NEL, no-break
# space, and the Unicode space separators, line and paragraph separators.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_EDGE_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# Word characters for hashtag boundaries: Unicode letters, digits and underscore.
WORD_CLASS = "\\p{L}\\p{N}_"


def decode_utf8(col: Column | str) -> Column:
    """Payload bytes to text; invalid UTF-8 sequences become U+FFFD, null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space (the Unicode set, not only blanks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def location_key(col: Column | str) -> Column:
    """Normalised lookup key of a location text: trimmed, then lower-cased."""
    return F.lower(strip_whitespace(col))


def collapse_whitespace(col: Column | str) -> Column:
    """Replace each run of white space with one blank."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"{WHITESPACE_CLASS}+", " ")


def _quote_regex(text: str) -> str:
    return "".join("\\" + ch if ch in "\\^$.|?*+()[]{}" else ch for ch in text)


def ascii_lower(col: Column) -> Column:
    """Lower-case A to Z and leave all other letters as they are."""
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def whole_hashtag_patterns(tag: Column) -> Column:
    """``whole_hashtag_pattern`` of a column of hashtags."""
    quoted = F.regexp_replace(tag, "([\\\\^$.|?*+()\\[\\]{}])", "\\\\$1")
    return F.concat(F.lit(f"(?i)(^|[^{WORD_CLASS}])"), quoted, F.lit(f"($|[^{WORD_CLASS}])"))


def whole_hashtag_pattern(tag: str) -> str:
    """Regex for a whole hashtag; case is ignored in the letters A to Z only.

    ``tag`` includes its ``#``. The tag may not touch a letter, digit or
    underscore on either side, so ``#covid19`` matches ``#COVID19!`` but not
    ``#COVID19vaccine`` nor the full-width sign.
    """
    return f"(?i)(^|[^{WORD_CLASS}]){_quote_regex(tag)}($|[^{WORD_CLASS}])"


# The feed's registered rule, as a whole-hashtag pattern.
COVID19_PATTERN = whole_hashtag_pattern("#covid19")

# A hashtag: ASCII '#', then letters, digits or underscores, not preceded by one.
HASHTAG_PATTERN = f"(?<![{WORD_CLASS}])#([{WORD_CLASS}]+)"


def hashtags(col: Column | str) -> Column:
    """Distinct lower-cased hashtags of a text, with the '#', as an array."""
    c = F.col(col) if isinstance(col, str) else col
    tags = F.regexp_extract_all(c, F.lit(HASHTAG_PATTERN), 1)
    return F.array_distinct(F.transform(tags, lambda t: F.concat(F.lit("#"), F.lower(t))))


_STRICT_INTEGER = "^[+-]?[0-9]+$"


def strict_long(col: Column | str) -> Column:
    """Decimal text to a 64-bit integer, or null.

    Surrounding white space is ignored; then only an optional sign and ASCII
    digits are accepted. Empty text, ``NaN``, ``12,345``, ``1e3`` and values
    outside the 64-bit range give null instead of an error.
    """
    trimmed = strip_whitespace(col)
    return F.when(trimmed.rlike(_STRICT_INTEGER), trimmed.try_cast("bigint"))


def iso_utc_timestamp(col: Column | str) -> Column:
    """ISO-8601 UTC text ``YYYY-MM-DDTHH:MM:SS[.fraction]Z`` to a timestamp, else null."""
    c = F.col(col) if isinstance(col, str) else col
    ok = c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?Z?$")
    # An explicit zone keeps the reading independent of the session time zone.
    utc = F.concat(F.regexp_replace(c, "Z$", ""), F.lit("Z"))
    return F.when(ok, utc.try_cast("timestamp"))
