"""Text cleaning as Column expressions (JVM-side, no Python per row).

Spark has no Unicode normalisation function, so the NFKD-then-ASCII folding is compiled once,
from :mod:`unicodedata`, into three native steps: a ``translate`` table for characters that fold
to one ASCII character, a map lookup for the few that fold to several (``½`` -> ``12``), and a
regex that drops whatever non-ASCII remains.
"""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted before folding, in the order the item-text normaliser lists them.
PUNCTUATION = ".,;:!?@#$%&*/\\<>(){}[]~^´`¨-+°ºª¹²³£¢¬'\""

BLANK_PATTERN = r"^\s*$"


def _fold_tables():
    """Per-character NFKD folding restricted to ASCII, split by result length."""
    single_src, single_dst, multi = [], [], {}
    for cp in range(0x80, 0x30000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        folded = "".join(c for c in unicodedata.normalize("NFKD", ch) if ord(c) < 128)
        if len(folded) == 1:
            single_src.append(ch)
            single_dst.append(folded)
        elif len(folded) > 1:
            multi[ch] = folded
    return "".join(single_src), "".join(single_dst), multi


def _accent_tables():
    """Latin letters whose canonical decomposition is an ASCII letter plus combining marks."""
    src, dst = [], []
    for cp in list(range(0xC0, 0x250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        parts = unicodedata.normalize("NFD", ch)
        if len(parts) > 1 and parts[0].isascii() and parts[0].isalpha() and all(
                unicodedata.combining(p) for p in parts[1:]):
            src.append(ch)
            dst.append(parts[0])
    return "".join(src), "".join(dst)


_FOLD_SRC, _FOLD_DST, _FOLD_MULTI = _fold_tables()
_ACCENT_SRC, _ACCENT_DST = _accent_tables()
_MULTI_CHARS = "".join(_FOLD_MULTI)


def is_blank(c: Column) -> Column:
    """True for null, empty or whitespace-only text."""
    return c.isNull() | c.rlike(BLANK_PATTERN)


def blank_to_null(c: Column) -> Column:
    """Null, empty or whitespace-only text becomes null; anything else is kept as delivered."""
    return F.when(~c.rlike(BLANK_PATTERN), c)


def null_if(c: Column, tokens=()) -> Column:
    """Blank text and any of the sentinel ``tokens`` (compared after trimming) become null."""
    cleaned = blank_to_null(c)
    if tokens:
        cleaned = F.when(~F.trim(c).isin(list(tokens)), cleaned)
    return cleaned


def strip_accents(c: Column) -> Column:
    """Accented Latin letters become their base letter (``ç`` -> ``c``); nothing else changes."""
    return F.translate(c, _ACCENT_SRC, _ACCENT_DST)


def fold_ascii(c: Column) -> Column:
    """Exact equivalent of ``NFKD`` followed by dropping every non-ASCII character."""
    pairs = []
    for src, dst in _FOLD_MULTI.items():
        pairs += [F.lit(src), F.lit(dst)]
    expand_map = F.create_map(*pairs)
    # a translate that deletes the expanding characters is a hash lookup per character; a regex
    # class of hundreds of characters would test each of them at every position
    has_multi = F.length(F.translate(c, _MULTI_CHARS, "")) < F.length(c)
    expanded = F.when(
        has_multi,
        F.array_join(F.transform(F.split(c, ""), lambda ch: F.coalesce(F.try_element_at(expand_map, ch), ch)), ""),
    ).otherwise(c)
    return F.regexp_replace(F.translate(expanded, _FOLD_SRC, _FOLD_DST), r"[^\x00-\x7F]", "")


def normalize_text(c: Column) -> Column:
    """Accent- and punctuation-free text for matching and search.

    Deletes :data:`PUNCTUATION`, folds to ASCII (NFKD), trims spaces at both ends. Case,
    underscores and inner spaces stay: ``Ação, nº 5 (m²)`` -> ``Acao n 5 m``.
    """
    return F.trim(fold_ascii(F.translate(c, PUNCTUATION, "")))


def match_key(c: Column) -> Column:
    """Comparison form used by rule matching: accents removed, lower case, outer spaces trimmed."""
    return F.trim(F.lower(strip_accents(c)))


def normalize_key(c: Column) -> Column:
    """Upper case without accents, with punctuation removed only at both ends: ``(são-joão)`` -> ``SAO-JOAO``."""
    folded = F.upper(strip_accents(c))
    return F.regexp_replace(folded, r"^[\p{Punct}\s]+|[\p{Punct}\s]+$", "")


def normalize_label(c: Column) -> Column:
    """Label form for grouping: accents removed, upper case, trimmed, inner space runs made one."""
    return F.regexp_replace(F.trim(F.upper(strip_accents(c))), " {2,}", " ")


def digits_only(c: Column) -> Column:
    """Every non-digit removed."""
    return F.regexp_replace(c, r"[^0-9]", "")


def replace_text(c: Column, rules) -> Column:
    """Ordered replacements ignoring case. ``rules`` is a list of ``(pattern, replacement, is_regex)``."""
    def step(acc, rule):
        pattern, replacement, is_regex = rule
        if not is_regex:
            pattern = re.escape(pattern)
        return F.regexp_replace(acc, "(?i)" + pattern, replacement)
    return reduce(step, rules, c)


def concat_fields(columns, sep: str = "") -> Column:
    """Join values with ``sep``, a null value contributing an empty string."""
    return F.concat_ws(sep, *[F.coalesce(col.cast("string"), F.lit("")) for col in columns])


def join_present(columns, sep: str = " ") -> Column:
    """Join the non-blank values with ``sep``; null when none is present."""
    joined = F.concat_ws(sep, *[blank_to_null(col) for col in columns])
    return F.when(joined != "", joined)


def dataset_name(c: Column) -> Column:
    """File name without its digits and ``.csv`` extension: ``tbLeito202105.csv`` -> ``tbLeito``."""
    return F.regexp_replace(F.regexp_replace(c, r"(?i)\.csv$", ""), r"[0-9]", "")
