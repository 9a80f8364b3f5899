"""Column expressions that clean, fold and tokenise post text.

Everything here is a built-in Spark expression (``replace``, ``translate``,
``regexp_replace``, ``regexp_extract_all``, higher-order array functions), so
the cleaning runs inside whole-stage code generation with no Python in the
row path. The steps and their order reproduce the collector's cleaner:

1. decode 68 named HTML entities, one literal rule after another;
2. delete Unicode category C characters (line breaks fuse words);
3. delete simple links together with their text, then every other tag;
4. canonical decomposition, lower-casing, deletion of non-ASCII.
"""

from __future__ import annotations

import html.entities
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The cleaner's named entities, in the order its rules run: the 56 Latin-1
# letters (both cases of 28 names), then the markup and symbol entities.
ENTITY_NAMES = (
    "Aacute", "aacute", "Acirc", "acirc", "Agrave", "agrave", "Aring", "aring",
    "Atilde", "atilde", "Auml", "auml", "AElig", "aelig",
    "Eacute", "eacute", "Ecirc", "ecirc", "Egrave", "egrave", "Euml", "euml",
    "ETH", "eth",
    "Iacute", "iacute", "Icirc", "icirc", "Igrave", "igrave", "Iuml", "iuml",
    "Oacute", "oacute", "Ocirc", "ocirc", "Ograve", "ograve", "Oslash", "oslash",
    "Otilde", "otilde", "Ouml", "ouml",
    "Uacute", "uacute", "Ucirc", "ucirc", "Ugrave", "ugrave", "Uuml", "uuml",
    "Ccedil", "ccedil", "Ntilde", "ntilde",
    "lt", "gt", "amp", "quot", "reg", "copy", "Yacute", "yacute", "THORN", "thorn",
    "szlig", "nbsp",
)

# Entities whose replacement is not simply their character: a quote mark is
# deleted and a no-break space becomes an ordinary space.
_SPECIAL_REPLACEMENTS = {"quot": "", "nbsp": " "}

# The historical cleaner's entity table was damaged. Its letter and symbol
# rules wrote U+FFFD, which the ASCII fold then deletes, except for these
# deviations (pattern, replacement) keyed by entity name.
_REPLACEMENT_CHAR = "\ufffd"
_AS_WRITTEN_DEVIATIONS = {
    "Aacute": ("&Aacute", _REPLACEMENT_CHAR),        # no semicolon in the pattern
    "aelig": ("&aeli;", _REPLACEMENT_CHAR),          # misspelt, never matches
    "ocirc": ("&ocirc\ufffd;", _REPLACEMENT_CHAR),   # stray character, never matches
    "oacute": ("&oacute;", " " + _REPLACEMENT_CHAR),
    "Ograve": ("&Ograve;", " " + _REPLACEMENT_CHAR),
    "Uacute": ("&Uacute;", " " + _REPLACEMENT_CHAR),
    "ugrave": ("&ugrave;", " " + _REPLACEMENT_CHAR),
    "Ugrave": ("&Ugrave;", "  " + _REPLACEMENT_CHAR),
    "Ouml": ("&Ouml;", "o"),
}
# Rules the damaged table kept intact.
_AS_WRITTEN_INTACT = {"lt", "gt", "amp", "quot", "nbsp"}

CONTROL_PATTERN = r"\p{C}"
LINK_PATTERN = r"<a [^>]+>[^<]*</a>"
TAG_PATTERN = r"<[^>]*>"
NON_ASCII_PATTERN = r"[^\x00-\x7F]"
TOKEN_PATTERN = r"[a-z']{3,}"
TRACK_TOKEN_PATTERN = r"[#@]?\w+"


def entity_rules(mode: str = "repaired") -> list[tuple[str, str]]:
    """(pattern, replacement) pairs of the entity decoder, in rule order."""
    if mode not in ("repaired", "as_written"):
        raise ValueError(f"unknown entity mode {mode!r}")
    rules = []
    for name in ENTITY_NAMES:
        if name in _SPECIAL_REPLACEMENTS:
            replacement = _SPECIAL_REPLACEMENTS[name]
        else:
            replacement = chr(html.entities.name2codepoint[name])
        pattern = f"&{name};"
        if mode == "as_written" and name not in _AS_WRITTEN_INTACT:
            pattern, replacement = _AS_WRITTEN_DEVIATIONS.get(
                name, (pattern, _REPLACEMENT_CHAR))
        rules.append((pattern, replacement))
    return rules


def decode_entities(c: Column, mode: str = "repaired") -> Column:
    """Decode the cleaner's named entities; each rule sees earlier rules' output.

    Literal ``replace`` calls (no regex) guarded by a cheap test for '&', so
    text without entities skips all 68 rules.
    """
    out = c
    for pattern, replacement in entity_rules(mode):
        out = F.replace(out, F.lit(pattern), F.lit(replacement))
    return F.when(F.instr(c, "&") > 0, out).otherwise(c)


def strip_control_chars(c: Column) -> Column:
    """Delete every Unicode category C character, nothing put in its place."""
    return F.regexp_replace(c, CONTROL_PATTERN, "")


def strip_markup(c: Column) -> Column:
    """Delete simple links with their text, then every other tag (keeping content).

    Text without '<' cannot hold a tag, so it skips both regex passes.
    """
    stripped = F.regexp_replace(F.regexp_replace(c, LINK_PATTERN, ""), TAG_PATTERN, "")
    return F.when(F.instr(c, "<") > 0, stripped).otherwise(c)


@lru_cache(maxsize=1)
def _fold_map() -> tuple[str, str]:
    """Characters whose canonical decomposition keeps exactly one ASCII character.

    Generated from the Unicode database: ``translate`` maps each such
    character to that ASCII character; everything else non-ASCII is deleted
    afterwards, which is what decomposing and dropping non-ASCII does.
    """
    source, target = [], []
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        kept = "".join(x for x in decomposed if ord(x) < 0x80)
        if len(kept) == 1:
            source.append(ch)
            target.append(kept)
        elif len(kept) > 1:
            raise ValueError(f"U+{cp:04X} folds to several characters")
    return "".join(source), "".join(target)


def fold_accents(c: Column) -> Column:
    """Canonical decomposition, then deletion of every non-ASCII character."""
    source, target = _fold_map()
    return F.regexp_replace(F.translate(c, source, target), NON_ASCII_PATTERN, "")


def clean_text(c: Column, mode: str = "repaired") -> Column:
    """The full cleaner: entities, control characters, markup, ASCII fold, lower case."""
    return F.lower(fold_accents(strip_markup(strip_control_chars(decode_entities(c, mode)))))


def tokenize(c: Column) -> Column:
    """Runs of ASCII letters and apostrophes, at least three long, lower-cased.

    Null text gives an empty array.
    """
    tokens = F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), F.lit(0))
    return F.coalesce(tokens, F.array().cast("array<string>"))


def remove_stopwords(tokens: Column, stopwords: list[str]) -> Column:
    """Drop tokens that equal a listed stop word (case-insensitive), keeping order and repeats.

    ``stopwords`` is a bounded list already lower-cased; an ``IN`` list of
    literals compiles to a hash-set lookup.
    """
    words = sorted({w.lower() for w in stopwords if w is not None})
    if not words:
        return tokens
    return F.filter(tokens, lambda w: ~w.isin(words))


def normalize_tag(c: Column) -> Column:
    """Hashtag key: canonical decomposition, non-ASCII deleted, lower-cased."""
    return F.lower(fold_accents(c))


def track_tokens(c: Column) -> Column:
    """Tokens used for term tracking: optional # or @ then word characters."""
    return F.regexp_extract_all(track_text(c), F.lit(TRACK_TOKEN_PATTERN), F.lit(0))


def track_text(c: Column) -> Column:
    """Text as term tracking sees it: folded to ASCII and lower-cased."""
    return F.lower(fold_accents(c))


def word_tokens(c: Column, marked: bool = True) -> Column:
    """The words of the tracking tokens without # or @, and with ``marked`` also as they stand with one."""
    text = track_text(c)
    words = F.regexp_extract_all(text, F.lit(r"\w+"), F.lit(0))
    if not marked:
        return words
    return F.concat(words, F.regexp_extract_all(text, F.lit(r"[#@]\w+"), F.lit(0)))
