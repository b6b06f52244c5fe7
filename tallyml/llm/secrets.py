"""Finding credentials in texts.

Three steps keep the work per text small.  An Aho-Corasick automaton finds all keywords in one
pass; regular expressions are tried only at those places, anchored; and token formats that carry
a checksum count only if it is right.  Long hexadecimal runs have no keyword: every
run of 32 covers four neighbours among every eighth character, so those are looked at first.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyml.llm.common import column, text_of

# kinds in the order in which spans with the same start are listed
KINDS = ("assign", "access", "hex", "github", "npm", "xprv")
SPAN_TYPE = "array<struct<kind:string,start:long,end:long>>"

ASSIGN = re.compile(
    r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
HEX_LENGTH, HEX_STEP = 32, 8
PROBES = HEX_LENGTH // HEX_STEP
HEX_PROBE = re.compile(r"[0-9a-f]{%d,}" % PROBES)
ASSIGN_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

# Access tokens of these services end in the base-62 CRC-32 of the 30 characters before.
CRC_TOKEN = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
CRC_PREFIXES = {"ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github",
                "ghr_": "github", "npm_": "npm"}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
# Extended private keys are base 58 and end in the first 4 bytes of a double SHA-256.
EXTENDED_KEY = re.compile(r"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![1-9A-HJ-NP-Za-km-z])")
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def crc_suffix(body: str) -> str:
    """The six base-62 digits that close a token with this body."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def valid_extended_key(key: str) -> bool:
    value = 0
    for char in key:
        value = value * 58 + BASE58.index(char)
    try:
        raw = value.to_bytes(82, "big")
    except OverflowError:
        return False
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def keyword_automaton() -> ahocorasick.Automaton:
    """All keywords in lower case; each leads to its length and kind."""
    automaton = ahocorasick.Automaton()
    for word in ASSIGN_KEYWORDS:
        automaton.add_word(word, (len(word), "assign"))
    automaton.add_word("akia", (4, "access"))
    automaton.add_word("xprv", (4, "xprv"))
    for prefix, kind in CRC_PREFIXES.items():
        automaton.add_word(prefix, (len(prefix), kind))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret; matches of one kind never overlap.

    A match that is too short is dropped, but the search for its kind goes on behind it.
    """
    found = []
    free = dict.fromkeys(KINDS, 0)
    # only U+0130 becomes longer in lower case, which would shift the places
    for last, (length, kind) in automaton.iter(text.replace("İ", "i").lower()):
        start = last - length + 1
        if start < free[kind]:
            continue
        if kind == "assign":
            match = ASSIGN.match(text, start)
            good = match and len(match[1]) >= 8
        elif kind == "access":
            match = ACCESS.match(text, start)
            good = match and match.end() - start >= 16
        elif kind == "xprv":
            match = EXTENDED_KEY.match(text, start)
            good = match and valid_extended_key(match[0])
        else:
            match = CRC_TOKEN.match(text, start)
            good = match and crc_suffix(match[1]) == match[2]
        if match:
            free[kind] = match.end()
        if good:
            found.append((start, match.end(), kind))
    for probe in HEX_PROBE.finditer(text[::HEX_STEP]):
        # a long run holds one of these places, wherever it begins among its neighbours
        for place in range(probe.start() + PROBES - 1, probe.end(), PROBES):
            start = place * HEX_STEP
            if start < free["hex"]:
                continue
            while start > free["hex"] and text[start - 1] in "0123456789abcdef":
                start -= 1
            match = HEX.match(text, start)
            free["hex"] = match.end()
            if match.end() - start >= HEX_LENGTH:
                found.append((start, match.end(), "hex"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    automaton = keyword_automaton()
    for texts in batches:
        yield pd.Series([[{"kind": k, "start": s, "end": e} for s, e, k in find_spans(t, automaton)]
                         for t in texts], index=texts.index, dtype=object)


def scan_secrets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id_col`` and ``secrets``: the spans found in each whole text, in code points, end exclusive.

    A null text counts as empty and gives an empty list.  There is one output row per input
    row, repeated rows included; other columns are left out.
    """
    spans = F.pandas_udf(_spans, SPAN_TYPE)
    return docs.select(column(id_col).alias(id_col), spans(text_of(text_col)).alias("secrets"))
