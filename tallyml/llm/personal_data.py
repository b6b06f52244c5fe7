"""Finding personal data in texts, also where it is disguised.

Texts are searched twice: as they are, and after a chain of small transducers has undone common
disguises: look-alike characters from other alphabets, invisible characters, spelled digits, and
"at" and "dot" written out.  Each transducer notes what it replaced, so a match in the normalised
text leads back to the characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyml.llm.common import column, own_name, text_of

# kinds in the order in which spans are listed
KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind:string,start:long,end:long,disguised:boolean>>"

LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
LOCAL_STEP = 64
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a match always begins with the first digit of a run, so no other place is tried
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")

# Letters of other alphabets that look like Latin ones.
LOOK_ALIKES = dict(zip(
    "АВЕКМНОРСТУХЅІЈԌԚԜавеорсухѕіјԁһԛԝӏΑΒΕΖΗΙΚΜΝΟΡΤΥΧονⅼ。٫",
    "ABEKMHOPCTYXSIJGQWaBeopcyxsijdhqwlABEZHIKMNOPTYXovl..", strict=True))
INVISIBLE = re.compile("[\\u00ad\\u200b-\\u200f\\u2060\\ufeff]+")
# Digits 0 to 9 in English, German, French and Spanish.
SPELLED = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGIT_OF = {word: str(digit) for line in SPELLED for digit, word in enumerate(line.split())}
AT_WORDS = ("at", "ät", "arobase", "arroba")
DOT_WORDS = ("dot", "punkt", "point", "punto")
# Endings that make "x at y dot z" in plain words an address rather than prose.
DOMAINS = ("com", "org", "net", "edu", "gov", "info", "biz", "io", "co", "eu", "uk", "us", "de", "fr", "es", "it", "nl", "ch")


def plain_characters() -> dict[int, str]:
    """Characters that stand for one ASCII character: digits and compatibility forms by Unicode's
    own rules, and ``LOOK_ALIKES``."""
    found = {ord(c): plain for c, plain in LOOK_ALIKES.items()}
    for code in range(0x80, 0x20000):
        char = chr(code)
        digit = unicodedata.decimal(char, None)
        plain = str(digit) if digit is not None else unicodedata.normalize("NFKC", char)
        # superscripts mark footnotes and powers, no disguised digits
        if len(plain) == 1 and "\x21" <= plain < "\x7f" and "<super>" not in unicodedata.decomposition(char):
            found.setdefault(code, plain)
        elif char != " " and plain == " ":
            found.setdefault(code, " ")
    return found


class Rewritten:
    """A text with some places replaced, and the way back from its spans to the source's.

    ``edits`` are (start, end, replacement) in text order and do not overlap.
    """

    def __init__(self, source: str, edits: Iterable[tuple[int, int, str]]):
        pieces, read, written = [], 0, 0
        self.starts, self.ends, self.source_starts, self.source_ends = [], [], [], []
        for start, end, new in edits:
            pieces += [source[read:start], new]
            written += start - read
            self.starts.append(written)
            written += len(new)
            self.ends.append(written)
            self.source_starts.append(start)
            self.source_ends.append(end)
            read = end
        self.text = "".join(pieces) + source[read:] if pieces else source

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """The source characters behind ``text[start:end]``; replaced places count as a whole."""
        first, last = bisect_right(self.starts, start) - 1, bisect_left(self.starts, end) - 1
        if first >= 0:
            start = (self.source_starts[first] if start < self.ends[first]
                     else self.source_ends[first] + start - self.ends[first])
        if last >= 0:
            end = self.source_ends[last] + max(end - self.ends[last], 0)
        return start, end


# One search finds all words that may have to be replaced; what surrounds them is looked at only
# there.  Gaps are short: unlimited ones would make long runs of spaces slow.
REPLACED = re.compile(rf"\b(?:{'|'.join([*DIGIT_OF, 'plus', *AT_WORDS, *DOT_WORDS])})\b|(?<=[\[({{])[@.](?=[\])}}])")
BEFORE = re.compile(r"(?:\s{0,2}[\[({]\s{0,2}|(?<=[a-z0-9])\s{1,2})\Z")
OPENED = re.compile(r"\s*[\[({]")
CLOSED = re.compile(r"\s{0,2}[\])}]\s{0,2}")
GAP = re.compile(r"\s{1,2}(?=[a-z0-9])")
NUMBER = re.compile(rf"\s{{1,2}}(?=[0-9]|(?:{'|'.join(DIGIT_OF)})\b)")
_DOT = rf"(?:\s{{0,2}}[\[({{]\s{{0,2}}(?:{'|'.join(DOT_WORDS)}|\.)\s{{0,2}}[\])}}]\s{{0,2}}|\s{{1,2}}(?:{'|'.join(DOT_WORDS)})\s{{1,2}})"
HOST = re.compile(rf"\s{{1,2}}(?=[a-z0-9.-]+(?:{_DOT}[a-z0-9-]+){{0,4}}{_DOT}(?:{'|'.join(DOMAINS)})\b)")


def word_edits(text: str) -> Iterator[tuple[int, int, str]]:
    """Spelled digits, "plus" before a number, and "at" and "dot" between parts of an address.

    Between brackets the two count anywhere; as bare words only where an address goes on, since
    both are common in prose: "at" needs a host name whose last dot is disguised too and leads to a
    common domain.
    """
    free = 0
    for match in REPLACED.finditer(text):
        word, (start, end) = match[0], match.span()
        if word in DIGIT_OF:
            yield start, end, DIGIT_OF[word]
            free = end
            continue
        if word == "plus":
            new, after = "+", NUMBER.match(text, end)
        else:
            new = "." if word in DOT_WORDS or word == "." else "@"
            before = BEFORE.search(text, max(start - 5, free), start)
            if not before:
                continue
            after = (CLOSED if OPENED.match(before[0]) else GAP if new == "." else HOST).match(text, end)
            start = before.start()
        if after:
            yield start, after.end(), new
            free = after.end()


class Disguises:
    """The transducers; one is made per task."""

    def __init__(self):
        self.characters = plain_characters()
        self.unusual = set(map(chr, self.characters))

    def undone(self, text: str) -> tuple[str, list[Rewritten]]:
        """The normalised text in lower case, and the steps that changed lengths, first step first."""
        steps = []
        if not text.isascii():
            if not self.unusual.isdisjoint(set(text)):
                text = text.translate(self.characters).lower()
            steps.append(Rewritten(text, ((*m.span(), "") for m in INVISIBLE.finditer(text))))
            text = steps[-1].text
        steps.append(Rewritten(text, word_edits(text)))
        return steps[-1].text, steps


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, looked for at every @ sign, so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        match = DOMAIN.match(text, at)
        if match:
            start = begin = at
            while start == begin > free:  # the local part, from right to left in short steps
                begin = max(free, start - LOCAL_STEP)
                start = begin + len(text[begin:start].rstrip(LOCAL_CHARS))
            if start < at:
                yield start, match.end()
                free = match.end()
        at = text.find("@", max(at + 1, free))


def find_plain(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of everything that looks like personal data and passes its check.

    Matches of one kind never overlap; one that fails its check is dropped whole.
    """
    for start, end in emails(text):
        yield "email", start, end
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match.groups()):
            yield "ip", *match.span()
    for match in CARD.finditer(text):
        digits = NO_DIGIT.sub("", match[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            yield "card", *match.span()
    for match in PHONE.finditer(text):
        if 8 <= len(NO_DIGIT.sub("", match[0])) <= 15:
            yield "phone", *match.span()


def find_personal_data(text: str, disguises: Disguises) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) by kind, then start.

    What the plain text shows always counts.  A match in the normalised text is added when its
    source differs from it and no span of the same kind overlaps it.
    """
    found = {kind: [] for kind in KINDS}
    for kind, start, end in find_plain(text):
        found[kind].append((start, end, False))
    # only U+0130 becomes longer in lower case, which would shift the places
    lowered = text.replace("İ", "i").lower()
    normal, steps = disguises.undone(lowered)
    if normal != lowered:
        plain_ends = {kind: [end for _, end, _ in found[kind]] for kind in KINDS}
        plain_starts = {kind: [start for start, _, _ in found[kind]] for kind in KINDS}
        for kind, start, end in find_plain(normal):
            match = normal[start:end]
            for step in reversed(steps):
                start, end = step.source_span(start, end)
            free = bisect_right(plain_ends[kind], start) == bisect_left(plain_starts[kind], end)
            if free and lowered[start:end] != match:
                found[kind].append((start, end, True))
    return [(kind, *span) for kind in KINDS for span in sorted(found[kind])]


def _spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    disguises = Disguises()
    for texts in batches:
        yield pd.Series([[{"kind": k, "start": s, "end": e, "disguised": d}
                          for k, s, e, d in find_personal_data(text, disguises)] for text in texts],
                        index=texts.index, dtype=object)


def scan_personal_data(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id_col`` and ``found``: the spans in each whole text, in code points, end exclusive.

    A null text counts as empty and gives an empty list.  There is one output row per input
    row, repeated rows included; other columns are left out.
    """
    own_name(id_col, ("found",))
    spans = F.pandas_udf(_spans, SPAN_TYPE)
    return docs.select(column(id_col).alias(id_col), spans(text_of(text_col)).alias("found"))
