"""Personal identifiers in texts, also in disguise: e-mail and IP addresses, card and phone numbers.

Plain identifiers are found in the text itself. For disguised ones, small
transducers rewrite a copy of the text: look-alike letters and digits become
ASCII ones, runs of spelled digits become digits, and ``name (at) host (dot)
org`` becomes an address. Each rewritten character remembers the stretch of
source it stands for, so what is found in the copy maps back to exact places
in the source.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,plain:boolean>>"

_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile("[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Looks at each ``@`` once, so that long runs of letters cost no more than other text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _is_card(digits: str) -> bool:
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def plain_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of identifiers as they stand, in the order of ``KINDS`` and then of the text."""
    found = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in m[0].split("."))):
            found.append(("ip", *m.span()))
    found += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 13 and _is_card(_NO_DIGIT.sub("", m[0]))]
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return found


#: Letters and signs that look like ASCII ones: Cyrillic, Greek, and full-width forms.
_ALIKE = dict(zip("аеорсухіјѕԁһАВЕКМНОРСТХІЅοαΟΑΒΕΖΗΙΚΜΝΡΤΥΧ", "aeopcyxijsdhABEKMHOPCTXISoaOABEZHIKMNPTYX", strict=True))
_ALIKE |= {chr(c): chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
_ALIKE_TABLE = str.maketrans(_ALIKE)
_LOOKS_ALIKE = re.compile("[" + re.escape("".join(_ALIKE)) + "]")
_DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
_DIGIT = "(?:" + "|".join(_DIGITS) + ")"
_SPELLED = re.compile(rf"\b{_DIGIT}(?:[ ,-]{{1,2}}{_DIGIT}){{2,}}\b", re.IGNORECASE)
_SPELLED_DIGIT = re.compile(_DIGIT, re.IGNORECASE)
_IN_BRACKETS = re.compile(r" ?[\[({<] ?(at|dot) ?[\])}>] ?", re.IGNORECASE)
_SPOKEN = re.compile(r"(?<=[A-Za-z0-9]) at (?:[A-Za-z0-9-]+ dot )+[A-Za-z0-9-]+", re.IGNORECASE)
#: The same after a plain or bracketed sign, where the host may also have plain and bracketed dots.
_SPOKEN_HOST = re.compile(
    r"(?:[@＠]|[\[({<] ?at ?[\])}>] ?)(?:[A-Za-z0-9-]++(?:[.．]| dot | ?[\[({<] ?dot ?[\])}>] ?))+[A-Za-z0-9-]++", re.IGNORECASE
)
_SPOKEN_SIGN = re.compile(r" (at|dot) ", re.IGNORECASE)
_SIGNS = {"at": "@", "dot": "."}


def _rewrites(text: str) -> list[tuple[int, int, str]]:
    """Stretches of ``text`` that stand for something shorter, in order and without overlap."""
    found = [(*m.span(), _SIGNS[m[1].lower()]) for m in _IN_BRACKETS.finditer(text)]
    spoken = (_SPOKEN, _SPOKEN_HOST) if " dot " in text.lower() else ()
    for address in (m for pattern in spoken for m in pattern.finditer(text)):
        found += [(*m.span(), _SIGNS[m[1].lower()]) for m in _SPOKEN_SIGN.finditer(text, *address.span())]
    for run in _SPELLED.finditer(text):
        found += [(*m.span(), _DIGITS[m[0].lower()]) for m in _SPELLED_DIGIT.finditer(text, *run.span())]
    return sorted(found)


def identifiers(text: str) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end, and whether it stands there plainly, for all identifiers; starts and ends count code points.

    A disguised identifier counts only where no plain one of its kind lies.
    """
    plain = plain_identifiers(text)
    alike = not text.isascii() and _LOOKS_ALIKE.search(text) is not None
    changed = _rewrites(text)
    if not changed and not alike:
        return [(*x, True) for x in plain]
    pieces, starts, ends, at = [], [], [], 0
    for start, end, new in [*changed, (len(text), len(text), "")]:
        if start < at:
            continue
        pieces += [text[at:start], new]
        starts += [*range(at, start), *[start] * len(new)]
        ends += [*range(at + 1, start + 1), *[end] * len(new)]
        at = end
    found = [(*x, True) for x in plain]
    # Both lists are in order and without overlap within a kind, so one pass over each will do.
    known = {kind: [x[1:] for x in plain if x[0] == kind] for kind in KINDS}
    passed = dict.fromkeys(KINDS, 0)
    for kind, a, b in plain_identifiers("".join(pieces).translate(_ALIKE_TABLE)):
        a, b = starts[a], ends[b - 1]
        while passed[kind] < len(known[kind]) and known[kind][passed[kind]][1] <= a:
            passed[kind] += 1
        if passed[kind] == len(known[kind]) or known[kind][passed[kind]][0] >= b:
            found.append((kind, a, b, False))
    return sorted(found, key=lambda x: (KINDS.index(x[0]), x[1]))


def find_identifiers(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``identifiers`` of each row: kind, start, end, and whether it stands there plainly.

    Null and empty texts have none. Rows may repeat and ``doc_id`` may be null; other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))
        for batch in batches:
            for part in slices(batch):
                found = [[dict(zip(("kind", "start", "end", "plain"), x, strict=True)) for x in identifiers(t or "")] for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, kind)], names=["doc_id", "identifiers"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, identifiers {SPANS}")


def masked(text: str) -> str:
    """``text`` with each identifier replaced by its kind, such as ``<email>``; of overlapping ones, by the first."""
    pieces, at = [], 0
    for kind, start, end, _ in sorted(identifiers(text), key=lambda x: (x[1], -x[2])):
        if start >= at:
            pieces += [text[at:start], f"<{kind}>"]
            at = end
    return "".join([*pieces, text[at:]])


def mask_identifiers(docs: DataFrame) -> DataFrame:
    """``docs`` with identifiers in ``text`` masked; null texts stay null, and other columns stay as they are."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = pa.array([t if t is None else masked(t) for t in part["text"].to_pylist()], pa.string())
                yield part.set_column(part.schema.get_field_index("text"), "text", texts)

    return docs.mapInArrow(mask, docs.schema)
