"""Personal data in texts, plain or disguised, with offsets into the source text.

Detectors find e-mail and IP addresses, card and phone numbers.  Disguised ones are
found by small transducers that rewrite look-alike letters, spelled digits, and "at" and
"dot" spelled out, keeping for every character written the source span it stands for.
The same detectors then run over the rewritten passage, and what they find is mapped back.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.session import prepare

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBER_CHAIN = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"[0-9]+")

#: Cyrillic, Greek and full-width characters that look like the ASCII ones below them.
LOOK_ALIKES = dict(zip(
    "АВЕКМНОРСТХаеорсухіјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧο＠．＋－",
    "ABEKMHOPCTXaeopcyxijsdABEZHIKMNOPTYXo@.+-")) | {chr(0xFF10 + k): str(k) for k in range(10)} | {
    chr(0xFF21 + k): chr(65 + k) for k in range(26)} | {chr(0xFF41 + k): chr(97 + k) for k in range(26)}
#: Mathematical letters and digits stand for the ordinary ones.
MATHEMATICAL = {chr(k): plain for k in range(0x1D400, 0x1D800) if (plain := unicodedata.normalize("NFKC", chr(k))).isascii()}
#: Characters without width, which can break up an identifier unseen.
HIDDEN = re.compile("[\u00AD\u200B-\u200D\u2060\uFEFF]")
DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
          "seven": "7", "eight": "8", "nine": "9"}

_DIGIT = "(?:" + "|".join(DIGITS) + ")"
_AT = r"(?:[ ]?[\[({<][ ]?at[ ]?[\])}>][ ]?|[ ]at[ ])"
_DOT = r"(?:[ ]?[\[({<][ ]?(?:dot|\.)[ ]?[\])}>][ ]?|[ ]dot[ ])"
_NAME = r"[A-Za-z0-9_%+-]{1,64}"
#: An address with its at sign or a dot spelled out: local part, at, and a dotted domain.
#: Names have up to 64 characters, as mail allows, and up to eight parts; that keeps the search linear.
SPELLED_EMAIL = re.compile(
    rf"(?<![A-Za-z0-9_%+-]){_NAME}(?:(?:{_DOT}|\.){_NAME}){{0,7}}(?:(?P<word>[ ]at[ ])|{_AT}|@)"
    rf"[A-Za-z0-9-]{{1,63}}(?:(?:{_DOT}|\.)[A-Za-z0-9-]{{1,63}}){{1,7}}", re.I)
#: Four or more digits in a row of which some are words; dots and a plus may be spelled out too.
SPELLED_NUMBER = re.compile(
    rf"(?<![A-Za-z0-9])(?:\+[ ]?|plus[ ])?(?:{_DIGIT}|[0-9]+)(?:(?:{_DOT}|[ .()-]{{1,2}})(?:{_DIGIT}|[0-9]+)(?![A-Za-z])){{3,}}", re.I)
#: Common file endings that are no top-level domains; those that are both (py, md, sh, zip) count as domains.
FILE_ENDINGS = ("avi|bak|bmp|cfg|conf|cpp|css|csv|dat|dll|docx?|epub|exe|flac|gif|gz|hpp|html?|ini|ipynb|jpe?g|js|json|jsonl|jsx|"
                "log|odt|parquet|pdf|php|png|pptx?|rb|rst|rtf|sql|svg|tex|tiff?|tmp|toml|tsv?|tsx|txt|wav|webp|xhtml|xlsx?|xml|ya?ml")
#: What a spelled address or number can't do without; cheap to look for in every text.
BRACKET_AT = re.compile(r"[\[({<][ ]?at[ ]?[\])}>]", re.I)
#: Any domain that ends in letters may follow a bare "at", unless it looks like a file ("at config.yaml") or like
#: two sentences without a space between them ("at home.She").
AT_DOMAIN = re.compile(
    rf" at (?![A-Za-z0-9.-]*\.(?:{FILE_ENDINGS})\b(?!\.?[A-Za-z0-9-]))"
    r"(?:[A-Za-z0-9-]+\.)*(?!(?-i:[a-z0-9-]+\.[A-Z][a-z]+\b))[A-Za-z0-9-]+\.[A-Za-z]{2,}\b", re.I)
SPELLED_DOT = re.compile(_DOT, re.I)
#: Words that stand before "at" in ordinary sentences ("find us at example.com") and name nobody.
ORDINARY_WORDS = frozenset(
    "a all and are available back be begin begins contact directly find found free go help her here him homepage hosted house info is "
    "it join live located look me meet meeting more now on online or out page pages published read register see shop sign site sold "
    "started store that them there this today up us visit was website work works you".split())
#: What comes right before a name if an address follows: "write to anna at example.com".
ADDRESSING = re.compile(
    r"(?:\b(?:e-?mail|mail|write|contact|reach|message|reply|send(?:[ ]\w+)?|address)(?:[ ](?:to|is|me|us|address))*[ ]?[: ]|[:<(][ ]?)$", re.I)
NAME_SIGNS = re.compile(r"[A-Za-z][._+]?[0-9._+]|[0-9._+][A-Za-z]")
NUMBER_HINT = re.compile(rf"[ -]{_DIGIT}[ .()-]{{1,2}}(?:{_DIGIT}|[0-9])|[0-9]{_DOT}[0-9]")
DOTTED_NUMBERS = re.compile(r"\.[0-9]+\.[0-9]")
LOOK_ALIKE = re.compile("[" + "".join(map(re.escape, LOOK_ALIKES)) + "\U0001D400-\U0001D7FF]")
UNDISGUISED = str.maketrans(LOOK_ALIKES | MATHEMATICAL)
PIECE = re.compile(rf"(?P<at>{_AT})|(?P<dot>{_DOT})|(?P<digit>\b{_DIGIT}\b)|(?P<plus>\bplus[ ])", re.I)
DIGIT_GAP = re.compile(r"(?<=[0-9])[ ](?=[0-9])")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, sought from each at sign outwards, so long texts take linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > free and text[begin - 1] in LOCAL:
            begin -= 1
        match = DOMAIN.match(text, at + 1) if begin < at else None
        free = match.end() if match else at + 1
        if match:
            yield begin, free
        at = text.find("@", free)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for chain in NUMBER_CHAIN.finditer(text) if DOTTED_NUMBERS.search(text) else ():
        parts = list(NUMBER.finditer(text, *chain.span()))
        for k in range(0, len(parts) - 3, 4):
            if all(len(part[0].lstrip("0")) <= 3 and int(part[0].lstrip("0") or 0) <= 255 for part in parts[k:k + 4]):
                yield parts[k].start(), parts[k + 3].end()


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def find_plain(text: str) -> list[Span]:
    """Undisguised identifiers by kind, then place; spans of one kind don't overlap."""
    found = [("email", *span) for span in _emails(text)] + [("ip", *span) for span in _addresses(text)]
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16 and 16 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    return found + [("phone", *match.span()) for match in PHONE.finditer(text) if 8 <= len(_digits(match[0])) <= 15]


def rewrite(text: str, begin: int, end: int) -> tuple[str, list[tuple[int, int]]]:
    """The passage without disguises, and the source span of each character written."""
    written, spans, at = [], [], begin

    def copy(to: int) -> None:
        written.extend(text[at:to])
        spans.extend((k, k + 1) for k in range(at, to))

    for piece in PIECE.finditer(text, begin, end):
        copy(piece.start())
        written.append({"at": "@", "dot": ".", "plus": "+"}.get(piece.lastgroup) or DIGITS[piece[0].lower()])
        spans.append(piece.span())
        at = piece.end()
    copy(end)
    return "".join(written), spans


def _detect(passage: str, spans: list[tuple[int, int]]) -> Iterator[Span]:
    for kind, a, b in find_plain(passage):
        yield kind, spans[a][0], spans[b - 1][1]


def _is_spelled(address: str) -> bool:
    return any(sign.search(address) for sign in (SPELLED_DOT, BRACKET_AT, AT_DOMAIN))


def _names_someone(text: str, match: re.Match) -> bool:
    """Whether what comes before a bare "at" is a mailbox, not the words of a sentence.

    An ordinary word never is.  If the domain is written out as usual, as web sites are,
    the name must look like a mailbox or follow words that announce an address.
    """
    name = text[match.start():match.start("word")]
    if name.lower() in ORDINARY_WORDS:
        return False
    return bool(SPELLED_DOT.search(match[0]) or NAME_SIGNS.search(name)
                or ADDRESSING.search(text[max(0, match.start() - 40):match.start()]))


def _spelled_emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches; an "at" with a whole address after it is an ordinary word, not an at sign."""
    match = SPELLED_EMAIL.search(text)
    while match:
        after = SPELLED_EMAIL.match(text, match.end("word")) if match["word"] else None
        if after and ("@" in after[0] or _is_spelled(after[0])):
            match = after
            continue
        if _is_spelled(match[0]) and (not match["word"] or _names_someone(text, match)):
            yield match.span()
        match = SPELLED_EMAIL.search(text, match.end())


def find_disguised(text: str) -> list[Span]:
    """Identifiers that show only once disguises are undone."""
    found = []
    if not text.isascii() and HIDDEN.search(text):
        kept = [k for k, character in enumerate(text) if not HIDDEN.match(character)]
        seen = "".join(text[k] for k in kept)
        return [(kind, kept[a], kept[b - 1] + 1) for kind, a, b in find_plain(seen) + find_disguised(seen)]
    plain = text
    if not text.isascii() and LOOK_ALIKE.search(text):
        plain = text.translate(UNDISGUISED)
        found += find_plain(plain)
    folded = plain.lower()
    if "dot" in folded or BRACKET_AT.search(plain) or " at " in folded and AT_DOMAIN.search(plain):
        for place in _spelled_emails(plain):
            found += [span for span in _detect(*rewrite(plain, *place)) if span[0] == "email"]
    if NUMBER_HINT.search(folded):
        for match in SPELLED_NUMBER.finditer(plain):
            if PIECE.search(match[0]):
                passage, spans = rewrite(plain, *match.span())
                gaps = {gap.start() for gap in DIGIT_GAP.finditer(passage)}
                joined = [k for k in range(len(passage)) if k not in gaps]
                found += _detect("".join(passage[k] for k in joined), [spans[k] for k in joined])
    return found


def find_identifiers(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain spans, and the disguised ones that don't lie within another span of their kind."""
    base = find_plain(text or "")
    extra, plain, reach = [], set(base), dict.fromkeys(KINDS, 0)
    for span in sorted(plain.union(find_disguised(text or "")), key=_order):
        if span[2] > reach[span[0]]:
            reach[span[0]] = span[2]
            if span not in plain:
                extra.append(span)
    return base, extra


def _order(span: Span) -> tuple[int, int, int]:
    """By kind and start, the longest first: a span within another comes after it."""
    return KINDS.index(span[0]), span[1], -span[2]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with ``plain`` and ``disguised`` spans ``(kind, start, end)``.

    Offsets count code points of the source text; the end is exclusive.  Spans are
    ordered by kind (email, ip, card, phone), then start.  A null text has none.  Other
    columns are ignored.
    """
    prepare(docs.sparkSession)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    kind = "array<struct<kind: string, start: bigint, end: bigint>>"

    @F.arrow_udf(f"plain {kind}, disguised {kind}")
    def spans(texts: pa.Array) -> pa.Array:
        found = [find_identifiers(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in own[k]] for own in found], pa.list_(span))
             for k in (0, 1)], ["plain", "disguised"])

    return docs.select(F.col(id_col), spans(text_col).alias("found")).select(id_col, "found.*")
