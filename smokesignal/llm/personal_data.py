"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Base kinds are found by exact patterns: e-mail addresses, IPv4 addresses,
payment cards (12 to 19 digits that pass the Luhn check) and international
phone numbers.  Bank account numbers (IBAN, of the length that their country
prescribes and confirmed modulo 97) come on top.
Each span has a score: a prior for its kind, more for a passed checksum, and
more or less for words near it that speak for or against the kind.

Edge cases: a null or empty text has no spans.  Offsets count code points and
exclude the end.  Kinds are judged independently, so spans of different kinds
may overlap.  Repeated rows each keep their own result, and an existing
column with the name of the result is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from smokesignal.llm.textbuffer import text_slices

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban")

SPAN = "struct<kind:string,start:int,end:int,score:double>"

#: The local part of an address ends at its @, so the search starts there.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?")
#: Characters of an account number by country.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FO FK GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
        27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}

#: Words near a span that speak for its kind, or for a harmless number.
CONTEXT = {
    "email": ("mail", "contact", "write", "address", "reply"),
    "ip": ("ip", "host", "server", "address", "login"),
    "card": ("card", "visa", "mastercard", "credit", "payment", "cvv"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "whatsapp"),
    "iban": ("iban", "bank", "account", "transfer", "bic"),
}
AGAINST = ("version", "order", "invoice", "isbn", "serial", "release")
_WORD = re.compile(r"[a-z]+")
_NEAR = 40
_PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.5, "phone": 0.6, "iban": 0.5}
_CHECKSUM_GAIN, _CONTEXT_GAIN = 0.3, 0.15


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn checksum of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number without spaces has remainder 1 modulo 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    taken = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > taken and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
            taken = domain.end()
        at = domain.end() if domain else at + 1


def _matches(pattern: re.Pattern, confirms: Callable[[str], bool]):
    def find(text: str) -> Iterator[tuple[int, int]]:
        return (m.span() for m in pattern.finditer(text) if confirms(m[0]))

    return find


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, without a word in capitals or digits that follows them."""
    at = 0
    while match := _IBAN.search(text, at):
        start, at = match.start(), match.start() + 1
        places = [n for n in range(start, match.end()) if text[n] != " "]
        length = _IBAN_LENGTHS.get(match[0][:2])
        # Of a country without a known length, the longest number that is confirmed.
        for size in [length] if length else range(len(places), 14, -1):
            if size > len(places):
                break
            end = places[size - 1] + 1
            whole = not (text[end : end + 1].isascii() and text[end : end + 1].isalnum())
            if whole and mod97(text[start:end].replace(" ", "")):
                yield start, end
                at = end
                break


def _digits(value: str) -> str:
    return "".join(c for c in value if c in "0123456789")


def _is_address(value: str) -> bool:
    parts = (part.lstrip("0") for part in value.split("."))
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


_FINDERS = {
    "email": _emails,
    "ip": _matches(_ADDRESS, _is_address),
    "card": _matches(_CARD, lambda v: 12 <= len(d := _digits(v)) <= 19 and luhn(d)),
    "phone": _matches(_PHONE, lambda v: 9 <= len(_digits(v)) <= 15),
    "iban": _accounts,
}


def _score(text: str, kind: str, start: int, end: int) -> float:
    near = text[max(0, start - _NEAR) : start] + " " + text[end : end + _NEAR]
    words = set(_WORD.findall(near.lower()))
    score = _PRIOR[kind] + _CHECKSUM_GAIN * (kind in ("card", "iban"))
    score += _CONTEXT_GAIN * bool(words.intersection(CONTEXT[kind]))
    score -= _CONTEXT_GAIN * bool(words.intersection(AGAINST))
    return round(min(1.0, max(0.0, score)), 2)


def find_spans(text: str) -> list[dict]:
    """All spans of one text by start, then by kind in the order of ``KINDS``."""
    found = [
        (start, number, end)
        for number, kind in enumerate(KINDS)
        for start, end in _FINDERS[kind](text)
    ]
    return [
        {"kind": KINDS[n], "start": s, "end": e, "score": _score(text, KINDS[n], s, e)}
        for s, n, e in sorted(found)
    ]


def add_spans(df: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add the array of personal-data spans of every text."""
    df = df.drop(spans) if spans != text else df
    kind = df.sparkSession.createDataFrame([], f"spans array<{SPAN}>").schema["spans"].dataType
    assert isinstance(kind, ArrayType)
    arrow = pa.list_(
        pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            found = [find_spans(t) if t else [] for t in part.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(found, arrow)], names=[*part.schema.names, spans]
            )

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField(spans, kind)]))


def _joined(spans) -> F.Column:
    listed = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(listed, ",")


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: spans of each base kind, their digest, and all spans as text."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = add_spans(documents)
    spans = F.col("spans")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in BASE_KINDS
    ]
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"),
        _joined(spans).alias("spans"),
        F.array_max(F.transform(spans, lambda s: s["score"])).alias("top_score"),
    )
