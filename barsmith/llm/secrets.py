"""Secrets in texts: known forms, and strings that look random.

Known forms are found by pattern. Every other long token is put through a battery of randomness
tests for the encoding its characters suggest: chi-squared uniformity over the alphabet, the runs
test and serial correlation. Short names in code often pass such tests, so a token that passes is
reported only if it is much likelier as a random string than as a name made of words. These odds are
controlled over the whole corpus for each class of lengths, so that of the tokens reported in a class
only a small share can be expected to be ordinary names.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from barsmith.llm.text_arrays import text_slices

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ASSIGN_WORDS = (b"passw", b"secret", b"token", b"api")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")
#: '=' is padding at the end of a token; before a value it separates a name from it.
TOKEN = re.compile(rb"[A-Za-z0-9+/_-]{14,}+(?:=+(?![A-Za-z0-9+/_=-]))?")
MIN_LENGTH = 20  # with padding
KINDS = ("assign", "access", "hex", "random")

ALPHABETS = {  # what characters suggest, narrowest first
    "hex": b"0123456789abcdef", "HEX": b"0123456789ABCDEF", "base32": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": b"0123456789abcdefghijklmnopqrstuvwxyz", "BASE36": b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base62": b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
MIN_BITS = 80.0
#: The battery dismisses a token that looks less regular than this share of random ones.
LEAST_CHANCE = 0.01
REPORTED_WRONGLY = 0.05
STEPS = 10  # steps per power of ten when odds are counted

#: Letters of English text in percent.
LETTERS = {"a": 8.2, "b": 1.5, "c": 2.8, "d": 4.3, "e": 12.7, "f": 2.2, "g": 2.0, "h": 6.1, "i": 7.0, "j": 0.15, "k": 0.8, "l": 4.0, "m": 2.4,
           "n": 6.7, "o": 7.5, "p": 1.9, "q": 0.1, "r": 6.0, "s": 6.3, "t": 9.1, "u": 2.8, "v": 1.0, "w": 2.4, "x": 0.15, "y": 2.0, "z": 0.07}
#: How often one kind of character follows another in names: lower case, upper case, digit, mark.
FOLLOWS = {"lower": (0.88, 0.05, 0.03, 0.04), "upper": (0.38, 0.55, 0.03, 0.04), "digit": (0.13, 0.13, 0.60, 0.14), "mark": (0.40, 0.35, 0.15, 0.10)}

Span = tuple[str, int, int]


def known_spans(data: bytes) -> list[Span]:
    """Spans of known forms as byte offsets, by start and then kind."""
    found: list[Span] = []
    lowered = data.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(data) if len(m[2]) >= 6]
    if b"AKIA" in data:
        found += [("access", *m.span()) for m in ACCESS.finditer(data) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(data)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def infer_encoding(token: bytes) -> bytes | None:
    """The narrowest alphabet that holds the token, if it mixes letters and digits at all."""
    body = token.rstrip(b"=")
    plain = body.translate(None, b"_-+/")
    if not plain or plain.isalpha() or plain.isdigit():
        return None
    return next((x for x in ALPHABETS.values() if not body.strip(x) and not body.translate(None, x)), None)


def _upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(token: bytes, alphabet: bytes) -> float:
    """How likely a random token looks at least as regular: the smallest of three, times three."""
    body = token.rstrip(b"=")
    values = np.array([alphabet.index(x) for x in body], float)
    n, k = len(values), len(alphabet)
    counts = np.bincount(values.astype(int), minlength=k)
    chi = float(((counts - n / k) ** 2).sum() * k / n)
    # Wilson-Hilferty: the cube root of a chi-squared value is nearly normal.
    uniform = _upper_tail(((chi / (k - 1)) ** (1 / 3) - (1 - 2 / (9 * (k - 1)))) / math.sqrt(2 / (9 * (k - 1))))
    high = values >= k / 2
    a, b = int(high.sum()), int(n - high.sum())
    if not a or not b:
        return 3 * 2.0 ** (1 - n)
    runs = 1 + int((high[1:] != high[:-1]).sum())
    mean = 1 + 2 * a * b / n
    spread = math.sqrt(max(1e-9, (mean - 1) * (mean - 2) / (n - 1)))
    centred = values - values.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / max(1e-9, (centred**2).sum())) + 1 / n
    return min(1.0, 3 * min(uniform, 2 * _upper_tail(abs(runs - mean) / spread), 2 * _upper_tail(abs(serial) * math.sqrt(n))))


def _name_model() -> np.ndarray:
    """Natural logarithm of how likely a name goes on with a character (column) after another (row)."""
    chars = [(chr(x).lower(), kind) for x in range(256)
             for kind in [0 if 97 <= x <= 122 else 1 if 65 <= x <= 90 else 2 if 48 <= x <= 57 else 3]]
    share = np.array([LETTERS[c] / sum(LETTERS.values()) if kind < 2 else 0.1 if kind == 2 else 0.25 for c, kind in chars])
    kinds = np.array([kind for _, kind in chars])
    return np.log(np.array(list(FOLLOWS.values()))[kinds][:, kinds] * share)


NAME_MODEL = _name_model()


def odds_against_name(token: bytes, alphabet: bytes) -> float:
    """Power of ten by which the token is likelier as a random string than as a name.

    Of ordinary names, at most one in 10^x reaches x, so this serves as a p-value.
    """
    body = np.frombuffer(b"_" + token.rstrip(b"="), np.uint8)
    return float(-(len(body) - 1) * math.log(len(alphabet)) - NAME_MODEL[body[:-1], body[1:]].sum()) / math.log(10)


def tested_tokens(data: bytes, known: list[Span]) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, length class, step of the odds) of each token outside the known spans, given by start."""
    passed, covered = 0, 0  # known spans that start before the token's end, and where the last of them ends
    for m in TOKEN.finditer(data):
        start, end = m.span()
        while passed < len(known) and known[passed][1] < end:
            covered = max(covered, known[passed][2])
            passed += 1
        if end - start < MIN_LENGTH or covered > start:
            continue
        alphabet = infer_encoding(m[0])
        if alphabet and (end - start) * math.log2(len(alphabet)) >= MIN_BITS:
            odds = odds_against_name(m[0], alphabet) if randomness(m[0], alphabet) >= LEAST_CHANCE else 0.0
            yield start, end, int(math.log2(end - start) * 2), int(min(max(odds, 0.0), 300.0) * STEPS)


def report_steps(counts: dict[int, dict[int, int]], share: float = REPORTED_WRONGLY) -> dict[int, int]:
    """Per length class, the least step of the odds at which tokens are reported (Benjamini-Hochberg)."""
    limits = {}
    for size, steps in counts.items():
        total, held = sum(steps.values()), 0
        limits[size] = 1 << 30
        for step in sorted(steps, reverse=True):
            held += steps[step]
            if 10 ** (-step / STEPS) <= share * held / total:
                limits[size] = step
    return limits


FOUND_SCHEMA = ("doc_id bigint, known array<struct<kind:string,start:bigint,end:bigint>>, "
                "tested array<struct<start:bigint,end:bigint,size:int,step:int>>")


def scan_secrets(documents: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) of every whole text, NULL as empty.

    ``spans`` lists kind:start:end in code points, the end exclusive, in order of start and then
    kind; base_sha256 is the hash of the same list without the kind ``random``. Texts of any length are
    scanned in time proportional to it. Repeated rows give repeated results. Columns other than doc_id and text are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_type, tested_type = (pa.list_(pa.struct(x)) for x in (
            [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())],
            [("start", pa.int64()), ("end", pa.int64()), ("size", pa.int32()), ("step", pa.int32())]))
        for batch in batches:
            for part in text_slices(batch, "text"):
                all_known, all_tested = [], []
                for text in part.column("text").to_pylist():
                    data = (text or "").encode()
                    known = known_spans(data)
                    tested = list(tested_tokens(data, known))
                    if not data.isascii() and (known or tested):
                        places = sorted({x for _, a, b in known for x in (a, b)} | {x for a, b, *_ in tested for x in (a, b)})
                        point, last, points = 0, 0, {}
                        for place in places:
                            point += len(data[last:place].decode())
                            last, points[place] = place, point
                        known = [(kind, points[a], points[b]) for kind, a, b in known]
                        tested = [(points[a], points[b], size, step) for a, b, size, step in tested]
                    all_known.append([dict(zip(("kind", "start", "end"), x, strict=True)) for x in known])
                    all_tested.append([dict(zip(("start", "end", "size", "step"), x, strict=True)) for x in tested])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(all_known, known_type), pa.array(all_tested, tested_type)],
                                                 names=["doc_id", "known", "tested"])

    found = documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(find, FOUND_SCHEMA).checkpoint()
    counts: dict[int, dict[int, int]] = {}
    for r in found.select(F.explode("tested").alias("t")).groupBy("t.size", "t.step").count().collect():
        counts.setdefault(r["size"], {})[r["step"]] = r["count"]
    limits = report_steps(counts)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, known, tested in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                base = [(x["kind"], x["start"], x["end"]) for x in known]
                added = [("random", x["start"], x["end"]) for x in tested if x["step"] >= limits[x["size"]]]
                spans = sorted(base + added, key=lambda x: (x[1], KINDS.index(x[0])))
                listed, every = (",".join(f"{kind}:{a}:{b}" for kind, a, b in x) for x in (base, spans))
                kinds = [x[0] for x in base]
                rows.append((doc_id, *map(kinds.count, KINDS[:3]), hashlib.sha256(listed.encode()).hexdigest(), every))
            if rows:
                types = [*[pa.int64()] * 4, pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)],
                                                 names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return found.mapInArrow(report, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")
