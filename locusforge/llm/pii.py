"""Personal data in texts: exact format rules, widened by a boosted-tree model over candidates.

Format rules find e-mail addresses, IP addresses, payment cards and phone numbers. Generators with
high recall then propose further, overlapping spans (numbers without their country code or beside
other numbers, addresses written with "[at]" and "[dot]"), boosted trees score them by format and context, and spans above
a calibrated threshold are added. Spans of the rules always stay.

The trees learn from the table itself: spans of the rules, also rewritten in the looser forms, are
examples of personal data; other candidates and ordinary numbers are counter-examples.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusforge import session
from locusforge.llm.boosting import BoostedTrees
from locusforge.llm.hashing import doc_slices
from locusforge.llm.tables import sample

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind only saves retries inside a run of digits, which could not match either.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
DIGITS = re.compile(r"[0-9]+")

NUMBERS = re.compile(r"[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}")
ADDRESSES = re.compile(
    r"[A-Za-z0-9._%+-]{1,64} ?(?:@|\[at\]|\(at\)) ?[A-Za-z0-9-]{1,63}"
    r"(?: ?(?:\.|\[dot\]|\(dot\)) ?[A-Za-z0-9-]{2,63})+", re.IGNORECASE)
# The look-ahead lets overlapping addresses match.
LOOSE_IP = re.compile(
    r"(?<![0-9])(?=([0-9]{1,3}"
    r"(?:(?:\.| \. | ?(?:\[\.\]|\(\.\)|\[dot\]|\(dot\)) ?)[0-9]{1,3}){3})(?![0-9]))", re.IGNORECASE)
YEAR = re.compile(r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])")
GROUP_BEFORE = re.compile(r"([0-9]+)[ ().-]{0,2}[+(]?$")
GROUP_AFTER = re.compile(r"[ ().-]{0,2}[+(]?([0-9]{1,20})")
CUES = {
    "email": re.compile(r"mail|contact|write|address|kontakt|correo|courriel", re.IGNORECASE),
    "ip": re.compile(r"\bip\b|host|server|login", re.IGNORECASE),
    "card": re.compile(r"card|visa|pay|karte|carte|tarjeta", re.IGNORECASE),
    "phone": re.compile(r"phone|tel|call|mobile|fax|anruf|appel|llam", re.IGNORECASE),
}
CONTEXT = 24
SAMPLE_TEXTS = 4000
MOST_EXAMPLES = 100_000  # 26 features of 4 bytes each
WRONG_SPANS = 6  # counter-examples taken from around one span
LEAST_PRECISION = 0.98


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment card numbers."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each "@" outwards so that long texts cost linear time."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = at + 1
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", done)


def rule_spans(text: str) -> list[Span]:
    """Spans of the format rules, by kind in the order of KINDS and then by start."""
    spans = [("email", *s) for s in find_emails(text)]
    if not DIGIT.search(text):
        return spans
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGIT.findall(m[0])) <= 15]
    return spans


def candidates(text: str) -> list[Span]:
    """Overlapping spans that might be personal data. In a run of numbers, everything from the start
    of one group of digits to the end of one is proposed as each kind whose digit count it has."""
    out: list[Span] = []
    if "@" in text or "[" in text or "(" in text:
        out += [("email", *m.span()) for m in ADDRESSES.finditer(text)]
    if not DIGIT.search(text):
        return out
    out += [("ip", *m.span(1)) for m in LOOSE_IP.finditer(text) if all(int(n) <= 255 for n in DIGITS.findall(m[1]))]
    for m in NUMBERS.finditer(text):
        groups = [g.span() for g in DIGITS.finditer(text, *m.span())]
        for i, (start, _) in enumerate(groups):
            start -= start > m.start() and text[start - 1] in "+("
            n = 0
            for low, end in islice(groups, i, i + 19):
                n += end - low
                if n > 19:
                    break
                out += [("phone", start, end)] * (7 <= n <= 15) + [("card", start, end)] * (13 <= n <= 19)
    return out


def features(text: str, span: Span) -> list[float]:
    """Format of a span and of the text around it."""
    kind, start, end = span
    s = text[start:end]
    groups = [len(g) for g in re.findall(r"[0-9]+", s)] or [0]
    before, after = text[max(0, start - CONTEXT):start], text[end:end + 2]
    letters = sum(map(str.isalpha, s))
    left, right = GROUP_BEFORE.search(before), GROUP_AFTER.match(text, end)
    return [
        len(s), sum(groups), len(groups), max(groups), min(groups), groups[-1], groups[0], letters,
        s.count("."), s.count("-"), s.count(" "), s.count("("), s[0] == "+", "@" in s, "[" in s,
        passes_luhn("".join(DIGIT.findall(s)) or "1"),
        before[-1:].isalnum(), after[:1].isalnum(), before[-1:] in "\"'=#$/:_-.,",
        after[:1] in "%$/:_-=" and after != "", sum(map(str.isdigit, before)), bool(CUES[kind].search(before)),
        len(left[1]) if left else 0, len(right[1]) if right else 0, s.lstrip("(")[:1] == "0", bool(YEAR.search(s)),
    ]


def looser_forms(text: str, span: Span) -> Iterator[tuple[str, Span]]:
    """The text with a rule's span rewritten as people also write it."""
    kind, start, end = span
    s = text[start:end]
    forms = []
    if kind == "email":
        forms = [s.replace("@", " [at] ").replace(".", " [dot] "), s.replace("@", "(at)")]
    elif kind == "phone":
        local = re.sub(r"^\+[0-9]+ ?", "", s)
        digits = "".join(DIGIT.findall(local))
        forms = [local, re.sub(r"[ ()]+", "-", local).strip("-"), re.sub(r"[()]", "", local),
                 *(f"0{digits[:cut]} {digits[cut:end]}" for cut, end in ((2, 9), (3, 10), (4, 10))),
                 f"+{digits[-2:]} {digits[:3]} {digits[3:]}"]
    elif kind == "ip":
        forms = [s.replace(".", dot) for dot in ("[.]", " [dot] ", "(.)", " . ")]
    elif kind == "card":
        digits = "".join(DIGIT.findall(s))
        forms = [sign.join(digits[i:i + 4] for i in range(0, len(digits), 4)) for sign in ". -"]
    for form in forms:
        yield text[:start] + form + text[end:], (kind, start, start + len(form))


def beside(text: str, span: Span, number: str, first: bool) -> tuple[str, Span]:
    """The text with a number written right before or after the span."""
    kind, start, end = span
    if not first:
        return f"{text[:end]} {number}{text[end:]}", span
    return f"{text[:start]}{number} {text[start:]}", (kind, start + len(number) + 1, end + len(number) + 1)


def ordinary_numbers(rng: np.random.Generator) -> str:
    """A number that names nobody: a date, an amount, a measurement, a version, an order code or a list."""
    a, b, c = (int(v) for v in rng.integers(1, 28, 3))
    return [f"20{b:02d}-{a % 12 + 1:02d}-{c:02d}", f"{b}.{a % 12 + 1}.20{c:02d}", f"{a}.{b * 37}.{c * 411}",
            f"{a * 1000 + b}.{c:02d}00", f"{a * 7919 * b * c * 104729 + 10 ** 8}",
            f"20{a:02d}-20{b:02d}", f"{a} {b} {c} {a + b} {b + c}",
            f"{a}. {a + 1}. {a + 2}. {a + 3}", f"20{b:02d}", f"{a}.{c * 3:02d}"][int(rng.integers(10))]


@dataclass
class PiiModel:
    """One set of trees and one threshold for each kind that the sample can teach."""

    trees: dict[str, tuple[BoostedTrees, float]]

    def added(self, text: str, taken: list[Span]) -> list[Span]:
        """Candidates above their threshold, best first, that overlap no span already taken."""
        covered = bytearray(len(text))
        for _, s, e in taken:
            covered[s:e] = b"\1" * (e - s)
        found = [c for c in candidates(text) if c[0] in self.trees and covered.find(1, c[1], c[2]) < 0]
        if not found:
            return []
        scored = []
        for kind in {c[0] for c in found}:
            own = [c for c in found if c[0] == kind]
            trees, threshold = self.trees[kind]
            p = trees.probability(np.array([features(text, c) for c in own], float))
            scored += [(-v, c) for v, c in zip(p.tolist(), own, strict=True) if v >= threshold]
        out: list[Span] = []
        for _, c in sorted(scored):
            if covered.find(1, c[1], c[2]) < 0:
                covered[c[1]:c[2]] = b"\1" * (c[2] - c[1])
                out.append(c)
        return out


def examples(text: str, rng: np.random.Generator) -> Iterator[tuple[str, int, list[float]]]:
    """Kind, label and features of what one text teaches."""
    known = rule_spans(text)
    for kind, start, end in known:
        lo = max(0, start - 2 * CONTEXT)
        near, span = text[lo:end + 2 * CONTEXT], (kind, start - lo, end - lo)
        for changed, s in [(near, span), *looser_forms(near, span)]:
            yield kind, 1, features(changed, s)
            if kind not in ("card", "phone"):
                continue
            # Beside another number the whole span is right, and no part of it or more than it.
            other = ordinary_numbers(rng) if rng.random() < 0.5 else changed[s[1]:s[2]]
            crowded, s = beside(changed, s, other, rng.random() < 0.5)
            yield kind, 1, features(crowded, s)
            wrong = [c for c in candidates(crowded) if c != s and c[1] < s[2] and s[1] < c[2]]
            for i in rng.permutation(len(wrong))[:WRONG_SPANS]:
                yield wrong[i][0], 0, features(crowded, wrong[i])
        number = ordinary_numbers(rng)
        changed = near[:span[1]] + number + near[span[2]:]
        for k in ("phone", "card", "ip"):
            yield k, 0, features(changed, (k, span[1], span[1] + len(number)))
        numbers = " ".join(ordinary_numbers(rng) for _ in range(3))
        changed = near[:span[1]] + numbers + near[span[2]:]
        wrong = [c for c in candidates(changed) if span[1] <= c[1] and c[2] <= span[1] + len(numbers)]
        for i in rng.permutation(len(wrong))[:WRONG_SPANS]:
            yield wrong[i][0], 0, features(changed, wrong[i])
    for c in candidates(text):
        if not any(k == c[0] and c[1] < e and s < c[2] for k, s, e in known):
            yield c[0], 0, features(text, c)


def train(examples_of: dict[str, tuple[np.ndarray, np.ndarray]], seed: int = 7) -> PiiModel:
    """Fit the trees of each kind to its labels and features, and set its threshold on examples kept out
    of the fit: the lowest score at which the share of true spans is at least LEAST_PRECISION. A kind
    with too few examples gets no trees, so only its rules apply."""
    rng = np.random.default_rng(seed)
    model = {}
    for kind in KINDS:
        y, x = examples_of.get(kind, (np.zeros(0), np.zeros((0, 0))))
        if y.sum() < 10:
            continue
        order = np.lexsort([*x.T[::-1], y])  # whatever the order of the tasks
        y, x = y[order], x[order]
        if y.all():  # nothing else looks like this kind: the format decides
            y, x = np.append(y, np.zeros(20)), np.vstack([x, np.zeros((20, x.shape[1]))])
        held = rng.random(len(y)) < 0.3
        trees = BoostedTrees().fit(x[~held], y[~held])
        p, truth = trees.probability(x[held]), y[held]
        order = np.argsort(-p)
        precision = np.cumsum(truth[order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(precision >= LEAST_PRECISION)
        model[kind] = (trees, max(0.5, float(p[order][good[-1]])) if len(good) else 1.1)
    return PiiModel(model)


def fit(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS, most_examples: int = MOST_EXAMPLES) -> PiiModel:
    """Train on about ``sample_texts`` whole texts that hold digits or "@"; the tasks turn them
    into examples, of which about ``most_examples`` reach the driver, as features and no text."""
    session.ship_package(docs.sparkSession)

    def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in doc_slices(batch):
                rows = [r for t in part.column("text").to_pylist()
                        for r in examples(t, np.random.default_rng(len(t)))]
                values = np.array([r[2] for r in rows], np.float32)
                offsets = np.arange(len(rows) + 1, dtype=np.int32) * (values.shape[1] if len(rows) else 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int32()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))],
                    ["kind", "label", "features"])

    texts = sample(docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]")), sample_texts)
    taught = session.checkpoint(texts.select("text").mapInArrow(teach, "kind string, label int, features array<float>"), "examples")
    found = sample(taught, most_examples).toArrow()
    kinds, labels = found["kind"].to_numpy(), found["label"].to_numpy()
    features_of = found["features"].combine_chunks().flatten().to_numpy().reshape(len(labels), -1) if len(labels) else None
    del found
    return train({k: (labels[kinds == k].astype(float), features_of[kinds == k]) for k in set(kinds)})


def all_spans(text: str, model: PiiModel) -> tuple[list[Span], list[Span]]:
    """Spans of the rules, and these with the model's, both by kind and start."""
    base = rule_spans(text)
    order = {k: i for i, k in enumerate(KINDS)}
    return base, sorted(base + model.added(text, base), key=lambda s: (order[s[0]], s[1], s[2]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def find(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Personal data of every text, by code points with the end exclusive.

    Returns doc_id; n_email, n_ip, n_card and n_phone, the spans of the format rules; base_sha256,
    the digest of their list; and spans, the list with the model's spans as kind:start:end. A null
    text counts as empty; repeated rows stay; other columns are not read.
    """
    session.ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in doc_slices(batch):
                found = [all_spans(t or "", shared.value) for t in part.column("text").to_pylist()]
                counts = [pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64()) for k in KINDS]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *counts,
                     pa.array([hashlib.sha256(written(base).encode()).hexdigest() for base, _ in found], pa.string()),
                     pa.array([written(spans) for _, spans in found], pa.string())],
                    ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    counts = ", ".join(f"n_{k} bigint" for k in KINDS)
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, {counts}, base_sha256 string, spans string")


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """The rows of ``docs`` with every span replaced by its kind in brackets. A null text stays
    null; all other columns pass unchanged, but n_chars, where present, follows the new text."""
    session.ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def redacted(text: str | None) -> str | None:
        if not text:
            return text
        out, at = [], 0
        for kind, start, end in sorted(all_spans(text, shared.value)[1], key=lambda s: (s[1], -s[2])):
            if start >= at:
                out += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join(out) + text[at:] if out else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in doc_slices(batch):
                place = part.schema.get_field_index("text")
                texts = pa.array(map(redacted, part.column(place).to_pylist()), part.schema.field(place).type)
                yield part.set_column(place, part.schema.field(place), texts)

    out = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))
    return out.select(docs.columns)
