"""Personal data in texts: strict formats, and more spans chosen by boosted trees.

Strict spans (e-mail and IP addresses, card and phone numbers in their usual form) are always reported. Generators with
a high recall propose further, overlapping spans: numbers with other separators, addresses written with "at", and strings
that may be passwords or access tokens. Weak rules label what is clear, such as a number behind the word "phone" or a
string behind "password"; the rest teaches nothing. From these labels, gradient-boosted trees learn how format and
context of personal data look. A proposal is taken if its score reaches its kind's threshold, the lowest one that keeps
the wanted precision on labelled spans that were held back from training.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm.graph import written
from tabsight.operators.ranking import add_quantile_bucket, running_totals
from tabsight.sources.tables import read_table

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "secret")
TREES, DEPTH = 10, 4
PRECISION = 0.95

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[+(]?[0-9][0-9 ().,/:-]{5,}[0-9]")
_ADDRESS = re.compile(r"[^\s@]{1,64} ?(?:@|[(\[] ?at ?[)\]]) ?[^\s@]{1,253}")
_STRING = re.compile(r"[A-Za-z0-9+/_-]{12,}={0,2}")
_DIGIT = re.compile(r"[0-9]")
_LETTER = re.compile(r"[A-Za-z]")
_SWITCH = re.compile(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")
_PHONE_HINT = re.compile(r"(tel|phone|call|fax|mobil)[a-z]*[.: ]*$", re.IGNORECASE)
_LOCAL_PHONE = re.compile(r"\([0-9]{3}\) ?[0-9]{3}[ -][0-9]{4}")
_DATE = re.compile(r"[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4}")
_SECRET_HINT = re.compile(r"(passw(or)?d|pwd|token|secret|api[_-]?key|access[_-]?key)[\"']? ?[:=] ?[\"']?$", re.IGNORECASE)
_HINT = re.compile(r"(mail|tel|phone|call|fax|mobil|card|visa|account|addr|\bip\b)", re.IGNORECASE)


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost, non-overlapping addresses, found from their @ so that long words without one cost nothing."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain and at > done and text[at - 1] in _LOCAL:
            start = at - 1
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            done = domain.end()
            out.append((start, done))
        at = text.find("@", max(at + 1, done))
    return out


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    double = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return sum(double[int(d)] if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all spans in strict form, by kind, then start."""
    out = [(0, a, b) for a, b in emails(text)]
    if _DIGIT.search(text):
        out += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                out.append((2, *m.span()))
        if "+" in text:
            out += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return out


def proposed_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all spans that may be personal data; they may overlap."""
    out = [(0, *m.span()) for m in _ADDRESS.finditer(text)] if "@" in text or "at" in text else []
    for m in _NUMBER.finditer(text) if _DIGIT.search(text) else ():
        digits, dots = len(_DIGIT.findall(m[0])), m[0].count(".")
        out += [(kind, *m.span()) for kind, fits in ((1, dots >= 3), (2, 12 <= digits <= 20), (3, 7 <= digits <= 15)) if fits]
    if _DIGIT.search(text):
        out += [(3, *m.span()) for m in _LOCAL_PHONE.finditer(text) if (3, *m.span()) not in out]
        out += [(4, *m.span()) for m in _STRING.finditer(text) if _DIGIT.search(m[0])]
    return out


def weak_label(text: str, kind: int, start: int, end: int) -> float | None:
    """1 or 0 where the form or the words before a proposed span tell what it is, else None."""
    span, before = text[start:end], text[max(0, start - 24) : start]
    digits = "".join(_DIGIT.findall(span))
    inside = text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
    if kind == 0:
        return float("." in re.split(r"@|at ?[)\]]", span)[-1].strip(" .,;:"))
    if kind == 1:
        return 0.0 if inside or any(int(p) > 255 for p in re.findall("[0-9]{1,9}", span)) else None
    if kind == 2:
        return float(not inside and 13 <= len(digits) <= 19 and passes_luhn(digits))
    if kind == 3:
        if inside or _DATE.search(span):
            return 0.0
        if 9 <= len(digits) <= 15 and (_PHONE_HINT.search(before) or _LOCAL_PHONE.fullmatch(span)):
            return 1.0
        return None if "+" in text[max(0, start - 3) : end] or "(" in span else 0.0  # a bare number is no phone number
    if not _LETTER.search(span):
        return 0.0
    return 1.0 if _SECRET_HINT.search(before) else None


def span_features(text: str, kind: int, start: int, end: int) -> list[float]:
    """Format and context of a span, without the checks of strict spans."""
    span, before, after = text[start:end], text[start - 1 : start], text[end : end + 1]
    counts = [sum(c in group for c in span) for group in ("0123456789", ".", " ", "-", "()", "/:,", "@")]
    return [
        *(float(kind == k) for k in range(len(KINDS))),
        float(len(span)),
        *map(float, counts),
        float(sum(c.isalpha() for c in span)),
        float(span[:1] == "+"),
        float(before.isalnum()),
        float(after.isalnum()),
        float(before in ("", " ", "\n")),
        float(after in ("", " ", "\n", ".", ",")),
        float(bool(_HINT.search(text[max(0, start - 24) : start]))),
        float(len(_SWITCH.findall(span))),
        float(bool(_SECRET_HINT.search(text[max(0, start - 24) : start]))),
    ]


_SPAN = "struct<kind: int, start: int, end: int, strict: boolean, label: double, features: array<double>>"


def _find(batches):
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_()), ("label", pa.float64()), ("features", pa.list_(pa.float64()))]))
    for batch in batches:
        rows = []
        for text in batch.column(1):
            text = text.as_py() or ""
            strict = strict_spans(text)
            known = set(strict)
            spans = [(s, True) for s in strict] + [(s, False) for s in proposed_spans(text) if s not in known]
            rows.append([{"kind": k, "start": a, "end": b, "strict": sure, "label": 1.0 if sure else weak_label(text, k, a, b), "features": span_features(text, k, a, b)} for (k, a, b), sure in spans])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=["id", "spans"])


def thresholds(scored: DataFrame, precision: float) -> list[float]:
    """Per kind, the lowest score from which on at least ``precision`` of the spans are right.

    ``scored`` has (kind, label, score, n), each row standing for ``n`` spans. One more, wrong, is added to each kind, so that
    a few spans prove nothing.
    """
    each = written(scored.sparkSession, scored.groupBy("kind", (-F.col("score")).alias("down")).agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("right")), "scores")
    sums = running_totals(add_quantile_bucket(each, ["kind"], "down"), ["kind"], ["down"], {"all_n": "n", "all_right": "right"}, "_bucket")
    good = sums.where(F.col("all_right") / (F.col("all_n") + 1) >= precision).groupBy("kind").agg((-F.max("down")).alias("score"))
    found = {r["kind"]: r["score"] for r in good.collect()}
    return [found.get(kind, 2.0) for kind in range(len(KINDS))]


def _named(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    parts = F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"]))
    return F.array_join(parts, ",")


def personal_spans(docs: DataFrame, precision: float = PRECISION, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_spans) for every row of ``docs``.

    The first counts and ``base_sha256`` are of the strict spans; ``spans`` lists all ``n_spans`` spans as kind:start:end, by kind, then
    start, in code points. A proposal that overlaps a strict span, or a better proposal, is not taken. A null text
    counts as an empty one. Ids must be unique and not null. Without labelled spans of both sorts to learn from, or with
    too few to prove the precision, only strict spans are reported.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = written(docs.sparkSession, rows.mapInArrow(_find, f"id {rows.schema['id'].dataType.simpleString()}, spans array<{_SPAN}>"), "spans")
    each = found.select("id", F.explode("spans").alias("s")).select("id", "s.*", array_to_vector("s.features").alias("x"))
    place = F.xxhash64("id", "kind", "start", "end")
    # Many spans look alike to the trees, so each sort is kept once, with its number. A fifth of the spans sets the thresholds.
    known = each.where("label is not null").groupBy("kind", "label", "features", (F.pmod(place, F.lit(5)) == 0).alias("held")).agg(F.count("*").alias("n"))
    known = written(docs.sparkSession, known.sortWithinPartitions("kind", "label", "features"), "training").withColumn("x", array_to_vector("features"))
    added = found.select("id").limit(0).withColumn("added", F.lit(None).cast("array<struct<kind: int, start: int, end: int, score: double>>"))
    if known.where("not held").select("label").distinct().count() == 2:
        model = GBTClassifier(featuresCol="x", labelCol="label", weightCol="n", maxIter=TREES, maxDepth=DEPTH, seed=3).fit(known.where("not held"))
        score = vector_to_array("probability")[1]
        limits = thresholds(model.transform(known.where("held")).select("kind", "label", "n", score.alias("score")), precision)
        taken = model.transform(each.where("not strict")).withColumn("score", score)
        taken = taken.where(F.col("score") >= F.element_at(F.array(*map(F.lit, limits)), F.col("kind") + 1))
        added = taken.groupBy("id").agg(F.collect_list(F.struct("kind", "start", "end", "score")).alias("added"))
    strict = F.filter("spans", lambda s: s["strict"])
    out = found.select("id", strict.alias("strict")).join(added, "id", "left")

    def overlap(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    def better(a: Column, b: Column) -> Column:
        return F.struct(-a["score"], a["start"], a["end"], a["kind"]) < F.struct(-b["score"], b["start"], b["end"], b["kind"])

    free = F.filter(F.coalesce("added", F.array()), lambda a: ~F.exists("strict", lambda s: overlap(a, s)))
    out = out.withColumn("free", free)
    chosen = F.filter("free", lambda a: ~F.exists("free", lambda b: overlap(a, b) & better(b, a)))
    plain = [F.transform(c, lambda s: F.struct(s["kind"], s["start"], s["end"])) for c in (F.col("strict"), chosen)]
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(STRICT_KINDS)]
    return out.select(F.col("id").alias(id_col), *counts, F.sha2(_named(F.col("strict")), 256).alias("base_sha256"), _named(F.array_sort(F.concat(*plain))).alias("spans"), (F.size("strict") + F.size(chosen)).cast("long").alias("n_spans"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_spans(read_table(spark, base_dir, "documents"))
