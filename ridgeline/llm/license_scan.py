"""License mentions in texts, found by ordered signature rules.

A rule runs only on texts that hold one of its keywords, so most texts cost one set
lookup. Rules overlap by design: a notice names a license, whose name holds a plain
phrase. Detections are taken by rank, then by length, then in the order of the rules,
and one that lies within a detection taken before is suppressed.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.license_signatures import Signature, signatures
from ridgeline.llm.texts import plain_words, small, utf8_texts
from ridgeline.session import ship_package


class Detection(NamedTuple):
    """Words ``first`` to ``last`` of a text, counted from 0, match rule ``rule``."""

    first: int
    last: int
    rule: int


@cache
def _rules() -> tuple[list[Signature], dict[bytes, list[int]]]:
    rules = signatures()
    by_word: dict[bytes, list[int]] = {}
    for number, rule in enumerate(rules):
        for word in rule.keywords:
            by_word.setdefault(word, []).append(number)
    return rules, by_word


def detections(words: list[bytes]) -> list[Detection]:
    """Every place where a rule matches."""
    rules, by_word = _rules()
    gated = {number for word in by_word.keys() & set(words) for number in by_word[word]}
    if not gated:
        return []
    text = b" ".join(words)
    starts = np.cumsum([0, *(len(w) + 1 for w in words)])
    found = [(m.start(), m.end(), number) for number in sorted(gated) for m in rules[number].pattern.finditer(text)]
    if not found:
        return []
    first, last, numbers = np.array(found).T
    firsts, lasts = np.searchsorted(starts, first), np.searchsorted(starts, last) - 1
    return [Detection(*d) for d in zip(firsts.tolist(), lasts.tolist(), numbers.tolist(), strict=True)]


def unsuppressed(found: list[Detection]) -> list[Detection]:
    """The detections that lie within no detection taken before them."""
    rules, _ = _rules()
    kept: list[Detection] = []
    # The widest taken intervals, none within another: both ends rise.
    firsts: list[int] = []
    lasts: list[int] = []
    for d in sorted(found, key=lambda d: (-rules[d.rule].rank, d.first - d.last, d.rule, d.first)):
        at = bisect_right(firsts, d.first)
        if at and lasts[at - 1] >= d.last:
            continue
        kept.append(d)
        low = at - (at > 0 and firsts[at - 1] == d.first)
        high = bisect_right(lasts, d.last)
        firsts[low : max(low, high)] = [d.first]
        lasts[low : max(low, high)] = [d.last]
    return sorted(kept)


_PLACE = "array<struct<label:string,kind:string,first_word:int,last_word:int,weight:double,suppressed:boolean>>"
_PLACE_TYPE = pa.list_(pa.struct([
    ("label", pa.string()), ("kind", pa.string()), ("first_word", pa.int32()), ("last_word", pa.int32()), ("weight", pa.float64()), ("suppressed", pa.bool_()),
]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rules, _ = _rules()
    for batch in small(batches):
        sizes, places = [], []
        for text in utf8_texts(batch.column(1)):
            words = plain_words(text)
            found = detections(words)
            kept = set(unsuppressed(found))
            sizes.append(len(words))
            places.append([
                {"label": rules[d.rule].label, "kind": rules[d.rule].kind, "first_word": d.first, "last_word": d.last,
                 "weight": rules[d.rule].weight, "suppressed": d not in kept}
                for d in sorted(found)
            ])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(places, _PLACE_TYPE)], ["id", "n_words", "places"])


def license_places(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, places) for every row of ``docs``.

    ``places`` lists each detection with its label, the kind of rule, its first and
    last word, how sure it is, and whether a stronger detection around it suppresses
    it. Null and empty texts have no words and no places. Rows may repeat, keys may
    be null, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return texts.mapInArrow(_scan, f"id long, n_words long, places {_PLACE}").withColumnRenamed("id", key)


def license_labels(places: DataFrame) -> DataFrame:
    """One row of counts and labels for each row of ``license_places``.

    The plain phrases (``n_base``, ``first_word``, ``last_word``, ``base_labels``)
    count wherever they stand. ``labels`` adds those of all other detections that
    were not suppressed, and ``score`` is the weight of the surest one, 0 without any.
    """
    base = F.filter("places", lambda p: p["kind"] == "phrase")
    kept = F.filter("places", lambda p: (p["kind"] == "phrase") | ~p["suppressed"])
    starts = F.transform(base, lambda p: p["first_word"].cast("long"))

    def labels(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda p: p["label"]))), ",")

    return places.select(
        *(c for c in places.columns if c != "places"), F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(kept).alias("labels"),
        F.coalesce(F.array_max(F.transform(kept, lambda p: p["weight"])), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find license mentions in every document."""
    return license_labels(license_places(spark.read.parquet(f"{sf_dir}/documents.parquet")))
