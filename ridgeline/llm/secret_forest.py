"""Secrets in texts, with false positives removed by a random forest.

Candidates are long unbroken tokens. Those without a digit count if they mix cases
or if dictionary words make up less than half of their letters, so keys of letters
alone are found and ordinary compounds are not. A forest trained on labelled
findings judges each by its length, its mix of characters, how probable
its character transitions are in ordinary words, how much of it a dictionary
covers, the path it came from and the words next to it.

The dictionary holds the words that occur in at least one of 2,000 texts and gives
the character transitions. A token's own features are worked out inside its row, so
embedded files of a million characters take time in proportion to their length.
Neighbouring words are the nearest ones within 60 characters. Paths and neighbouring words enter as log odds learned from one half
of the labelled findings; the forest is fitted on the other half. All steps are
DataFrame operations; only candidates, not texts, are shuffled.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.session import ensure_checkpoint_dir

TOKEN = r"(?<![\p{L}\p{N}+/_-])(?=[+/_-]*+[A-Za-z0-9])[A-Za-z0-9+/_-]{16,}+={0,2}(?![\p{L}\p{N}])"
#: Bound on the labelled findings that are learned from.
LABELLED_ROWS = 50_000
#: Share of all texts that hold a word of the dictionary. It bounds the dictionary at 2,000 times the mean number of words in a text.
DICTIONARY_SHARE = 1 / 2_000
_ALPHABET = 26


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """(id, place, finding, path, before, after): every long token with the nearest word on each side."""
    gaps, found = F.split(F.col(text), TOKEN, -1), F.regexp_extract_all(F.col(text), F.lit(TOKEN), F.lit(0))
    rows = F.transform(found, lambda x, i: F.struct(
        i.alias("place"), x.alias("finding"),
        F.lower(F.regexp_extract(F.right(F.get(gaps, i), F.lit(60)), r"(\p{L}+)\P{L}*$", 1)).alias("before"),
        F.lower(F.regexp_extract(F.left(F.get(gaps, i + 1), F.lit(60)), r"^\P{L}*(\p{L}+)", 1)).alias("after"),
    ))
    near = docs.filter(F.col(text).rlike("[A-Za-z0-9+/_-]{16}")).select(F.col(key).alias("id"), F.col(path).cast("string").alias("path"), F.explode(rows).alias("x"))
    return near.select("id", "x.place", "x.finding", F.coalesce("path", F.lit("")).alias("path"), "x.before", "x.after")


def frequent_words(docs: DataFrame, text: str = "text", share: float = DICTIONARY_SHARE) -> DataFrame:
    """(word, n): the words of at least three letters that ``share`` of all texts hold, with the number of those texts."""
    found = docs.select(F.explode(F.array_distinct(F.split(F.lower(F.col(text)), r"[^\p{L}]+"))).alias("word")).filter("length(word) >= 3")
    return found.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= share * docs.count())


def _transition_table(dictionary: DataFrame) -> DataFrame:
    """One row: ``likely``, the log share of each pair of letters a-z in the dictionary's texts; null where a pair is unseen."""
    letters = dictionary.select("n", F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("i"), "word")
    pairs = letters.groupBy(F.col("word").substr(F.col("i"), F.lit(2)).alias("pair")).agg(F.sum("n").alias("n"))
    code = F.when(F.col("pair").rlike("^[a-z]{2}$"), (F.ascii("pair") - 97) * _ALPHABET + F.ascii(F.substring("pair", 2, 1)) - 97)
    known = F.map_from_entries(F.collect_list(F.when(code.isNotNull(), F.struct(code, F.col("n")))))
    table = pairs.agg(known.alias("known"), F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    every = F.sequence(F.lit(0), F.lit(_ALPHABET**2 - 1))
    return table.select(F.transform(every, lambda i: F.log((F.col("known")[i] + 1) / (F.col("total") + 1000))).alias("likely"))


def _mean_transition(finding: Column, likely: Column) -> Column:
    """Mean of ``likely`` over neighbouring characters; -16 for pairs that it lacks."""
    codes = F.transform(F.split(F.lower(finding), ""), lambda c: F.ascii(c) - 97)

    def letter(code: Column) -> Column:
        return code.between(0, _ALPHABET - 1)

    moves = F.zip_with(
        F.slice(codes, F.lit(1), F.length(finding) - 1), F.slice(codes, F.lit(2), F.length(finding) - 1),
        lambda a, b: F.coalesce(F.when(letter(a) & letter(b), F.get(likely, a * _ALPHABET + b)), F.lit(-16.0)),
    )
    return F.aggregate(moves, F.lit(0.0), lambda total, x: total + x) / (F.length(finding) - 1)


def _shaped(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The candidates among ``found`` with ``shape``: features of the finding alone."""
    each = found.select("finding").distinct().withColumn("token", F.sha2(F.col("finding").cast("binary"), 256))
    pieces = each.select("token", F.explode(F.regexp_extract_all(F.lower("finding"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
    # Words as long as a candidate don't count: a key that is in the texts would be its own dictionary word.
    covered = pieces.filter("length(word) < 16").join(F.broadcast(dictionary.select("word")), "word").groupBy("token").agg(F.sum(F.length("word")).alias("covered"))
    each = each.join(F.broadcast(_transition_table(dictionary))).withColumn("transitions", _mean_transition(F.col("finding"), F.col("likely"))).drop("likely")
    n = F.length("finding").cast("double")

    def share(pattern: str) -> Column:
        return F.regexp_count("finding", F.lit(pattern)) / n

    shape = F.array(
        n, share("[0-9]"), share("[A-Z]"), share("[^A-Za-z0-9]"), share("(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]|(?<=[a-z])[A-Z]"),
        F.col("transitions"), F.coalesce("covered", F.lit(0)) / n,
    )
    letters_covered = F.coalesce("covered", F.lit(0)) / F.regexp_count("finding", F.lit("[A-Za-z]"))
    unusual = F.col("finding").rlike("[0-9]|[a-z][A-Z]") | (letters_covered < 0.5)
    shapes = each.join(covered, "token", "left").filter(unusual).select("finding", shape.alias("shape"))
    return found.join(shapes, "finding")


def _odds(labelled: DataFrame, column: str) -> DataFrame:
    return labelled.groupBy(column).agg(F.log((F.sum("label") + 0.5) / (F.sum(1 - F.col("label")) + 0.5)).alias(f"{column}_odds"))


def secret_scores(
    docs: DataFrame, findings: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source", threshold: float = 0.5
) -> DataFrame:
    """(key, place, finding, score, is_secret): every candidate in ``docs``.

    ``findings`` (key, finding, is_secret) are reviewed candidates of ``docs``;
    nulls among them are ignored. ``place`` numbers the long tokens of a text.
    Null and empty texts have none. If the findings lack one of the classes,
    every score is 1, as nothing shows which candidates are false.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    dictionary = frequent_words(docs, text).checkpoint()
    found = _shaped(candidates(docs, key, text, path).checkpoint(), dictionary).checkpoint()
    known = findings.select(F.col(key).alias("id"), "finding", F.col("is_secret").cast("int").alias("label")).dropna().distinct()
    share = LABELLED_ROWS / max(1, known.count())
    drawn = known.filter(F.pmod(F.xxhash64("id", "finding"), F.lit(1_000_003)) < share * 1_000_003)
    labelled = found.join(drawn, ["id", "finding"]).withColumn("half", F.pmod(F.xxhash64("finding", "id", F.lit(1)), F.lit(2))).checkpoint()
    names = ("path", "before", "after")
    odds = [_odds(labelled.filter("half = 0"), name).checkpoint() for name in names]

    def features(frame: DataFrame) -> DataFrame:
        for name, table in zip(names, odds, strict=True):
            frame = frame.join(F.broadcast(table), name, "left")
        more = F.array(*(F.coalesce(f"{name}_odds", F.lit(0.0)) for name in names))
        return frame.withColumn("features", array_to_vector(F.concat("shape", more)))

    train = features(labelled.filter("half = 1")).select("features", F.col("label").cast("double").alias("label")).checkpoint()
    if train.select("label").distinct().count() < 2:
        scored = found.withColumn("score", F.lit(1.0))
    else:
        forest = RandomForestClassifier(numTrees=50, maxDepth=8, minInstancesPerNode=2, seed=11).fit(train)
        scored = forest.transform(features(found)).withColumn("score", vector_to_array("probability")[1])
    return scored.select(F.col("id").alias(key), "place", "finding", "score", (F.col("score") >= threshold).alias("is_secret"))
