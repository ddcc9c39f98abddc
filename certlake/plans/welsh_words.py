"""Translate Welsh wordings that have no English pair, clause by clause and word by word.

The register's pairs are cut into clauses where both sides have as many.  A clause
that is known as a whole is taken so.  For the others, the pairs teach which words
correspond: each English word is shared out among the Welsh words of its clause, by
how likely they belong together and how near they stand, and the shares give better
likelihoods for the next round (expectation maximisation).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from certlake.plans.welsh import description_counts, learned_phrases, numbers, with_numbers, wording
from certlake.session import scratch_dir, stage_dir
from certlake.sources import stage, tables

ROUNDS = 8
#: How strongly words are taken to stand at the same part of a clause.  It only decides
#: between words that are always seen together: Welsh puts adjectives behind.
NEARNESS = 1.0
#: Least likelihood of a word's translation.
LEAST = 0.3
#: Every so many pairs are held out to measure the accuracy.
HELD_OUT = 4


def _kept(frame: DataFrame) -> DataFrame:
    return stage.stage_and_reload(frame, scratch_dir(frame.sparkSession, "welsh"))


def clause_pairs(phrases: DataFrame) -> DataFrame:
    """Different ``(welsh, english)`` clauses of paired wordings."""
    sides = [F.split(c, ", ?") for c in ("welsh", "english")]
    clauses = F.when(F.size(sides[0]) == F.size(sides[1]), F.arrays_zip(sides[0].alias("welsh"), sides[1].alias("english")))
    whole = F.array(F.struct("welsh", "english"))
    return phrases.select(F.inline(F.coalesce(clauses, whole))).where("welsh <> '' and english <> ''").distinct()


def learn_words(clauses: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``(word, english, likelihood)`` for words that share a clause.

    The likelihoods of a Welsh word add up to 1.
    """
    numbered = clauses.select(F.xxhash64("welsh", "english").alias("clause"), F.split("welsh", " +").alias("w"), F.split("english", " +").alias("e"))
    links = numbered.select("clause", "e", F.size("w").alias("nw"), F.posexplode("w").alias("i", "word")).select("*", F.size("e").alias("ne"), F.posexplode("e").alias("j", "english"))
    apart = F.abs((F.col("i") + 0.5) / F.col("nw") - (F.col("j") + 0.5) / F.col("ne"))
    links = _kept(links.select("clause", "j", "word", "english", F.exp(-NEARNESS * apart).alias("nearness")))
    likely = links.select("word", "english", F.lit(1.0).alias("likelihood")).distinct()
    for _ in range(rounds):
        weight = F.col("nearness") * F.col("likelihood")
        share = weight / F.sum(weight).over(Window.partitionBy("clause", "j"))
        shares = links.join(likely, ["word", "english"]).select("word", "english", share.alias("share")).groupBy("word", "english").agg(F.sum("share").alias("share"))
        likely = _kept(shares.select("word", "english", (F.col("share") / F.sum("share").over(Window.partitionBy("word"))).alias("likelihood")))
    return likely


def translate_wordings(wordings: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(welsh, english, known)`` for each of ``wordings`` (welsh).

    ``phrases`` (welsh, english) are the pairs to learn from.  ``known`` is the share of
    words that could be translated; others stay as they are.
    """
    clauses = _kept(clause_pairs(phrases))
    best = F.min(F.struct((-F.col("likelihood")).alias("order"), "english"))
    words = learn_words(clauses).where(F.col("likelihood") >= LEAST).groupBy("word").agg(best["english"].alias("by_word"))
    whole = clauses.groupBy(F.col("welsh").alias("clause")).agg(F.min("english").alias("by_clause"))
    parts = wordings.select("welsh").distinct().select("welsh", F.posexplode(F.split("welsh", ", ?")).alias("place", "clause")).join(whole, "clause", "left")
    found = parts.select("welsh", "place", "by_clause", F.posexplode(F.split("clause", " +")).alias("i", "word")).join(words, "word", "left")
    known = F.col("by_clause").isNotNull() | F.col("by_word").isNotNull()
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", F.coalesce("by_word", "word").alias("word")))), lambda x: x["word"]), " ")
    clause = found.groupBy("welsh", "place").agg(F.coalesce(F.first("by_clause"), text).alias("text"), F.count_if(known).alias("known"), F.count(F.lit(1)).alias("words"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "text"))), lambda x: x["text"]), ", ")
    return clause.groupBy("welsh").agg(joined.alias("english"), (F.sum("known") / F.sum("words")).alias("known"))


def _shared_words(left: Column, right: Column) -> Column:
    return F.size(F.array_intersect(F.split(left, "[ ,]+"), F.split(right, "[ ,]+")))


def held_out_accuracy(phrases: DataFrame) -> DataFrame:
    """Share of English words found in pairs that weren't learned from, and how many pairs."""
    order = F.row_number().over(Window.orderBy(F.xxhash64("welsh")))  # different wordings, a few thousand at most
    split = _kept(phrases.withColumn("held_out", order % HELD_OUT == 0))
    held_out = split.where("held_out").select("welsh", F.col("english").alias("right"))
    found = held_out.join(translate_wordings(held_out, split.where("not held_out")), "welsh")
    every = F.size(F.array_distinct(F.split("right", "[ ,]+")))
    return found.agg(F.count(F.lit(1)).alias("pairs"), (F.sum(_shared_words(F.col("english"), F.col("right"))) / F.sum(every)).alias("words_found"))


def unpaired_welsh(counts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Descriptions that read as Welsh and whose wording has no pair, with ``welsh``.

    A text reads as Welsh if more of its words are known from the Welsh sides
    alone than from the English ones.
    """
    sides = {c: phrases.select(F.explode(F.split(c, "[ ,]+")).alias("word")).distinct() for c in ("welsh", "english")}
    marks = sides["welsh"].withColumn("mark", F.lit(1)).join(sides["english"].withColumn("other", F.lit(1)), "word", "full")
    marks = marks.select("word", F.when(F.col("other").isNull(), 1).when(F.col("mark").isNull(), -1).otherwise(0).alias("mark"))
    single = counts.where(~F.contains("input", F.lit("|"))).withColumn("welsh", wording(F.col("input")))
    texts = single.select("welsh").distinct().join(phrases, "welsh", "left_anti")
    marked = texts.select("welsh", F.explode(F.split("welsh", "[ ,]+")).alias("word")).join(marks, "word").groupBy("welsh").agg(F.sum("mark").alias("marks"))
    return single.join(marked.where("marks > 0").select("welsh"), "welsh")


def translate_welsh_wordings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Translate the register's Welsh descriptions that have no English pair.

    Returns column_name, input, output, known (share of words translated) and rows.
    The accuracy on held-out pairs is written to the reports.
    """
    counts = _kept(description_counts(tables.read_table(spark, source_dir, tables.DOMESTIC)))
    phrases = _kept(learned_phrases(counts))
    stage.write_stage(held_out_accuracy(phrases), f"{stage_dir(spark)}/reports/welsh_accuracy")
    unpaired = _kept(unpaired_welsh(counts, phrases))
    found = unpaired.join(translate_wordings(unpaired, phrases), "welsh")
    return found.select("column_name", "input", with_numbers(F.col("english"), numbers(F.col("input"))).alias("output"), "known", "rows")
