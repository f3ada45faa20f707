"""Benchmark questions in training texts, also with other numbers, names and units.

Texts are reduced to templates: numbers, units after numbers and names give way to typed
placeholders. A capitalised word that begins a sentence may be a name or not, so each text has two
templates, one with the word and one with a placeholder. Windows of template words are joined with
those of the benchmark by hash.
A window counts if the values in its slots are consistent: where the question repeats a value
within it, the text must repeat its own. Further apart, equal values need not be the same quantity,
so a clash costs a match only the windows that hold it. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.sizing import broadcast_if_small
from quarry.session import scratch_path

WINDOW = 8
# Placeholders are letters for private use, which do not occur in plain text. FIRST marks words that
# may be names; POINT stands for the points and commas inside a number.
NUMBER, UNIT, NAME, FIRST, POINT = "\ue000", "\ue001", "\ue002", "\ue003", "\ue004"
UNITS = ("mm cm m km in inch inches ft feet foot yd yards mile miles mg g kg gram grams oz lb lbs "
         "ton tons ml l liter liters litre litres gallon gallons s sec seconds min minute minutes "
         "h hour hours day days week weeks month months year years percent dollar dollars cent "
         "cents euro euros pound pounds mph kmh hz khz mhz ghz kb mb gb tb w kw v degrees").split()


def slotted(text: Column) -> Column:
    """A text in lower case with every value in a slot marked by its placeholder.

    A capitalised word after a lower-case one is a name; any other may be one.
    Patterns begin with the character that is rarest, which keeps them fast.
    """
    for pattern, to in (
            (f"[{NUMBER}-{POINT}]", " "),
            (r"[.,:/](?<=\p{N}.)(?=\p{N})", POINT),
            (r"\p{Lu}(?<![\p{L}\p{N}].)\p{Ll}+", f"{FIRST}$0"),
            (rf"{FIRST}(?<=[\p{{Ll}},;] .)", NAME),
            (rf"\p{{N}}(?<![\p{{L}}\p{{N}}{POINT}].)[\p{{N}}{POINT}]*", f" {NUMBER}$0 ")):
        text = F.regexp_replace(text, pattern, to)
    return F.regexp_replace(F.lower(text), rf"({NUMBER}\S+ +){FIRST}?({'|'.join(UNITS)})(?!\p{{L}})",
                            f"$1{UNIT}$2")


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, rf"[^\p{{L}}\p{{N}}{NUMBER}-{POINT}]+"), "")


def is_slot(word: Column, first: bool) -> Column:
    return (word >= NUMBER) & (word < (POINT if first else FIRST))


def template_words(words: str, first: bool) -> Column:
    """The words of a :func:`slotted` text, one for one, with placeholders instead of values.

    Words that may be names count as names if ``first``, and as plain words otherwise.
    """
    return F.transform(words, lambda w: F.when(w < NUMBER, w).when(w >= POINT, w).when(
        w < FIRST, F.substring(w, 1, 1)).otherwise(F.lit(NAME) if first else F.substring(w, 2, 1 << 30)))


def positions(words: str, size: int) -> Column:
    """Where windows begin; null for fewer than ``size`` words, which explode() leaves out.

    A filter on the number of words would be pushed down and split every text a second time.
    """
    return F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1))


def window_hash(words: str, at: Column, size: int) -> Column:
    return F.xxhash64(F.slice(words, at, size))


def hashes(words: str, size: int) -> Column:
    return F.transform(positions(words, size), lambda i: window_hash(words, i, size))


def windows(df: DataFrame, keys: list[str], text: str, size: int) -> DataFrame:
    """``keys``, and for each window of both templates ``first`` (which one), ``at``, ``hash`` of
    the template, ``slots`` (values) and ``words`` (without marks)."""
    def each(first: bool) -> Column:
        plain = "_named" if first else "_plain"
        return F.transform(positions("_words", size), lambda i: F.struct(
            F.lit(first).alias("first"), i.alias("at"), window_hash(plain, i, size).alias("hash"),
            F.transform(F.filter(F.slice("_words", i, size), lambda w: is_slot(w, first)),
                        lambda w: F.translate(w, FIRST, NAME)).alias("slots"),
            F.transform(F.slice("_words", i, size), lambda w: F.translate(
                w, NUMBER + UNIT + NAME + FIRST, "")).alias("words")))

    return (df.select(*keys, split_words(slotted(F.col(text))).alias("_words"))
            .select("*", template_words("_words", False).alias("_plain"),
                    template_words("_words", True).alias("_named"))
            .select(*keys, F.explode(F.concat(each(False), each(True))).alias("_w"))
            .select(*keys, "_w.*"))


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str, text: str, item: str,
                 item_text: str, size: int = WINDOW) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    Result: ``doc`` (the value of ``key``), ``item``, ``at`` (first matching word, from 1),
    ``n_windows`` (matching windows of ``size`` words), and for the occurrence with most words in
    common ``n_same`` (how many) and ``share`` (of the item's windows), one row for each pair. Rows that share a
    key count as one document. Items of fewer than ``size`` words are too short to tell and match
    nothing, as are windows of which over half are slots. Null texts hold nothing.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("_text"))
    asked = (windows(benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("_text")),
                     ["item"], "_text", size)
             .where(F.size("slots") * 2 <= size)
             .select("item", "first", F.col("at").alias("item_at"), "hash", F.col("slots").alias("asked"),
                     F.col("words").alias("asked_words"))
             .distinct()
             .withColumn("n_item", F.count("*").over(Window.partitionBy("item", "first"))))
    # Hashes alone find the documents that matter; only theirs are compared slot by slot. The
    # list is written first, so that Spark knows its size when it chooses how to join.
    suspects = scratch_path(spark, "benchmark-suspects")
    (docs.select("doc", split_words(slotted(F.col("_text"))).alias("_words"))
     .select("doc", template_words("_words", False).alias("_plain"),
             template_words("_words", True).alias("_named"))
     .select("doc", F.explode(F.concat(hashes("_plain", size), hashes("_named", size))).alias("hash"))
     .join(broadcast_if_small(asked.select("hash").distinct(), 500_000), "hash", "left_semi")
     .select("doc").distinct().write.parquet(suspects))
    held = spark.read.parquet(suspects).select(F.col("doc").alias("_doc"))
    found = (windows(docs.join(held, F.col("doc").eqNullSafe(F.col("_doc")), "left_semi"), ["doc"],
                     "_text", size)
             .join(broadcast_if_small(asked, 500_000), ["hash", "first"])
             .where(F.size(F.array_distinct(F.arrays_zip("asked", "slots")))
                    == F.size(F.array_distinct("asked"))))
    same = F.filter(F.sequence(F.lit(0), F.lit(size - 1)),
                    lambda j: F.get("asked_words", j) == F.get("words", j))
    n_same = F.size(F.array_distinct(F.flatten(F.collect_set(
        F.transform(same, lambda j: j + F.col("item_at"))))))
    n = F.size(F.collect_set("item_at"))
    # One occurrence of an item keeps its distance from the item's own positions.
    return (found.groupBy("doc", "item", (F.col("at") - F.col("item_at")).alias("shift"), "first")
            .agg(n.alias("n"), F.min("at").alias("at"),
                 F.struct(n_same.alias("n_same"), (n / F.max("n_item")).alias("share")).alias("most"))
            .groupBy("doc", "item", "shift").agg(F.min("at").alias("at"), F.max("n").alias("n"),
                                            F.max("most").alias("most"))
            .groupBy("doc", "item")
            .agg(F.min("at").alias("at"), F.sum("n").alias("n_windows"), F.max("most").alias("most"))
            .select("doc", "item", "at", "n_windows", "most.*"))
