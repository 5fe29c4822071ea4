"""Quality rules on word counts and on how far a text strays from its language.

Two histograms describe each document: one of character classes and one of
its language's most common words.  Their Jensen-Shannon distances to the
language's own averages over the corpus tell ordinary prose from symbol
noise, shouting, tables and loops.  Short texts are too noisy for the
distances, so each has a minimum length under which it passes.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.common import column, materialise, text_chunks

# Character classes: lower-case letter, upper-case letter, other letter, digit,
# space, line break, sentence mark, bracket or quote, hash-like symbol, other.
CLASSES = 10
SENTENCE_MARKS, BRACKETS, SYMBOLS = ".,;:!?'-’", "()[]{}<>\"«»„“”", "#*$%&|<>@=_+^~\\/"
COMMON_WORDS = 60
MIN_CHARACTERS = 200
MIN_WORDS = 80
MAX_CLASS_DISTANCE = 0.22
MAX_WORD_DISTANCE = 0.42
MIN_BASE_WORDS = 50
MAX_TALLY = 400_000

_COUNTED_SYMBOLS = "#*$%&|<>"


def _class_table() -> np.ndarray:
    """Class of every code point under 0x10000; those above count as other."""
    table = np.full(0x10000, 9, np.uint8)
    for code in range(0x10000):
        char = chr(code)
        if char.isalpha():
            table[code] = 0 if char.islower() else 1 if char.isupper() else 2
        elif char.isdigit():
            table[code] = 3
        elif char == "\n":
            table[code] = 5
        elif char.isspace():
            table[code] = 4
    for number, chars in ((6, SENTENCE_MARKS), (7, BRACKETS), (8, SYMBOLS)):
        table[[ord(c) for c in chars]] = number
    return table


def repeated_words(words: list) -> int:
    """Words that lie in a window of three words found at least twice in the text."""
    if len(words) < 4:
        return 0
    numbers: dict = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    size = len(numbers)
    _, pairs = np.unique(ids[:-1] * size + ids[1:], return_inverse=True)
    _, windows, counts = np.unique(pairs[:-1] * size + ids[2:], return_inverse=True, return_counts=True)
    again = counts[windows] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(again)] |= again
    return int(covered.sum())


def base_measures(text: str, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of a text."""
    spaces = sum(map(text.count, " \t\n\r\x0b\x0c"))
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if line in seen:
            repeated += 1
        elif line.strip(" \t\r\x0b\x0c"):
            seen.add(line)
    return (len(words), len(text) - spaces, sum(map(text.count, _COUNTED_SYMBOLS)), repeated,
            repeated_words(words))


def common_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 size: int = COMMON_WORDS) -> dict[str, list[str]]:
    """The ``size`` most frequent words of each language, counted over all texts.

    Each task adds up its own words and hands its tally on whenever it grows
    past a fixed size, so memory stays bounded.
    """
    def emit(tally):
        keys = list(tally)
        return pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()),
             pa.array([tally[k] for k in keys], pa.int64())], ["lang", "word", "n"])

    def run(batches):
        tallies: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                tallies.setdefault(lang.as_py(), Counter()).update((text.as_py() or "").lower().split())
                if sum(map(len, tallies.values())) > MAX_TALLY:
                    yield emit({(lang, w): n for lang, t in tallies.items() for w, n in t.items()})
                    tallies = {}
        yield emit({(lang, w): n for lang, t in tallies.items() for w, n in t.items()})

    counted = (docs.select(F.coalesce(column(lang_col), F.lit("")), column(text_col))
               .mapInArrow(run, "lang string, word string, n long")
               .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    out: dict[str, list[str]] = {}
    for row in top.orderBy("lang", "place").collect():
        out.setdefault(row["lang"], []).append(row["word"])
    return out


def jensen_shannon(p, q):
    """Jensen-Shannon distance (0 to 1) of two array columns of counts or shares; 0 if either is empty."""
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    p, q = (F.zip_with(a, F.array_repeat(total(a), F.size(a)), F.try_divide) for a in (p, q))
    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.coalesce(F.sqrt(F.greatest(total(terms) / 2, F.lit(0.0))), F.lit(0.0))


def divergence_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang") -> DataFrame:
    """One row per input row: base measures, distances and verdict.

    Returns the id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 50 words, or over half of them in
    repeated windows of three), kept, class_distance and word_distance.
    Rows that fail the base rules are not kept and do not count towards the
    language averages.  A NULL text has no words; a NULL language is a
    language of its own; repeated rows each get their row.
    """
    lists = common_words(docs, text_col, lang_col)
    shared = docs.sparkSession.sparkContext.broadcast(lists)
    source = docs.select(column(id_col), F.coalesce(column(lang_col), F.lit("")).alias("__lang"),
                         column(text_col).alias("__text"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kind = source.schema[0].dataType.simpleString()
    names = ["id", "lang", *measures, "classes", "words"]

    def run(batches):
        classes = _class_table()
        places = {lang: {w: i for i, w in enumerate(words)} for lang, words in shared.value.items()}
        for batch in batches:
            start = 0
            for texts in text_chunks(batch.column(2), 2_000_000):
                langs = batch.column(1).slice(start, len(texts)).to_pylist()
                rows, histograms, commons = [], [], []
                for lang, text in zip(langs, texts):
                    raw = text.encode().split()
                    rows.append(base_measures(text, raw))
                    codes = np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), 0xFFFF)
                    histograms.append(np.bincount(classes[codes], minlength=CLASSES).astype(float))
                    place = places.get(lang, {})
                    counts = np.zeros(len(place) + 1)
                    for word, n in Counter(text.lower().split()).items():
                        counts[place.get(word, -1)] += n
                    commons.append(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(langs, pa.string()),
                     *(pa.array(c, pa.int64()) for c in zip(*rows)),
                     pa.array(histograms, pa.list_(pa.float64())), pa.array(commons, pa.list_(pa.float64()))], names)
                start += len(texts)

    schema = (f"id {kind}, lang string, {', '.join(m + ' long' for m in measures)}, "
              "classes array<double>, words array<double>")
    measured = materialise(source.mapInArrow(run, schema).withColumn(
        "base_failed", (F.col("n_words") < MIN_BASE_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))),
        "quality_measures")
    good = measured.where(~F.col("base_failed"))
    averages = None
    for name in ("classes", "words"):
        cells = good.select("lang", F.posexplode(name).alias("place", "n"),
                            F.aggregate(name, F.lit(0.0), lambda s, x: s + x).alias("all"))
        average = (cells.where("all > 0").groupBy("lang", "place").agg(F.sum(F.col("n") / F.col("all")).alias("share"))
                   .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "share"))).alias("cells"))
                   .select("lang", F.col("cells.share").alias(f"usual_{name}")))
        averages = average if averages is None else averages.join(average, "lang")
    # Stored first, so that Spark sees how small it is and joins without gathering each language in one task.
    judged = measured.join(materialise(averages, "usual_histograms"), "lang", "left").select(
        "*", jensen_shannon(F.col("classes"), F.col("usual_classes")).alias("class_distance"),
        jensen_shannon(F.col("words"), F.col("usual_words")).alias("word_distance"))
    strays = (((F.col("word_chars") >= MIN_CHARACTERS) & (F.col("class_distance") > MAX_CLASS_DISTANCE))
              | ((F.col("n_words") >= MIN_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE)))
    return judged.select(F.col("id").alias(id_col), *measures, "base_failed",
                         (~F.col("base_failed") & ~strays).alias("kept"), "class_distance", "word_distance")
