"""Repeated and nearly repeated lines across a corpus, in DataFrame functions only.

A line is the set of its five-word shingles (all its words, if fewer), and two
lines match at a Jaccard similarity of 0.8 or more.  Matches are found by an
exact set-similarity join: shingles are ordered by rarity, only a short prefix
of each set can hold the first shared shingle of a match, and lengths and
positions rule out most of the remaining pairs before sets are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.common import column, materialise

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RARITY_BITS = 15
BROADCAST_LINES = 5_000_000  # as many hashes of lines as every executor can hold
_SPACE = " \t\n\x0B\f\r"


def _line_words(line: Column) -> Column:
    return F.split(F.btrim(line, F.lit(_SPACE)), f"[{_SPACE}]+")


def _bucket(key: Column) -> Column:
    return key.bitwiseAND(F.lit(2 ** RARITY_BITS - 1)).cast("int")


def word_classes(lines: DataFrame) -> list[int]:
    """For each word bucket, the logarithm of how often its words occur.

    Words share ``2 ** RARITY_BITS`` buckets, so the table has a fixed size
    however large the corpus is.  Any order of shingles gives the same
    matches; this one only keeps common shingles out of the prefixes.
    """
    buckets = (lines.select(F.explode(_line_words(F.col("line"))).alias("word"))
               .groupBy(_bucket(F.xxhash64("word")).alias("bucket")).count())
    table = [0] * 2 ** RARITY_BITS
    for row in buckets.collect():
        table[row["bucket"]] = row["count"].bit_length()
    return table


def _with_keys(lines: DataFrame, classes: list[int]) -> DataFrame:
    """``lines`` with ``keys``, the line's distinct shingles as numbers, rarest first, in place of the text.

    The top bits of a word's number hold how common it is and the others its
    hash; a shingle's number takes its top bits from its rarest word.
    """
    table = F.split(F.lit(",".join(map(str, classes))), ",").cast("array<bigint>")
    hash_bits = lambda key: F.shiftrightunsigned(key, 7)
    word = lambda h: F.shiftleft(F.get(table, _bucket(h)), 57).bitwiseOR(hash_bits(h))

    def shingle(at: Column) -> Column:
        # Single words are read, as a slice copies the whole line; places past the end of a short line are NULL and left out.
        words = [F.get("words", at + i) for i in range(SHINGLE_WORDS)]
        return F.least(*words).bitwiseAND(F.lit(-1 << 57)).bitwiseOR(hash_bits(F.xxhash64(*words)))

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0)))
    return (lines.withColumn("words", F.transform(F.transform(_line_words(F.col("line")), lambda w: F.xxhash64(w)), word))
            .withColumn("keys", F.sort_array(F.array_distinct(F.transform(starts, shingle)))).drop("words", "line"))


def lines_like_earlier_ones(lines: DataFrame, numbers: DataFrame, classes: list[int],
                            similarity: float = SIMILARITY) -> DataFrame:
    """(line_no): the lines of ``lines(at, line)`` that match one of a lower number in ``numbers(at, line_no)``.

    One match is enough, so lines are first compared with the earliest line of
    each shingle they share, which settles most members of a large group of
    variants.  Only those still open are joined to all their other candidates.
    Every shingle that sets do not share flips one bit of their sketches at
    most, so sketches rule pairs out before any text is read again.
    """
    sets = _with_keys(lines, classes).withColumn("n", F.size("keys"))
    # Sets too small to lose one shingle and still match can only match as equals, so a hash of the whole set finds them.
    prefix = (F.col("n") - F.ceil(F.col("n") * similarity - 1e-9) + 1).cast("int")
    marks = (F.when(F.col("n") * (1 - similarity) >= similarity - 1e-9, F.slice("keys", F.lit(1), prefix))
             .otherwise(F.array(F.xxhash64("keys"))))
    sketch = F.expr("aggregate(keys, 0L, (bits, key) -> bits ^ shiftleft(1L, cast(key & 63 as int)))")
    # The outer form adds no rows, as every line has a mark, and no filter that works the marks out a second time.
    postings = (sets.select("at", "n", sketch.alias("sketch"), marks.alias("marks")).join(numbers, "at")
                .select("line_no", "n", "sketch", F.posexplode_outer("marks").alias("place", "key")))
    in_order = Window.partitionBy("key").orderBy("line_no")
    compared = ["line_no", "n", "sketch", "place"]
    held = materialise(
        postings.withColumns({f"first_{c}": F.first(c).over(in_order) for c in compared}
                             | {"next": F.lead("line_no").over(in_order)})
        .where((F.col("first_line_no") < F.col("line_no")) | F.col("next").isNotNull()).drop("next"), "shared_postings")

    def may_match(a: str, b: str) -> Column:
        """Whether sizes, places of the shared shingle and sketches let two sets match."""
        size_a, size_b, at_a, at_b = (F.col(f"{x}{c}") for c in ("n", "place") for x in (a, b))
        least = similarity / (1 + similarity) * (size_a + size_b) - 1e-9
        differ = F.bit_count(F.col(f"{a}sketch").bitwiseXOR(F.col(f"{b}sketch")))
        return ((F.col(f"{a}line_no") < F.col(f"{b}line_no"))
                & (size_a >= similarity * size_b - 1e-9) & (size_b >= similarity * size_a - 1e-9)
                & (F.least(size_a - at_a, size_b - at_b) >= least) & (differ <= size_a + size_b - 2 * least))

    def matching(found: DataFrame, name: str) -> DataFrame:
        """The later lines of those pairs whose whole sets match."""
        pairs = materialise(found.distinct(), f"{name}_pairs")
        asked = pairs.select("line_no").unionByName(pairs.select(F.col("earlier").alias("line_no"))).distinct()
        asked = materialise(numbers.join(asked, "line_no", "left_semi"), f"{name}_asked")
        # Few lines are asked for: hashes of their places, sent to all texts, keep the others out of the join's shuffle.
        place = F.xxhash64("at").alias("place")
        near = lines.withColumn("place", place)
        if asked.count() <= BROADCAST_LINES:
            near = near.join(F.broadcast(asked.select(place)), "place", "left_semi")
        keys = materialise(_with_keys(near.drop("place").join(asked, "at"), classes).drop("at"), f"{name}_sets")
        both = F.size(F.array_intersect("keys", "earlier_keys"))
        return (pairs.join(keys, "line_no")
                .join(keys.select(F.col("line_no").alias("earlier"), F.col("keys").alias("earlier_keys")), "earlier")
                .where(both >= similarity * (F.size("keys") + F.size("earlier_keys") - both) - 1e-9)
                .select("line_no").distinct())

    settled = materialise(matching(held.where(may_match("first_", "")).select(
        "line_no", F.col("first_line_no").alias("earlier")), "first"), "settled_lines")
    held = held.select("key", *compared)
    still_open = held.join(settled, "line_no", "left_anti")
    others = (held.alias("a").join(still_open.alias("b"), (F.col("a.key") == F.col("b.key")) & may_match("a.", "b."))
              .select(F.col("b.line_no").alias("line_no"), F.col("a.line_no").alias("earlier")))
    return settled.unionByName(matching(others, "other"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   similarity: float = SIMILARITY) -> DataFrame:
    """(id, n_lines, removed): each document's number of lines and which of them repeat earlier ones.

    Lines go by document id, then place.  A line is removed when an earlier
    one has the same words or matches it; ``removed`` lists places from 0 in
    order.  Lines without words are never removed.  A NULL or empty text has
    one empty line; rows that repeat an id count as one document.
    """
    lines = docs.select(column(id_col).alias("id"), F.posexplode(F.split(F.coalesce(column(text_col), F.lit("")), "\n"))
                        .alias("place", "line"))
    worded = F.col("line").rlike(r"[^\x20\x09-\x0D]")
    line_id = F.struct(F.xxhash64(F.lit(1), "line").alias("h"), F.xxhash64(F.lit(2), "line").alias("k"))
    at = F.struct("id", "place")
    marks = materialise(lines.select("id", "place", F.when(worded, line_id).alias("line_id")), "line_marks")
    # Numbered in corpus order, so that later steps carry and compare one number for a line.
    firsts = materialise(marks.where("line_id is not null").groupBy("line_id").agg(F.min(at).alias("at"))
                         .orderBy("at").withColumn("line_no", F.monotonically_increasing_id()), "distinct_lines")
    once = lines.where(worded).select(at.alias("at"), "line")
    later = lines_like_earlier_ones(once, firsts.select("at", "line_no"), word_classes(once), similarity)
    judged_lines = materialise(firsts.join(later.withColumn("like", F.lit(True)), "line_no", "left")
                               .select("line_id", F.col("at").alias("first_at"), "like"), "judged_lines")
    judged = (marks.join(judged_lines, "line_id", "left")
              .withColumn("repeats", F.col("like").isNotNull() | (at != F.col("first_at"))))
    # Places run from 0 without gaps, so the last one tells how many there are.
    return (judged.groupBy("id").agg((F.max("place") + 1).cast("long").alias("n_lines"),
                                     F.sort_array(F.collect_set(F.when(F.col("repeats"), F.col("place")))).alias("removed"))
            .withColumnRenamed("id", id_col))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with repeated lines taken out of the text; other columns stay as they are."""
    found = (repeated_lines(docs, id_col, text_col, similarity).where(F.size("removed") > 0)
             .select(column(id_col).alias("__id"), "removed"))
    kept = F.filter(F.split(column(text_col), "\n"), lambda line, i: ~F.array_contains("removed", i))
    text = F.when(F.col("removed").isNotNull(), F.array_join(kept, "\n")).otherwise(column(text_col))
    return (docs.join(found, column(id_col).eqNullSafe(F.col("__id")), "left")
            .select(*[text.alias(c) if c == text_col else column(c) for c in docs.columns]))
