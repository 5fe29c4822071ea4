"""Personal data and the terms that give it away, in DataFrame functions only.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Hiding those alone is not enough when a nearby term names the same person, so
co-occurrence over the corpus measures what a term discloses: the pointwise
mutual information of term and entity, as a share of the entity's own
information content.  Terms over the threshold count as personal data
wherever they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import column, materialise

# The look-behinds and possessive repeats match what the plain patterns match,
# without trying every start inside a long run of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without a match of these has no span of the kind.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}
_PART = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"

CONTEXT_CHARS = 80
MIN_CONTEXTS = 3
DISCLOSURE = 0.9
BLOCK = 256  # matches placed, and characters of a long text kept together, at a time


def match_spans(text: Column, pattern: Column, kind: str) -> Column:
    """Array of (kind, start, end, value) of all matches; code points, end exclusive.

    Splitting by the pattern gives the text between matches, whose lengths
    place each match.  Matches are placed in blocks, so that a text with very many of
    them does not copy the whole list for each one.
    """
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
    span_type = "struct<kind:string,start:int,end:int,value:string>"

    def span(start, value):
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"),
                        value.alias("value"))

    def appended(matches, start, empty, parts):
        """``parts`` of each match in turn, and where the last one ends."""
        return F.aggregate(matches, F.struct(start.alias("at"), F.array().cast(f"array<{empty}>").alias("spans")), parts)

    def add_match(s, m):
        start = s["at"] + F.length(m["gap"])
        return F.struct((start + F.length(m["value"])).alias("at"),
                        F.concat(s["spans"], F.array(span(start, m["value"]))).alias("spans"))

    def add_block(s, block):
        # The one-element array binds the placed block to a name, so that it is worked out once.
        return F.get(F.transform(F.array(appended(block, s["at"], span_type, add_match)), lambda done: F.struct(
            done["at"].alias("at"), F.concat(s["spans"], F.array(done["spans"])).alias("spans"))), F.lit(0))

    starts = lambda matches: F.sequence(F.lit(0), F.floor(F.greatest(F.size(matches) - 1, F.lit(0)) / BLOCK).cast("int"))
    blocks = F.flatten(F.transform(F.array(F.arrays_zip(gaps.alias("gap"), values.alias("value"))), lambda matches: F.transform(
        starts(matches), lambda i: F.slice(matches, i * BLOCK + 1, F.lit(BLOCK)))))
    return F.flatten(appended(blocks, F.lit(0), f"array<{span_type}>", add_block)["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Whether 16 to 19 digits add up to a multiple of ten, every second from the right doubled."""
    digits = F.reverse(_digits(value))

    def worth(place):
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0),
                        lambda s, place: s + F.coalesce(worth(place), F.lit(0)))
    return F.length(digits).between(16, 19) & (total % 10 == 0)


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
    "card": _passes_luhn,
    "phone": lambda value: F.length(_digits(value)).between(8, 15),
}


def pattern_spans(text: Column, kind: str) -> Column:
    """Valid spans of one kind of personal data, in order of their start."""
    found = F.filter(match_spans(text, F.lit(PATTERNS[kind]), kind), lambda s: VALID[kind](s["value"]))
    return F.when(text.rlike(HINTS[kind]), found).otherwise(
        F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>"))


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits, of any length: a short one may be a name."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def contexts(text: Column, spans: Column) -> Column:
    """(value, before, after) of each span: up to ``CONTEXT_CHARS`` characters on either side.

    They are cut from short pieces of the text, as cutting from the whole would read it
    from its beginning for every span.
    """
    def cut(pieces, start, length):
        first = F.floor(start / BLOCK).cast("int")
        both = F.concat(*[F.coalesce(F.get(pieces, first + i), F.lit("")) for i in (0, 1)])
        return F.substring(both, start - first * BLOCK + 1, length)

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    found = F.transform(F.array(pieces), lambda pieces: F.transform(spans, lambda s: F.struct(
        s["value"].alias("value"),
        cut(pieces, F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)), F.least(s["start"], F.lit(CONTEXT_CHARS))).alias("before"),
        cut(pieces, s["end"], F.lit(CONTEXT_CHARS)).alias("after"))))
    none = F.array().cast("array<struct<value:string,before:string,after:string>>")
    return F.when(F.size(spans) > 0, F.get(found, F.lit(0))).otherwise(none)


def disclosing_terms(found: DataFrame, texts: DataFrame) -> DataFrame:
    """(term): terms that give away a protected entity, from ``found(text, spans, spaces)``.

    A term must stand near the entity in at least ``MIN_CONTEXTS`` different
    contexts, so copies of one passage prove nothing.  With n(t, e) of the
    term's n(t) occurrences near an entity seen n(e) times among N words, it
    discloses log(N n(t, e) / (n(t) n(e))) of log(N / n(e)).
    """
    size = found.agg(F.coalesce(F.sum("spaces"), F.lit(0))).first()[0]
    near = materialise(
        found.select(F.explode("contexts").alias("c")).select(F.lower("c.value").alias("entity"), "c.before", "c.after")
        .withColumn("context", F.xxhash64("before", "after")), "entity_contexts")
    entities = near.groupBy("entity").agg(F.count("*").alias("n_entity"), F.count_distinct("context").alias("contexts"))
    entities = entities.where(F.col("contexts") >= MIN_CONTEXTS)
    pairs = (near.join(entities.select("entity", "n_entity"), "entity")
             .select("entity", "n_entity", "context",
                     F.explode(F.array_distinct(_words(F.concat_ws(" ", "before", "after")))).alias("term"))
             .groupBy("entity", "n_entity", "term")
             .agg(F.count("*").alias("n_both"), F.count_distinct("context").alias("contexts"))
             .where(F.col("contexts") >= MIN_CONTEXTS))
    pairs = materialise(pairs, "entity_terms")
    seen = texts.select(F.explode(_words(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    # n_both counts entity occurrences; a term between two of them may count twice.
    share = F.least(F.col("n_both") / F.col("n_term"), F.lit(1.0))
    content = F.log(F.greatest(F.lit(size) / F.col("n_entity"), F.lit(2.0)))
    return (pairs.join(seen, "term")
            .where((F.log(share) + content) / content >= DISCLOSURE).select("term").distinct())


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base_spans, term_spans) for every row: what to hide, by pattern and by disclosure.

    Spans have kind, start, end and value.  A NULL text has none; repeated
    rows each get their row; extra columns are left out.
    """
    texts = docs.select(column(id_col).alias("id"), F.coalesce(column(text_col), F.lit("")).alias("text"))
    spans = F.concat(*[pattern_spans(F.col("text"), kind) for kind in PATTERNS])
    found = materialise(
        texts.withColumn("spans", spans).select(
            "id", F.xxhash64("text").alias("text_key"), "spans",
            contexts(F.col("text"), F.col("spans")).alias("contexts"),
            (F.length("text") - F.length(F.translate("text", " \n", ""))).alias("spaces")), "personal_data")
    terms = materialise(disclosing_terms(found, texts), "disclosing_terms")
    marked = (texts.select("id", "text", F.explode(F.array_distinct(_words(F.col("text")))).alias("term"))
              .join(terms, "term").groupBy("id", "text")
              .agg(F.concat_ws("|", F.sort_array(F.collect_set("term"))).alias("terms")))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.col("terms"), F.lit(r")(?![\p{L}\p{N}])"))
    hidden = marked.select(F.col("id").alias("own_id"), F.xxhash64("text").alias("own_key"),
                           match_spans(F.col("text"), pattern, "term").alias("term_spans"))
    return (found.join(hidden, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("text_key") == F.col("own_key")), "left")
            .select(F.col("id").alias(id_col), F.col("spans").alias("base_spans"),
                    F.coalesce("term_spans", F.slice("spans", 1, 0)).alias("term_spans")))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span generalised to its kind in brackets; overlapping spans merge into the first."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    done = F.aggregate(
        ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda s, x: F.struct(
            F.greatest(s["at"], x["end"]).alias("at"),
            F.when(x["start"] < s["at"], s["text"]).otherwise(F.concat(
                s["text"], F.substring(text, s["at"] + 1, x["start"] - s["at"]),
                F.lit("["), F.upper(x["kind"]), F.lit("]"))).alias("text")))
    return F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
