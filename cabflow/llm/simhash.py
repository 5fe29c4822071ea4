"""Near-duplicate documents by SimHash fingerprints and anchor-point covering.

Each text gets a 64-bit fingerprint from its word shingles.  Two fingerprints
link when at most ``MAX_BITS`` (4) bits differ.  Links are found without
comparing all pairs:

* The 64 bits are cut into blocks of 22, 22 and 20 bits.  Four differing bits
  cannot put two in each of the first two blocks and one in the third, so
  linked fingerprints differ by at most 1, 1 or 0 bits in one of the blocks.
* The anchors of a 22-bit block are the code words of a linear code with
  covering radius 1.  A fingerprint's home is the anchor nearest to its
  block, and it is copied to every anchor within 1 + 1 = 2 bits.  So the home
  of one of two linked fingerprints always holds both.  The last block is its
  own anchor.
* Within an anchor, homes are compared with all members, and only links that
  join two groups not yet joined there are returned.

Exact copies share a fingerprint and are compared once.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import column, map_texts, materialise
from cabflow.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCKS = ((0, 22, 1), (22, 22, 1), (44, 20, 0))  # first bit, width, bits that may differ
PARITY_BITS = 4
HOMES_PER_PART = 4096

BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set when over half the shingle hashes set it.

    Only A-Z are lower-cased and only ASCII white space separates words.  A
    text with fewer words than a shingle is one shingle; one without words
    has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    last = ends[shingle_words - 1:] or [ends[-1]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e - 1], SEED) for s, e in zip(starts, last)], "<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = np.einsum("bv,vi->bi", np.bincount(octets.ravel(), minlength=2048).reshape(8, 256), BYTE_BITS)
    return int(np.packbits(2 * ones.ravel() > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, bits): the fingerprint of every text as a signed 64-bit number."""
    def make():
        return lambda texts: [(int(np.uint64(fingerprint(t, shingle_words)).view(np.int64)),)
                              for t in texts]

    return map_texts(docs, text_col, [id_col], [("bits", "long")], make)


def _covering(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Parity column of each bit, and by syndrome the masks of at most 2 bits that lead to an anchor.

    The first mask of a row is the one to the nearest anchor; rows are padded
    by repeating it.
    """
    parity = 1 + np.arange(width) % (2 ** PARITY_BITS - 1)
    masks: list[list[int]] = [[] for _ in range(2 ** PARITY_BITS)]
    masks[0].append(0)
    for i in range(width):
        masks[parity[i]].append(1 << i)
    for i in range(width):
        for j in range(i):
            masks[parity[i] ^ parity[j]].append(1 << i | 1 << j)
    longest = max(map(len, masks))
    return parity, np.array([m + [m[0]] * (longest - len(m)) for m in masks], np.int64)


def _anchors(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, anchor, is_home) for every anchor that each fingerprint is copied to."""
    rows, anchors, homes = [], [], []
    for number, (first, width, radius) in enumerate(BLOCKS):
        block = ((bits >> np.uint64(first)) & np.uint64(2 ** width - 1)).astype(np.int64)
        if not radius:
            near = block[:, None]
        else:
            parity, masks = _covering(width)
            syndrome = np.zeros(len(block), np.int64)
            for i in range(width):
                syndrome ^= ((block >> i) & 1) * parity[i]
            near = block[:, None] ^ masks[syndrome]
        first_seen = np.ones(near.shape, bool)
        first_seen[:, 1:] = near[:, 1:] != near[:, :1]
        row, place = np.nonzero(first_seen)
        rows.append(row)
        anchors.append(near[row, place] << 2 | number)
        homes.append(place == 0)
    return np.concatenate(rows), np.concatenate(anchors), np.concatenate(homes)


def _copies(batches):
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False)
        for start in range(0, len(values), 20_000):
            bits = values[start:start + 20_000]
            row, anchor, home = _anchors(bits.view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(bits[row]), pa.array(home)], ["anchor", "bits", "home"])


def joining_links(bits: np.ndarray, home: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links between homes and members that join groups not yet joined: fewer than members."""
    group = np.arange(len(bits))
    links = []
    for i in np.flatnonzero(home):
        near = np.flatnonzero((np.bitwise_count(bits ^ bits[i]) <= max_bits) & (group != group[i]))
        while len(near):
            links.append((i, near[0]))
            group[group == group[near[0]]] = group[i]
            near = near[group[near] != group[i]]
    return links


def _link_groups(max_bits: int):
    """Compare within each anchor of partitions sorted by anchor and part."""
    def flush(held):
        keys, parts, bits, home = (np.concatenate([h[i] for h in held]) for i in range(4))
        cuts = np.flatnonzero((np.diff(keys) != 0) | (np.diff(parts) != 0)) + 1
        left, right = [], []
        unsigned = bits.view(np.uint64)
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
            if end - start > 1 and home[start:end].any():
                for i, j in joining_links(unsigned[start:end], home[start:end], max_bits):
                    left.append(bits[start + i])
                    right.append(bits[start + j])
        return pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    def run(batches):
        held = []
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not len(columns[0]):
                continue
            new = np.flatnonzero((columns[0] != columns[0][-1]) | (columns[1] != columns[1][-1]))
            cut = new[-1] + 1 if len(new) else 0  # the last group may go on in the next batch
            if cut or (held and (held[-1][0][-1], held[-1][1][-1]) != (columns[0][0], columns[1][0])):
                yield flush([*held, [c[:cut] for c in columns]])
                held = []
            held.append([c[cut:] for c in columns])
        if held:
            yield flush(held)
    return run


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links that connect all fingerprints of ``distinct(bits)`` within ``max_bits``.

    Not every pair is listed, but any two linked fingerprints are connected.
    An anchor with very many homes is compared in parts: each part takes a
    share of the homes and sees all members.
    """
    if max_bits > sum(radius + 1 for *_, radius in BLOCKS) - 1:
        raise ValueError("the blocks cover at most 4 differing bits")
    copies = distinct.select("bits").mapInArrow(_copies, "anchor long, bits long, home boolean")
    busy = materialise(copies.where("home").groupBy("anchor").count()
                       .where(F.col("count") > HOMES_PER_PART)
                       .select("anchor", F.ceil(F.col("count") / HOMES_PER_PART).cast("int").alias("parts")),
                       "busy_anchors")
    own_part = F.pmod(F.xxhash64("bits"), F.coalesce("parts", F.lit(1))).cast("int")
    dealt = (copies.join(busy, "anchor", "left")
             .select("anchor", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"),
                     "bits", "home", own_part.alias("own"))
             .select("anchor", "part", "bits", (F.col("home") & (F.col("own") == F.col("part"))).alias("home")))
    return (dealt.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
            .mapInArrow(_link_groups(max_bits), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits and ``component_id`` the
    smallest id reachable over links of at most ``max_bits`` differing bits,
    the row's own included.  NULL and empty texts have fingerprint zero and
    link like any other; repeated rows share a component; extra columns are
    left out; an empty table gives an empty result.
    """
    marked = materialise(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    key = column(id_col)
    distinct = materialise(marked.groupBy("bits").agg(F.min(key).alias("low")), "distinct_fingerprints")
    joined = connected_components(fingerprint_links(distinct, max_bits))
    grouped = distinct.join(joined, F.col("bits") == F.col("node"), "left").select(
        "bits", "low", F.coalesce("component", "bits").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("low").alias("component_id"))
    classes = grouped.join(lowest, "component").select("bits", "component_id")
    return marked.join(classes, "bits").select(
        key, F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
