"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

1. Every text becomes its set of distinct word shingles, and the set a sketch of bins. In
   round i each shingle is hashed to one bin with the value i plus a fraction; a bin keeps
   its lowest value. Rounds beyond the number of bins send all shingles to one given bin, so
   every bin fills even for a set of one shingle, and the share of equal bins estimates the
   Jaccard similarity with the concentration of independent hash functions.
2. Bands of bins that agree nominate candidates. Texts with equal sets are merged before,
   so thousands of copies cost one candidate.
3. Candidates that hang together form a cluster. Pages that merely carry the same boilerplate
   hang together too, so clusters are sifted: with its shingles in order of rarity, a text at
   similarity s shares one of the first (1 - s) of them with every near copy. Boilerplate comes
   last in that order, and clusters that only it holds together fall apart.
4. Large clusters are cut into blocks, and each pair of blocks goes to a task of its own, which
   compares full shingle sets exactly and returns only the links that join two groups: at most
   one per text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewell import session
from scorewell.llm import words
from scorewell.llm.components import connected_components

BAND_ROWS = 5
#: Chance that no band of two texts at exactly the wanted similarity agrees.
MISS = 1e-5
#: Shingles in one block of a large cluster.
BLOCK_SHINGLES = 400_000
#: Counters that shingles are hashed to when their rarity is estimated. Shared counters make
#: shingles look more frequent than they are, which costs comparisons but never a link.
COUNTERS = 1 << 18


def band_count(percent: int, rows: int = BAND_ROWS, miss: float = MISS) -> int:
    """Bands of `rows` bins needed to nominate a pair at the threshold with chance 1 - miss."""
    return math.ceil(math.log(miss) / math.log1p(-((min(percent, 99) / 100) ** rows)))


def similarity_sketch(sets: words.Shingles, bins: int) -> np.ndarray:
    """One row of `bins` filled values per text; texts without shingles keep the largest value."""
    full = np.iinfo(np.uint64).max
    sketch = np.full(sets.texts * bins, full, np.uint64)
    text, hashes = sets.text, sets.hash
    seeds = words.mixed(np.arange(1, 2 * bins + 1, dtype=np.uint64))
    for turn in range(2 * bins):
        if not len(text):
            break
        drawn = words.mixed(hashes ^ seeds[turn])
        if turn < bins:
            chosen = ((drawn >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        else:
            chosen = turn - bins
        value = np.uint64(turn << 48) | (drawn & np.uint64((1 << 48) - 1))
        np.minimum.at(sketch, text * bins + chosen, value)
        open_texts = (sketch.reshape(-1, bins) == full).any(axis=1)
        stay = open_texts[text]
        text, hashes = text[stay], hashes[stay]
    return sketch.reshape(-1, bins)


def _sketches(width: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches, "text"):
            sets = words.distinct_shingles(block["text"], width)
            count = sets.counts()
            sketch = similarity_sketch(sets, bands * BAND_ROWS).reshape(len(count), bands, BAND_ROWS)
            keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(count), bands))
            for row in range(BAND_ROWS):
                keys = words.mixed(keys + sketch[:, :, row])
            some = count > 0
            heads = (np.cumsum(count) - count)[some]
            equal = np.zeros((2, len(count)), np.uint64)
            for part, seed in enumerate((1, 2)):
                if len(heads):
                    equal[part, some] = np.add.reduceat(words.mixed(sets.hash ^ np.uint64(seed)), heads)
            cuts = pa.array(np.arange(len(count) + 1) * bands, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    block["doc_id"],
                    pa.array(count, pa.int64()),
                    *(pa.array(x.view(np.int64)) for x in equal),
                    pa.ListArray.from_arrays(cuts, pa.array(keys.reshape(-1).view(np.int64))),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return run


def _frequencies(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for block in words.blocks(batches, "text"):
            hashes = words.distinct_shingles(block["text"], width).hash
            total += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "texts"])

    return run


def rarest_shingles(sets: words.Shingles, frequency: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of the rarest shingles of every text, one of which each text at `percent` similarity shares."""
    counter = (sets.hash % np.uint64(len(frequency))).astype(np.int64)
    order = np.lexsort((sets.hash, frequency[counter], sets.text))
    count = sets.counts()
    place = np.arange(len(order)) - np.repeat(np.cumsum(count) - count, count)
    first = order[place <= (count - (percent * count + 99) // 100)[sets.text]]
    return sets.text[first], sets.hash[first]


def _rarest(width: int, percent: int, frequency: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches, "text"):
            text, hashes = rarest_shingles(words.distinct_shingles(block["text"], width), frequency, percent)
            cluster = block["cluster"].to_numpy().view(np.uint64)[text]
            keys = words.mixed(hashes + words.mixed(cluster))
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"].take(pa.array(text)), pa.array(keys.view(np.int64))], ["doc_id", "key"]
            )

    return run


def sifted_clusters(clustered: DataFrame, width: int, percent: int) -> DataFrame:
    """Split clusters (doc_id, text, cluster) without parting texts at `percent` similarity: doc_id and cluster.

    Texts that share no rare shingle with another of their cluster are left out.
    """
    counted = clustered.select("text").mapInArrow(_frequencies(width), "counter long, texts long")
    # At most COUNTERS rows, however many texts there are.
    table = counted.groupBy("counter").agg(F.sum("texts").alias("texts")).toArrow()
    frequency = np.zeros(COUNTERS, np.int64)
    frequency[table["counter"].to_numpy()] = table["texts"].to_numpy()
    rare = session.materialize(clustered.mapInArrow(_rarest(width, percent, frequency), "doc_id long, key long"), "rare-shingles")
    return connected_components(_stars(rare, "key")).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))


def _stars(keyed: DataFrame, key: str) -> DataFrame:
    """Edges from every doc_id to the lowest one with the same key, for keys of several ids."""
    shared = keyed.groupBy(key).agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("top")).where("b < top")
    return keyed.join(shared, key).select(F.col("doc_id").alias("a"), "b")


def linking_pairs(texts: pa.Array, width: int, percent: int) -> list[tuple[int, int]]:
    """Positions of similar texts, leaving out pairs that earlier pairs already join."""
    sets = words.distinct_shingles(texts, width)
    count = sets.counts()
    heads = np.cumsum(count) - count
    some = np.flatnonzero(count)
    marked = np.zeros(int(sets.id.max()) + 1 if len(sets.id) else 0, bool)
    group = np.arange(len(count))
    links = []
    for x in some[:-1]:
        own = sets.id[heads[x] : heads[x] + count[x]]
        marked[own] = True
        shared = np.add.reduceat(marked[sets.id].view(np.int8), heads[some], dtype=np.int64)
        marked[own] = False
        close = some[100 * shared >= percent * (count[x] + count[some] - shared)]
        for y in close[group[close] != group[x]]:
            if group[y] != group[x]:
                links.append((int(x), int(y)))
                group[group == group[y]] = group[x]
    return links


def _verified(width: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        links = np.array(linking_pairs(table["text"], width, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose `width`-word shingle sets have a Jaccard similarity of `percent` or more.

    Returns a row per input row: doc_id, n_shingles (size of the set), component_id (the
    smallest id that links lead to, its own without links) and kept (it is that document).
    Letters A-Z count as lower case. A text shorter than `width` words is one shingle; an
    empty or null text has none and is linked with nothing. Rows that repeat an id count as
    one document; a row without an id gets no component and is kept. Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    bands = band_count(percent)
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    sketches = session.materialize(docs.mapInArrow(_sketches(width, bands), schema), "sketches")

    named = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    firsts = named.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    keyed = firsts.select("doc_id", F.explode("bands").alias("band"))
    loose = connected_components(_stars(keyed, "band")).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    texts = session.materialize(docs.join(loose, "doc_id"), "candidates")
    clusters = sifted_clusters(texts, width, percent)

    members = clusters.join(named.select("doc_id", "n_shingles"), "doc_id")
    sizes = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    dealt = (
        clusters.join(sizes, "cluster")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("doc_id", "cluster", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    links = (
        texts.drop("cluster")
        .join(dealt, "doc_id")
        .groupBy("cluster", "low", "high")
        .applyInArrow(_verified(width, percent), "a long, b long")
    )

    # Documents with equal sets are linked through the first of them.
    found = connected_components(links).select(F.col("node").alias("first_id"), "component")
    labels = sets.join(found, "first_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "first_id").alias("component")
    )
    own = F.coalesce("component", "doc_id")
    return (
        sketches.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(labels, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
