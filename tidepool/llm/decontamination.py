"""Benchmark passages inside documents, found with DataFrame functions only.

Windows of a document that are as long as a benchmark item get a SimHash
fingerprint of their words.  Fingerprints within the radius of an item's are
found by multi-index blocks: split into one block more than the radius, two
such fingerprints agree in at least one block.  The weighted similarity of
the word shingles then decides.

Similar texts share shingles, so windows are placed only where a shingle of the
document also occurs in an item, aligned to its position there, and compared
with the items that have it.  That loses no window that could pass, and spares
fingerprints and comparisons of all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
# Texts whose five-word shingles agree to 0.8 differ in a few words only, which
# turns about five of 64 bits, and more than this hardly ever.
RADIUS = 15
# Shingles of all items up to which every task gets a copy of them (about 50 MB);
# beyond that, documents and items meet in a shuffled join.
MOST_BROADCAST = 2_000_000


def split_words(text: str) -> Column:
    """Lower-case runs of letters and digits; null texts have none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def shingle_hashes(words: str, size: int) -> Column:
    """A hash for every run of ``size`` words, in order; none if there are fewer words."""
    starts = F.sequence(F.lit(0), F.size(words) - size)
    hashed = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size))))
    return F.when(F.size(words) >= size, hashed).otherwise(F.array().cast("array<bigint>"))


def fingerprint(words: str) -> Column:
    """The SimHash of the words: each bit is what most of their hashes have there, as 0 or 1."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    bits = F.sequence(F.lit(0), F.lit(BITS - 1))

    def majority(hashes: Column) -> Column:
        ones = lambda bit: F.aggregate(hashes, F.lit(0), lambda sum_, h: sum_ + F.getbit(h, bit).cast("int"))
        return F.transform(bits, lambda bit: (2 * ones(bit) > F.size(hashes)).cast("int"))

    # As the item of a list, the hashes are computed once and not for every bit.
    return F.get(F.transform(F.array(hashes), majority), 0)


def blocks(bits: str) -> Column:
    """The fingerprint cut into ``RADIUS + 1`` blocks, each as its number and its bits."""
    edges = [BITS * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*(
        F.concat_ws("", F.lit(f"{i}:"), F.slice(F.col(bits).cast("array<string>"), start + 1, end - start))
        for i, (start, end) in enumerate(zip(edges, edges[1:]))
    ))


def numbered_shingles(hashes: str) -> Column:
    """Shingles told apart by how often they occurred before, so that sets of them keep the weights."""
    before = lambda h, i: F.size(F.filter(F.slice(hashes, 1, i), lambda x: x == h))
    return F.transform(hashes, lambda h, i: F.xxhash64(h, before(h, i)))


def find_passages(documents: DataFrame, benchmark: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, item_id, similarity``: which documents hold a passage like which item.

    Reads ``doc_id, text`` and ``item_id, text``.  The similarity is that of the most similar
    window: the weights common to both sides' shingles over the weights of
    either.  Items with fewer than ``words`` words have no shingle and are never
    found, and neither are null texts or ids.  Repeated rows count once.
    """
    items = (
        benchmark.select("item_id", split_words("text").alias("item_words"))
        .where(F.col("item_id").isNotNull() & (F.size("item_words") >= words))
        .distinct()
        .withColumns({"length": F.size("item_words"), "item": F.xxhash64("item_words")})
        .withColumn("item_hashes", shingle_hashes("item_words", words))
    )
    texts = documents.select("doc_id", "text").where(F.col("doc_id").isNotNull())

    # Where a shingle of an item stands in a document, and so where the item would begin.
    of_items = items.select("item", "length", F.posexplode("item_hashes").alias("at", "shingle")).distinct()
    if of_items.count() <= MOST_BROADCAST:
        of_items = F.broadcast(of_items)
    split = texts.select("doc_id", split_words("text").alias("words"))
    of_texts = split.select("doc_id", F.posexplode(shingle_hashes("words", words)).alias("found", "shingle"))
    starts = (
        of_texts.join(of_items, "shingle")
        .groupBy("doc_id", "length", F.greatest(F.col("found") - F.col("at"), F.lit(0)).alias("start"))
        .agg(F.collect_set("item").alias("items"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("length", "start", "items")).alias("places"))
    )
    windows = (
        texts.join(starts, "doc_id")
        .select("doc_id", split_words("text").alias("words"), F.explode("places").alias("place"))
        .select("doc_id", F.slice("words", F.col("place.start") + 1, F.col("place.length")).alias("window"), "place.items")
        .withColumn("bits", fingerprint("window"))
        .select("doc_id", "window", "bits", F.explode("items").alias("item"))
        .withColumn("blocks", blocks("bits"))
    )
    keyed_items = items.withColumn("item_bits", fingerprint("item_words")).withColumn("item_blocks", blocks("item_bits"))
    near = (
        windows.withColumn("block", F.explode("blocks"))
        .join(keyed_items.withColumn("block", F.explode("item_blocks")), ["item", "block"])
        # Of the blocks in which two fingerprints agree, the first one stands for the pair.
        .where(F.col("block") == F.get(F.array_intersect("blocks", "item_blocks"), 0))
    )
    turned = F.aggregate(F.zip_with("bits", "item_bits", lambda a, b: F.abs(a - b)), F.lit(0), lambda s, x: s + x)
    candidates = (
        near.where(turned <= RADIUS)
        .withColumn("hashes", shingle_hashes("window", words))
        .withColumns({"own": numbered_shingles("hashes"), "wanted": numbered_shingles("item_hashes")})
    )
    common = F.size(F.array_intersect("own", "wanted"))
    found = candidates.withColumn("similarity", common / (F.size("own") + F.size("wanted") - common))
    return (
        found.where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"))
    )
