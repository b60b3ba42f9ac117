"""Set-similarity join of documents on word shingles: which documents are linked, directly or through others.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. Sets so similar must share a
shingle among their first ones in any common order (the prefix), which gives the candidates. The join is grouped:
equal sets collapse to one class, classes with the same prefix and size to one group, and groups are paired, filtered
and then expanded to their members, which are verified on whole sets.

Three things keep the pairs few without losing any link:

* Shingles that are frequent in the whole corpus come last in the order, so common lines hardly enter prefixes.
* Components need only connectivity. Each group is first compared with the least group that shares a shingle with it;
  later pairs are made only between components that are still apart.
* Pairs are dropped early by exact bounds on size, position and bitmaps of the sets.

Where the number of links is asked for, all pairs within a component are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components
from loanlens.llm.storage import stored
from loanlens.llm.text import mix, shingle_sets, text_blocks

#: A shingle is frequent when at least this many documents have it, or one document in every FREQUENT_SHARE.
FREQUENT, FREQUENT_SHARE = 64, 4000
#: Shingles counted at once in a task, and the count from which a task reports one.
COUNTED, REPORTED = 1 << 22, 3
#: Longs of a set's bitmap; each of its bits tells whether an odd number of shingles falls on it.
BITMAP = 64
#: Longs of the bitmap folded, small enough to travel with every prefix entry.
SKETCH = 8
#: Members of a shingle that meet one another before all pairs are made.
CELL = 8
#: Bits of the filter that keeps a task from sending sets nobody asked for; a power of two.
FILTER_BITS = 1 << 26
#: Classes and shingles of a tile, and shingles looked at together, when links are counted.
TILE_CLASSES, TILE_SHINGLES, COLUMNS = 512, 1 << 18, 4096


def frequent_shingles(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles (sorted) found in many documents, with the number of bits of their count.

    Every document is counted, but a task reports only what it has met in REPORTED documents or more. Which shingles
    count as frequent affects the speed of the join, never its result. As each takes up a share of all documents, their
    number is bounded by FREQUENT_SHARE times the mean set size, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = np.empty(COUNTED, dtype=np.uint64), 0

        def report() -> pa.RecordBatch:
            values = held[:size]
            values.sort()  # in place, as a task has little memory
            early = values[: 1 - REPORTED]
            often = np.unique(early[early == values[REPORTED - 1 :]])
            counts = np.searchsorted(values, often, side="right") - np.searchsorted(values, often)
            columns = [pa.array(often.view(np.int64)), pa.array(counts.astype(np.int64))]
            return pa.RecordBatch.from_arrays(columns, names=["shingle", "docs"])

        for batch in batches:
            for _, data, bounds in text_blocks(batch.column("text")):
                for shingles in shingle_sets(data, bounds, words):
                    while len(shingles):
                        part, shingles = shingles[: COUNTED - size], shingles[COUNTED - size :]
                        held[size : size + len(part)] = part
                        size += len(part)
                        if size == COUNTED:
                            yield report()
                            size = 0
        if size:
            yield report()

    least = max(FREQUENT, texts.count() // FREQUENT_SHARE)
    found = texts.mapInArrow(count, "shingle long, docs long").groupBy("shingle").agg(F.sum("docs").alias("docs"))
    rows = found.where(F.col("docs") >= least).toArrow()
    values = rows["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(values)
    return values[order], np.log2(rows["docs"].to_numpy()[order]).astype(np.uint64)


def _summaries(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: set size, a key of the whole set, the ordered prefix and a bitmap of the set."""
    values, levels = frequent_shingles(texts, words)
    known = texts.sparkSession.sparkContext.broadcast((values, levels))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n", "set_key", "prefix", "bitmap"]

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, level = known.value
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column("text")):
                sizes, keys, prefixes, bitmaps = [], [], [], []
                for shingles in shingle_sets(data, bounds, words):
                    n = len(shingles)
                    sizes.append(n)
                    keys.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)) if n else 0)
                    counts = np.bincount((shingles >> np.uint64(52)).astype(np.int64), minlength=64 * BITMAP)
                    bitmaps.append(np.packbits((counts & 1).astype(np.uint8)).view(np.int64))
                    ordered = mix(shingles) >> np.uint64(6)  # rare ones first, then by count
                    if len(frequent) and n:
                        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
                        ordered |= np.where(frequent[at] == shingles, level[at], np.uint64(0)) << np.uint64(58)
                    length = n - (percent * n + 99) // 100 + 1 if n else 0
                    ordered = np.sort(np.partition(ordered, length - 1)[:length]) if n else ordered
                    prefixes.append(ordered)
                ends = np.concatenate(([0], np.cumsum([len(p) for p in prefixes])))
                flat = np.concatenate(prefixes)
                table = np.concatenate(bitmaps)
                columns = [
                    batch.column("doc_id").slice(row, len(sizes)),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64))),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(sizes) + 1) * BITMAP, pa.int32()), pa.array(table)
                    ),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return texts.mapInArrow(
        summarize, f"doc_id {id_type}, n long, set_key long, prefix array<long>, bitmap array<long>"
    )


def _sets(texts: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The whole sets of the wanted documents, and of few others, without shuffling any text.

    The wanted ids set bits in a filter of fixed size that every task gets.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("bit")
    masks = wanted.select(bit).groupBy(F.expr("bit div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("mask")
    )
    rows = masks.toArrow()  # at most FILTER_BITS / 64
    bits = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    bits[rows["word"].to_numpy()] = rows["mask"].to_numpy().view(np.uint64)
    known = texts.sparkSession.sparkContext.broadcast(bits)
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("bit").to_numpy()
            batch = batch.filter(pa.array((known.value[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1))
            for row, data, bounds in text_blocks(batch.column("text")):
                sets = [shingles.view(np.int64) for shingles in shingle_sets(data, bounds, words)]
                ends = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
                columns = [
                    batch.column("doc_id").slice(row, len(sets)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "shingles"])

    return texts.select("doc_id", "text", bit).mapInArrow(collect, f"doc_id {id_type}, shingles array<long>")


def _near_in_size(percent: int) -> Column:
    return 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")


def _sketch() -> Column:
    """The bitmap folded to SKETCH longs; a bit still tells whether an odd number of shingles falls on it."""
    folds = [[F.col("bitmap")[at] for at in range(part, BITMAP, SKETCH)] for part in range(SKETCH)]
    return F.struct(*[reduce(Column.bitwiseXOR, fold).alias(f"s{part}") for part, fold in enumerate(folds)])


def _hopeful(apart: Column, percent: int) -> Column:
    """Whether sets that differ in at least ``apart`` shingles can be similar enough.

    With d shingles in only one of the sets, the similarity is (n_a + n_b - d) / (n_a + n_b + d); d is no less than the
    number of differing bits.
    """
    return (100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))


def _alike(percent: int) -> Column:
    """:func:`_hopeful` by the folded bitmaps, as a join condition, so that hopeless pairs never become rows."""
    bits = [F.bit_count(F.col(f"sketch_a.s{part}").bitwiseXOR(F.col(f"sketch_b.s{part}"))) for part in range(SKETCH)]
    return _hopeful(reduce(Column.__add__, bits), percent)


def verified_links(pairs: DataFrame, classes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose sets are similar enough, by bitmaps first and then by whole sets."""
    sketches = classes.select("doc_id", "n", "bitmap")
    a, b = (sketches.toDF(side, f"n_{side}", f"bitmap_{side}") for side in "ab")
    apart = F.aggregate(
        F.zip_with("bitmap_a", "bitmap_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x
    )
    near = pairs.distinct().join(a, "a").join(b, "b").where(_near_in_size(percent) & _hopeful(apart, percent))
    near = stored(near.select("a", "b", "n_a", "n_b"), "near-pairs")
    wanted = near.select("a").union(near.select("b")).distinct().toDF("doc_id")
    sets = stored(_sets(texts, wanted, words), "shingle-sets")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        near.join(sets.toDF("a", "set_a"), "a")
        .join(sets.toDF("b", "set_b"), "b")
        .where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common))
        .select("a", "b")
    )


def _still_apart(postings: DataFrame, to_group: DataFrame, reached: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prefix entries of shingles that different components share, and all classes with group and component."""
    placed = to_group.join(reached, to_group["doc_id"] == reached["node"], "left").select(
        "doc_id", "group", F.coalesce("component", "doc_id").alias("component"), "n", "sketch"
    )
    spread = postings.select("group", "place", "shingle").join(placed, "group")
    shared = spread.groupBy("shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("members")
    )
    return stored(spread.join(shared.where("low != high").drop("low", "high"), "shingle"), "open-prefixes"), placed


def _linked_classes(texts: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Summaries of all documents, the classes of equal sets, and (node, component) of the classes with a link."""
    members = stored(_summaries(texts, words, percent), "shingle-summaries")
    least = members.where("n > 0").groupBy("n", "set_key").agg(F.min("doc_id").alias("doc_id"))
    shapes = members.select("doc_id", F.xxhash64("prefix").alias("prefix_key"), "bitmap").dropDuplicates(["doc_id"])
    classes = stored(least.join(shapes, "doc_id"), "shingle-classes")

    # Groups: classes with the same prefix and size. Their prefixes are joined once, for all members.
    groups = classes.groupBy("n", "prefix_key").agg(F.min("doc_id").alias("group"))
    prefixes = members.select(F.col("doc_id").alias("group"), "n", "prefix").join(groups.select("group"), "group")
    postings = prefixes.select("group", F.col("n").cast("int"), F.posexplode("prefix").alias("place", "shingle"))
    shared = postings.groupBy("shingle").agg(F.min(F.struct("group", "n")).alias("hub"), F.max("group").alias("last"))
    shared = shared.where("hub.group != last").select("shingle", "hub")
    postings = stored(postings.join(shared, "shingle"), "shared-prefixes")

    to_group = stored(classes.join(groups, ["n", "prefix_key"]).select("doc_id", "group", "n", _sketch().alias("sketch")), "shingle-groups")
    first = postings.select(F.col("group").alias("a"), F.col("hub.group").alias("b"), F.col("n").alias("n_a"), "hub.n")
    first = first.withColumnRenamed("n", "n_b").where((F.col("a") != F.col("b")) & _near_in_size(percent)).select("a", "b")
    inside = to_group.where(F.col("doc_id") != F.col("group")).select(F.col("doc_id").alias("a"), F.col("group").alias("b"))
    links = stored(verified_links(first.union(inside), classes, texts, words, percent), "links")
    reached = stored(connected_components(links), "components")

    # Expand the groups to members. Those still apart meet a few others of each shared shingle first, which joins most
    # of a large group of near copies with few pairs; then every pair that is left is made.
    spread, _ = _still_apart(postings, to_group, reached)
    cell = F.pmod(F.xxhash64("doc_id", "shingle"), F.ceil(F.col("members") / CELL)).alias("cell")
    cells = spread.select("shingle", "doc_id", "n", cell)
    hosts = cells.groupBy("shingle", "cell").agg(F.min(F.struct("doc_id", "n")).alias("host"))
    met = cells.join(hosts, ["shingle", "cell"]).select(
        F.col("doc_id").alias("a"), F.col("host.doc_id").alias("b"), F.col("n").alias("n_a"), F.col("host.n").alias("n_b")
    )
    met = met.where((F.col("a") != F.col("b")) & _near_in_size(percent)).select("a", "b")
    links = stored(links.union(verified_links(met, classes, texts, words, percent)), "links")
    spread, placed = _still_apart(postings, to_group, stored(connected_components(links), "components"))
    spread = spread.select("shingle", "doc_id", "component", "n", "sketch", "place")
    a, b = (spread.toDF("shingle", side, f"of_{side}", f"n_{side}", f"sketch_{side}", f"at_{side}") for side in "ab")
    most = F.least("at_a", "at_b") + 1 + F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b")) - 1
    reachable = (100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b"))
    rest = a.join(b, "shingle").where(
        (F.col("of_a") < F.col("of_b")) & _near_in_size(percent) & reachable & _alike(percent)
    )
    # Members of one group that their first member did not link.
    a, b = (placed.toDF(side, "group", f"of_{side}", f"n_{side}", f"sketch_{side}") for side in "ab")
    mates = a.join(b, "group").where((F.col("of_a") < F.col("of_b")) & _alike(percent))
    more = verified_links(rest.select("a", "b").union(mates.select("a", "b")), classes, texts, words, percent)
    return members, classes, stored(connected_components(links.union(more)), "components")


def linked_documents(placed: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Per class: doc_id and n_linked, the number of documents in the classes that it links with.

    ``placed`` has doc_id, n, component and docs, the number of documents, of every class with a link. A link never
    leaves its component, so all pairs within one are compared on whole sets, each once. Large components are dealt into
    tiles that meet two by two, small ones share a tile.
    """
    parts = placed.groupBy("component").agg(F.sum("n").alias("shingles"), F.count(F.lit(1)).alias("classes"))
    tiles = F.ceil(F.greatest(F.col("shingles") / TILE_SHINGLES, F.col("classes") / TILE_CLASSES))
    parts = parts.withColumn("tiles", tiles)
    homes = parts.agg(F.ceil(F.greatest(F.sum("shingles") / TILE_SHINGLES, F.sum("classes") / TILE_CLASSES))).first()[0]
    home = F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("component"), F.lit(homes or 1))).otherwise(F.xxhash64("component"))
    dealt = placed.join(parts, "component").select(
        "doc_id", "docs", home.alias("home"), "tiles", F.pmod(F.xxhash64("doc_id"), "tiles").alias("tile")
    )
    sets = _sets(texts, placed.select("doc_id"), words).join(dealt, "doc_id")
    sets = sets.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    meeting = [F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")]

    def count(table: pa.Table) -> pa.Table:
        codes = table.column("doc_id").combine_chunks().dictionary_encode().indices.to_numpy()
        table = table.take(pa.array(np.unique(codes, return_index=True)[1]))  # repeated rows count once
        shingles = table.column("shingles").combine_chunks()
        n = shingles.value_lengths().to_numpy().astype(np.int64)
        columns = np.unique(shingles.flatten().to_numpy(), return_inverse=True)[1]
        order = np.argsort(columns, kind="stable")
        columns, owner = columns[order], np.repeat(np.arange(len(n)), n)[order]
        again = np.bincount(columns)[columns] > 1  # what one set alone has is in no pair
        columns, owner = np.unique(columns[again], return_inverse=True)[1], owner[again]
        common = np.zeros((len(n), len(n)), dtype=np.float32)
        for start in range(0, int(columns.max(initial=-1)) + 1, COLUMNS):
            part = slice(*np.searchsorted(columns, (start, start + COLUMNS)))
            held = np.zeros((len(n), COLUMNS), dtype=np.float32)
            held[owner[part], columns[part] - start] = 1
            common += held @ held.T
        linked = (100 + percent) * common.astype(np.int64) >= percent * (n[:, None] + n)
        np.fill_diagonal(linked, False)
        tile = table.column("tile").to_numpy()
        if (tile != tile[0]).any():  # pairs within a tile are counted where it meets itself
            linked &= tile[:, None] != tile
        elif table.column("low")[0] != table.column("high")[0]:
            linked[:] = False
        return pa.table([table.column("doc_id"), pa.array(linked @ table.column("docs").to_numpy())], ["doc_id", "n_linked"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    met = sets.select("doc_id", "docs", "shingles", "home", "tile", *meeting).groupBy("home", "low", "high")
    counts = met.applyInArrow(count, f"doc_id {id_type}, n_linked long")
    return counts.groupBy("doc_id").agg(F.sum("n_linked").alias("n_linked"))


def similarity_components(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the least doc_id reachable by links.

    Shingles are runs of ``words`` lower-cased words; documents link from ``percent`` percent similarity on. Texts
    without words, null ones included, have no shingles and are linked with nothing. Rows that repeat a doc_id must
    repeat its text too. Rows without an id get the component of their text. Other columns are not read.
    """
    texts = docs.select("doc_id", docs["text"].cast("string").alias("text"))
    members, classes, reached = _linked_classes(texts, words, percent)
    named = classes.join(reached, classes["doc_id"] == reached["node"], "left").select(
        "n", "set_key", F.coalesce("component", "doc_id").alias("component_id")
    )
    return members.select("doc_id", "n", "set_key").join(named, ["n", "set_key"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def similarity_join(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """:func:`similarity_components` with n_links: how many other documents each document links with directly.

    Equal texts link too. Rows that repeat a doc_id count as one document, rows without an id as none.
    """
    texts = docs.select("doc_id", docs["text"].cast("string").alias("text"))
    members, classes, reached = _linked_classes(texts, words, percent)
    known = members.where("n > 0 and doc_id is not null").select("n", "set_key", "doc_id").distinct()
    copies = known.groupBy("n", "set_key").agg(F.count(F.lit(1)).alias("docs"))
    sized = stored(
        classes.select("doc_id", "n", "set_key")
        .join(copies, ["n", "set_key"])
        .join(reached.toDF("doc_id", "component"), "doc_id", "left"),
        "class-sizes",
    )
    linked = linked_documents(sized.where("component is not null"), texts, words, percent)
    named = sized.join(linked, "doc_id", "left").select(
        "n",
        "set_key",
        F.coalesce("component", "doc_id").alias("component_id"),
        (F.col("docs") + F.coalesce("n_linked", F.lit(0))).alias("near"),
    )
    itself = (F.col("doc_id").isNotNull() & (F.col("n") > 0)).cast("long")
    return members.select("doc_id", "n", "set_key").join(named, ["n", "set_key"], "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("near") - itself, F.lit(0)).alias("n_links"),
    )
