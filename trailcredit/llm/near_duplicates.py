"""Near-duplicate documents: an exact Jaccard join on word n-grams.

Documents with equal n-gram sets form one class. Two classes can only be
similar enough if they share one of their first n-grams in a common order
(prefix filter); n-grams that are frequent in a sample come last in that order,
so that common passages do not bring unrelated documents together. Each class
is first compared with the likeliest of a few hubs, which settles large groups
of copies with one comparison per class and turn. What shares an n-gram and is still
apart is searched with a signature tree: nodes combine the token bitmaps and
sizes of their documents, and pairs of nodes are given up as soon as the largest
overlap they allow is too small. All links are verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcredit.llm.hashing import encoded, in_parts, mixed, word_hashes
from trailcredit.llm.tables import read, stored

BITS = 2048
FAN_OUT = 8
#: Which class of an n-gram is its hub in each turn: the one with the most shared n-grams, then any other.
#: The text that edited copies come from shares more n-grams than each of them. This changes the work, never the result.
HUB_ORDERS = ("n_met", "xxhash64(class)")


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word runs; shorter texts are one run."""
    hashes, _, sizes = word_hashes([t.lower() for t in texts])
    runs = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for k in range(width):
        runs = mixed(runs + hashes[k : k + len(runs)])
    out, start = [], 0
    for size in sizes:
        if size >= width:
            out.append(np.unique(runs[start : start + size - width + 1]))
        elif size:
            whole = np.full(1, size, np.uint64)
            for h in hashes[start : start + size]:
                whole = mixed(whole + h)
            out.append(whole)
        else:
            out.append(np.zeros(0, np.uint64))
        start += size
    return out


def _class_of(shingles: np.ndarray) -> int:
    return int(mixed(np.array([mixed(shingles + np.uint64(1)).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def frequent_shingles(docs: DataFrame, width: int, sample: int = 10_000, at_least: int = 8) -> np.ndarray:
    """N-grams in at least ``at_least`` of ``sample`` documents. They only set the order, never the result."""
    ids = docs.select(F.col("doc_id").alias("id")).orderBy(F.xxhash64("id"), "id").limit(sample)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, 8_000_000):
            found, n = np.unique(np.concatenate(shingle_sets(encoded(part["text"]), width)), return_counts=True)
            yield pa.record_batch([found.view(np.int64), n], names=["gram", "n"])

    chosen = _texts(docs).join(F.broadcast(ids), F.col("doc_id") == F.col("id")).select("text")
    counts = chosen.mapInArrow(each, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= at_least)
    return np.sort(counts.select("gram").toArrow()["gram"].to_numpy().view(np.uint64))


def bitmap(shingles: np.ndarray) -> np.ndarray:
    bits = np.zeros(BITS, bool)
    bits[(shingles % np.uint64(BITS)).astype(int)] = True
    return np.packbits(bits)


def first_shingles(docs: DataFrame, width: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """``doc_id, class, n_shingles, bits, first``: the class, its bitmap, and as
    many n-grams as a similar document cannot all lack.

    A class that a task has met before gets no n-grams again, so large groups of
    copies add few rows to any of them.
    """

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for part in in_parts(batches):
            sets, first = shingle_sets(encoded(part["text"]), width), []
            classes = [_class_of(s) for s in sets]
            for s, of in zip(sets, classes):
                take = len(s) - -(-percent * len(s) // 100) + 1 if len(s) and of not in met else 0
                met.add(of)
                common = np.isin(s, frequent, assume_unique=True) if take and len(frequent) else np.zeros(len(s), bool)
                first.append(np.concatenate([s[~common][:take], s[common]])[:take])
            ends = np.concatenate([[0], np.cumsum([len(f) for f in first])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate(first).view(np.int64))
            yield pa.record_batch(
                [part["doc_id"], np.array(classes), np.array([len(s) for s in sets]), pa.array([bitmap(s).tobytes() for s in sets], pa.binary()), lists],
                names=["doc_id", "class", "n_shingles", "bits", "first"],
            )

    return _texts(docs).mapInArrow(order, "doc_id long, class long, n_shingles long, bits binary, first array<long>")


def full_sets(docs: DataFrame, width: int, kind: type) -> DataFrame:
    """``class, grams``: the whole set, packed as integers of this ``kind``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches):
            sets = shingle_sets(encoded(part["text"]), width)
            yield pa.record_batch([pa.array([_class_of(s) for s in sets], pa.int64()), pa.array([s.astype(kind).tobytes() for s in sets], pa.binary())], names=["class", "grams"])

    return docs.select("doc_id", "text").mapInArrow(pack, "class long, grams binary")


def possible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The ``a, b`` whose sizes and bitmaps allow a large enough overlap, and the ``share`` they allow."""

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x, y = (np.frombuffer(b"".join(rows[c]), np.uint8).reshape(len(rows), BITS // 8) for c in ("x", "y"))
            n, m = rows["n"].to_numpy(), rows["m"].to_numpy()
            overlap = np.minimum(n - np.bitwise_count(x & ~y).sum(1, dtype=np.int64), m - np.bitwise_count(y & ~x).sum(1, dtype=np.int64))
            rows["share"] = overlap / (n + m)
            yield rows.loc[(100 + percent) * overlap >= percent * (n + m), ["a", "b", "share"]]

    x = classes.select(F.col("class").alias("a"), F.col("n"), F.col("bits").alias("x"))
    y = classes.select(F.col("class").alias("b"), F.col("n").alias("m"), F.col("bits").alias("y"))
    return pairs.join(x, "a").join(y, "b").mapInPandas(bound, "a long, b long, share double")


def hub_pairs(met: DataFrame, labels: DataFrame, classes: DataFrame, percent: int, order: str) -> DataFrame:
    """``a, b``: for each class at most one other, from another group, that it may be similar to.

    The class of each n-gram that is highest in this ``order`` is its hub, mostly the same
    one for all n-grams of a group of copies. A class takes the hub most like it, so
    the pairs never outnumber the classes.
    """
    named = met.join(labels, "class")
    hub = F.max_by(F.struct("class", "label"), F.struct(F.expr(order), F.xxhash64("class"))).alias("hub")
    hubs = named.groupBy("gram").agg(hub, F.min("label").alias("l0"), F.max("label").alias("l1")).where("l0 <> l1").select("gram", "hub")
    pairs = named.join(hubs, "gram").where("label <> hub.label").select(F.col("class").alias("a"), F.col("hub.class").alias("b")).distinct()
    return possible(pairs, classes, percent).groupBy("a").agg(F.max_by("b", F.struct("share", "b")).alias("b"))


def pair_texts(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """A document of each class in ``pairs``."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes, "class").select(F.col("smallest").alias("of"))
    return _texts(docs).join(named.distinct(), F.col("doc_id") == F.col("of"))


def compared(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int, kind: type) -> DataFrame:
    """``a, b, linked, sure``: whether the sets have an intersection of at least ``percent`` of their union.

    N-grams are compared as integers of this ``kind``. Of 32 bits some are equal by chance, so
    pairs near the limit are not ``sure``. Only the texts of classes in ``pairs`` are cut into n-grams again.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, sure = [], []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x.as_buffer(), kind), np.frombuffer(y.as_buffer(), kind)
                by_chance = 8 + 4 * len(x) * len(y) / 2**32 if kind is np.uint32 else 0
                both = len(x) + len(y) - len(np.union1d(x, y))
                over = 100 * both - percent * (len(x) + len(y) - both)
                linked.append(over >= 0)
                sure.append(abs(over) >= (100 + percent) * by_chance)
            yield pa.record_batch([batch["a"], batch["b"], pa.array(linked, pa.bool_()), pa.array(sure, pa.bool_())], names=["a", "b", "linked", "sure"])

    sets = stored(full_sets(pair_texts(pairs, classes, docs), width, kind).dropDuplicates(["class"]))
    x = sets.select(F.col("class").alias("a"), F.col("grams").alias("x"))
    y = sets.select(F.col("class").alias("b"), F.col("grams").alias("y"))
    return stored(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long, linked boolean, sure boolean"))


def verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The linked ``a, b``. Half of each n-gram's hash settles most pairs; the rest are compared in full."""
    first = compared(stored(pairs), classes, docs, width, percent, np.uint32)
    links, open_ = first.where("sure and linked").select("a", "b"), first.where("not sure").select("a", "b")
    if open_.isEmpty():
        return links
    return links.unionAll(compared(open_, classes, docs, width, percent, np.uint64).where("linked").select("a", "b"))


def wide_bitmap(shingles: np.ndarray) -> bytes:
    """One bit per n-gram among at least eight times as many, a power of two."""
    bits = np.zeros(max(64, 1 << (8 * len(shingles)).bit_length()), bool)
    bits[shingles & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def still_possible(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``a, b`` that bitmaps as wide as their sets allow.

    A class of long documents can stand in many pairs, and its bitmap takes an eighth to a quarter of its set.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches):
            sets = shingle_sets(encoded(part["text"]), width)
            columns = [pa.array([_class_of(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array([wide_bitmap(s) for s in sets], pa.binary())]
            yield pa.record_batch(columns, names=["class", "n", "bits"])

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, m, x, y in zip(batch["n"].to_pylist(), batch["m"].to_pylist(), batch["x"], batch["y"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                size = min(len(x), len(y))  # the wider one is folded to the other's width
                x, y = (np.bitwise_or.reduce(bits.reshape(-1, size)) for bits in (x, y))
                overlap = min(n - int(np.bitwise_count(x & ~y).sum()), m - int(np.bitwise_count(y & ~x).sum()))
                keep.append((100 + percent) * overlap >= percent * (n + m))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    wide = stored(pair_texts(pairs, classes, docs).select("doc_id", "text").mapInArrow(pack, "class long, n long, bits binary").dropDuplicates(["class"]))
    x = wide.select(F.col("class").alias("a"), "n", F.col("bits").alias("x"))
    y = wide.select(F.col("class").alias("b"), F.col("n").alias("m"), F.col("bits").alias("y"))
    return stored(pairs.join(x, "a").join(y, "b").select("a", "b", "n", "m", "x", "y").mapInArrow(bound, "a long, b long"))


def tree_pairs(sizes: np.ndarray, bits: np.ndarray, groups: np.ndarray, percent: int) -> np.ndarray:
    """Index pairs from different groups that may be similar, by dual traversal of a signature tree.

    Documents are sorted by size; each node holds the bits that any and that all
    of its documents have, and their size range. At least as many n-grams of a
    document are missing in another as it has bits that the other lacks.
    """
    order = np.lexsort((groups, sizes))
    levels = [(bits[order], bits[order], sizes[order], sizes[order], groups[order], groups[order])]
    while len(levels[-1][0]) > 1:
        any_, all_, low, high, g0, g1 = levels[-1]
        at = np.arange(0, len(any_), FAN_OUT)
        levels.append((np.bitwise_or.reduceat(any_, at), np.bitwise_and.reduceat(all_, at), np.minimum.reduceat(low, at),
                       np.maximum.reduceat(high, at), np.minimum.reduceat(g0, at), np.maximum.reduceat(g1, at)))
    found, open_ = [], [(len(levels) - 1, np.zeros((1, 2), np.int64))]
    while open_:
        level, pairs = open_.pop()
        any_, all_, low, high, g0, g1 = levels[level]
        i, j = pairs.T
        keep = ~((g0[i] == g1[i]) & (g0[j] == g1[j]) & (g0[i] == g0[j])) & (100 * high[i] >= percent * low[j]) & (100 * high[j] >= percent * low[i])
        pairs = pairs[keep]
        i, j = pairs.T
        lacks_j = np.bitwise_count(all_[i] & ~any_[j]).sum(1, dtype=np.int64)
        lacks_i = np.bitwise_count(all_[j] & ~any_[i]).sum(1, dtype=np.int64)
        overlap = np.minimum(high[i] - lacks_j, high[j] - lacks_i)
        pairs = pairs[(100 + percent) * overlap >= percent * (low[i] + low[j])]
        if not level:
            found.append(order[pairs[pairs[:, 0] < pairs[:, 1]]])
            continue
        step = np.stack(np.meshgrid(range(FAN_OUT), range(FAN_OUT), indexing="ij"), -1).reshape(-1, 2)
        for at in range(0, len(pairs), 2_000):
            below = (pairs[at : at + 2_000, None] * FAN_OUT + step).reshape(-1, 2)
            open_.append((level - 1, below[(below[:, 0] <= below[:, 1]) & (below[:, 1] < len(levels[level - 1][0]))]))
    return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


def merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``class, label`` and any others) after joining the labels of linked classes, each group under its smallest label.

    Every label moves to its smallest linked label, chains are followed to
    their ends, and links are redrawn between the ends until none is left.
    """
    while True:
        a, b = labels.select(F.col("class").alias("a"), F.col("label").alias("u")), labels.select(F.col("class").alias("b"), F.col("label").alias("v"))
        across = stored(links.join(a, "a").join(b, "b").where("u <> v").select("u", "v").distinct())
        if across.isEmpty():
            return labels
        moves = across.union(across.select("v", "u")).groupBy("u").agg(F.min("v").alias("v")).where("v < u")
        moves = stored(moves)
        while True:
            onward = moves.select(F.col("u").alias("v"), F.col("v").alias("w"))
            moved = stored(moves.join(onward, "v", "left").select("u", F.coalesce("w", "v").alias("v"), F.col("w").isNotNull().alias("far")))
            moves = moved.select("u", "v")
            if moved.where("far").isEmpty():
                break
        labels = stored(labels.join(moves, labels["label"] == moves["u"], "left").withColumn("label", F.coalesce("v", "label")).drop("u", "v"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked when the intersection of their sets of lower-cased
    ``width``-word runs is at least ``percent`` of the union; ``component_id`` is
    the smallest id reachable over links. Documents without words, or with NULL
    text, are linked with nothing. Repeated rows belong to one class; rows
    without an id cannot name a component and link nothing.
    """
    each = stored(first_shingles(docs, width, percent, frequent_shingles(docs, width)))
    full = each.where("n_shingles > 0")
    classes = stored(full.groupBy("class").agg(F.min("doc_id").alias("smallest"), F.first("n_shingles").alias("n"), F.first("bits").alias("bits")))
    grams = full.select("class", F.explode("first").alias("gram")).repartition("gram")
    shared = grams.groupBy("gram").agg(F.min("class").alias("one"), F.max("class").alias("other")).where("one <> other").select("gram")
    met = stored(grams.join(shared, "gram").distinct())
    labels = stored(met.groupBy("class").agg(F.count("*").alias("n_met")).withColumn("label", F.col("class")))
    for order in HUB_ORDERS:
        labels = merged(labels, verified(hub_pairs(met, labels, classes, percent, order), classes, docs, width, percent))
    labels = labels.select("class", "label")

    apart = met.select("gram", "class").join(labels, "class")
    # Copies share many n-grams; of those with the same classes, one is searched.
    members = (F.bit_xor(F.xxhash64("class")).alias("members"), F.count("*").alias("n_members"), F.min("class").alias("a"), F.max("class").alias("b"))
    mixed_grams = apart.groupBy("gram").agg(F.min("label").alias("l0"), F.max("label").alias("l1"), *members).where("l0 <> l1")
    mixed_grams = stored(mixed_grams.groupBy("members", "n_members", "a", "b").agg(F.min("gram").alias("gram")))
    twos = possible(mixed_grams.where("n_members = 2").select("a", "b").distinct(), classes, percent).select("a", "b")
    apart = apart.join(mixed_grams.where("n_members > 2").select("gram"), "gram").join(classes.select("class", "n", "bits"), "class")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(parts: list[pd.DataFrame]) -> pd.DataFrame:
            rows = pd.concat(parts)
            grams, sizes, labels, classes = (rows[c].to_numpy() for c in ("gram", "n", "label", "class"))
            bits = np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(len(rows), -1)
            cuts = [0, *(np.flatnonzero(np.diff(grams)) + 1), len(grams)]
            pairs = np.concatenate([
                classes[low:high][tree_pairs(sizes[low:high], bits[low:high], labels[low:high], percent)] for low, high in zip(cuts, cuts[1:])
            ])
            return pd.DataFrame(np.unique(np.sort(pairs, axis=1), axis=0), columns=["a", "b"])

        held: list[pd.DataFrame] = []
        for rows in batches:
            last = rows["gram"] == rows["gram"].iloc[-1]
            if not last.all() or held and held[-1]["gram"].iloc[-1] != rows["gram"].iloc[-1]:
                yield found([*held, rows[~last]])
                held = []
            held.append(rows[last])
        if held:
            yield found(held)

    together = apart.select("gram", "class", "label", "n", "bits").repartition("gram").sortWithinPartitions("gram")
    left = still_possible(stored(together.mapInPandas(search, "a long, b long").unionAll(twos).distinct()), classes, docs, width, percent)
    labels = merged(labels, verified(left, classes, docs, width, percent))

    grouped = classes.join(labels, "class").groupBy("label").agg(F.min("smallest").alias("component"))
    found = labels.join(grouped, "label").select("class", "component")
    alone = classes.select("class", F.col("smallest").alias("alone"))
    return each.join(alone, "class", "left").join(found, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "alone")).otherwise(F.col("doc_id")).alias("component_id")
    )


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates(read(spark, root))
