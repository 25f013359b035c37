"""Near-duplicate documents: groups linked by the Jaccard similarity of their word shingles.

Similar sets share tokens among the rarest of their shingles. Sets are treated by size: for each
small set, all pairs of its rare shingles are enumerated, so that only sets with two of them in
common meet; large sets, which have too many pairs, meet in the inverted lists of single shingles.
The boundary is where the estimated cost of both is least. Sets of all documents with the same
shingles are joined once, as one set.

Links are found in steps, so that groups of near copies don't turn into all their pairs: first every
set is compared with one other set of each list it is in, then along the likeliest pairs that would
join the components of a list, and at last with all sets of its lists that are still in other components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.llm.components import components
from freshet.llm.storage import hash_filter, stored, table
from freshet.llm.text import LOWER, NOT_SPACE, mix, slices, span_hashes, whole_windows, window_hashes, words

#: Percent of the union that the intersection of linked sets has at least, and words in a shingle.
LEAST_PERCENT, SHINGLE_WORDS = 85, 4

#: Buckets in which the frequency of shingles is counted; it decides an order, never a result.
BUCKET_BITS = 18

#: Largest sizes of small sets that are weighed against each other.
BOUNDARIES = (0, 8, 16, 32, 64, 128, 256)

#: Places of the parity bits by shingle, at least; with more of them, fewer sets are compared in vain.
PARITY_PLACES = 4

#: Members of a list that are compared in one task; longer lists are dealt out in pairs of parts.
LIST_PART = 2048

#: Of a member of a list and others: those that may be linked with it, and the share in which they differ.
Likely = Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]

SETS = "doc_id long, text_key long, n long, print_a long, print_b long, rare array<long>, load double, parity binary"


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct hashed shingles of each text; a shorter text is one shingle, one without words none."""
    for _, data, offsets in slices(column):
        data = LOWER[data]
        starts, ends, first = words(data, offsets, NOT_SPACE)
        hashes = span_hashes(data, starts, ends)
        whole = window_hashes(hashes, size)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            yield np.unique(whole[a : b - size + 1]) if b - a >= size else window_hashes(hashes[a:b], b - a)[: b > a]


def shingle_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How often the shingles of each bucket occur in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for _, data, offsets in slices(batch.column("text")):
                data = LOWER[data]
                starts, ends, first = words(data, offsets, NOT_SPACE)
                shingles = window_hashes(span_hashes(data, starts, ends), size)[whole_windows(first, size)]
                total += np.bincount((shingles >> np.uint64(64 - BUCKET_BITS)).view(np.int64), minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], ["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << BUCKET_BITS, np.int64)
    out[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return out


def described_sets(docs: DataFrame, frequencies: np.ndarray, size: int, percent: int) -> DataFrame:
    """SETS: the shingle set of each document by its size, fingerprint, rarest shingles and parity bits.

    `rare` holds, rarest first, one shingle more than a set can miss of a similar one's, and another.
    `load` estimates how many sets the single-shingle lists hold. The parity bits of two sets differ
    in at most as many places as the sets do.
    """
    usual = int(frequencies.mean())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 3 + [pa.list_(pa.int64()), pa.float64(), pa.binary()]
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.column("text"), size):
                n = len(shingles)
                counts = frequencies[(shingles >> np.uint64(64 - BUCKET_BITS)).view(np.int64)]
                rare = np.lexsort((shingles, counts))[: n - (percent * n + 99) // 100 + 2]
                places = 1 << max(10, (PARITY_PLACES * n).bit_length())
                parity = np.packbits(np.bincount((shingles & np.uint64(places - 1)).view(np.int64), minlength=places) & 1, bitorder="little")
                prints = [int(f(h).view(np.int64)) if n else 0 for f, h in ((np.sum, mix(shingles)), (np.bitwise_xor.reduce, mix(~shingles)))]
                rows.append((n, *prints, shingles[rare].view(np.int64), float(np.maximum(0, counts[rare[:-1]] - usual).sum()), parity.tobytes()))
            if rows:
                made = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), *made], [x.split()[0] for x in SETS.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(describe, SETS)


def boundary(sets: DataFrame, percent: int) -> int:
    """The largest size of small sets, by the sets of all documents: the one of BOUNDARIES with the least rows to send and sets to compare."""
    classes = F.coalesce(*(F.when(F.col("n") <= x, x) for x in BOUNDARIES[1:]), F.lit(1 << 62))
    rare = F.size("rare")
    costs = sets.groupBy(classes.alias("class")).agg(F.sum(rare * (rare - 1) / 2).alias("pairs"), F.sum(rare - 1 + F.col("load")).alias("singles")).collect()
    return min(BOUNDARIES, key=lambda x: sum(c["pairs"] for c in costs if c["class"] <= x) + sum(c["singles"] for c in costs if 100 * c["class"] > percent * x))


def lists(sets: DataFrame, small: int, percent: int) -> DataFrame:
    """The inverted lists with at least two sets: key, id, n and hub, the list's smallest id.

    Small sets are listed by pairs of shingles. Those that may be similar to a large one are listed by
    single shingles as well, as all large sets are.
    """
    pairs = "flatten(transform(rare, (x, i) -> transform(slice(rare, i + 2, size(rare)), y -> xxhash64(least(x, y), greatest(x, y)))))"
    singles = F.expr("slice(rare, 1, size(rare) - 1)")
    both = F.when(F.col("n") > small, singles).when(100 * (F.col("n") + 1) > percent * small, F.concat(singles, F.expr(pairs))).otherwise(F.expr(pairs))
    # A set that can miss no shingle is linked with equal sets alone.
    entries = sets.where((F.size("rare") > 2) | (F.col("n") * 100 >= percent * (F.col("n") + 1))).select(F.explode(both).alias("key"), "id", "n")
    whole = Window.partitionBy("key")
    return entries.withColumns({"members": F.count("*").over(whole), "hub": F.min(F.struct("id", "n")).over(whole)}).where("members > 1")


def _parity(bits: bytes, width: int) -> int:
    """Parity bits folded to a smaller number of places."""
    value, size = int.from_bytes(bits, "little"), len(bits)
    while size > width:
        size //= 2
        value = value >> 8 * size ^ value & (1 << 8 * size) - 1
    return value


def _likely(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose parity bits allow a link: they never differ in more places than the sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, chosen = (batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()).tolist(), []
            for total, a, b in zip(n, batch.column("parity_a").to_pylist(), batch.column("parity_b").to_pylist(), strict=True):
                width = min(len(a), len(b))
                chosen.append((100 + percent) * (_parity(a, width) ^ _parity(b, width)).bit_count() <= (100 - percent) * total)
            yield batch.select(["a", "b"]).filter(pa.array(chosen, pa.bool_()))

    a, b = (members.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("parity").alias(f"parity_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").mapInArrow(compare, "a long, b long")


def _linked(pairs: DataFrame, docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar, by their exact intersection."""
    pairs = stored(pairs, "pairs")
    full = _full_sets(docs, members.join(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi"), size)
    full = stored(full, "full-sets")
    a, b = (full.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(a, "a").join(b, "b").where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def _all_pairs(size: int, likely: Likely) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of members that may be linked."""
    found = [likely(i, np.arange(i + 1, size))[0] for i in range(size)]
    return np.repeat(np.arange(size), [len(x) for x in found]), np.concatenate(found)


def _forest(own: np.ndarray, likely: Likely) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a minimum spanning forest over the components `own`, grown member by member."""
    share, via, left = np.full(len(own), np.inf), np.full(len(own), -1), np.ones(len(own), bool)
    pairs = []
    while left.any():
        rest = np.flatnonzero(left)
        i = int(rest[np.argmin(share[rest])])
        if via[i] >= 0:
            pairs.append((via[i], i))
        left[i] = False
        # The other members of its component come along without a pair.
        along = own == own[i]
        share[along], via[along] = -1, -1
        near, differ = likely(i, np.flatnonzero(left))
        closer = differ < share[near]
        share[near[closer]], via[near[closer]] = differ[closer], i
    first, second = np.array(pairs, np.int64).reshape(-1, 2).T
    return first, second


def _open_pairs(members: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs of sets of a list that lie in different components and whose parity bits allow a link.

    With `closest`, only the likeliest pairs that would join all those components: a minimum
    spanning forest of each list, which has fewer pairs than the list has members.
    """

    def compare(held: pa.Table) -> pa.RecordBatch:
        ids, n, own, side = (held[x].to_numpy() for x in ("id", "n", "component", "side"))
        rows = [np.frombuffer(x, np.uint64) for x in held["parity"].to_pylist()]
        widths = np.array([len(x) for x in rows])
        folded = {w: np.array([np.bitwise_xor.reduce(x.reshape(-1, w)) if len(x) >= w else np.zeros(w, np.uint64) for x in rows]) for w in np.unique(widths).tolist()}

        def likely(i: int, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Members of `rest` that may be linked with member i, and the share in which they differ."""
            rest = rest[(own[rest] != own[i]) & ((side[rest] != side[i]) | (side[rest] == 2))]
            rest = rest[100 * np.minimum(n[rest], n[i]) >= percent * np.maximum(n[rest], n[i])]
            differ, common = np.empty(len(rest), np.int64), np.minimum(widths[rest], widths[i])
            for width in np.unique(common).tolist():
                these = common == width
                differ[these] = np.bitwise_count(folded[width][rest[these]] ^ folded[width][i]).sum(axis=1, dtype=np.int64)
            total = n[rest] + n[i]
            kept = (100 + percent) * differ <= (100 - percent) * total
            return rest[kept], differ[kept] / total[kept]

        first, second = _forest(own, likely) if closest else _all_pairs(len(ids), likely)
        return pa.RecordBatch.from_arrays([pa.array(f(ids[first], ids[second]), pa.int64()) for f in (np.minimum, np.maximum)], ["a", "b"])

    def each(key: tuple, held: pa.Table) -> pa.Table:
        return pa.Table.from_batches([compare(held)])

    # A list of several parts is compared part by part: side 0 with side 1, or a part with itself (2).
    parts = F.ceil(F.col("members") / LIST_PART)
    own = F.pmod(F.xxhash64("id"), parts)
    dealt = members.withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), parts - 1))})
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    dealt = dealt.select("key", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), side.cast("long").alias("side"), "id", "n", "component", "parity")
    return dealt.groupBy("key", "p", "q").applyInArrow(each, "a long, b long").distinct()


def similarity_groups(docs: DataFrame, percent: int = LEAST_PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: doc_id, text_key, n_shingles and component_id, the smallest doc_id reachable by links.

    Two documents are linked when the intersection of their sets of `size`-word shingles has at least
    `percent` of the union's elements. Null texts and those without words are linked with nothing.
    Repeated rows each get theirs; a null doc_id is never the smallest unless no other is there.
    """
    sets = stored(described_sets(docs, shingle_frequencies(docs, size), size, percent).withColumn("row", F.monotonically_increasing_id()), "shingle-sets")
    same = ["n", "print_a", "print_b"]
    distinct = stored(sets.where("n > 0").groupBy(*same).agg(F.min("row").alias("id"), F.min("doc_id").alias("least_doc")), "distinct-sets")
    chosen = sets.withColumnRenamed("row", "id").join(distinct.select("id"), "id", "left_semi")
    found = stored(lists(chosen, boundary(sets, percent), percent), "shingle-lists")

    members = stored(sets.select(F.col("row").alias("id"), "n", "text_key", "parity").join(found.select("id").distinct(), "id", "left_semi"), "listed-sets")
    near = 100 * F.least("n", "hub.n") >= percent * F.greatest("n", "hub.n")
    stars = found.where(near).select(F.col("hub.id").alias("a"), F.col("id").alias("b")).where("a != b").distinct()
    links = stored(_linked(_likely(stars, members, percent), docs, members, size, percent), "star-links")

    # The likeliest pairs join most components that belong together; what is still apart is compared in full.
    for closest in (True, False):
        # A list of two is done with its first pair.
        own = found.where("members > 2").join(components(links), F.col("id") == F.col("node"), "left").select("key", "id", "n", "members", F.coalesce("component", "id").alias("component"))
        # Near copies share many shingles: of the lists with the same members, one is compared.
        apart = own.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("who"))
        apart = apart.where("low != high").groupBy("low", "high", "n", "who").agg(F.min("key").alias("key")).select("key")
        rest = _open_pairs(own.join(apart, "key", "left_semi").join(members.select("id", "parity"), "id"), percent, closest)
        links = stored(links.union(_linked(rest, docs, members, size, percent)), "links")
    whole = components(links)

    grouped = distinct.join(whole, F.col("id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "id"))
    least = grouped.groupBy("group").agg(F.min("least_doc").alias("component_id"))
    by_set = grouped.join(least, "group").select(*same, "component_id")
    return sets.join(by_set, same, "left").select("doc_id", "text_key", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def first_of_groups(docs: DataFrame, percent: int = LEAST_PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest id.

    Of rows that repeat both id and text, one stays. Different texts under one id are taken for one
    document and stay together. Texts without words stay.
    """
    groups = stored(similarity_groups(docs, percent, size).where("n_shingles > 0").groupBy("doc_id", "text_key", "component_id").count(), "similarity-groups")
    later = groups.where("not doc_id <=> component_id").select("doc_id", "text_key")
    same = docs["doc_id"].eqNullSafe(later["doc_id"]) & (F.xxhash64(docs["text"]) == later["text_key"])
    kept = docs.join(later, same, "left_anti")
    return kept.dropDuplicates(["doc_id", "text"]) if groups.where("count > 1").limit(1).count() else kept


def _full_sets(docs: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """All shingles of the chosen sets: id, shingles."""
    wanted = hash_filter(members, "text_key")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, first = np.unique(batch.column("text_key").to_numpy(), return_index=True)
            first = np.sort(first[wanted.passes(keys)])
            if len(first):
                chosen = batch.take(pa.array(first))
                sets = [x.view(np.int64) for x in shingle_sets(chosen.column("text"), size)]
                yield pa.RecordBatch.from_arrays([chosen.column("text_key"), pa.array(sets, pa.list_(pa.int64()))], ["text_key", "shingles"])

    sets = docs.select("text", F.xxhash64("text").alias("text_key")).mapInArrow(expand, "text_key long, shingles array<long>")
    return sets.join(members.select("id", "text_key"), "text_key").dropDuplicates(["id"]).select("id", "shingles")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return similarity_groups(table(spark, root, "documents")).drop("text_key")
