"""Near-duplicate documents by one-permutation min-hashing, with full sets confirming every link.

1. Each text becomes a set of word shingles and a signature, cut into bands. Documents with equal sets are
   one class from here on, so a thousand exact copies cost as much as one.
2. Classes that share a band value share a bucket. A bucket of n classes proposes n - 1 pairs: everyone with
   one centre, the class with the most company over all its buckets.
3. Pairs that could be similar enough by their sizes and signatures are compared on their full sets. Linked
   classes form components.
4. Where a bucket still spans several components, those outside its largest one are the open cases. If there are
   at most ``CENTRES`` of them, each is compared with everyone else in the bucket. So a class whose only links lead
   past the first centre is found too.
5. A bucket can hold more open cases than that, as in a family of documents that share a template. Two sets that
   are similar enough must share one of their rarest shingles, whatever they share besides. So the members of such
   buckets meet by their rarest shingles instead, which a template does not fill, and no similar pair is left out.

No bucket is capped and no group is held in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.llm import shingles
from brewline.llm.bytetext import slices
from brewline.llm.components import connected_components
from brewline.llm.staging import stage

#: Members outside the largest component of a bucket that are compared with all others in it. Where there are
#: more, all members meet by their rarest shingles instead.
CENTRES = 8
#: Counters of shingles. Shingles that share one look more frequent, which costs time but loses no pair.
COUNTERS = 2**20
#: Bands that two sets must share to be compared in full. Sets of similarity 0.8 share 16 of 40 on average, and
#: fewer than three once in 3 million.
SHARED_BANDS = 3


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """``(id, text)`` to id, set size, set digest and band values (both NULL for texts without words)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in slices(batch.column(1)):
                sets, cuts = shingles.shingle_sets(data, offsets, words)
                sizes = np.diff(cuts)
                full = np.flatnonzero(sizes)
                digests, values = [None] * len(sizes), [None] * len(sizes)
                found = shingles.bands(sets, np.append(cuts[full], cuts[-1])).view(np.int64)
                for row, bands in zip(full, found, strict=True):
                    digests[row], values[row] = shingles.digest(sets[cuts[row]: cuts[row + 1]]), bands
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(sizes)), pa.array(sizes), pa.array(digests, pa.binary()),
                                                  pa.array(values, pa.list_(pa.int64()))], ["id", "n_shingles", "digest", "bands"])

    return docs.mapInArrow(run, "id long, n_shingles long, digest binary, bands array<long>")


def sets_of(docs: DataFrame, words: int) -> DataFrame:
    """``(id, text)`` to id and the sorted shingle hashes as bytes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in slices(batch.column(1)):
                sets, cuts = shingles.shingle_sets(data, offsets, words)
                held = [sets[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(held)), pa.array(held, pa.binary())], ["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles binary")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` whose sets share at least ``percent`` of their union."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                    keep.append(False)
                    continue
                merged = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((merged[1:] == merged[:-1]).sum())
                keep.append(100 * shared >= percent * (len(merged) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b").mapInArrow(run, "a long, b long")


def likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` whose sizes allow the similarity and whose signatures agree in enough bands."""
    left, right = (classes.select(F.col("first_id").alias(k), F.struct("n_shingles", "bands").alias(f"of_{k}")) for k in "ab")
    smaller, larger = F.least("of_a.n_shingles", "of_b.n_shingles"), F.greatest("of_a.n_shingles", "of_b.n_shingles")
    return pairs.join(left, "a").join(right, "b").where(
        (100 * smaller >= percent * larger) & (F.size(F.array_intersect("of_a.bands", "of_b.bands")) >= SHARED_BANDS)).select("a", "b")


def frequencies(sets: DataFrame) -> np.ndarray:
    """For each counter the number of bits of its shingles' count over all sets."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            hashes = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)
            seen += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["counter", "n"])

    counts = stage(sets.select("shingles").mapInArrow(run, "counter long, n long"), "counts").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    bits = np.zeros(COUNTERS, np.uint8)
    bits[counts.column("counter").to_numpy()] = np.frexp(counts.column("n").to_numpy().astype(float))[1]
    return bits


def rarest(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles of each set, rarest first, as far as a similar set must share one of them: ``at`` counts from 0."""
    often = frequencies(sets)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, lengths = [np.zeros(0, np.uint64)], []
            for held in batch.column(1):
                hashes = np.frombuffer(held.as_buffer(), np.uint64)
                smallest = -(-percent * len(hashes) // 100)  # of the sets that can be similar enough
                length = (100 * len(hashes) - percent * smallest) // (100 + percent) + 1
                # hashes are in order, so a stable sort ranks equally frequent ones alike in all sets
                found.append(hashes[np.argsort(often[hashes % np.uint64(COUNTERS)], kind="stable")[:length]])
                lengths.append(len(found[-1]))
            at = np.concatenate([np.zeros(0, np.int64), *[np.arange(n) for n in lengths]])
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column(0).to_numpy(), lengths)), pa.array(np.concatenate(found).view(np.int64)),
                                              pa.array(at)], ["id", "shingle", "at"])

    return sets.select("id", "shingles").mapInArrow(run, "id long, shingle long, at long")


def meeting(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs ``(a, b)`` of different components, one of them ``outside``, that can share ``percent`` of their union.

    ``members`` has id, n_shingles, component and outside. Sets of x and y shingles must share
    ``percent * (x + y) / (100 + percent)``, so a shared shingle must come early enough in both to leave room for the others.
    """
    held = stage(rarest(sets.join(members.select("id"), "id", "left_semi"), percent), "rarest").join(members, "id")
    mixed = held.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max("outside").alias("open"))
    held = stage(held.join(mixed.where("low <> high and open"), "shingle", "left_semi"), "meeting")
    room = (100 + percent) * (F.col("n_shingles") - F.col("at"))
    larger = held.select("shingle", "outside", F.struct("n_shingles", "id").alias("y"), F.col("component").alias("of_y"), room.alias("room_y"))
    smaller = held.where(room >= 2 * percent * F.col("n_shingles")).select(
        "shingle", "outside", F.struct("n_shingles", "id").alias("x"), F.col("component").alias("of_x"), room.alias("room_x"))

    def pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        needed = percent * (F.col("x.n_shingles") + F.col("y.n_shingles"))
        return left.drop("outside").join(right.drop("outside"), "shingle").where(
            (F.col("x") < F.col("y")) & (F.col("of_x") != F.col("of_y")) & (F.least("room_x", "room_y") >= needed))

    found = pairs(smaller.where("outside"), larger).unionByName(pairs(smaller.where("not outside"), larger.where("outside")))
    return found.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` (smallest id of its group) and ``kept``.

    Documents are linked when their shingle sets share ``percent`` of their union. A null or empty text has
    no shingles and is linked with nothing. Rows with one id count as one document. A row without an id can
    only be a copy of others; alone, its ``component_id`` is NULL and it is kept. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    read = stage(sketch(texts, words), "sketches")
    classes = stage(read.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("first_id"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("bands").alias("bands")), "classes")
    entries = classes.where("first_id is not null").select(F.col("first_id").alias("id"), F.explode("bands").alias("bucket")).distinct()
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("company")).where("company > 1")
    members = stage(entries.join(shared, "bucket"), "buckets")
    company = members.groupBy("id").agg(F.sum("company").alias("rank"))
    sets = stage(sets_of(texts.join(company.select("id"), "id", "left_semi"), words), "sets")

    def confirm(pairs: DataFrame) -> DataFrame:
        return stage(confirmed(stage(likely(pairs, classes, percent), "pairs"), sets, percent), "links")

    def links_of(ranked: DataFrame, centres: DataFrame) -> DataFrame:
        """Confirmed links between the centres of each bucket and its members of other components."""
        return confirm(ranked.join(centres, "bucket").where("component <> centre.component").select(
            F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct())

    def divided(groups: DataFrame) -> DataFrame:
        """Members of the buckets that span several components: whether each is outside the largest, and how many are."""
        placed = members.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
        parts = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("size"))
        main = parts.groupBy("bucket").agg(F.sum("size").alias("size"), F.max(F.struct("size", "component")).alias("main")).where("size > main.size")
        return stage(placed.join(main, "bucket").select(
            "bucket", "id", "component", (F.col("component") != F.col("main.component")).alias("outside"), (F.col("size") - F.col("main.size")).alias("open")), "divided")

    ranked = members.join(company, "id").withColumn("component", F.col("id"))
    links = links_of(ranked, ranked.groupBy("bucket").agg(F.max(F.struct("rank", "id", "component")).alias("centre")))
    groups = stage(connected_components(links), "groups")

    open_ = divided(groups)
    crowded = open_.where(F.col("open") > CENTRES).select("bucket").distinct()
    centres = open_.where(F.col("outside") & (F.col("open") <= CENTRES))
    found = links_of(open_, centres.select("bucket", F.struct("id", "component").alias("centre")))
    if not found.isEmpty():
        links = links.unionByName(found)
        groups = stage(connected_components(links), "groups")
        open_ = divided(groups)

    crowded = open_.join(crowded, "bucket", "left_semi").groupBy("id").agg(F.any_value("component").alias("component"), F.max("outside").alias("outside"))
    crowded = stage(crowded.join(classes.select(F.col("first_id").alias("id"), "n_shingles"), "id"), "crowded")
    if not crowded.isEmpty():
        found = confirm(meeting(crowded, sets, percent))
        if not found.isEmpty():
            groups = stage(connected_components(links.unionByName(found)), "groups")

    placed = classes.select("digest", "first_id").join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "digest", F.coalesce("component", "first_id").alias("component"))
    grouped = read.join(placed, "digest", "left").withColumn("component_id", F.coalesce("component", "id"))
    return grouped.select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
