"""Similarity join of documents on word shingles, by parity sketches.

A document is the set of its distinct shingles. Each shingle flips one bit of
the document's sketch, so two sketches differ in at most as many bits as the
sets have different shingles, and a Jaccard similarity of at least t bounds
that number by (1 - t) / (1 + t) of the summed set sizes. The sketches of one
size band are cut into more blocks than there can be differences: similar
documents then agree on at least one block (the pigeonhole principle), and an
equi-join on blocks finds every similar pair. Candidates are tested on a packed
sketch and then on the sets themselves.

Groups of any size are handled without listing their pairs. Equal sets are
joined first and stand for one row from then on. The documents of a block are
compared with the least of them; after that only documents that are still in
different components are compared with each other, by their sketches and a
bounded number of documents at a time. Blocks shared by very many
documents, such as those made of a common licence line, are skipped where the
number of blocks in agreement guarantees another one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.tables import map_batches, saved, with_ids_in, without_ids_in
from usagelens.llm.words import mix, shingle_sets
from usagelens.operators.components import component_labels

SHINGLE_WORDS = 5
SIMILARITY = Fraction(4, 5)
BAND_GROWTH = 1.7
SPARE_BLOCKS = 0.25
COMMON_BLOCK = 32
LISTED_GROUP = 4
COMPARED_TOGETHER = 2_000
REMEMBERED_SETS = 100_000

_SALT = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Band:
    """Set sizes ``low + 1`` to ``high``: the smaller set of a pair decides its band."""

    number: int
    low: int
    high: int
    reach: int  # largest partner of a set in this band
    differences: int  # most differing shingles of a similar pair
    blocks: int


def size_bands(largest: int, similarity: Fraction = SIMILARITY) -> list[Band]:
    """Bands that cover set sizes up to ``largest``."""
    bands, low, number = [], 0, 0
    while low < largest:
        high = max(low + 1, int((low + 1) * BAND_GROWTH))
        reach = int(high / similarity)
        most = int((high + reach) * (1 - similarity) / (1 + similarity))
        bands.append(Band(number, low, high, reach, most, most + 2 + int(most * SPARE_BLOCKS)))
        low, number = high, number + 1
    return bands


def _block_keys(hashes: np.ndarray, band: Band, similarity: Fraction) -> tuple[np.ndarray, int]:
    """Keys of a set's blocks in a band, and how many of its most common ones may be skipped.

    A block's key is the exclusive or of its shingles' hashes. Blocks without
    shingles give no key. If so many are empty that two similar sets might
    agree on empty ones only, the set's first shingles in hash order are keys
    too: two such sets share one of those. A similar set with more filled
    blocks shares a block with it, so the blocks stay keys as well.
    """
    block = ((hashes >> np.uint64(32)) * np.uint64(band.blocks)) >> np.uint64(32)
    begins = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
    spare = len(begins) - band.differences - 1
    keys = np.bitwise_xor.reduceat(hashes, begins) ^ mix(block[begins] + np.uint64(band.number << 32))
    if spare < 0:
        needed = -int(-len(hashes) * similarity // 1)
        first = hashes[: len(hashes) - needed + 1] ^ mix(np.array([band.number], np.uint64) ^ _SALT)
        keys = np.concatenate([keys, first])
    return (mix(keys) & ~np.uint64(1)) | np.uint64(band.number & 1), max(0, spare)


def _bands_of(size: int, bands: list[Band]) -> list[Band]:
    """The bands in which a set of this size can meet a different similar set: its own and the one below."""
    return [b for b in bands if b.differences and b.low < size <= b.reach]


def _packed_sketch(hashes: np.ndarray) -> bytes:
    """Parity sketch with four to eight bits for each shingle, packed."""
    bits = max(64, 1 << int(4 * len(hashes) - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def _sets_of(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    return shingle_sets(batch.column(1), size)


def _describe(size: int, similarity: Fraction) -> Callable:
    """(id, text) batches to one row a document: set size, set digest, sketch, blocks it may skip."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = size_bands(1 << 40, similarity)
        for batch in batches:
            sizes, low, high, sketches, skips = [], [], [], [], ([], [])
            for _, hashes in _sets_of(batch, size):
                sizes.append(len(hashes))
                low.append(np.bitwise_xor.reduce(mix(hashes ^ _SALT)).astype(np.int64) if len(hashes) else 0)
                high.append(hashes.sum(dtype=np.uint64).astype(np.int64) if len(hashes) else 0)
                sketches.append(_packed_sketch(hashes) if len(hashes) else b"")
                spare = {b.number & 1: _block_keys(hashes, b, similarity)[1] for b in _bands_of(len(hashes), bands)}
                for parity in (0, 1):
                    skips[parity].append(spare.get(parity, 0))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(low, pa.int64()),
                    pa.array(high, pa.int64()),
                    pa.array(sketches, pa.binary()),
                    pa.array(skips[0], pa.int32()),
                    pa.array(skips[1], pa.int32()),
                ],
                ["id", "n_shingles", "digest_a", "digest_b", "sketch", "skip_0", "skip_1"],
            )

    return run


def _blocks(size: int, similarity: Fraction) -> Callable:
    """(id, text) batches to (id, keys): the block keys of a document in all its bands.

    Equal sets have equal keys, so a task gives those of a set once (it
    remembers up to REMEMBERED_SETS sets; a repetition changes no result).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = size_bands(1 << 40, similarity), set()
        for batch in batches:
            rows, counts, keys = [], [0], []
            for row, hashes in _sets_of(batch, size):
                own = _bands_of(len(hashes), bands)
                digest = (len(hashes), int(hashes.sum(dtype=np.uint64)))
                if not own or digest in seen:
                    continue
                if len(seen) < REMEMBERED_SETS:
                    seen.add(digest)
                found = np.concatenate([_block_keys(hashes, b, similarity)[0] for b in own])
                rows.append(row)
                keys.append(found)
                counts.append(counts[-1] + len(found))
                if counts[-1] > 1_000_000:
                    yield _key_rows(batch, rows, counts, keys)
                    rows, counts, keys = [], [0], []
            if rows:
                yield _key_rows(batch, rows, counts, keys)

    return run


def _key_rows(batch: pa.RecordBatch, rows: list, counts: list, keys: list) -> pa.RecordBatch:
    values = pa.array(np.concatenate(keys).view(np.int64))
    lists = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), values)
    return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), lists], ["id", "keys"])


def _set_rows(size: int) -> Callable:
    """(id, text) batches to (id, hashes): the whole set of a document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [hashes.tobytes() for _, hashes in _sets_of(batch, size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "hashes"])

    return run


def _sketches_close(similarity: Fraction) -> Callable:
    """Keep pairs whose sketches differ in no more bits than a similar pair's sets can."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column("n_a")) + np.asarray(batch.column("n_b"))
            keep = []
            for total, a, b in zip(sizes, batch.column("sketch_a"), batch.column("sketch_b")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                x, y = (x, y) if len(x) >= len(y) else (y, x)
                x = np.bitwise_xor.reduce(x.reshape(-1, len(y)), axis=0)
                keep.append(int(np.bitwise_count(x ^ y).sum()) <= total * (1 - similarity) / (1 + similarity))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _folded(sketches: pa.Array) -> np.ndarray:
    """Sketches as rows of 64-bit words, all folded to the width of the narrowest."""
    rows = [np.frombuffer(s.as_buffer(), np.uint64) for s in sketches]
    width = min(map(len, rows))
    return np.stack([np.bitwise_xor.reduce(r.reshape(-1, width), axis=0) for r in rows])


def _close_in_group(similarity: Fraction) -> Callable:
    """Rows sorted by (key, x, y) to pairs (a, b) of different components whose
    sketches are close. A group is compared as a whole if x equals y, otherwise
    its documents of part x with those of part y."""

    def compare(group: pa.Table) -> pa.RecordBatch:
        ids, sketches = group.column("id").combine_chunks(), _folded(group.column("sketch").combine_chunks())
        sizes, part, component = (group.column(c).to_numpy() for c in ("n", "part", "component"))
        x, y = group.column("x")[0].as_py(), group.column("y")[0].as_py()
        left, right = [], []
        for i in np.flatnonzero(part == x):
            others = np.arange(i + 1, len(part)) if x == y else np.flatnonzero(part == y)
            others = others[component[others] != component[i]]
            apart = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1)
            near = others[apart <= (sizes[others] + sizes[i]) * float((1 - similarity) / (1 + similarity)) + 1e-6]
            left += [i] * len(near)
            right += near.tolist()
        return pa.RecordBatch.from_arrays([ids.take(pa.array(r, pa.int64())) for r in (left, right)], ["id", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = np.stack([np.asarray(batch.column(c)) for c in ("key", "x", "y")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                if held and any(held[-1].column(c)[0] != part.column(c)[0] for c in ("key", "x", "y")):
                    yield compare(pa.Table.from_batches(held))
                    held = []
                held.append(part)
        if held:
            yield compare(pa.Table.from_batches(held))

    return run


def _sets_similar(similarity: Fraction) -> Callable:
    """Keep pairs whose sets have the asked Jaccard similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("hashes_a"), batch.column("hashes_b")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(common * similarity.denominator >= similarity.numerator * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _similar_pairs(pairs: DataFrame, texts: DataFrame, sets: DataFrame, size: int, similarity: Fraction) -> DataFrame:
    """Those of the candidate pairs (a, b) that are similar, saved."""

    def on_both(table: DataFrame, names: dict[str, str]) -> DataFrame:
        out = pairs_left
        for side in ("a", "b"):
            out = out.join(
                table.select(F.col("id").alias(side), *(F.col(c).alias(f"{n}_{side}") for c, n in names.items())), side
            )
        return out

    id_type = pairs.schema["a"].dataType.simpleString()
    pairs_left = pairs
    pairs_left = saved(
        map_batches(
            on_both(sets, {"n_shingles": "n", "sketch": "sketch"}),
            _sketches_close(similarity),
            f"a {id_type}, b {id_type}",
        )
    )
    ids = saved(pairs_left.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    whole = map_batches(with_ids_in(texts, ids, "id"), _set_rows(size), f"id {id_type}, hashes binary")
    return saved(
        map_batches(on_both(whole, {"hashes": "hashes"}), _sets_similar(similarity), f"a {id_type}, b {id_type}")
    )


def near_copy_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity: Fraction = SIMILARITY,
) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the least id that chains of similar documents reach.
    Similar means a Jaccard similarity of at least ``similarity`` between the
    sets of ``shingle_words``-word shingles, A-Z counting as a-z. A shorter
    text is one shingle; a text that is null or has no words has an empty set
    and is alone. Rows that share an id count as one document. Rows without
    an id link to nothing and get a null component. Other columns are ignored.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sets = saved(
        map_batches(
            texts,
            _describe(shingle_words, similarity),
            f"id {id_type}, n_shingles long, digest_a long, digest_b long, sketch binary, skip_0 int, skip_1 int",
        )
    )
    known = sets.where("id IS NOT NULL AND n_shingles > 0")
    digest = ["n_shingles", "digest_a", "digest_b"]
    least = known.groupBy(*digest).agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = saved(known.join(least, digest).where("id != first").select("id", "first").distinct())

    keyed = map_batches(
        texts.where("id IS NOT NULL"), _blocks(shingle_words, similarity), f"id {id_type}, keys array<bigint>"
    )
    same_key = Window.partitionBy("key")
    shared = (
        keyed.select("id", F.explode("keys").alias("key"))
        .select("id", "key", F.min("id").over(same_key).alias("lo"), F.max("id").over(same_key).alias("hi"))
        .where("lo != hi")
        .select("id", "key")
    )
    members = saved(
        shared.join(copies, "id", "left").select(F.coalesce("first", "id").alias("id"), "key").distinct()
    )
    counts = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    skips = known.groupBy("id").agg(F.min("skip_0").alias("skip_0"), F.min("skip_1").alias("skip_1"))
    rank = F.row_number().over(
        Window.partitionBy("id", F.col("key").bitwiseAND(F.lit(1))).orderBy(F.desc("n"), "key")
    )
    groups = saved(
        members.join(counts, "key")
        .join(skips, "id")
        .withColumn("rank", rank)
        .where(
            (F.col("n") <= COMMON_BLOCK)
            | (F.col("rank") > F.when(F.col("key").bitwiseAND(F.lit(1)) == 0, F.col("skip_0")).otherwise(F.col("skip_1")))
        )
        .select("id", "key")
    )

    centres = groups.groupBy("key").agg(F.min("id").alias("b"))
    first_pairs = saved(
        groups.join(centres, "key").where("id != b").select(F.col("id").alias("a"), "b").distinct()
    )
    links = _similar_pairs(first_pairs, texts, known, shingle_words, similarity)

    labels = component_labels(links)
    placed = saved(
        groups.join(labels.withColumnRenamed("node", "id"), "id", "left").select(
            "id", "key", F.coalesce("component", "id").alias("component")
        )
    )
    open_keys = (
        placed.groupBy("key")
        .agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("members"))
        .where("least != most")
        .select("key", "members")
    )
    still_open = saved(placed.join(open_keys, "key"))
    few = still_open.where(F.col("members") <= LISTED_GROUP)
    listed = few.alias("l").join(few.alias("r"), "key").where("l.component < r.component").select("l.id", F.col("r.id").alias("other"))
    parts = F.ceil(F.col("members") / COMPARED_TOGETHER).cast("long")
    many = (
        still_open.where(F.col("members") > LISTED_GROUP)
        .join(known.groupBy("id").agg(F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")), "id")
        .withColumn("part", F.pmod(F.xxhash64("id"), parts))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .select("key", F.least("part", "with").alias("x"), F.greatest("part", "with").alias("y"), "part", "id", "component", "n", "sketch")
    )
    compared = map_batches(
        many.repartition("key", "x", "y").sortWithinPartitions("key", "x", "y"),
        _close_in_group(similarity),
        f"id {id_type}, other {id_type}",
    )
    second_pairs = saved(
        listed.unionByName(compared)
        .select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b"))
        .distinct()
        .join(first_pairs, ["a", "b"], "left_anti")
    )
    more = _similar_pairs(second_pairs, texts, known, shingle_words, similarity)

    every_link = links.unionByName(more).unionByName(copies.select(F.col("id").alias("a"), F.col("first").alias("b")))
    found = component_labels(every_link).withColumnRenamed("node", "id")
    return sets.join(found, "id", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with only the document of the least id from every group of near copies.

    Of rows that share an id one stays. Rows without an id and texts without
    words are in no group and stay.
    """
    groups = saved(near_copy_groups(docs, id_column, text_column).where(F.col(id_column).isNotNull()))
    copies = saved(groups.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct())
    kept = without_ids_in(docs, copies, id_column)
    repeated = saved(groups.groupBy(id_column).count().where("count > 1").select(id_column))
    if repeated.isEmpty():
        return kept
    return without_ids_in(kept, repeated, id_column).unionByName(
        with_ids_in(kept, repeated, id_column).dropDuplicates([id_column])
    )
