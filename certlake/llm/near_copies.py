"""Near-duplicate documents by HyperMinHash.

A document is the set of its different shingles of some words.  Each set keeps 128
registers: the smallest hash of a bucket as its leading-zero count and ten
bits behind them.  An empty bucket borrows from another in a fixed order, so
short texts compare like long ones.  Documents that agree on all four
registers of one of 32 bands are candidates; an estimate from all registers,
corrected for chance collisions, sorts most false ones out, and the full sets
decide.  A pair at the threshold is missed with a probability of about one in
a million.

Equal sets are one class from the start.  A band that many classes share isn't
compared pair by pair: its members first meet a few hubs, and only members
that are then still apart are compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certlake.llm.stored import discard, sent, stored
from certlake.llm.texts import mix, slices, utf8, windows, within, word_hashes
from certlake.operators.graph import connected_keys
from certlake.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

BUCKET_BITS = 7
REGISTERS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
BAND_ROWS = 4
BANDS = REGISTERS // BAND_ROWS
HUBS = 3
#: Standard errors that an estimate may lie below the threshold.
SLACK = 5

#: Documents of a family that are compared with as many others at a time.
FAMILY_BLOCK = 4_096

BLOCK_COLUMNS = ["bucket", "family", "i", "j", "id", "label", "visits"]
BLOCK_SCHEMA = "bucket int, family long, i long, j long, id long, label long, visits boolean"
PAIR = ["a", "b", "main", "label"]
PAIR_SCHEMA = "a long, b long, main long, label long"
SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, registers binary, bands array<long>"


def _borrowing() -> np.ndarray:
    """For each bucket, all others in an order of its own."""
    order = np.random.default_rng(7).permuted(np.tile(np.arange(REGISTERS), (REGISTERS, 1)), axis=1)
    return order.T


BORROWING = _borrowing()


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Different shingle hashes of all texts in rising order, and each text's first.

    A text with fewer words than a shingle has them all as one; a text without
    words has none.
    """
    found, begins = word_hashes(texts, lower=True)
    counts = np.diff(begins)
    rows, inside = np.repeat(np.arange(len(texts)), counts), within(begins, size)
    hashes, owner = [windows(found, size)[inside]], [rows[: len(inside)][inside]]
    for few in range(1, size):
        short = np.flatnonzero(counts == few)
        if len(short):
            hashes.append(mix(windows(found, few)[begins[short]] + np.uint64(few)))
            owner.append(short)
    # Sorted by text, then hash, as single numbers; a slice has fewer than 2**14 texts.
    bits = np.uint64(14)
    keys = np.unique(np.concatenate(owner).astype(np.uint64) << (np.uint64(64) - bits) | np.concatenate(hashes) >> bits)
    return keys << bits, np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << (np.uint64(64) - bits))


def registers(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of each set, never 0 unless the set is empty."""
    owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    cell = owner * REGISTERS + (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))  # the smallest, as hashes rise
    rest = (hashes[first] << np.uint64(BUCKET_BITS)) | np.uint64(1)
    fraction, exponent = np.frexp(rest.astype(np.float64))
    bits = np.minimum((fraction * 2 - 1) * (1 << MANTISSA_BITS), (1 << MANTISSA_BITS) - 1).astype(np.int64)
    own = np.zeros((len(firsts) - 1) * REGISTERS, np.uint16)
    own[cell[first]] = np.minimum(64 - np.minimum(exponent, 64), 62) * (1 << MANTISSA_BITS) + bits + 1
    own = own.reshape(-1, REGISTERS)
    full = own.copy()
    row, column = np.nonzero((own == 0) & (np.diff(firsts) > 0)[:, None])
    for others in BORROWING:
        if not len(row):
            break
        lent = own[row, others[column]]
        full[row, column] = lent
        row, column = row[lent == 0], column[lent == 0]
    return full


def estimated(same: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers of sets of n and m.

    Different smallest hashes look equal with a probability that depends on
    the sets' sizes; it is taken off.
    """
    chance = 0.7213 / (1 << MANTISSA_BITS) * n * m / np.square(n + m)
    return (same - chance) / (1 - chance)


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
        for batch in batches:
            texts = utf8(batch.column(1))
            for at, to in slices(texts):
                hashes, firsts = shingle_sets(texts.slice(at, to - at), size)
                sums = [np.concatenate([[0], np.cumsum(mix(hashes ^ np.uint64(k)))]).astype(np.uint64) for k in (0x5851F42D, 0x14057B7E)]
                full = registers(hashes, firsts)
                bands = full[:, : BANDS * BAND_ROWS].reshape(len(full), BANDS, BAND_ROWS).astype(np.uint64)
                keys = np.zeros(bands.shape[:2], np.uint64)
                for i in range(BAND_ROWS):
                    keys = keys << np.uint64(16) | bands[:, :, i]
                keys = mix(keys ^ salt).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, to - at).cast(pa.int64()),
                        pa.array(np.diff(firsts), pa.int64()),
                        *(pa.array((x[firsts[1:]] - x[firsts[:-1]]).view(np.int64)) for x in sums),
                        pa.array([x.tobytes() for x in full], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * BANDS), pa.array(keys.reshape(-1))),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "registers", "bands"],
                )

    return sketch


def _full_sets(size: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(1))
            for at, to in slices(texts):
                hashes, firsts = shingle_sets(texts.slice(at, to - at), size)
                sets = [hashes[a:b].tobytes() for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, to - at).cast(pa.int64()), pa.array(sets, pa.binary())], names=["id", "hashes"])

    return collect


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose estimate doesn't rule the threshold out."""
    least = SIMILAR_PERCENT / 100
    for batch in batches:
        if batch.num_rows:
            left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, REGISTERS) for i in (6, 7))
            n, m = (batch.column(i).to_numpy().astype(np.float64) for i in (4, 5))
            error = np.sqrt(least * (1 - least) / np.minimum(REGISTERS, np.minimum(n, m)))
            likely = estimated((left == right).mean(axis=1), n, m) >= least - SLACK * error
            yield batch.select(PAIR).filter(pa.array(likely))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets reach the threshold."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column(4), batch.column(5), strict=True):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = np.concatenate([a, b])
            both.sort(kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= SIMILAR_PERCENT * (len(both) - shared))
        yield batch.select(PAIR).filter(pa.array(keep, pa.bool_()))


def _main_labels(members: DataFrame) -> DataFrame:
    """The commonest label of each band of ``members`` that has several."""
    sizes = members.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n"))
    main = F.max(F.struct("n", (-F.col("label")).alias("label"))).alias("main")
    main = sizes.groupBy("band").agg(main, F.count(F.lit(1)).alias("labels")).where("labels > 1")
    return stored(main.select("band", (-F.col("main.label")).alias("main")), "main")


def _meet_hubs(members: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b, main, label) of a hub and each member (band, id, label) that isn't with it.

    The hub has the band's commonest label; it is another one in each turn.
    """
    main = _main_labels(members)
    hub = F.min(F.struct(F.xxhash64("id", "band", F.lit(turn)).alias("order"), F.col("id").alias("a")))
    hubs = members.join(main, "band").where("label = main").groupBy("band").agg(hub.alias("hub"), F.first("main").alias("main"))
    pairs = members.join(stored(hubs.select("band", "hub.a", "main"), "hubs"), "band").where("label <> main")
    return pairs.select("a", F.col("id").alias("b"), "main", "label").distinct()


def _named(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose id is in the stored table ``ids``."""
    return rows.join(sent(ids), "id", "left_semi")


def _sets_of(sets: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """Those full ``sets`` that some rows name; few are moved if few are named."""
    return _named(sets, stored(rows.select(F.explode(F.array(*columns)).alias("id")).distinct(), "named"))


def _segments(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Each block of a bucket: its rows, and which come as visitors and as hosts."""
    table = table.sort_by([(c, "ascending") for c in ("family", "i", "j", "id")]).combine_chunks()
    keys = np.stack([table[c].to_numpy() for c in ("family", "i", "j")])
    first = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
    visits = table["visits"].to_numpy()
    for a, b in zip(first.tolist(), [*first[1:].tolist(), len(visits)], strict=True):
        yield table.slice(a, b - a), np.flatnonzero(visits[a:b]), np.flatnonzero(~visits[a:b])


def _possible(table: pa.Table) -> pa.Table:
    """Rows with a partner of another label that the estimate doesn't rule out."""
    least, parts = SIMILAR_PERCENT / 100, []
    for rows, visitors, hosts in _segments(table):
        own = np.frombuffer(b"".join(rows["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        n, labels = rows["n_shingles"].to_numpy().astype(np.float64), rows["label"].to_numpy()
        keep, others = np.zeros(len(n), dtype=bool), own[hosts]
        for x in visitors.tolist():
            same = (others == own[x]).mean(axis=1)
            error = np.sqrt(least * (1 - least) / np.minimum(REGISTERS, np.minimum(n[x], n[hosts])))
            found = (estimated(same, n[x], n[hosts]) >= least - SLACK * error) & (labels[hosts] != labels[x])
            keep[x] = found.any()
            keep[hosts[found]] = True
        parts.append(rows.select(BLOCK_COLUMNS).filter(pa.array(keep)))
    return pa.concat_tables(parts)


def _linked(table: pa.Table) -> pa.Table:
    """Links between visitors and hosts with other labels, by their full sets."""
    left, right = [], []
    for rows, visitors, hosts in _segments(table):
        if not len(visitors) or not len(hosts):
            continue
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["hashes"]]
        sizes = np.array([len(sets[h]) for h in hosts])
        pool, owner = np.concatenate([sets[h] for h in hosts]), np.repeat(np.arange(len(hosts)), sizes)
        order = np.argsort(pool, kind="stable")
        pool, owner = pool[order], owner[order]
        for x in visitors.tolist():
            low, high = np.searchsorted(pool, sets[x], "left"), np.searchsorted(pool, sets[x], "right")
            times = high - low
            at = np.repeat(low - (np.cumsum(times) - times), times) + np.arange(int(times.sum()))
            shared = np.bincount(owner[at], minlength=len(hosts))
            found = hosts[(100 * shared >= SIMILAR_PERCENT * (len(sets[x]) + sizes - shared)) & (labels[hosts] != labels[x])]
            left += ids[found].tolist()
            right += [int(ids[x])] * len(found)
    return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})


def _meet_all(members: DataFrame, labels: DataFrame, facts: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that the hubs have missed.

    A member that isn't of its band's commonest label visits the family of that
    label, which holds all its documents and all visitors.  Families are cut
    into blocks, and blocks compared inside tasks, so rows grow with the
    members and not with their pairs.
    """
    spark = members.sparkSession
    visitors = stored(members.join(_main_labels(members), "band").where("label <> main").select(F.col("main").alias("family"), "id", "label").distinct(), "visitors")
    families = stored(visitors.select("family").distinct(), "families")
    homes = labels.join(families, F.col("label") == F.col("family")).select("family", "id", "label")
    rows = stored(homes.withColumn("visits", F.lit(False)).unionByName(visitors.withColumn("visits", F.lit(True))), "families")
    blocks = stored(rows.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / FAMILY_BLOCK).alias("blocks")), "families")
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rows = rows.join(blocks, "family").withColumn("own", F.pmod(F.xxhash64("id"), "blocks")).withColumn("other", others)
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Visitors also are hosts for each other.
    hosts = rows.select("family", F.col("other").alias("i"), F.col("own").alias("j"), "id", "label", F.lit(False).alias("visits"))
    guests = rows.where("visits").select("family", F.col("own").alias("i"), F.col("other").alias("j"), "id", "label", "visits")
    rows = hosts.unionByName(guests).withColumn("bucket", F.pmod(F.xxhash64("family", "i", "j"), F.lit(buckets)).cast("int"))
    possible = stored(rows.join(facts, "id").groupBy("bucket").applyInArrow(_possible, BLOCK_SCHEMA), "possible")
    return stored(possible.join(_sets_of(sets, possible, "id"), "id").groupBy("bucket").applyInArrow(_linked, "a long, b long"), "links")


def near_copies(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Group the near copies among ``docs`` (doc_id, text), by shingles of ``size`` words.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to) and kept (whether that is its own).  Null and empty texts link
    with nothing.  Repeated rows stay, and rows with one doc_id are one
    document.  Other columns are ignored.
    """
    spark = docs.sparkSession
    sketches = stored(docs.select("doc_id", "text").mapInArrow(_sketches(size), SKETCH_SCHEMA), "sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = stored(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id")), "classes")
    leaders = filled.join(classes, (filled["doc_id"] == classes["id"]) & (filled["set_a"] == classes["set_a"]) & (filled["set_b"] == classes["set_b"]), "left_semi")
    banded = stored(leaders.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band")), "bands")
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = stored(banded.join(stored(shared, "shared"), "band"), "members")
    discard(banded)

    ids = stored(members.select("id").distinct(), "candidates")
    facts = stored(_named(sketches.select(F.col("doc_id").alias("id"), "n_shingles", "registers"), ids).dropDuplicates(["id"]), "registers")
    every = stored(sketches.select("doc_id", "n_shingles", "set_a", "set_b"), "documents")
    discard(sketches)
    texts = _named(docs.select(F.col("doc_id").alias("id"), "text"), ids)
    sets = stored(texts.mapInArrow(_full_sets(size), "id long, hashes binary"), "sets")
    if not sets.groupBy("id").count().where("count > 1").isEmpty():
        repeated, sets = sets, stored(sets.dropDuplicates(["id"]), "sets")
        discard(repeated)

    labels = ids.withColumn("label", F.col("id"))
    links = ids.select(F.col("id").alias("a"), F.col("id").alias("b"))
    for turn in range(HUBS):
        pairs = _meet_hubs(members.join(labels, "id"), turn)
        left, right = (facts.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("registers").alias(f"r_{x}")) for x in "ab")
        likely = stored(pairs.join(left, "a").join(right, "b").select(*PAIR, "n_a", "n_b", "r_a", "r_b").mapInArrow(_likely, PAIR_SCHEMA), "likely")
        full = _sets_of(sets, likely, "a", "b")
        left, right = (full.select(F.col("id").alias(x), F.col("hashes").alias(f"h_{x}")) for x in "ab")
        found = stored(likely.join(left, "a").join(right, "b").select(*PAIR, "h_a", "h_b").mapInArrow(_similar, PAIR_SCHEMA), "links")
        links = links.union(found.select("a", "b"))
        # Equal labels mean connected; that different ones don't is found out at the end.
        joined = found.groupBy("label").agg(F.min("main").alias("main"))
        labels = stored(labels.join(joined, "label", "left").select("id", F.coalesce("main", "label").alias("label")), "labels")
    links = links.union(_meet_all(members.join(labels, "id"), labels, facts, sets))
    discard(members, facts, sets)
    edges = links.select(F.explode(F.array("a", "b")).alias("id"), F.col("a").alias("via"))
    labels = connected_keys(edges, "id", "via").withColumnRenamed("group_id", "label")

    classes = stored(classes.join(labels, "id", "left").select("set_a", "set_b", F.coalesce("label", "id").alias("label")), "classes")
    component = F.coalesce("label", "doc_id")
    return (
        every.join(classes, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )


def one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of near copies, and all columns.

    Of rows that repeat a doc_id, one stays; rows without doc_id all do.
    """
    dropped = stored(near_copies(docs, size).where("not kept").select("doc_id").distinct(), "dropped")
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.where("doc_id is null").unionAll(kept.where("doc_id is not null").dropDuplicates(["doc_id"]))


def grouped_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents that are near copies by their four-word shingles."""
    return near_copies(read_table(spark, source_dir, "documents"), size=4)
