"""Groups of near-duplicate documents by word shingles: SuperMinHash, banding, verification, components.

Words are what stands between ASCII white space, A-Z read as a-z. A document's set holds its
distinct windows of five words; one with fewer words has its whole word sequence as the only
element; one without words (or a null text) has an empty set and is linked with nothing. Two
documents are linked if their sets have a Jaccard similarity of at least 0.75. A group is all
that such links connect.

1. Documents with the same words share one text class, and all further work is on classes.
2. Each class gets a SuperMinHash signature of 240 values. The first 128 form 32 bands of 4;
   two classes of similarity 0.75 share no band once in 200,000 cases.
3. Within each bucket of a band, every class is paired with one hub. This is linear in the
   bucket's size, also for a group of copies that holds a third of all rows. Pairs are verified
   on their whole texts.
4. Members of a bucket that are still in different groups are compared by signature, block
   against block, and pairs that may reach the threshold are verified in the same place. So a link
   between two edited copies that are each too far from the hub is found too. In a large bucket,
   blocks of its largest group never meet each other, nor do blocks of sets too unlike in size, so
   the work there grows with the members left outside that group times those of similar size.
5. Components of the verified links give the groups.

Classes are named by a 64-bit hash of their words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.columns import unused_name
from dealscope.llm.superminhash import signatures
from dealscope.llm.words import Words, mix, slices, split_words, text_bytes, window_hashes
from dealscope.operators.graph import connected_components
from dealscope.session import written

WORDS_IN_SHINGLE = 5
SIMILARITY_PERCENT = 75
SIGNATURE = 240
BANDS = 32
ROWS = 4
#: Signatures that agree in fewer positions belong to sets below the threshold, but for one pair in 100,000.
LEAST_AGREEMENT = round(0.63 * SIGNATURE)
#: About how many members of a bucket, and shingles of theirs, one block holds.
BLOCK = 1024
BLOCK_SHINGLES = 1 << 21
#: Sizes of two sets that reach the threshold differ by a factor of 4/3 at most, so by one step of this scale.
SIZE_STEP = 1.34

_SKETCH = "doc_id long, content long, n_shingles long, buckets array<long>, sketch binary"


def _sequence_hashes(words: Words) -> np.ndarray:
    """One hash per document of its whole word sequence."""
    place = np.arange(len(words.hash)) - np.repeat(words.first[:-1], np.diff(words.first))
    sums = np.zeros(len(words.hash) + 1, np.uint64)
    np.cumsum(mix(words.hash + mix(place.astype(np.uint64))), out=sums[1:])
    return mix(sums[words.first[1:]] - sums[words.first[:-1]])


def shingle_sets(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Each document's distinct shingle hashes in ascending order, and the hash of its word sequence."""
    words = split_words(*text_bytes(column))
    hashes, at = window_hashes(words, WORDS_IN_SHINGLE)
    bounds = np.searchsorted(at, words.first)
    whole = _sequence_hashes(words)
    sets = []
    for i, n in enumerate(np.diff(words.first)):
        if 0 < n < WORDS_IN_SHINGLE:
            sets.append(whole[i : i + 1])
        else:
            sets.append(np.unique(hashes[bounds[i] : bounds[i + 1]]))
    return sets, whole


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        sets, whole = shingle_sets(part.column("text"))
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        values = signatures(np.concatenate(sets), owner, len(sets), SIGNATURE)
        bands = values[:, : BANDS * ROWS].reshape(len(sets), BANDS, ROWS)
        buckets = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS))
        for row in range(ROWS):
            buckets = mix(buckets * np.uint64(31) + bands[:, :, row])
        empty = sizes == 0
        rows = range(len(sets))
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                pa.array(whole.view(np.int64), mask=empty),
                pa.array(sizes, pa.int64()),
                pa.array([None if empty[i] else buckets[i].view(np.int64) for i in rows], pa.list_(pa.int64())),
                pa.array([None if empty[i] else mix(values[i]).astype(np.uint8).tobytes() for i in rows], pa.binary()),
            ],
            ["doc_id", "content", "n_shingles", "buckets", "sketch"],
        )


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs with both texts, those whose full shingle sets reach the threshold."""
    for batch in batches:
        for part in slices(iter([batch]), "text"):
            one, _ = shingle_sets(part.column("text"))
            distinct = part.column("hub_text").dictionary_encode()
            other, _ = shingle_sets(distinct.dictionary)
            keep = []
            for a, at in zip(one, distinct.indices.to_numpy(zero_copy_only=False)):
                b = other[at]
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= SIMILARITY_PERCENT * (len(a) + len(b) - common))
            yield part.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The links (src, dst) among candidate pairs. Only texts of classes in a pair are moved."""
    hub = texts.select(F.col("content").alias("dst"), F.col("text").alias("hub_text"))
    both = pairs.join(texts.withColumnRenamed("content", "src"), "src").join(hub, "dst")
    return both.select("src", "dst", "text", "hub_text").mapInArrow(_similar, "src long, dst long")


_BLOCK_ROWS = (
    "bucket long, left long, right long, slot long, node long, group long, sketch binary, buckets array<long>"
)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each pair of bucket blocks. They arrive sorted, so a block is complete when the next begins."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("bucket", "left", "right")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows]):
            part = batch.slice(lo, hi - lo)
            if held and any(part.column(c)[0] != held[0].column(c)[0] for c in ("bucket", "left", "right")):
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def _close_pairs(block: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """(row, other rows) in different groups whose signatures agree enough, for pairs that meet here first."""
    left, right, bucket = (block.column(c)[0].as_py() for c in ("left", "right", "bucket"))
    node, group, slot = (block.column(c).to_numpy() for c in ("node", "group", "slot"))
    sketch = np.frombuffer(b"".join(block.column("sketch").to_pylist()), np.uint8).reshape(-1, SIGNATURE)
    buckets = np.array(block.column("buckets").to_pylist())
    earlier = buckets[:, : int(np.flatnonzero(buckets[0] == bucket)[0])]
    rest = np.flatnonzero(slot == right)
    for i in np.flatnonzero(slot == left):
        other = rest[(group[rest] != group[i]) & ((left != right) | (node[rest] > node[i]))]
        close = other[(sketch[other] == sketch[i]).sum(axis=1) >= LEAST_AGREEMENT]
        yield i, close[~(earlier[close] == earlier[i]).any(axis=1)]


def _with_close_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a block that are in a close pair."""
    for block in _blocks(batches):
        if block.num_rows < 2:
            continue
        chosen = np.zeros(block.num_rows, bool)
        for i, close in _close_pairs(block):
            chosen[close] = True
            chosen[i] |= len(close) > 0
        yield from block.filter(pa.array(chosen)).to_batches()


def _joining_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links found by comparing the full sets of close pairs. Of each block only those that join two groups."""
    for block in _blocks(batches):
        parts = slices(iter(block.to_batches()), "text")
        sets = [one for part in parts for one in shingle_sets(part.column("text"))[0]]
        node, group = block.column("node").to_numpy(), block.column("group").to_numpy().copy()
        links = []
        for i, close in _close_pairs(block):
            for j in close:
                if group[i] == group[j]:
                    continue
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= SIMILARITY_PERCENT * (len(sets[i]) + len(sets[j]) - common):
                    links.append((node[i], node[j]))
                    group[group == group[j]] = group[i]
        ends = np.array(links, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["src", "dst"])


def _meeting_blocks(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(bucket, left, right, slot, node, group): each class once for every two blocks of a bucket that it meets in.

    A bucket of two is settled by its hub, and one whose members are all in one group needs nothing.
    A bucket that fits in a block meets itself. A larger one is cut by step of set size and by whether
    a member is in the bucket's largest group, and each such cell into blocks by a hash of the class.
    """
    named = members.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    grouped = named.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"))
    open_buckets = (
        grouped.groupBy("bucket")
        .agg(
            F.sum("n").alias("size"),
            F.count(F.lit(1)).alias("groups"),
            F.max(F.struct("n", "group"))["group"].alias("largest"),
            F.sum("shingles").alias("shingles"),
        )
        .where((F.col("size") > 2) & (F.col("groups") > 1))
        .select("bucket", "largest", ((F.col("size") > BLOCK) | (F.col("shingles") > BLOCK_SHINGLES)).alias("large"))
        .checkpoint()
    )
    in_largest = F.col("group") == F.col("largest")
    step = F.floor(F.log("n_shingles") / math.log(SIZE_STEP))
    placed = (
        named.join(open_buckets, "bucket")
        .withColumn("cell", F.when(F.col("large"), 2 * step + in_largest.cast("long")).otherwise(F.lit(0)))
        .select("bucket", "node", "group", "n_shingles", "large", in_largest.alias("in_largest"), "cell")
        .checkpoint()
    )
    # One entry per cell: the steps grow with the logarithm of the largest set only.
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    cells = (
        placed.where("large")
        .groupBy("bucket", "cell")
        .agg(blocks.alias("blocks"))
        .groupBy("bucket")
        .agg(F.map_from_entries(F.collect_list(F.struct("cell", "blocks"))).alias("cells"))
    )
    near = F.when(F.col("in_largest"), F.array(*(F.col("cell") + i for i in (-3, -1, 1)))).otherwise(
        F.array(*(F.col("cell") + i for i in range(-2, 4)))
    )
    first_of = F.lit(1 << 32)
    large = (
        placed.where("large")
        .join(cells, "bucket")
        .withColumn("slot", F.col("cell") * first_of + F.pmod(F.xxhash64("node"), F.try_element_at("cells", "cell")))
        .withColumn("near", F.explode(near))
        .withColumn("blocks", F.try_element_at("cells", "near"))
        .where(F.col("blocks").isNotNull())
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("other", F.col("near") * first_of + F.col("block"))
    )
    small = placed.where(~F.col("large")).withColumns({"slot": F.lit(0).cast("long"), "other": F.lit(0).cast("long")})
    return (
        small.select("bucket", "node", "group", "slot", "other")
        .unionByName(large.select("bucket", "node", "group", "slot", "other"))
        .withColumn("left", F.least("slot", "other"))
        .withColumn("right", F.greatest("slot", "other"))
        .drop("other")
    )


def _links_beyond_hubs(members: DataFrame, groups: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (src, dst) between bucket members that the hub links left in different groups.

    Every two blocks that meet do so in a task of their own, so no task holds a whole bucket.
    Pairs are compared inside the tasks; rows are made for classes, never for pairs.
    """
    slots = _meeting_blocks(members, groups).join(classes, "node")
    block = ["bucket", "left", "right"]
    close = (
        slots.select(*block, "slot", "node", "group", "sketch", "buckets")
        .repartition(*block)
        .sortWithinPartitions(*block)
        .mapInArrow(_with_close_pair, _BLOCK_ROWS)
    )
    return (
        close.join(texts.withColumnRenamed("content", "node"), "node")
        .repartition(*block)
        .sortWithinPartitions(*block)
        .mapInArrow(_joining_links, "src long, dst long")
    )


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id, n_shingles, component_id, kept.

    component_id is the smallest doc_id of the document's group, its own if it has no near
    duplicate; kept marks the document that has it. Repeated rows are in one group, and each
    is returned. A null doc_id is never the smallest unless all of the group are null. Other
    columns are ignored. An empty table gives an empty result.
    """
    texts = documents.select("doc_id", "text")
    sketched = written(texts.mapInArrow(_sketch, _SKETCH), "sketches")
    with_words = sketched.where(F.col("content").isNotNull())
    classes = with_words.groupBy(F.col("content").alias("node")).agg(
        F.first("buckets").alias("buckets"), F.first("n_shingles").alias("n_shingles")
    )
    banded = classes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    shared = (
        banded.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("hub"))
        .where(F.col("n") > 1)
        .select("bucket", "hub")
    )
    members = written(banded.join(shared, "bucket"), "bucket-members")
    text_of = _class_texts(texts, with_words, members)
    spokes = members.where(F.col("node") != F.col("hub")).select(F.col("node").alias("src"), F.col("hub").alias("dst"))
    links = _verified(spokes.distinct(), text_of).checkpoint()
    sketches = with_words.groupBy(F.col("content").alias("node")).agg(
        F.first("sketch").alias("sketch"), F.first("buckets").alias("buckets")
    )
    beyond = _links_beyond_hubs(members, connected_components(links), sketches, text_of).checkpoint()
    if not beyond.isEmpty():
        links = links.unionByName(beyond)
    return _name_groups(sketched, connected_components(links))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group, with all columns; rows that repeat doc_id and text are returned once."""
    kept_id = unused_name(documents, "kept_id")
    kept = near_duplicate_groups(documents).where("kept").groupBy("doc_id").count().toDF(kept_id, "n").checkpoint()
    chosen = documents.join(kept.select(kept_id), F.col("doc_id").eqNullSafe(F.col(kept_id)), "left_semi")
    return chosen if kept.where("n > 1").isEmpty() else chosen.dropDuplicates(["doc_id", "text"])


def _class_texts(texts: DataFrame, with_words: DataFrame, members: DataFrame) -> DataFrame:
    """(content, text) of one document of each class that shares a bucket, written once."""
    wanted = members.select(F.col("node").alias("content")).distinct()
    # Grouped before the join, so that a text with very many copies comes as one row of each task.
    chosen = with_words.groupBy("content").agg(F.min("doc_id").alias("doc_id")).join(wanted, "content")
    ids = chosen.select(F.col("doc_id").alias("wanted_id")).distinct()

    def with_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = split_words(*text_bytes(part.column("text")))
            content = pa.array(_sequence_hashes(words).view(np.int64))
            yield pa.RecordBatch.from_arrays([content, part.column("text")], ["content", "text"])

    picked = texts.join(ids, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
    named = picked.select("text").mapInArrow(with_content, "content long, text string")
    return written(named.join(wanted, "content", "left_semi").dropDuplicates(["content"]), "class-texts")


def _name_groups(sketched: DataFrame, groups: DataFrame) -> DataFrame:
    """Names each group by its smallest doc_id."""
    rooted = sketched.select("doc_id", "content", "n_shingles").join(
        groups, F.col("content") == F.col("node"), "left"
    ).select("doc_id", "n_shingles", F.coalesce("component", "content").alias("root"))
    names = rooted.where(F.col("root").isNotNull()).groupBy("root").agg(F.min("doc_id").alias("smallest"))
    names = names.checkpoint()  # for an exchange of its own, so that the join can split a giant group
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return (
        rooted.join(names, "root", "left")
        .withColumn("component_id", component)
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
