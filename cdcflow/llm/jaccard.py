"""Join documents whose sets of five-word shingles overlap by four fifths or more.

The universe of shingles is cut into segments by hash, finer for larger sets.
Two sets of s and t shingles that reach the threshold differ in at most
(s + t) / 9 shingles, so in some segments they differ in none or in one.  A
document is indexed by the content of each of its segments and, for a few
segments, by the content with any one shingle left out.  To find its partners
it needs to look up only as many of these as the bound asks for, and takes
those that cost least: segments with several shingles that are not common in
the corpus, which few documents share by chance.  What is common is estimated
from a sample; it changes the cost, never the result.  Every pair found this
way is then compared exactly, unless sketches of both sets already tell them
apart: bit k of a sketch says whether an odd number of shingles falls on it, so
two sets differ in at least as many shingles as their sketches in bits.

Within one index entry each document is compared with a single member first.
Only members that are still in different groups are compared with each other
afterwards, so a family of many near copies costs one comparison per copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.components import components
from cdcflow.llm.store import in_small_batches, release_memory, stored
from cdcflow.llm.words import mix, shingle_sets

#: Largest set size of each band; a set's partners lie in its own and the two bands beside it.
BANDS = np.unique(np.cumprod(np.full(48, 1.6)).astype(np.int64) * 5)
#: Segments of each band: about four shingles in each for the largest sets.
SEGMENTS = BANDS // 4
#: Documents are indexed together until they have this many shingles, which bounds memory.
HELD = 1 << 16
#: Segments that are also indexed with one shingle left out.
OPENED = 3
#: Bits of a set's sketch.
SKETCH = 512
#: Shingles in at least COMMON of about SAMPLED documents are common; so many are kept at most.
SAMPLED, COMMON, MOST_COMMON = 10_000, 4, 200_000
#: Bits of the filter that keeps most documents without a candidate out of the comparison.
FILTER_BITS = 1 << 23

_MEMBER = pa.schema([("entry", pa.int64()), ("id", pa.int64()), ("seeks", pa.bool_())])
_SHARED = "entry bigint, id bigint, seeks boolean, hub bigint"


def set_marks(text):
    """A struct with the number of shingles of a text, two hashes of their set, and its sketch."""

    @F.arrow_udf("n bigint, mark bigint, check bigint, sketch array<bigint>")
    def marks(column: pa.Array) -> pa.Array:
        rows, sketches = [], [np.zeros(0, np.uint8)]
        for found in shingle_sets(column):
            rows.append((len(found), int(mix(found).sum(dtype=np.uint64).view(np.int64)), int(mix(~found).sum(dtype=np.uint64).view(np.int64))))
            odd = np.bincount((found & np.uint64(SKETCH - 1)).astype(np.int64), minlength=SKETCH) & 1
            sketches.append(np.packbits(odd.astype(np.uint8)))
        columns = [pa.array(np.ascontiguousarray(x)) for x in np.array(rows, np.int64).reshape(-1, 3).T]
        sketch = pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(sketches).view(np.int64)), SKETCH // 64).cast(pa.list_(pa.int64()))
        release_memory()
        return pa.StructArray.from_arrays([*columns, sketch], ["n", "mark", "check", "sketch"])

    return marks(text)


#: Whether two different sets may overlap enough, by their sizes and sketches.
CLOSE = f"a <> b and 5 * least(n, other_n) >= 4 * greatest(n, other_n) and 9 * ({' + '.join(f'bit_count(sketch[{k}] ^ other_sketch[{k}])' for k in range(SKETCH // 64))}) <= n + other_n"


def common_shingles(docs: DataFrame) -> Broadcast:
    """The hashes of shingles that many documents share, sorted."""

    @F.arrow_udf("array<bigint>")
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array([found.view(np.int64) for found in shingle_sets(texts)], pa.list_(pa.int64()))

    share = min(1.0, SAMPLED / max(1, docs.count()))
    counted = docs.sample(share, seed=5).select(F.explode(hashes("text")).alias("shingle")).groupBy("shingle").count()
    found = counted.where(F.col("count") >= COMMON).orderBy(F.desc("count"), "shingle").limit(MOST_COMMON).toArrow()["shingle"]
    return docs.sparkSession.sparkContext.broadcast(np.sort(found.to_numpy().view(np.uint64)))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values stand in a sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def entries(ids: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, band: np.ndarray, indexed: bool, common: np.ndarray) -> pa.RecordBatch:
    """The index entries of some sets (sorted, one after the other) within the given bands.

    ``indexed`` sets can be found under all their segments; others only look
    up the entries that they need.
    """
    reach = np.minimum(sizes * 5 // 4, BANDS[band])
    needed = (sizes + reach) // 9 + 1
    parts = SEGMENTS[band]
    first = np.cumsum(parts) - parts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    part = ((shingles >> np.uint64(32)) * parts[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    at = first[owner] + part
    filled = np.bincount(at, minlength=int(parts.sum()))
    keys = mix(shingles + np.uint64(1))
    sums = np.zeros(len(keys) + 1, np.uint64)
    np.cumsum(keys, out=sums[1:])
    ends = np.cumsum(filled)
    content = sums[ends] - sums[ends - filled]
    owner_of = np.repeat(np.arange(len(sizes)), parts)
    number = np.arange(len(owner_of)) - first[owner_of]
    place = mix((band[owner_of] * (1 << 40) + number).astype(np.uint64))

    opened = np.flatnonzero((number < OPENED) & (filled > 0))
    unit_owner = np.concatenate([owner_of, owner_of[opened]])
    rare = np.bincount(at[~_among(shingles, common)], minlength=len(filled))
    worth = np.concatenate([2 * rare, 2 * rare[opened] - 3])
    order = np.lexsort((-worth, unit_owner))
    begin = np.searchsorted(unit_owner[order], np.arange(len(sizes)))
    chosen = np.zeros(len(order), bool)
    chosen[order] = np.arange(len(order)) - begin[unit_owner[order]] < needed[unit_owner[order]]
    seeks, seeks_open = chosen[: len(owner_of)], np.zeros(len(owner_of), bool)
    seeks_open[opened] = chosen[len(owner_of) :]

    whole = np.arange(len(owner_of)) if indexed else np.flatnonzero(seeks)
    less = np.flatnonzero(part < OPENED if indexed else seeks_open[at])
    entry = np.concatenate([mix(content[whole] ^ place[whole]), mix((content[at[less]] - keys[less]) ^ place[at[less]])])
    who = np.concatenate([owner_of[whole], owner[less]])
    seeking = np.concatenate([seeks[whole], seeks_open[at[less]]])
    return pa.RecordBatch.from_arrays([pa.array(entry.view(np.int64)), pa.array(ids[who]), pa.array(seeking)], schema=_MEMBER)


def _index(common: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The entries of each document; sets of three shingles or fewer have no partner but equal ones."""

    def together(ids: np.ndarray, some: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        sizes, flat = np.array([len(s) for s in some], np.int64), np.concatenate(some)
        band = np.searchsorted(BANDS, sizes)
        for fit, shift in ((sizes > 3, 0), ((sizes > 3) & (sizes * 5 // 4 > BANDS[band]), 1)):
            if fit.any():
                yield entries(ids[fit], sizes[fit], flat[np.repeat(fit, sizes)], band[fit] + shift, not shift, common.value)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_memory()
            ids, at, some, held = batch.column(0).to_numpy(), 0, [], 0
            for found in shingle_sets(batch.column(1)):
                some.append(found)
                held += len(found)
                if held > HELD or at + len(some) == len(ids):
                    yield from together(ids[at : at + len(some)], some)
                    at, some, held = at + len(some), [], 0

    return index


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted entries, those with two members or more, of which the first, the hub, seeks partners.

    Only the last row of a batch is carried to the next, so an entry of any
    length passes in bounded memory.
    """
    last = None  # entry, id, seeks, hub, whether the hub seeks, whether it opens its entry
    for batch in batches:
        entry, ids, seeks = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
        if not len(ids):
            continue
        if last:
            entry, ids, seeks = (np.concatenate([[x], column]) for x, column in zip(last, (entry, ids, seeks)))
        opens = np.concatenate([[not last or last[5]], entry[1:] != entry[:-1]])
        top = np.maximum.accumulate(np.where(opens, np.arange(len(ids)), 0))
        hub, good = ids[top], seeks[top]
        if last and not last[5]:
            carried = np.cumsum(opens) == 0
            hub[carried], good[carried] = last[3], last[4]
        goes_on = np.concatenate([entry[1:] == entry[:-1], [False]])
        keep = good & np.where(opens, goes_on, True)
        if last and not last[5]:
            keep[0] = False  # already given with the batch before
        last = entry[-1], ids[-1], seeks[-1], hub[-1], good[-1], opens[-1]
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (entry, ids, seeks, hub)], ["entry", "id", "seeks", "hub"])


def outline(shingles: np.ndarray) -> bytes:
    """A sketch with at least a bit for each shingle, so that it tells long sets apart as well as short ones."""
    size = max(SKETCH, 1 << len(shingles).bit_length())
    odd = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def far_apart(a: bytes, b: bytes, together: int) -> bool:
    """Whether outlines show that two sets with so many shingles together overlap too little.

    The longer outline is folded to the size of the shorter one.
    """
    x, y = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    return 9 * int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum()) > together


def packed(text):
    """A struct with the size and outline of a text's shingle set, and the text compressed, since it travels with its pairs."""

    @F.arrow_udf("n bigint, outline binary, text binary")
    def pack(texts: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor(level=3)
        sets = [(len(found), outline(found)) for found in shingle_sets(texts)]
        whole = [packer.compress(text.encode()) for text in pc.fill_null(texts, "").to_pylist()]
        columns = pa.array([n for n, _ in sets], pa.int64()), pa.array([x for _, x in sets], pa.binary()), pa.array(whole, pa.binary())
        return pa.StructArray.from_arrays(columns, ["n", "outline", "text"])

    return pack(text)


def near(left, right, together):
    """Whether the outlines of two sets leave it open that they overlap enough."""

    @F.arrow_udf("boolean")
    def close(a: pa.Array, b: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array([not far_apart(*row) for row in zip(a.to_pylist(), b.to_pylist(), sizes.to_pylist())], pa.bool_())

    return close(left, right, together)


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The shingle sets of packed texts, of which a few at a time are unpacked."""
    unpacker = zstandard.ZstdDecompressor()
    for at in range(0, len(column), 64):
        texts = [unpacker.decompress(text).decode() for text in column.slice(at, 64).to_pylist()]
        yield from shingle_sets(pa.array(texts, pa.string()))


def overlap(left, right):
    """Whether two packed texts have shingle sets that overlap by four fifths or more."""

    @F.arrow_udf("boolean")
    def enough(a: pa.Array, b: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(_sets(a), _sets(b)):
            both = np.sort(np.concatenate([x, y]))
            common = int((both[1:] == both[:-1]).sum())
            found.append(common > 0 and 100 * common >= 80 * (len(both) - common))
        release_memory()
        return pa.array(found, pa.bool_())

    return enough(left, right)


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with one of the ids.

    A bit table of fixed size drops most other documents before any text is
    shuffled; the join that follows is exact.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bits = ids.select(F.floor(bit / 64).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(id), {FILTER_BITS}) % 64 as int))").alias("bit"))
    bits = bits.groupBy("word").agg(F.bit_or("bit").alias("bits"))
    passed = docs.join(F.broadcast(bits), F.floor(bit / 64) == F.col("word"))
    passed = passed.where(f"getbit(bits, cast(pmod(xxhash64(id), {FILTER_BITS}) % 64 as int)) = 1")
    return passed.select(docs.columns).join(ids, "id", "left_semi")


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of ids whose texts overlap enough.

    Outlines are compared first, so that texts travel only for pairs that these leave in doubt.
    """
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "ids")
    texts = stored(_only(docs, ids).select("id", packed("text").alias("p")).select("id", "p.*"), "texts")
    outlines = texts.select("id", "n", "outline")
    both = pairs.join(outlines.toDF("a", "n", "left"), "a").join(outlines.toDF("b", "other_n", "right"), "b")
    in_doubt = stored(both.where(near("left", "right", F.col("n") + F.col("other_n"))).select("a", "b").distinct(), "near-pairs")
    whole = texts.select("id", "text")
    both = in_doubt.join(whole.toDF("a", "left"), "a").join(whole.toDF("b", "right"), "b")
    return both.where(overlap("left", "right")).select("a", "b")


def link_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.
    The component is the smallest id that links lead to, the document's own
    included.  A null or wordless text has no shingles and no links.  A row
    without an id takes no part and gets a null component; rows that share an
    id count as one document with several texts.
    """
    docs = in_small_batches(docs).select(F.col("doc_id").alias("id"), "text")
    known = docs.where("id is not null")
    marks = stored(docs.select("id", set_marks("text").alias("m")).select("id", "m.*"), "shingle-sets")
    worded = marks.where("n > 0 and id is not null")
    same = worded.groupBy("n", "mark", "check").agg(F.min("id").alias("first"))
    firsts = stored(worded.join(same, ["n", "mark", "check"]).select("id", "n", "first", "sketch"), "equal-sets")

    index = known.mapInArrow(_index(common_shingles(known)), "entry bigint, id bigint, seeks boolean")
    index = index.repartition("entry").sortWithinPartitions("entry", F.desc("seeks"), "id")
    shared = stored(index.mapInArrow(_shared, _SHARED), "shared-entries")

    in_order = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    pairs = shared.where("id <> hub").select("id", "hub").distinct()
    pairs = pairs.join(firsts.toDF("id", "n", "a", "sketch"), "id").join(firsts.toDF("hub", "other_n", "b", "other_sketch"), "hub")
    tried = stored(pairs.where(CLOSE).select(*in_order).distinct(), "pairs")
    links = stored(_verified(tried, known), "links")

    groups = firsts.join(components(links).toDF("first", "component"), "first", "left")
    groups = stored(groups.select("id", "n", "first", "sketch", F.coalesce("component", "first").alias("component")), "groups")
    members = shared.select("entry", "id", "seeks").join(groups.select("id", "first", "component"), "id").drop("id").distinct()
    split = members.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = members.join(split.select("entry"), "entry", "left_semi")
    members = members.join(groups.where("id = first").select("first", "n", "sketch"), "first")
    members = stored(members.select("entry", "seeks", "first", "component", "n", "sketch"), "open-entries")
    others = members.drop("seeks").toDF("entry", "b", "other", "other_n", "other_sketch")
    apart = (F.col("component") != F.col("other")) & F.expr(CLOSE)
    pairs = members.where("seeks").withColumnRenamed("first", "a").join(others, "entry").where(apart).select(*in_order).distinct()
    more = _verified(stored(pairs.join(tried, ["a", "b"], "left_anti"), "pairs"), known)

    equal = firsts.select(F.col("id").alias("a"), F.col("first").alias("b")).where("a <> b")
    groups = components(links.union(more).union(equal))
    return marks.join(groups, "id", "left").select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
