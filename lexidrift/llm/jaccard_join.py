"""Exact Jaccard self-join of documents on word n-grams.

Every text becomes the sorted array of its distinct n-gram hashes.  Documents
with equal arrays are one node.  Nodes that may be similar meet in tiles of
bounded size; inside a tile, bit counts of hashed bitmaps bound each pair's
overlap from above, and sorted-array intersection decides the pairs that are left.

How candidates are found without losing a pair: put the n-grams of every set in one
common order.  Two sets of at least ``percent`` / 100 similarity then share one of their
first ``n - ceil(n * percent / 100) + 1`` n-grams, ``n`` being the size of each set.  So each
node publishes these n-grams as its keys.  The order goes from rare to common, as told by
a table of counters of fixed size, so a passage that many documents quote is seldom a key.
Any order gives the same result; a good one only saves work.

Nodes that share a key need not be similar.  So the nodes under a key first meet with
their bitmaps alone, which take a twentieth of the room of the arrays.  Only nodes tied by
pairs that the bitmaps cannot rule out form a group, and only within groups are arrays compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from lexidrift.llm.components import connected_components
from lexidrift.llm.storage import RunFolder
from lexidrift.llm.words import text_column

# Nodes on each side of a tile, and their n-grams.  Small tiles spread a large group over many tasks, but each
# further tile of a group holds its sets again.
TILE_NODES = 512
TILE_NGRAMS = 1 << 21
# The same where only bitmaps meet, which take a twentieth of the room.
TILE_BITMAPS = 2048
TILE_BITMAP_NGRAMS = 20 * TILE_NGRAMS
BAND_RATIO = 1.25
# Counters that tell how common n-grams are, and how many of them travel in one row.
COUNTERS = 1 << 20
COUNTERS_IN_SLICE = 1 << 14
# Side of the nodes of a tile in which all meet all.
WITHIN = -1
# Bitmap words that are compared in one step.
_WORDS_AT_ONCE = 1 << 18
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX[0]
    x = (x ^ (x >> np.uint64(29))) * _MIX[1]
    return x ^ (x >> np.uint64(32))


def ngram_hashes(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of a text (A-Z lower-cased).

    A text of fewer than ``size`` words is one n-gram; one without words has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = _mixed(total + hashes[k:k + len(total)] + np.uint64(k + 1))
    return np.unique(total)


def _counter(hashes: np.ndarray) -> np.ndarray:
    """The counter of each n-gram."""
    return ((hashes >> np.uint64(23)) & np.uint64(COUNTERS - 1)).astype(np.int64)


def _count_ngrams(size: int):
    """Count the n-grams of a task's texts; returns slices of the counters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for text in text_column(batch):
                np.add.at(counts, _counter(ngram_hashes(text, size)), 1)
        slices = counts.reshape(-1, COUNTERS_IN_SLICE)
        used = np.flatnonzero(slices.any(axis=1))
        # Bytes of equal weight stand together, as most counts fill only the lowest one.
        packed = [slices[i].view(np.uint8).reshape(-1, 4).T.tobytes() for i in used]
        yield pa.RecordBatch.from_pydict({"slice": pa.array(used, pa.int32()), "counts": pa.array(packed, pa.binary())})

    return run


def _add_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the slices of all tasks."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for at, packed in zip(batch.column("slice").to_pylist(), batch.column("counts"), strict=True):
            planes = np.frombuffer(packed.as_buffer(), np.uint8).reshape(4, -1)
            sums[at] = sums.get(at, 0) + np.ascontiguousarray(planes.T).view(np.uint32)[:, 0].astype(np.float64)
    yield pa.RecordBatch.from_pydict({"slice": pa.array(sums, pa.int32()), "counts": pa.array([c.tobytes() for c in sums.values()], pa.binary())})


def count_ngrams(docs: DataFrame, size: int) -> np.ndarray:
    """How often the n-grams of each counter occur in all documents; ``COUNTERS`` numbers, whatever the input's size."""
    slices = docs.select(F.col("text").cast("string")).mapInArrow(_count_ngrams(size), "slice int, counts binary")
    total = np.zeros((COUNTERS // COUNTERS_IN_SLICE, COUNTERS_IN_SLICE), np.float32)
    for row in slices.repartition("slice").mapInArrow(_add_slices, "slice int, counts binary").collect():
        total[row["slice"]] = np.frombuffer(row["counts"], np.float64)
    return total.ravel()


def rare_keys(hashes: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two sets at or above the threshold share at least one.

    ``hashes`` is sorted, and a stable sort keeps n-grams of equal counters in that order.
    """
    kept = len(hashes) + 1 + (-percent * len(hashes)) // 100 if len(hashes) else 0
    return hashes[np.argsort(common[_counter(hashes)], kind="stable")[:kept]].view(np.int64)


def _hash_texts(size: int, percent: int, common: Broadcast):
    """Size, digest, bitmap and keys of each text's set."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()), ("bitmap", pa.binary()),
                        ("keys", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_column(batch), strict=True):
                hashes = ngram_hashes(text, size)
                rows.append((doc_id, len(hashes), _set_key(hashes), bitmap(hashes).tobytes(), rare_keys(hashes, common.value, percent)))
            if rows:
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return run


def _set_key(hashes: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None


def _fill_sets(size: int):
    """Replace the text of each candidate by its set; rows of another text under the same id are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                sets = [ngram_hashes(text, size) for text in text_column(part)]
                same = pa.array([_set_key(s) == key for s, key in zip(sets, part.column("set_key").to_pylist(), strict=True)], pa.bool_())
                filled = part.set_column(part.schema.get_field_index("text"), "text", pa.array([s.tobytes() for s in sets], pa.binary()))
                yield filled.filter(same)

    return run


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """One bit per hashed element, in two to four times as many bits as there are elements."""
    bits = 1 << max(6, int(2 * len(hashes) - 1).bit_length())
    flags = np.zeros(bits, np.uint8)
    flags[(hashes >> np.uint64(7)) & np.uint64(bits - 1)] = 1
    return np.packbits(flags).view(np.uint64)


def _by_width(sizes: np.ndarray, widths: np.ndarray, wanted: np.ndarray | None) -> list[np.ndarray]:
    """Indexes of the wanted sets, those with bitmaps of one width together, sorted by size."""
    order = np.argsort(sizes, kind="stable")
    order = order if wanted is None else order[wanted[order]]
    return [order[widths[order] == w] for w in np.unique(widths[order])]


def _folded(bitmaps: list[np.ndarray], width: int) -> np.ndarray:
    """Bitmaps of one width as rows, folded to ``width`` words."""
    return np.bitwise_or.reduce(np.array(bitmaps).reshape(len(bitmaps), -1, width), axis=1)


def possible_pairs(sizes: np.ndarray, bitmaps: list[np.ndarray], percent: int,
                   side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of sets that may be similar as far as their bitmaps tell; with ``side`` (0 or 1), only from 0 to 1."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    by_size = np.sort(sizes)
    if not (100 * by_size[:-1] >= percent * by_size[1:]).any():  # true of most small tiles
        return found[0]
    widths = np.array(list(map(len, bitmaps)))
    for rows in _by_width(sizes, widths, None if side is None else side == 0):
        for columns in _by_width(sizes, widths, None if side is None else side == 1):
            smaller, larger = min(sizes[rows].max(), sizes[columns].max()), max(sizes[rows].min(), sizes[columns].min())
            if 100 * smaller < percent * larger or (side is None and widths[rows[0]] > widths[columns[0]]):
                continue
            # Only these two widths count: folded to that of a short set, the bitmaps of long ones would be full and tell nothing.
            width = min(widths[rows[0]], widths[columns[0]])
            left, right = (_folded([bitmaps[k] for k in part], width) for part in (rows, columns))
            # Each bit that only one side has stands for at least one element that the other side lacks.
            hidden, hidden_right = (sizes[part] - np.bitwise_count(maps).sum(axis=1, dtype=np.int64) for part, maps in ((rows, left), (columns, right)))
            step = max(1, _WORDS_AT_ONCE // (len(columns) * int(width)))
            for start in range(0, len(rows), step):
                i = rows[start:start + step, None]
                # Both sides are sorted by size, and similar sets have similar sizes.
                near = slice(*np.searchsorted(100 * percent * sizes[columns], (percent * percent * sizes[i[0, 0]], 10000 * sizes[i[-1, 0]] + 1)))
                j = columns[near]
                both = np.bitwise_count(left[start:start + step, None] & right[near]).sum(axis=2, dtype=np.int64)
                most = both + np.minimum(hidden[start:start + step, None], hidden_right[near])
                fits = 100 * most >= percent * (sizes[i] + sizes[j] - most)
                if side is None and widths[rows[0]] == widths[columns[0]]:
                    fits &= i < j
                row, column = np.nonzero(fits)
                found.append((i[row, 0], j[column]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def similar_in_tile(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
    """Index pairs of similar sets; with ``side`` (0 or 1 for each set), only pairs from 0 to 1."""
    sizes = np.array([len(s) for s in sets])
    for i, j in zip(*possible_pairs(sizes, [bitmap(s) for s in sets], percent, side), strict=True):
        both = np.concatenate((sets[i], sets[j]))
        both.sort()
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        if 100 * shared >= percent * (len(both) - shared):
            yield int(i), int(j)


def _lowest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n nodes, the lowest one that it reaches over the edges from i to j."""
    labels = np.arange(n)
    while True:
        low = labels.copy()
        np.minimum.at(low, i, labels[j])
        np.minimum.at(low, j, labels[i])
        low = low[low]
        if (low == labels).all():
            return labels
        labels = low


def _possible_links(percent: int):
    """Tie the nodes of each tile that their bitmaps cannot keep apart; rows come sorted by tile."""
    def ties(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        node, side = tile.column("node").to_numpy(), tile.column("side").to_numpy()
        maps = [np.frombuffer(m, np.uint64) for m in tile.column("bitmap").to_pylist()]
        pairs = possible_pairs(tile.column("n_shingles").to_numpy(), maps, percent, None if side[0] == WITHIN else side)
        low = _lowest_reachable(len(node), *pairs)
        tied = low != np.arange(len(node))
        return node[tied], node[low[tied]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            tile = rows.column("tile").to_numpy()
            starts = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]])
            for start, end in pairwise(starts):
                a, b = ties(rows.slice(start, end - start))
                if len(a):
                    yield pa.RecordBatch.from_pydict({"a": a, "b": b})
            rest = rows.slice(starts[-1])
        if rest is not None:
            a, b = ties(rest)
            yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return run


def _match_tile(percent: int):
    def run(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.drop_duplicates(["node", "set_key"])
        sets = [np.frombuffer(h, np.uint64) for h in tile["hashes"]]
        copies, node, side = tile["copies"].to_numpy(), tile["node"].to_numpy(), tile["side"].to_numpy()
        pairs = np.array(list(similar_in_tile(sets, percent, None if side[0] == WITHIN else side)), np.int64).reshape(-1, 2)
        links = np.zeros(len(sets), np.int64)
        np.add.at(links, pairs[:, 0], copies[pairs[:, 1]])
        np.add.at(links, pairs[:, 1], copies[pairs[:, 0]])
        low = _lowest_reachable(len(sets), pairs[:, 0], pairs[:, 1])
        out = pd.DataFrame({"a": node, "b": node[low], "links": links})
        return out[out["links"] > 0]

    return run


def _tiles(members: DataFrame, folder: RunFolder, name: str, percent: int, most: int, ngrams: int) -> DataFrame:
    """Deal the nodes of each group into tiles, so that every pair within reach meets once.

    ``members`` has (node, grp, n_shingles).  A small group is one tile.  A larger one is cut into size
    bands and each band into blocks; a tile is a pair of blocks of the same or of adjacent bands.  A block has about
    ``most`` nodes, or fewer if these hold more than ``ngrams`` n-grams.
    Returns (node, tiles); each tile has its id and the side on which the node stands.
    """
    ratio = max(BAND_RATIO, 110 / percent)
    members = members.withColumn("band", F.floor(F.log(F.col("n_shingles")) / F.log(F.lit(ratio))).cast("int"))
    filled = F.greatest(F.count("*") / most, F.sum("n_shingles") / ngrams).alias("filled")
    blocks = members.groupBy("grp", "band").agg(filled).groupBy("grp").agg(
        F.sum("filled").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("band", F.ceil("filled").cast("int")))).alias("blocks"))
    blocks = folder.keep(blocks, f"{name}-blocks")
    dealt = members.join(blocks, "grp").withColumn(
        "block", F.expr("int(pmod(xxhash64(node), coalesce(try_element_at(blocks, band), 1)))"))
    # Tiles by (band, block) of the one side and (band, block) of the other.
    tiles = F.expr(f"""
        if(total <= 1, array(named_struct('tile', xxhash64(grp), 'side', {WITHIN})), concat(
          transform(sequence(0, try_element_at(blocks, band) - 1), x -> named_struct(
            'tile', xxhash64(grp, band, least(x, block), band, greatest(x, block)),
            'side', if(x = block, {WITHIN}, int(block > x)))),
          transform(filter(sequence(0, coalesce(try_element_at(blocks, band + 1), 0)), x -> x > 0), x -> named_struct(
            'tile', xxhash64(grp, band, block, band + 1, x - 1), 'side', 0)),
          transform(filter(sequence(0, coalesce(try_element_at(blocks, band - 1), 0)), x -> x > 0), x -> named_struct(
            'tile', xxhash64(grp, band - 1, x - 1, band, block), 'side', 1))))""")
    return dealt.select("node", tiles.alias("tiles"))


def jaccard_join(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of ``percent`` / 100 or more.

    Reads ``doc_id`` and ``text`` of every row and returns one row per input row:
    ``doc_id``, ``n_shingles`` (distinct n-grams), ``component_id`` (smallest
    ``doc_id`` reachable over links, its own included) and ``n_links`` (other
    documents it links to, copies counted one by one).

    Null, empty and blank texts have no n-grams and link to nothing.  Rows that
    repeat a ``doc_id`` are each compared and returned.  A row without ``doc_id``
    is returned with its own size but takes no part in a group of others.
    """
    folder = RunFolder(docs.sparkSession, "jaccard-join")
    common = docs.sparkSession.sparkContext.broadcast(count_ngrams(docs, size))
    sets = folder.keep(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _hash_texts(size, percent, common), "doc_id long, n_shingles long, set_key binary, bitmap binary, keys array<long>"), "sets")

    # One node per distinct set, named by its smallest doc_id.
    nodes = folder.keep(sets.filter("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"),
        F.first("bitmap").alias("bitmap"), F.first("keys").alias("keys")), "nodes")
    published = nodes.select("node", F.explode("keys").alias("key"))

    # Near copies share many keys; keys with the same nodes under them count once.
    under_key = Window.partitionBy("key")
    first, last = F.min("node").over(under_key), F.max("node").over(under_key)
    met = folder.keep(published.select("node", first.alias("first"), last.alias("last"), F.xxhash64(
        first, last, F.count("*").over(under_key), F.bit_xor(F.xxhash64("node")).over(under_key)).alias("grp"))
        .filter("first <> last").select("grp", "node").distinct(), "met")
    # Nodes grow with the documents, so they are never sent to every task.
    sized = met.join(nodes.select("node", "n_shingles").hint("merge"), "node")
    tiles = _tiles(sized, folder, "met", percent, TILE_BITMAPS, TILE_BITMAP_NGRAMS).join(nodes.select("node", "n_shingles", "bitmap").hint("merge"), "node")
    possible = (tiles.select("node", "n_shingles", "bitmap", F.explode("tiles").alias("at"))
                .select("node", "n_shingles", "bitmap", "at.*")
                .repartition("tile").sortWithinPartitions("tile").mapInArrow(_possible_links(percent), "a long, b long"))
    groups = connected_components(possible, folder, "candidates")

    members = groups.withColumnRenamed("component", "grp").join(nodes.select("node", "n_shingles"), "node")
    wanted = folder.keep(_tiles(members, folder, "group", percent, TILE_NODES, TILE_NGRAMS).join(nodes.select("node", "copies", "set_key"), "node"), "wanted")
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string"))
    # No hint here: while the wanted nodes are few, the texts need no shuffle.
    with_text = texts.join(wanted, "node")
    schema = StructType([StructField("text", BinaryType()) if f.name == "text" else f for f in with_text.schema])
    filled = (with_text.mapInArrow(_fill_sets(size), schema)
              .select("node", "set_key", "copies", F.col("text").alias("hashes"), F.explode("tiles").alias("at"))
              .select("node", "set_key", "copies", "hashes", "at.*"))
    found = folder.keep(filled.groupBy("tile").applyInPandas(_match_tile(percent), "a long, b long, links long"), "links")

    linked = connected_components(found.select("a", "b"), folder, "links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named_sets = folder.keep(nodes.join(linked, "node", "left").join(counts, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    return sets.select("doc_id", "n_shingles", "set_key").join(named_sets, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_links"))
