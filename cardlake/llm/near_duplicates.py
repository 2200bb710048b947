"""Near-duplicate documents: a forest of sorted MinHash signatures, then an exact check of each link.

A document is the set of its word shingles. Two documents are linked if their
sets' similarity (shared / all shingles) reaches a threshold.

1. Documents with equal sets are one node from here on, whatever their number.
2. Each tree of the forest sorts all nodes by a signature of several MinHash
   values. Similar documents share long prefixes, so they end up side by side.
   A region of nodes with a common prefix is searched at every depth at which
   it still has company: small regions at once, dense ones through ever deeper
   and smaller parts. Each node meets its neighbours in the order and the
   centre of its region at each depth, the node on the path that most others take.
3. Candidates are confirmed on the full shingle sets, the most promising one of
   each node first. What these links already connect needs no second look.
4. In a crowded region a node does not meet all others. So crowded nodes that are
   not connected yet are also joined on their rarest shingles, which every linked
   pair must share, and these candidates are confirmed as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.components import connected_components
from cardlake.llm.store import stored
from cardlake.llm.words import Words, mixed, runs, slices, words_of

#: Trees, MinHash values per signature, and the shortest prefix that makes two nodes neighbours. Documents of
#: similarity 0.8 share such a prefix in one of the trees with probability 1 - (1 - 0.8**3)**20, or 0.9999994.
TREES, DEPTH, LEAST_DEPTH = 20, 6, 3
#: Places in the order over which neighbours meet.
REACH = 3
#: Bits of the map that picks texts, in words of 64: at most 524,288 rows, or some 10 MB, at any size of the corpus.
MAP_BITS = 1 << 25
#: Bits of a shingle's place in the table that tells common shingles from rare ones: 4 MB at any size of the corpus.
COUNT_BITS = 20
_FACTORS = np.random.default_rng(4).integers(0, 1 << 63, TREES * DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle codes of each text, one text after the other, and where each text's codes start.

    A text with fewer words than ``size`` has one shingle of all its words.
    """
    codes = words.codes()
    text = words.text_of_word()
    whole = text[size - 1 :] == text[: max(0, len(text) - size + 1)]
    found, owner = runs(codes, size)[whole], text[: len(whole)][whole]
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    extra = np.array([runs(codes[words.first[t] : words.first[t + 1]], counts[t])[0] for t in short], np.uint64)
    found, owner = np.concatenate([found, extra]), np.concatenate([owner, short])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[new], owner[new]
    return found, np.searchsorted(owner, np.arange(words.texts + 1))


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per row its ``doc_id``, number of shingles, a code of the whole set, and its signatures of 16-bit MinHash values."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets, first = shingle_sets(words_of(part["text"], lower=True), size)
                counts = np.diff(first)
                some = np.flatnonzero(counts)
                values = np.zeros((part.num_rows, TREES * DEPTH), "<u2")
                high, low = np.zeros(part.num_rows, np.uint64), np.zeros(part.num_rows, np.uint64)
                if len(some):
                    for i, factor in enumerate(_FACTORS):
                        values[some, i] = mixed(np.minimum.reduceat(sets * factor, first[some])) >> np.uint64(48)
                    high[some] = np.add.reduceat(mixed(sets), first[some])
                    low[some] = np.add.reduceat(mixed(sets ^ _FACTORS[0]), first[some])
                codes = np.stack([high, low], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts), pa.array([c.tobytes() for c in codes], pa.binary()),
                     pa.array([v.tobytes() for v in values], pa.binary())],
                    names=["doc_id", "n_shingles", "set_code", "signature"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_code binary, signature binary"
    )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of a sorted run of signatures: ``node``, ``other`` and the length of their common prefix.

    A node that may share a prefix with others it does not meet here, be it in a
    crowded region or in one that the run's ends may cut, is also paired with itself.
    """
    table = pa.Table.from_batches(batches)
    n = table.num_rows
    if not n:
        return
    node = table["node"].to_numpy()
    keys = np.frombuffer(b"".join(table["key"].to_pylist()), ">u2").reshape(n, DEPTH + 1)  # the tree, then its values
    shared = np.zeros(n, np.int64)  # values in common with the row before
    same = np.logical_and.accumulate(keys[1:] == keys[:-1], axis=1)
    shared[1:] = np.maximum(same.sum(axis=1) - 1, 0)
    found = []
    prefix = shared
    for step in range(1, REACH + 1):
        # prefix[i] is what row i shares with row i - step: the least of the steps between them.
        at = np.flatnonzero(prefix[step:] >= LEAST_DEPTH) + step
        found.append((node[at], node[at - step], prefix[at]))
        prefix = np.minimum(prefix, np.roll(shared, step))
    # How many rows share each prefix of a row; the centre of a region has the most company at every depth.
    region = {d: np.cumsum(shared < d) - 1 for d in range(LEAST_DEPTH, DEPTH + 1)}
    company = np.zeros(n)
    for d in range(LEAST_DEPTH + 1, DEPTH + 1):
        company = company * (n + 1.0) + np.bincount(region[d])[region[d]]
    for d in range(LEAST_DEPTH, DEPTH + 1):
        starts = np.flatnonzero(shared < d)
        most = np.maximum.reduceat(company, starts)[region[d]]
        centre = np.minimum.reduceat(np.where(company == most, np.arange(n), n), starts)[region[d]]
        at = np.flatnonzero(centre != np.arange(n))
        found.append((node[at], node[centre[at]], np.full(len(at), d)))
    a, b, depth = (np.concatenate(x) for x in zip(*found, strict=True))
    widest = region[LEAST_DEPTH]
    crowded = node[(np.bincount(widest)[widest] > REACH + 1) | (widest == widest[0]) | (widest == widest[-1])]
    different = a != b
    pairs = pa.table({
        "node": np.concatenate([a[different], crowded]), "other": np.concatenate([b[different], crowded]),
        "depth": np.concatenate([depth[different], np.zeros(len(crowded), np.int64)]),
    })
    pairs = pairs.group_by(["node", "other"]).aggregate([("depth", "sum")]).rename_columns(["node", "other", "depth"])
    yield from pairs.to_batches(max_chunksize=100_000)


def _picked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is among ``wanted``, which holds each once.

    The join of both would shuffle every text. So a broadcast map with one bit
    per hashed ``doc_id`` first leaves out most rows that are not wanted. The
    map has a fixed size; the fuller it is, the more rows are left to the join.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MAP_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    marked = wanted.groupBy(F.floor(place / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
    likely = docs.withColumns({"word": F.floor(place / 64), "bit": bit}).join(F.broadcast(marked), "word")
    # An inner join: Spark would run a semi-join before the map is applied.
    return likely.where(F.col("bits").bitwiseAND(F.col("bit")) != 0).select(docs.columns).join(wanted, "doc_id")


def _linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those ``pairs`` (``node``, ``other``) whose full shingle sets reach the similarity."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "left"):
                left, first = shingle_sets(words_of(part["left"], lower=True), size)
                right, other = shingle_sets(words_of(part["right"], lower=True), size)
                keep = []
                for i in range(part.num_rows):
                    x, y = left[first[i] : first[i + 1]], right[other[i] : other[i + 1]]
                    both = len(x) + len(y)
                    shared = both - len(np.unique(np.concatenate([x, y])))
                    keep.append(shared > 0 and 100 * shared >= percent * (both - shared))
                kept = part.filter(pa.array(keep, pa.bool_()))
                yield pa.RecordBatch.from_arrays([kept["node"], kept["other"]], names=["a", "b"])

    left = texts.select(F.col("doc_id").alias("node"), F.col("text").alias("left"))
    right = texts.select(F.col("doc_id").alias("other"), F.col("text").alias("right"))
    joined = pairs.select("node", "other").join(left, "node").join(right, "other")
    return joined.mapInArrow(confirm, "a long, b long")


def _sharing_rare_shingles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """All pairs (``node``, ``other``) of ``docs`` in different components that can reach the similarity.

    ``docs`` has ``node``, ``text`` and ``component``. All sets are sorted in one
    order, rare shingles first. If the first shingle that two sets share has ``i``
    shingles before it in a set of ``n``, they share at most ``n - i``. That bounds
    the size of the other set, and leaves only the first shingles of each set as
    places to meet. Sets that share a template, but too little to be linked, have
    enough rare shingles to never meet on the template's.
    """

    def place(sets: np.ndarray) -> np.ndarray:
        return (mixed(sets) >> np.uint64(64 - COUNT_BITS)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for part in slices(batch):
                sets, _ = shingle_sets(words_of(part["text"], lower=True), size)
                counts += np.bincount(place(sets), minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["place", "n"])

    counted = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(1 << COUNT_BITS, np.uint32)
    common[counted["place"].to_numpy()] = np.minimum(counted["n"].to_numpy(), (1 << 32) - 1)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets, first = shingle_sets(words_of(part["text"], lower=True), size)
                counts = np.diff(first)
                owner = np.repeat(np.arange(part.num_rows), counts)
                sets = sets[np.lexsort((sets, common[place(sets)], owner))]
                n = counts[owner]
                most = (n - np.arange(len(sets)) + first[owner]) * (100 + percent) // percent - n
                at = np.flatnonzero(100 * most >= percent * n)
                rows = part.select(["node", "component"]).take(pa.array(owner[at]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sets[at].view(np.int64)), *rows.columns, pa.array(n[at]), pa.array(most[at])],
                    names=["shingle", "node", "component", "n", "most"],
                )

    places = stored(docs.select("node", "text", "component").mapInArrow(
        rarest, "shingle long, node long, component long, n long, most long"), "candidates")
    useful = places.groupBy("shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("least_n"), F.max("most").alias("most_n")
    ).where("low < high and least_n <= most_n")
    places = stored(places.join(useful, "shingle").where("n <= most_n and least_n <= most").select(places.columns), "candidates")
    # One side of each pair is outside the shingle's largest component, whose members need not meet each other.
    members = places.groupBy("shingle", "component").count()
    largest = members.groupBy("shingle").agg(F.max_by("component", "count").alias("largest"))
    x, y = places.join(largest, "shingle").where("component != largest").alias("x"), places.alias("y")
    meet = F.expr("x.shingle = y.shingle and x.component != y.component and x.n <= y.most and y.n <= x.most")
    return x.join(y, meet).select(
        F.greatest("x.node", "y.node").alias("node"), F.least("x.node", "y.node").alias("other")
    ).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per row: ``doc_id, n_shingles, component_id`` (smallest ``doc_id`` reachable over links) and ``kept``.

    Words are compared with A-Z in lower case. Documents are linked if
    ``100 * shared shingles >= percent * all shingles``. Texts that are null or
    without words are linked with nothing; so are rows without a ``doc_id``,
    which are kept. Rows that repeat a ``doc_id`` count as one document.
    ``kept`` holds for the document that gives its group the name. Other
    columns are ignored.
    """
    signed = stored(_signatures(docs, shingle_words), "signatures")
    nodes = (
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_code").agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"))
    )
    nodes = stored(nodes, "signatures")
    trees = F.explode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.concat(
        F.substring(F.to_binary(F.lpad(F.hex(t), 4, "0"), F.lit("hex")), 1, 2),
        F.expr("signature").substr(t * (2 * DEPTH) + 1, F.lit(2 * DEPTH)))))
    forest = nodes.select("node", trees.alias("key"))
    candidates = forest.repartitionByRange("key", "node").sortWithinPartitions("key", "node").mapInArrow(
        _neighbours, "node long, other long, depth long"
    )
    met = stored(candidates.groupBy("node", "other").agg(F.sum("depth").alias("depth")), "candidates")
    candidates, crowded = met.where("node != other"), met.where("node = other").select("node")
    involved = met.select(F.explode(F.array("node", "other")).alias("doc_id")).distinct()
    texts = _picked(docs.select(F.col("doc_id").cast("long"), "text"), involved).dropDuplicates(["doc_id"])
    texts = stored(texts, "candidates")
    promising = Window.partitionBy("node").orderBy(F.desc("depth"), "other")
    firsts = candidates.withColumn("nth", F.row_number().over(promising)).where("nth = 1")
    links = stored(_linked(firsts, texts, shingle_words, percent), "links")
    known = connected_components(links)
    component = F.coalesce("component", "node")
    rest = (
        candidates.join(firsts.select("node", "other"), ["node", "other"], "left_anti")
        .join(known, "node", "left").select("other", component.alias("group"), "node")
        .withColumnsRenamed({"node": "first", "other": "node"})
        .join(known, "node", "left").where(F.col("group") != component)
        .select(F.greatest("node", "first").alias("node"), F.least("node", "first").alias("other")).distinct()
    )
    unmet = crowded.join(texts.withColumnRenamed("doc_id", "node"), "node").join(known, "node", "left")
    unmet = _sharing_rare_shingles(unmet.select("node", "text", component.alias("component")), shingle_words, percent)
    more = stored(_linked(rest.union(unmet).distinct(), texts, shingle_words, percent), "links")
    groups = connected_components(more.union(known.select("node", "component")))
    sets = nodes.join(groups, "node", "left").select("set_code", component.alias("component_id"))
    return (
        signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_code")).alias("set_code"))
        .join(sets, "set_code", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
