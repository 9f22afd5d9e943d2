"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles. Equal sets are folded into one class first.
Independent trees then branch the classes by randomly selected minwise tokens: a
branch holds the documents that share its tokens. Similar documents share most
tokens and so meet in some branch; small branches are compared exhaustively, and
a few more trees make a missed pair as rare as wanted.

Branches link documents by their estimated similarity, with a margin. Each
cluster of such links is then settled on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftlake.llm.words import NON_SPACE, mix, pieces, split_words
from driftlake.session import keep_rows, read_table, scratch_dir, shared_dir

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: Minwise tokens kept of each document.
TOKENS = 64
#: Two bytes tell tokens apart (1 in 65,536 differing ones look equal), and rows with them are moved often.
TOKEN = np.dtype(np.uint16)
TREES = 16
#: Branchings before documents meet; larger branches go on branching in their task.
DEPTH = 2
#: Further branchings, at most, of branches that are too large for one task.
MOST_BRANCHINGS = 6
#: Documents of a branch that are compared exhaustively.
SMALL_BRANCH = 200
#: Documents of a branch or cluster that one task takes at once.
TASK_ROWS = 3_000
#: Rows that one call to Python takes for all its groups together.
CALL_ROWS = 20_000
#: Documents most typical of a large cluster, which every part of it compares with.
HUBS = 20
#: Standard deviations of the estimate that a link may fall short by before full sets decide.
MARGIN = 4.0

_MULTIPLY = (mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
_ADD = mix(np.arange(TOKENS + 1, 2 * TOKENS + 1, dtype=np.uint64)).astype(np.uint32)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Distinct shingles of a word sequence; a sequence shorter than ``width`` is one shingle."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    out = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        out = mix(out + hashes[i:len(hashes) - width + 1 + i])
    return np.unique(out)


def minwise_tokens(values: np.ndarray) -> np.ndarray:
    """The least value of the set under each of ``TOKENS`` orders, by its low bits: the high ones of a least value are mostly zero."""
    least = np.full(TOKENS, 0xFFFFFFFF, np.uint32)
    low = (values >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(low), 4096):
        part = low[i:i + 4096, None] * _MULTIPLY + _ADD
        part ^= part >> np.uint32(15)
        part *= np.uint32(0x2C1B3C6D)
        np.minimum(least, part.min(axis=0), out=least)
    return least.astype(TOKEN)


def describe_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per document the size of its shingle set, a 128-bit name of the set, and its minwise tokens."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches):
            words = split_words(rows["text"], NON_SPACE)
            n, names, tokens = [], [], []
            for a, b in zip(words.first[:-1], words.first[1:]):
                values = shingles(words.hashes[a:b], width)
                n.append(len(values))
                names.append(np.stack([mix(values ^ np.uint64(s)).sum() for s in (1, 2)]).tobytes() if len(values) else None)
                tokens.append(minwise_tokens(values).tobytes() if len(values) else None)
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(n, pa.int64()), pa.array(names, pa.binary()), pa.array(tokens, pa.binary())],
                ["doc_id", "n_shingles", "set_name", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, n_shingles long, set_name binary, tokens binary")


def branches(tokens: np.ndarray, tree: np.ndarray, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Branch each row of ``tokens`` once within its node ``tree``.

    A node selects every token place with a chance of 1 in ``similar * TOKENS``, so a
    pair at the threshold shares one selected token on average. Returns row numbers
    and the nodes they branch to.
    """
    places = mix(tree[:, None] * np.uint64(TOKENS) + np.arange(TOKENS, dtype=np.uint64))
    row, place = np.nonzero(places < np.uint64(2 ** 64 / (similar * TOKENS)))
    return row, mix(places[row, place] ^ tokens[row, place].astype(np.uint64))


def spread_links(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Link ``n`` documents into the components that ``alike(i, others)`` gives.

    Walks each component from its first document and compares only with documents
    that no component has yet: a skipped pair could join nothing new. Returns the
    first document of each one's component.
    """
    root, left = np.arange(n), np.arange(n)
    while len(left):
        start, left = left[0], left[1:]
        waiting = [start]
        while waiting and len(left):
            same = alike(waiting.pop(), left)
            waiting += left[same].tolist()
            root[left[same]] = start
            left = left[~same]
    return root


def branch_links(tokens: np.ndarray, least_shared: int, similar: float, node: int = 0, depth: int = 0) -> np.ndarray:
    """Pairs (columns) that tie together the documents of a branch with enough shared tokens."""
    if len(tokens) > SMALL_BRANCH and depth < 6:
        parts = []
        for tree in range(TREES):
            row, to = branches(tokens, np.full(len(tokens), mix(np.array([node, tree], np.uint64)).sum()), similar)
            order = np.argsort(to, kind="stable")
            cuts = np.flatnonzero(np.diff(to[order])) + 1
            groups = [g for g in np.split(row[order], cuts) if len(g) > 1]
            if any(len(g) > 0.7 * len(tokens) for g in groups):
                break  # nearly all are alike, and comparing them is quick
            for g in groups:
                parts.append(g[branch_links(tokens[g], least_shared, similar, tree + 1, depth + 1)])
        else:
            return np.concatenate([np.zeros((2, 0), np.int64), *parts], axis=1)
    root = spread_links(len(tokens), lambda i, others: (tokens[others] == tokens[i]).sum(axis=1) >= least_shared)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return np.stack([root[linked], linked])


def buckets(rows: DataFrame, times: int) -> int:
    """Number of calls that take about ``CALL_ROWS`` rows each, when every row may stand in ``times`` groups.

    Most groups are tiny, and a call of their own would cost more than the work in it.
    """
    return 1 + rows.count() * times // CALL_ROWS


def runs(rows: pd.DataFrame, keys: list[str]) -> list[tuple[int, int]]:
    """Bounds of the runs of equal ``keys`` in sorted rows."""
    new = (rows[keys] != rows[keys].shift()).any(axis=1).to_numpy()
    at = np.flatnonzero(new).tolist()
    return list(zip(at, [*at[1:], len(rows)]))


def with_sizes(met: DataFrame) -> DataFrame:
    """Rows (node, doc_id) of branches in which documents meet, with the size ``n`` of the branch."""
    sizes = met.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
    return keep_rows(met.join(sizes, "node").select("node", "doc_id", "n"), "branches")


def branch_on(met: DataFrame, classes: DataFrame, similar: float) -> DataFrame:
    """Branch the rows (node, doc_id, n) of branches too large for one task on, as ``branch_links`` does within a task.

    Branches whose documents are nearly all alike would not get smaller and stay whole.
    """
    def further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            tokens = np.frombuffer(b"".join(rows["tokens"].to_pylist()), TOKEN).reshape(-1, TOKENS)
            for tree in range(TREES):
                row, node = branches(tokens, mix(rows["node"].to_numpy().view(np.uint64) + np.uint64(tree + 1)), similar)
                yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), rows["doc_id"].take(pa.array(row))], ["node", "doc_id"])

    kind = classes.schema["doc_id"].dataType.simpleString()
    some = F.explode(F.array(*[F.struct(F.lit(i).alias("place"), F.substring("tokens", TOKEN.itemsize * i + 1, TOKEN.itemsize).alias("token"))
                               for i in range(0, TOKENS, 8)]))
    left = met
    for _ in range(MOST_BRANCHINGS):
        large = left.where(F.col("n") > TASK_ROWS).join(classes, "doc_id")
        commonest = large.select("node", "n", some.alias("at")).groupBy("node", "n", "at").count().groupBy("node", "n").agg(F.max("count").alias("same"))
        apart = commonest.where(F.col("same") <= 0.7 * F.col("n")).select("node").checkpoint()
        if apart.isEmpty():
            break
        left = with_sizes(large.join(apart, "node").select("node", "doc_id", "tokens")
                          .mapInArrow(further, f"node long, doc_id {kind}").distinct())
        met = met.join(apart, "node", "left_anti").union(left)
    return met


def candidate_links(classes: DataFrame, similar: float) -> DataFrame:
    """Links (a, b) between classes (doc_id, tokens) that share about ``similar`` of their minwise tokens.

    A branch that one task can't take is branched on. What stays too large is dealt into
    parts, and documents that its parts leave outside then meet all other parts.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            tokens = np.frombuffer(b"".join(rows["tokens"].to_pylist()), TOKEN).reshape(-1, TOKENS)
            for tree in range(TREES):
                row = np.arange(len(tokens))
                node = np.full(len(tokens), mix(np.array([tree + 1], np.uint64))[0])
                for _ in range(DEPTH):
                    further, node = branches(tokens[row], node, similar)
                    row = row[further]
                yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), rows["doc_id"].take(pa.array(row))], ["node", "doc_id"])

    shared_dir(classes.sparkSession)
    kind = classes.schema["doc_id"].dataType.simpleString()
    met = branch_on(with_sizes(classes.mapInArrow(walk, f"node long, doc_id {kind}").distinct()), classes, similar)
    parts = F.ceil(F.col("n") / TASK_ROWS)
    members = met.select(
        "doc_id", F.col("node").alias("component"), parts.alias("parts"), F.pmod(F.xxhash64("doc_id", "node"), parts).alias("part"))
    least = int(TOKENS * similar - MARGIN * (TOKENS * similar * (1 - similar)) ** 0.5)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["component", "part", "doc_id"])
        tokens = np.frombuffer(b"".join(rows.tokens), TOKEN).reshape(-1, TOKENS)
        a, b = np.concatenate([np.zeros((2, 0), np.int64), *[
            at + branch_links(tokens[at:to], least, similar) for at, to in runs(rows, ["component", "part"])]], axis=1)
        ids = rows.doc_id.to_numpy()
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    def links_within(groups: DataFrame, calls: int) -> DataFrame:
        bucket = F.pmod(F.xxhash64("component", "part"), F.lit(calls))
        return groups.join(classes, "doc_id").groupBy(bucket).applyInPandas(compare, f"a {kind}, b {kind}").distinct()

    links = links_within(members.select("doc_id", "component", "part"), buckets(classes, TREES))
    divided = members.where("parts > 1").checkpoint()
    if divided.isEmpty():
        return links
    links = links.checkpoint()
    rest = unsettled(divided, links).checkpoint()
    return links.union(links_within(rest, buckets(rest, CALL_ROWS // TASK_ROWS))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches over ``links`` (a, b), as ``id`` and ``component``.

    Every id repeatedly takes the smallest label next to it, and then the label of
    that label, so that long chains shorten by half each time.
    """
    shared_dir(links.sparkSession)
    both = links.select(F.col("a").alias("id"), F.col("b").alias("other")).union(links.select("b", "a")).checkpoint()
    labels = both.groupBy("id").agg(F.min("other").alias("m")).select("id", F.least("id", "m").alias("component")).checkpoint()
    while True:
        near = (both.join(labels.select(F.col("id").alias("other"), "component"), "other")
                .groupBy("id").agg(F.min("component").alias("near")))
        taken = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("to"))
        jump = labels.select(F.col("id").alias("to"), F.col("component").alias("further"))
        new = taken.join(jump, "to", "left").select(
            "id", "old", F.least("to", F.coalesce("further", "to")).alias("component")).checkpoint()
        labels = new.select("id", "component")
        if new.where("old != component").isEmpty():
            return labels


def hubs(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The documents most typical of each cluster in ``members``, given to every part of it.

    A document is typical when its minwise tokens are the commonest ones.
    """
    kind = members.schema["doc_id"].dataType.simpleString()

    def typical(part: pd.DataFrame) -> pd.DataFrame:
        tokens = np.frombuffer(b"".join(part.tokens), TOKEN).reshape(-1, TOKENS)
        common = np.array([np.unique(c, return_counts=True) for c in tokens.T], dtype=object)
        part["score"] = (tokens == [v[n.argmax()] for v, n in common]).sum(axis=1)
        return part.nlargest(HUBS, ["score", "doc_id"])[["component", "parts", "doc_id", "score"]]

    best = Window.partitionBy("component").orderBy(F.desc("score"), "doc_id")
    return (members.join(classes, "doc_id").groupBy("component", "part")
            .applyInPandas(typical, f"component {kind}, parts long, doc_id {kind}, score long")
            .withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= HUBS)
            .select("doc_id", "component", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))


def unsettled(members: DataFrame, links: DataFrame) -> DataFrame:
    """Groups (doc_id, component, part) in which links between the parts of a cluster may still be found.

    ``links`` tie most of a cluster together. A link that they lack has an end outside
    the cluster's largest piece, so each document outside it meets every part.
    """
    tied = components(links).select(F.col("id").alias("doc_id"), F.col("component").alias("piece"))
    placed = members.join(tied, "doc_id", "left").withColumn("piece", F.coalesce("piece", "doc_id"))
    largest = (placed.groupBy("component", "piece").count().groupBy("component")
               .agg(F.max_by("piece", F.struct("count", "piece")).alias("main"),
                    F.ceil((F.sum("count") - F.max("count")) / TASK_ROWS).alias("blocks")).where("blocks > 0"))
    placed = placed.join(largest, "component").withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks")))
    outside = placed.where("piece != main").selectExpr(
        "doc_id", "component", "explode(transform(sequence(0, parts - 1), p -> block * parts + p)) AS part")
    return outside.union(placed.selectExpr(
        "doc_id", "component", "explode(transform(sequence(0, blocks - 1), b -> b * parts + part)) AS part")).distinct()


def settle(clusters: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that hold on full shingle sets, found within ``clusters`` (doc_id, component).

    A cluster too large for one task is dealt into parts; every part also compares
    with the documents most typical of the cluster, which tie most of it together.
    Documents left outside then meet all parts, so that no link is lost.
    """
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / TASK_ROWS).alias("parts"))
    members = (clusters.join(sizes, "component")
               .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts"))))
    divided = members.where("parts > 1").checkpoint()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def link(texts: list[str]) -> np.ndarray:
        words = split_words(pa.array(texts, pa.string()), NON_SPACE)
        sets = [shingles(words.hashes[a:b], width) for a, b in zip(words.first[:-1], words.first[1:])]
        sizes = np.array(list(map(len, sets)))
        values, flat = np.unique(np.concatenate(sets), return_inverse=True)
        first = np.concatenate([[0], np.cumsum(sizes)])
        marked = np.zeros(len(values), bool)
        state = {"others": None}

        def alike(i: int, others: np.ndarray) -> np.ndarray:
            if state["others"] is None or len(state["others"]) != len(others):
                state["others"] = others
                state["flat"] = np.concatenate([flat[first[o]:first[o + 1]] for o in others])
                state["at"] = np.cumsum(sizes[others]) - sizes[others]
            own = flat[first[i]:first[i + 1]]
            marked[own] = True
            shared = np.add.reduceat(marked[state["flat"]], state["at"], dtype=np.int64)
            marked[own] = False
            return 100 * shared >= percent * (sizes[others] + sizes[i] - shared)

        return spread_links(len(sets), alike)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["component", "part", "doc_id", "text"]).sort_values(["component", "part", "doc_id", "text"])
        root = np.concatenate([at + link(rows.text[at:to].tolist()) for at, to in runs(rows, ["component", "part"])])
        ids = rows.doc_id.to_numpy()
        linked = ids[root] != ids
        return pd.DataFrame({"a": ids[root[linked]], "b": ids[linked]})

    texts = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("doc_id", "text")
    parted = not divided.isEmpty()
    if parted:  # texts are read twice: all of them move once, then those in clusters alone
        texts = keep_rows(texts.join(clusters.select("doc_id"), "doc_id", "left_semi"), "clustered-texts")

    def links_within(groups: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64("component", "part"), F.lit(buckets(groups, 8)))
        return keep_rows(texts.join(groups, "doc_id").groupBy(bucket).applyInPandas(compare, f"a {kind}, b {kind}"), "similar-texts")

    members = members.select("doc_id", "component", "part")
    if not parted:
        return links_within(members)
    links = links_within(members.union(hubs(divided, classes)).distinct())
    return links.union(links_within(unsettled(divided, links)))


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Per document ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when ``percent`` or more of their joint distinct word
    shingles are common to both. ``component_id`` is the smallest doc_id that a
    document reaches over links, itself included, and ``kept`` marks the document
    with that id, one of each group.

    A null text, or one without words, has no shingles and no links. Repeated rows
    are each returned; rows that share a doc_id count as linked. A row without a
    doc_id joins the group of equal texts but never stands for it; if all of them
    lack an id, they have no component and are all kept.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    described = stored(describe_sets(docs, width), "shingle-sets")
    named = described.where("set_name is not null and doc_id is not null").groupBy("set_name")
    classes = stored(named.agg(F.min("doc_id").alias("doc_id"), F.first("tokens").alias("tokens")), "shingle-classes")
    clusters = components(candidate_links(classes.select("doc_id", "tokens"), percent / 100))
    links = settle(clusters.withColumnRenamed("id", "doc_id"), classes.select("doc_id", "tokens"), docs, width, percent)
    groups = components(links).select(F.col("id").alias("first_id"), "component")
    found = (described.select("doc_id", "n_shingles", "set_name")
             .join(classes.select("set_name", F.col("doc_id").alias("first_id")), "set_name", "left")
             .join(groups, "first_id", "left"))
    component = F.coalesce("component", "first_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)
