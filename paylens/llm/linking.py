"""Groups of similar things from candidate keys, with few comparisons where most are alike.

Things that share a key are candidates. At first a group of n is not compared
pair by pair: a finer key parts it into subgroups, and these once more, so the
most alike stand together. Each member is compared with the first of its group,
of its subgroup and of that one's part, and with the member just before it. That
joins most of what belongs together in work that grows with n.

Groups that still span several components can hide a link. There every member is
compared with all those of other components, in blocks of bounded size, so that
many tasks share a large group. What shares a key and is similar thus always ends
up in one component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.tables import stored

FILTER_BITS = 1 << 25
TRIED = 3  # the first step compares all pairs of so small a group
BLOCK = 500

Similar = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has the bit of every id set, and of few others while ids are few.

    It lets a pass over all texts skip most that no one asks for, with no shuffle of texts.
    """
    bit = F.pmod("id", F.lit(FILTER_BITS))
    parts = ids.groupBy((bit / 32768).cast("int").alias("part")).agg(F.bitmap_construct_agg(bit % 32768).alias("bits"))
    whole = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.collect():
        whole[row["part"] * 4096:(row["part"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    return whole


def passes(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ids have their bit set."""
    bit = ids % FILTER_BITS
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def finer_key(second: Column, third: Column) -> Column:
    """16 bits each of two hashes in one int: what parts a key's group once, and then once more."""
    second, third = (x.bitwiseAND(0xFFFF).cast("int") for x in (second, third))
    return F.shiftleft(second, 16).bitwiseOR(third)


def crowded(before: tuple[np.ndarray, np.ndarray], key: np.ndarray, member: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """(keys, members) of the groups with more than TRIED different members in sorted rows, and what the next rows need.

    A group's first members are given once it proves large enough.
    """
    old, keys, members = len(before[0]), np.append(before[0], key), np.append(before[1], member)
    new = np.append(True, (keys[1:] != keys[:-1]) | (members[1:] != members[:-1]))
    keys, members = keys[new], members[new]
    at = np.arange(max(old, TRIED), len(keys))
    at = at[keys[at] == keys[at - TRIED]]
    begun = at[(at == TRIED) | (keys[at] != keys[at - TRIED - 1])]
    at = np.concatenate([at, *(begun - k for k in range(1, TRIED + 1))])
    return keys[at], members[at], (keys[-TRIED - 1:], members[-TRIED - 1:])


def scanned_groups(members: DataFrame) -> DataFrame:
    """Rows (key, a, b) of two kinds: candidate pairs a < b without a key, and members a of crowded groups without b.

    Each member is paired with the first of its group at all three levels, and
    with the one before it. Rows arrive sorted, so a group passes through its
    task as a stream and only these few members are held.
    """

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, latest = None, (np.empty(0, np.int64), np.empty(0, np.int64))
        for batch in batches:
            key, finer, member = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            if not len(key):
                continue
            if before is None:
                before = (~key[0], finer[0], [member[0]] * 3, member[0])
            starts, hubs, found = np.append(before[0], key[:-1]) != key, [], []
            last = np.append(before[1], finer[:-1])
            for level, differs in enumerate((starts, last >> 16 != finer >> 16, last != finer)):
                starts = starts | differs
                first = np.maximum.accumulate(np.where(starts, np.arange(len(key)), -1))
                hub = np.where(first < 0, before[2][level], member[first])
                new = (hub != member) & (hub != hubs[-1] if hubs else True)
                found.append((hub[new], member[new]))
                hubs.append(hub)
            ahead = np.append(before[3], member[:-1])
            new = (hubs[0] != member) & (ahead != member) & (ahead != hubs[0])
            found.append((ahead[new], member[new]))
            before = (key[-1], finer[-1], [hub[-1] for hub in hubs], member[-1])
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.nulls(len(a), pa.int64()), pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))],
                                             names=["key", "a", "b"])
            crowd, inside, latest = crowded(latest, key, member)
            yield pa.RecordBatch.from_arrays([pa.array(crowd), pa.array(inside), pa.nulls(len(crowd), pa.int64())],
                                             names=["key", "a", "b"])

    return (members.select("key", "finer", "id").repartition("key").sortWithinPartitions("key", "finer", "id")
            .mapInArrow(paired, "key long, a long, b long"))


def hub_pairs(members: DataFrame) -> DataFrame:
    """Distinct (a, b), a < b: each member with the first of its group at all three levels, and with the one before it."""
    return scanned_groups(members).where("b IS NOT NULL").select("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) of everything in links (a, b); a component is named after its smallest id."""
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
                    .select("id", F.least("id", "component").alias("component"), F.lit(True).alias("changed")), "labels")
    while True:
        near = (edges.join(labels.select(F.col("id").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        nearer = labels.join(near, "id").select("id", F.col("component").alias("old"),
                                                F.least("component", "near").alias("component"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        labels = stored(nearer.join(jump, "component").select(
            "id", F.least("component", "next").alias("component"),
            (F.least("component", "next") < F.col("old")).alias("changed")), "labels")
        if labels.where("changed").isEmpty():
            return labels.select("id", "component")


def open_groups(members: DataFrame, whole: DataFrame) -> DataFrame:
    """(key, id, component, n) of the members (key, id) of groups that span several components; n is the group's size."""
    named = stored(members.join(whole, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component")),
                   "group-members")
    spanning = named.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    return named.join(spanning.where("low < high").select("key", "n"), "key")


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one key after another, from batches sorted by their first column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        key = batch.column(0).to_numpy(zero_copy_only=False)
        edges = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key)) if len(key) else []
        for begin, end in zip(edges, edges[1:]):
            if held and held[0].column(0)[0].as_py() != key[begin]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)


def block_links(crowds: DataFrame, things: DataFrame, similar: Similar, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between components, enough to join all that have similar members in one of the open groups.

    A group is dealt into blocks, and each pair of blocks is a task's work of
    bounded size. `similar` gets the things of such a pair and returns a function
    from one place and candidate places to those that are similar to it.
    """
    blocks = F.ceil(F.col("n") / block)
    dealt = (crowds.withColumn("mine", F.pmod(F.xxhash64("id"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .select(F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other")).alias("work"),
                     (F.col("mine") > F.col("other")).alias("right"), (F.col("mine") == F.col("other")).alias("own"),
                     "id", "component"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches):
            right, own, ids, label = (group.column(c).to_numpy() for c in ("right", "own", "id", "component"))
            if (label == label[0]).all():
                continue
            label, found = label.copy(), []
            matches = similar(group.column("thing").combine_chunks())
            for i in range(len(ids)):
                others = np.flatnonzero((label != label[i]) & (own | (right != right[i])))
                for j in matches(i, others) if len(others) else ():
                    if label[j] != label[i]:
                        found.append((ids[i], ids[j]))
                        label[label == label[j]] = label[i]
            if found:
                a, b = np.array(found, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    return (dealt.join(things, "id").select("work", "right", "own", "id", "component", "thing").repartition("work")
            .sortWithinPartitions("work").mapInArrow(linked, "a long, b long").distinct())


def joined_components(whole: DataFrame, links: DataFrame) -> DataFrame:
    """The components (id, component) after further links (a, b)."""
    named = links
    for side in ("a", "b"):
        named = named.join(whole.select(F.col("id").alias(side), F.col("component").alias(f"of_{side}")), side, "left")
    merged = components(named.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")))
    old = whole.join(merged.select(F.col("id").alias("component"), F.col("component").alias("into")), "component", "left")
    return old.select("id", F.coalesce("into", "component").alias("component")).union(
        merged.join(whole, "id", "left_anti").select("id", "component"))


def link_groups(members: DataFrame, contents: Callable[[DataFrame], DataFrame], alike: Callable[[DataFrame], DataFrame],
                similar: Similar, narrower: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) and components (id, component) among members (key, finer, id).

    `contents` gives the things (id, thing) of the ids that have a candidate,
    `alike` keeps the truly similar of pairs (a, b, of_a, of_b), and `similar`
    does so within a block. `narrower` gives things further keys (key, id), of
    which similar ones still share one; they part groups larger than a block.
    """
    scan = stored(scanned_groups(members), "candidates")
    pairs = scan.where("b IS NOT NULL").select("a", "b").distinct()
    things = stored(contents(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()), "things")
    both = (pairs.join(things.withColumnsRenamed({"id": "a", "thing": "of_a"}).hint("merge"), "a")
            .join(things.withColumnsRenamed({"id": "b", "thing": "of_b"}).hint("merge"), "b"))
    links = stored(alike(both), "links")
    whole = components(links)
    crowds = stored(open_groups(scan.where("b IS NULL").select("key", F.col("a").alias("id")), whole), "open-groups")
    if narrower:
        large = crowds.where(F.col("n") > BLOCK).select("id").distinct()
        crowds = crowds.where(F.col("n") <= BLOCK).unionByName(
            open_groups(narrower(things.join(large, "id", "left_semi")), whole))
    more = stored(block_links(crowds, things, similar), "further-links")
    return links.union(more), joined_components(whole, more)
