"""Groups of similar items from a blocking table, without forming all pairs inside a group.

The blocking table has rows (key, id, size, need); two items can only be similar if the smaller
size is at least 0.8 of the larger, and if they share as many keys as the smaller need. First
each item is compared with one leader of each of its keys, which is linear in the table. Most
members of a large group of near copies then belong to one component, and pairs inside a
component need no comparison, as they cannot change the groups. Keys of many items in several
components get a second leader, chosen at random. What remains are the pairs of
items that share a key and lie in different components; all of these are compared, so no link
between groups is missed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): one row (id, component) for each linked id.

    component is the smallest id of the component. Links are rewired to ever smaller neighbours
    (large-star and small-star steps) until every id is linked with its smallest one only. Each
    step is an aggregation and a join, so an id with many neighbours is no single task's work.
    """
    def once(pairs: DataFrame) -> DataFrame:
        return pairs.filter("v < u").distinct()

    def least(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.min("v").alias("m"))

    pairs = stored(once(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))), "links")
    before = None
    while (state := pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = once(both.join(least(both), "u").filter("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")))
        low = least(large)
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(low.select("u", F.col("m").alias("v")))
        pairs = stored(once(small), "links")
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        pairs.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )


#: Keys of more items than this are left to a `compare` function. Without one, they get a second leader.
FEW_ITEMS = 32
#: Least ratio of two similar items' sizes, in hundredths.
PERCENT = 80


def similar_groups(
    blocks: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    compare: Callable[[DataFrame], DataFrame] | None = None,
    fits: Column | None = None,
) -> DataFrame:
    """Components (id, component) of the similar items of a blocking table.

    `verify` gets distinct candidate pairs (a, b) and returns the similar ones. Items without a
    similar one are left out. `compare`, if given, does the second part for keys of many items: it gets
    rows (group, id, component), where items that share such a key are in one group, and returns links
    (a, b) between similar items of different components. It need not return all links of a group. A
    pair of items that it does not see shares keys of few items only, so these are all its common keys.

    `fits`, if given, is a condition on two rows of a key, the structs `one` and `other` of the table's
    columns. Rows that do not meet it do not count as a shared key. It is tested while rows are joined, so
    a common key whose items are unlike makes no rows.
    """
    item = F.struct("id", *(c for c in blocks.columns if c not in ("key", "id")))
    leaders = blocks.groupBy("key").agg(F.count("*").alias("n"), F.min(item).alias("one")).filter("n > 1").drop("n")
    blocks = stored(blocks.select("key", item.alias("other")).join(leaders, "key"), "blocks")
    links = stored(verify(_candidates(blocks.filter("other.id != one.id"), fits)), "links")
    rest = _unsettled(blocks, links)
    if not compare:
        leader = F.min(F.struct(F.xxhash64("key", "other.id"), F.col("other").alias("one"), F.col("component").alias("lower"))).alias("leader")
        large = rest.filter(F.col("items") > FEW_ITEMS).select("key", "other", "component")
        led = large.join(large.groupBy("key").agg(leader).select("key", "leader.one", "leader.lower"), "key").filter("lower != component")
        links = links.unionByName(stored(verify(_candidates(led, fits)), "links"))
        rest = _unsettled(rest, links)
    few = rest.filter(F.col("items") <= FEW_ITEMS) if compare else rest
    ones = few.select("key", F.col("other").alias("one"), F.col("component").alias("lower"))
    more = verify(_candidates(ones.join(few.drop("one"), "key").filter("lower < component"), fits))
    if compare:
        many = rest.filter(F.col("items") > FEW_ITEMS)
        more = more.unionByName(compare(many.select(F.col("one.id").alias("group"), "id", "component").distinct()))
    return connected(links.unionByName(more))


def _unsettled(blocks: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of keys whose items lie in several components, with their component and the key's number of items."""
    component = F.coalesce("component", "id").alias("component")
    rows = blocks.select("key", "other", "one", F.col("other.id").alias("id"))
    named = rows.join(connected(links), "id", "left").select("id", "key", "other", "one", component)
    mixed = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("items")).filter("low < high").select("key", "items")
    return stored(named.join(mixed, "key"), "blocks")


def _candidates(pairs: DataFrame, fits: Column | None) -> DataFrame:
    """Distinct pairs (a, b), a < b, of those with fitting sizes and enough rows."""
    sizes = 100 * F.least("one.size", "other.size") >= PERCENT * F.greatest("one.size", "other.size")
    ids = (F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b"))
    found = pairs.filter(sizes if fits is None else sizes & fits).groupBy(*ids).agg(F.count("*").alias("shared"), F.min(F.least("one.need", "other.need")).alias("need"))
    return found.filter("shared >= need").select("a", "b")
