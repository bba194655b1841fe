"""Bill-of-materials explosion: independent demand pushed through every level of the BOM.

requirement(x) = independent(x) + sum over links (p -> x) of
requirement(p) * quantity_per * (1 + scrap_pct).  The links are first checked
for cycles, whether demand reaches them or not.  The explosion then runs level by
level: each round joins the newly arrived demand to the links, aggregates it per
component and writes it with a reliable checkpoint, so both the check and the
explosion take as many rounds as the BOM is deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.session import checkpoint_root


class BomCycleError(ValueError):
    """The bill of materials contains a cycle."""


def bom_links(links: DataFrame) -> DataFrame:
    """Distinct links with the per-parent-unit factor; a pair on several rows adds up."""
    d = links.dropDuplicates()
    factor = F.col("quantity_per") * (1 + F.coalesce(F.col("scrap_pct"), F.lit(0.0)))
    return d.groupBy("parent_sku", "component_sku").agg(F.sum(factor).alias("factor"))


def cycle_member(links: DataFrame) -> str | None:
    """An item on a cycle of links (parent_sku, component_sku), or None if there is no cycle.

    Links from items that nothing leads to are removed until none is left or nothing
    changes.  Every item of the rest has a parent there; following each item's smallest
    parent, twice as far in each round, ends on a cycle.
    """
    rest = links.select(F.col("parent_sku").alias("p"), F.col("component_sku").alias("c")) \
        .where("p is not null and c is not null").distinct().checkpoint(eager=True)
    size = rest.count()
    while size:
        below = rest.select(F.col("c").alias("p")).distinct()
        rest = rest.join(below, "p", "left_semi").checkpoint(eager=True)
        before, size = size, rest.count()
        if size == before:
            break
    if not size:
        return None
    step = rest.groupBy(F.col("c").alias("item")).agg(F.min("p").alias("up")).checkpoint(eager=True)
    reach, items = 1, step.count()
    while reach < items:
        further = step.select(F.col("item").alias("up"), F.col("up").alias("next"))
        step = step.join(further, "up").select("item", F.col("next").alias("up")).checkpoint(eager=True)
        reach *= 2
    return step.agg(F.min("up")).first()[0]


def bom_explosion(independent: DataFrame, links: DataFrame, on_hand: DataFrame) -> DataFrame:
    """Per component item: independent and dependent demand, requirement, on hand and net.

    independent: (sku, independent); links: raw bom_links rows; on_hand: (sku, on_hand).
    """
    checkpoint_root(independent.sparkSession)
    edges = bom_links(links).checkpoint(eager=True)
    if (member := cycle_member(edges)) is not None:
        raise BomCycleError(f"bill of materials has a cycle through {member}")
    independent = independent.checkpoint(eager=True)
    wave = independent.select("sku", F.col("independent").alias("q")).filter(F.col("sku").isNotNull())
    dependent = None
    while True:
        wave = wave.join(edges, wave["sku"] == edges["parent_sku"]) \
            .groupBy(F.col("component_sku").alias("sku")).agg(F.sum(F.col("q") * F.col("factor")).alias("q")) \
            .checkpoint(eager=True)
        if wave.isEmpty():
            break
        dependent = wave if dependent is None else dependent.unionByName(wave)
    if dependent is not None:
        dependent = dependent.groupBy("sku").agg(F.sum("q").alias("q"))
    comps = edges.select(F.col("component_sku").alias("sku")).distinct()
    dep = dependent.withColumnRenamed("q", "dependent") if dependent is not None else \
        comps.select("sku", F.lit(0.0).alias("dependent")).limit(0)
    out = comps.join(independent, "sku", "left").join(dep, "sku", "left").join(on_hand, "sku", "left")
    ind = F.coalesce(F.col("independent"), F.lit(0.0))
    depc = F.coalesce(F.col("dependent"), F.lit(0.0))
    oh = F.coalesce(F.col("on_hand"), F.lit(0.0))
    return out.select("sku", ind.alias("independent"), depc.alias("dependent"), (ind + depc).alias("requirement"),
                      oh.alias("on_hand"), F.greatest(ind + depc - oh, F.lit(0.0)).alias("net_requirement"))


def where_used(parts: DataFrame, links: DataFrame) -> DataFrame:
    """Every item that the parts (sku) go into, directly or through other items: part_sku, item_sku, levels, units_per_item.

    levels is the fewest links between them; units_per_item adds up all ways.  Each round goes one level up, so there are
    as many rounds as the bill of materials is deep.  A cycle among the links is an error that names an item on it.
    """
    checkpoint_root(links.sparkSession)
    edges = bom_links(links).checkpoint(eager=True)
    if (member := cycle_member(edges)) is not None:
        raise BomCycleError(f"bill of materials has a cycle through {member}")
    wave = parts.where("sku is not null").select(F.col("sku").alias("part_sku"), F.col("sku").alias("item_sku"),
                                                 F.lit(1.0).alias("units")).distinct()
    found, level = None, 0
    while True:
        level += 1
        wave = wave.join(edges, wave["item_sku"] == edges["component_sku"]).where("parent_sku is not null") \
            .groupBy("part_sku", F.col("parent_sku").alias("item_sku")).agg(F.sum(F.col("units") * F.col("factor")).alias("units")) \
            .withColumn("level", F.lit(level)).checkpoint(eager=True)
        found = wave if found is None else found.unionByName(wave)
        if wave.isEmpty():
            return found.groupBy("part_sku", "item_sku").agg(F.min("level").alias("levels"), F.sum("units").alias("units_per_item"))
