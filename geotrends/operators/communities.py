"""Communities in a weighted graph: groups whose members are linked more than by chance.

The measure is modularity: the share of link weight inside communities, less the share expected
if links fell at random. Nodes move to the neighbouring community where they raise it most.
All nodes decide at once from the same stored table, and a changing half of them moves, so that
two neighbours seldom swap places for ever. Settled communities become the nodes of a smaller
graph, and so on. The smaller graphs show what merging does; the first one, looked at
again, shows what single nodes would gain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# No single move or merger may be left that raises modularity by more than this.
LEFT_OVER = 5e-4
# Rounds without a relative gain of this size after which nodes stop moving together.
PATIENCE, PROGRESS = 2, 1e-2

# Attempts side by side.
ATTEMPTS = 3

Store = Callable[[DataFrame], DataFrame]


class Graph:
    """Links (node, other, weight) in both directions, and nodes (node, degree, community).

    The ``numbers`` of rounds never repeat, as new communities are named by them.
    """

    def __init__(self, links: DataFrame, nodes: DataFrame, weight: int, numbers: Iterator[int]):
        self.links, self.nodes, self.weight, self.numbers = links, nodes, weight, numbers

    def choices(self, nodes: DataFrame, number: int) -> DataFrame:
        """(node, degree, community, wanted, gain, inside): the community that each node would gain most by.

        Leaving for a community of its own is always possible. Equal gains go to the first name.
        """
        totals = nodes.groupBy(F.col("community").alias("option")).agg(F.sum("degree").alias("total"))
        around = self.links.join(nodes.select(F.col("node").alias("other"), F.col("community").alias("option")), "other")
        # A link of no weight to the node's own community makes sure that it is among the options.
        own = nodes.select("node", F.col("community").alias("option"), F.lit(0).cast("long").alias("weight"))
        options = (around.select("node", "option", "weight").unionByName(own)
                   .groupBy("node", "option").agg(F.sum("weight").alias("weight")))
        stays = F.col("option") == F.col("community")
        others = F.col("total") - F.when(stays, F.col("degree")).otherwise(0)
        worth = F.col("weight") / self.weight - F.col("degree") * others / (2.0 * self.weight * self.weight)
        compared = options.join(nodes, "node").join(totals, "option").withColumn("worth", worth)
        alone = F.struct(F.lit(0.0).alias("worth"), F.concat(F.lit(f"{number}:"), "node").alias("option"))
        best = F.max_by(F.struct("worth", "option"), F.struct("worth", F.col("option") == F.col("community"), "option"))
        return (compared.groupBy("node", "degree", "community")
                .agg(best.alias("best"), F.max(F.when(stays, F.col("worth"))).alias("now"),
                     F.max(F.when(stays, F.col("weight"))).alias("inside"))
                .withColumn("best", F.when(F.col("best.worth") < 0, alone).otherwise(F.col("best")))
                .select("node", "degree", "community", F.col("best.option").alias("wanted"),
                        (F.col("best.worth") - F.col("now")).alias("gain"), "inside"))

    def settled(self, store: Store, again: bool = False) -> tuple[DataFrame, float]:
        """The nodes in their final communities, and the largest gain of a move there was at the start.

        When looked at ``again``, nodes that have little to gain stay where they are.
        """
        nodes, best, kept, first, idle = self.nodes, 0.0, None, None, 0
        # Weight inside the nodes themselves, where these stand for communities.
        inner = ((self.nodes.agg(F.sum("degree")).first()[0] or 0) - (self.links.agg(F.sum("weight")).first()[0] or 0)) / (2 * self.weight)
        for number in self.numbers:
            chosen = store(self.choices(nodes, number))
            measured = chosen.groupBy("community").agg(
                F.sum("degree").alias("total"), F.sum("inside").alias("inside"), F.max("gain").alias("gain"),
                F.max_by("node", F.struct("gain", "node")).alias("node"))
            share = F.sum(F.col("inside") / (2.0 * self.weight) - F.pow(F.col("total") / (2.0 * self.weight), F.lit(2)))
            value, gain, node = measured.agg(share, F.max("gain"), F.max_by("node", F.struct("gain", "node"))).first()
            if value is None:
                return nodes, 0.0
            value += inner
            first = gain if first is None else first
            idle = 0 if kept is None or value > best + PROGRESS * abs(best) else idle + 1
            if kept is None or value > best:
                best, kept, left, leader = value, chosen, gain, node
            together = idle < PATIENCE
            if left <= LEFT_OVER and (again or not together or gain <= LEFT_OVER / 100):
                return kept.select("node", "degree", "community"), first
            # Once moving together brings nothing, the node with most to gain moves alone, which always helps.
            moves = (F.pmod(F.xxhash64("node", F.lit(number)), F.lit(2)) == 0) if together else F.col("node") == leader
            moves = moves & (F.col("gain") > 1e-9)
            nodes = (chosen if together else kept).select(
                "node", "degree", F.when(moves, F.col("wanted")).otherwise(F.col("community")).alias("community"))

    def merged(self, nodes: DataFrame, store: Store) -> Graph:
        """The graph whose nodes are the communities of ``nodes``, each in a community of its own."""
        name = nodes.select("node", "community")
        links = (self.links.join(name, "node").join(name.select(F.col("node").alias("other"), F.col("community").alias("far")), "other")
                 .where(F.col("community") != F.col("far"))
                 .groupBy(F.col("community").alias("node"), F.col("far").alias("other")).agg(F.sum("weight").alias("weight")))
        whole = nodes.groupBy(F.col("community").alias("node")).agg(F.sum("degree").alias("degree"))
        return Graph(store(links), store(whole.withColumn("community", F.col("node"))), self.weight, self.numbers)


def communities(pairs: DataFrame, store: Store, attempts: int = ATTEMPTS) -> DataFrame:
    """(node, community, modularity) from rows (a, b, weight), one for each linked pair of different nodes.

    A community is named by its first member. Which nodes move in a round is chance, so several
    ``attempts`` run side by side, as copies of the graph without links between them, and the best
    one counts. ``store`` writes a table and reads it back.
    """
    pairs = store(pairs)
    copy = F.explode(F.array(*[F.lit(f"{number}:") for number in range(attempts)])).alias("copy")
    both = pairs.select("a", "b", "weight").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
    links = store(both.select("*", copy).select(F.concat("copy", "a").alias("node"), F.concat("copy", "b").alias("other"), "weight"))
    weight, rounds = pairs.agg(F.sum("weight")).first()[0] or 1, count(1)
    again, members = False, store(links.groupBy("node").agg(F.sum("weight").alias("degree")).withColumn("community", F.col("node")))
    while True:
        graph = Graph(links, members, weight, rounds)
        nodes, first = graph.settled(store, again)
        if again and first <= LEFT_OVER:
            return named(links, members, weight, store)
        again, members = True, nodes
        while True:
            graph = graph.merged(nodes, store)
            nodes, first = graph.settled(store)
            if first <= LEFT_OVER:
                break
            outer = nodes.select(F.col("node").alias("community"), F.col("community").alias("outer"))
            members = store(members.join(outer, "community").select("node", "degree", F.col("outer").alias("community")))


def named(links: DataFrame, members: DataFrame, weight: int, store: Store) -> DataFrame:
    """The best copy's members, with each community's first member as its name and the modularity."""
    near, far = (members.select(F.col("node").alias(name), F.col("community").alias(f"{name}_community"))
                 for name in ("node", "other"))
    inside = (links.join(near, "node").join(far, "other").where(F.col("node_community") == F.col("other_community"))
              .groupBy(F.col("node_community").alias("community")).agg(F.sum("weight").alias("inside")))
    copy, node = F.substring_index("node", ":", 1), F.expr("substr(node, instr(node, ':') + 1)")
    groups = store(members.groupBy("community", copy.alias("copy"))
                   .agg(F.sum("degree").alias("total"), F.min(node).alias("name")).join(inside, "community", "left"))
    part = F.coalesce("inside", F.lit(0)) / (2.0 * weight) - F.pow(F.col("total") / (2.0 * weight), F.lit(2))
    best = groups.groupBy("copy").agg(F.sum(part).alias("modularity")).orderBy(F.desc("modularity"), "copy").limit(1)
    return (members.join(groups.join(best, "copy"), "community")
            .select(node.alias("node"), F.col("name").alias("community"), "modularity"))
