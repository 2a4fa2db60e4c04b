"""Frequent itemset mining over baskets. A basket is a sorted array of distinct items."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    when,
)

from firstrung.operators.joins import lookup_join
from firstrung.operators.lineage import checkpoint, stage
from firstrung.session import shuffle_partitions

# Above this basket size, pruning infrequent items before generating pairs is worth the cost of a join.
LONG_BASKET = 128

# Maximum number of a basket's items that one row pairs with the items after them.
ITEMS_PER_ROW = 64

# Up to this many frequent items are inlined as a literal set; above that, a join is used.
MAX_INLINE_ITEMS = 5_000


class Baskets:
    """A column of baskets, with summary statistics computed in a single pass.

    ``item_counts`` gives the number of ``baskets`` per ``item``, ``total`` is the number of all
    baskets and ``longest`` the size of the largest.
    """

    def __init__(self, rows: DataFrame, items_col: str):
        self._sets = rows.select(col(items_col).alias("items"))
        # Append a null sentinel to every basket, so that its group holds the overall statistics.
        item = explode(
            array_append(
                "items", lit(None).cast(rows.schema[items_col].dataType.elementType)
            )
        )
        counts = checkpoint(
            self._sets.withColumn("size", F.size("items"))
            .select("size", item.alias("item"))
            .groupBy("item")
            .agg(count("*").alias("baskets"), F.max("size").alias("longest"))
        )
        self.item_counts = counts.filter(col("item").isNotNull()).drop("longest")
        self.total, self.longest = counts.filter(col("item").isNull()).drop(
            "item"
        ).first() or (0, 0)

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return each pair ``item_1`` < ``item_2`` found in at least ``min_baskets``, with its support count ``baskets``.

        Pairs are generated within a row and aggregated map-side, with no self-join on items.
        Identical baskets are expanded only once. Very long baskets are first pruned of infrequent
        items and then split across several tasks.
        """
        baskets, length = self._sets, F.size("items")
        if self.longest > LONG_BASKET:
            pruned = _prune_infrequent_items_by_join(
                baskets.filter(length > LONG_BASKET), self._frequent_items(min_baskets)
            )
            baskets = baskets.filter(length <= LONG_BASKET).union(pruned)
        starts = when(length > 1, sequence(lit(1), length - 1, lit(ITEMS_PER_ROW)))
        suffixes = (
            baskets.withColumn("start", explode(starts))
            .groupBy(F.slice("items", col("start"), length).alias("items"))
            .agg(count("*").alias("copies"))
        )
        singletons = suffixes.select(
            "*", posexplode(F.slice("items", 1, ITEMS_PER_ROW)).alias("place", "item_1")
        )
        return _count_frequent_itemsets(_extend_itemsets(singletons, 2), 2, min_baskets)

    def frequent_sets(self, min_baskets: int, max_size: int) -> DataFrame:
        """Return every itemset of 2 to ``max_size`` items found in at least ``min_baskets`` baskets.

        The result has the sorted items in ``item_1`` onward, padded with nulls, and the support count
        ``baskets``. Itemsets are extended one item at a time and only while they stay frequent (Apriori).
        MLlib's FP-growth has no size limit, so one often-duplicated basket of 40 items would make it
        enumerate 2**40 itemsets.

        Each occurrence of an itemset keeps only the remaining suffix of its basket, so that duplicates
        can be merged. Occurrences are repartitioned and checkpointed before each step, which spreads
        a long basket across all tasks.
        """
        baskets = _prune_infrequent_items(self._sets, self._frequent_items(min_baskets))
        occurrences = baskets.groupBy("items").agg(count("*").alias("copies"))
        levels = []
        for size in range(1, max_size):
            extended = _extend_with_next_item(occurrences, size).filter(
                F.size("items") > 0
            )
            if levels:
                extended = lookup_join(
                    extended, levels[-1], _item_columns(size), "left_semi"
                )
            repartitioned = extended.repartition(
                shuffle_partitions(baskets.sparkSession), *_item_columns(size), "items"
            )
            occurrences = checkpoint(
                repartitioned.groupBy(*_item_columns(size), "items").agg(
                    F.sum("copies").alias("copies")
                )
            )
            levels.append(
                stage(
                    _count_frequent_itemsets(
                        _extend_with_next_item(occurrences, size + 1),
                        size + 1,
                        min_baskets,
                    )
                )
            )
        itemsets = reduce(
            lambda acc, level: acc.unionByName(level, allowMissingColumns=True), levels
        )
        return itemsets.select(*_item_columns(max_size), "baskets")

    def _frequent_items(self, min_baskets: int) -> DataFrame:
        return self.item_counts.filter(col("baskets") >= min_baskets)


def _item_columns(size: int) -> list[str]:
    return [f"item_{i}" for i in range(1, size + 1)]


def _extend_itemsets(occurrences: DataFrame, size: int) -> DataFrame:
    """Extend each occurrence of an itemset with every later item in its basket."""
    first = col("place") + 1
    last = F.size("items") - 1
    exploded = occurrences.withColumn(
        "place", explode(when(first <= last, sequence(first, last)))
    )
    return exploded.withColumn(f"item_{size}", col("items")[col("place")])


def _extend_with_next_item(occurrences: DataFrame, size: int) -> DataFrame:
    """Extend each occurrence with each of its ``items``, keeping only the suffix after that item."""
    exploded = occurrences.select(
        "*", posexplode("items").alias("place", f"item_{size}")
    )
    return exploded.withColumn(
        "items", F.slice("items", col("place") + 2, F.size("items"))
    ).drop("place")


def _count_frequent_itemsets(
    occurrences: DataFrame, size: int, min_baskets: int
) -> DataFrame:
    counts = occurrences.groupBy(*_item_columns(size)).agg(
        F.sum("copies").alias("baskets")
    )
    return counts.filter(col("baskets") >= min_baskets)


def _prune_infrequent_items(baskets: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """Remove the infrequent items from each basket."""
    inline_items = [row.item for row in frequent_items.take(MAX_INLINE_ITEMS + 1)]
    if len(inline_items) > MAX_INLINE_ITEMS:
        return _prune_infrequent_items_by_join(baskets, frequent_items)
    return baskets.select(
        F.filter("items", lambda item: item.isin(inline_items)).alias("items")
    )


def _prune_infrequent_items_by_join(
    baskets: DataFrame, frequent_items: DataFrame
) -> DataFrame:
    with_ids = checkpoint(baskets.withColumn("basket", monotonically_increasing_id()))
    filtered = lookup_join(
        with_ids.select("basket", explode("items").alias("item")),
        frequent_items,
        ["item"],
        "left_semi",
    )
    return (
        filtered.groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .drop("basket")
    )
