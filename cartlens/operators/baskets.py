"""From raw log lines to baskets, and the row generators built on baskets.

A till log line ``date,item,item,...`` is one basket.  The basket table has
one row per log line with its raw ``date_text``, its ``month`` bucket and the
ordered ``items`` array; the generators below turn it into item occurrences,
positional pairs or tagged item and pair records without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.columns import item_fields, line_date, line_fields, month_of_date_text

LINE_KEY = ("source_path", "line_no")
BASKET_COLUMNS = ("source_path", "line_no", "date_text", "month", "items")
# Parsed log baskets also carry the raw line's length, an upper bound on the
# number of items: a cheap first test before counting items of long lines.
LINE_CHARS = "line_chars"


def log_lines(till_log: DataFrame, keep_empty: bool = True) -> DataFrame:
    """One row per log line (source_path, line_no, value).

    A file loaded twice repeats its rows exactly (rows sharing a line key are
    copies), so those repeats are one line; a copy of a file under another
    path is a different line.  De-duplicating the whole (key, value) row is a
    hash aggregate without aggregate functions: map-side partial aggregation
    collapses repeats before the shuffle, so even a line repeated very many
    times costs one row per map task.
    """
    lines = till_log.select(*LINE_KEY, "value")
    if not keep_empty:
        lines = lines.where(F.col("value") != "")
    return lines.distinct()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Baskets from lines with a ``value`` column; other columns are kept.

    Empty lines are skipped.  Trailing empty fields are dropped, inner empty
    fields are items, and item text is kept exactly (no trimming, case
    folding or Unicode normalisation).  ``month`` is null when the date text
    has fewer than two dash-separated fields.
    """
    keep = [c for c in lines.columns if c != "value"]
    return (
        lines.where(F.col("value") != "")
        .select(
            *keep,
            line_date("value").alias("date_text"),
            item_fields(line_fields("value")).alias("items"),
            F.length("value").alias(LINE_CHARS),
        )
        .select(*keep, "date_text", month_of_date_text("date_text").alias("month"), "items", LINE_CHARS)
    )


# Generators over item arrays use the outer forms and drop the null row they
# give for an empty array.  The plain forms make the optimizer add a
# ``size(items) > 0`` filter below the projection that builds ``items``,
# which repeats the line split for every basket; parsed items are never null,
# so both forms give the same rows.


def explode_each(items, name: str = "item"):
    """(generator column, filter) exploding ``items`` into ``name``."""
    return F.explode_outer(items).alias(name), F.col(name).isNotNull()


def posexplode_each(items, pos: str = "pos", name: str = "item"):
    """(generator column, filter) position-exploding ``items``."""
    return F.posexplode_outer(items).alias(pos, name), F.col(pos).isNotNull()


def log_baskets(till_log: DataFrame) -> DataFrame:
    """The basket table of a till log: source_path, line_no, date_text, month,
    items, plus ``line_chars`` (select ``BASKET_COLUMNS`` to drop it)."""
    return parse_lines(log_lines(till_log, keep_empty=False))


def explode_items(baskets: DataFrame, keep=LINE_KEY) -> DataFrame:
    """One row per item occurrence: the kept columns, ``pos`` (0-based) and ``item``."""
    gen, present = posexplode_each("items")
    return baskets.select(*keep, gen).where(present)


def monthly_item_rows(baskets: DataFrame, on_undated: str = "skip") -> DataFrame:
    """One (month, item) row per occurrence in baskets that have a month.

    ``on_undated='error'`` instead fails (when the rows are read) on the
    first item of a basket whose date gives no month, naming its date text.
    """
    gen, present = explode_each("items")
    if on_undated == "skip":
        return baskets.where(F.col("month").isNotNull()).select("month", gen).where(present)
    if on_undated != "error":
        raise ValueError("on_undated is 'skip' or 'error'")
    month = F.coalesce(
        F.col("month"),
        F.raise_error(F.concat(F.lit("no month in date text: "), F.col("date_text"))).cast("string"),
    )
    return baskets.select("date_text", "month", gen).where(present).select(month.alias("month"), "item")


# Baskets with more items than this are cut into blocks of positions first.
LARGE_BASKET_ITEMS = 2048
PAIR_BLOCK = 512


def _fits(baskets: DataFrame, items, max_items):
    small = F.size(items) <= max_items
    if LINE_CHARS in baskets.columns:
        small = (F.col(LINE_CHARS) <= max_items) | small
    return small


def spread_baskets(baskets: DataFrame, keep=(), items: str = "items", large_basket_items: int = LARGE_BASKET_ITEMS,
                   block: int = PAIR_BLOCK) -> DataFrame:
    """Baskets ready for work that grows with the square of their size.

    Columns: the kept ones, ``items``, ``first`` (a position) and ``own``, the
    items from there on that this row stands for.  Nearly every basket is one
    row and stays where it is.  One with more than ``large_basket_items``
    items has a row for each ``block`` of its positions, and these are dealt
    out to all tasks, so a huge basket can't hold up a single one.  A basket
    without items has one row whose ``own`` is empty.
    """
    keep, fits = list(keep), _fits(baskets, items, large_basket_items)
    small = baskets.select(*keep, F.col(items).alias("items"), F.lit(0).alias("first"), F.when(fits, F.col(items)).alias("own"))
    starts = F.sequence(F.lit(0), F.size(items) - 1, F.lit(block))
    large = baskets.where(~fits).select(*keep, F.col(items).alias("items"), F.explode(starts).alias("first"))
    tasks = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = large.repartition(tasks, "first", F.xxhash64("items")).withColumn("own", F.slice("items", F.col("first") + 1, block))
    return small.unionByName(large)


def positional_pairs(baskets: DataFrame, keep=(), items: str = "items", large_basket_items: int = LARGE_BASKET_ITEMS,
                     block: int = PAIR_BLOCK) -> DataFrame:
    """Every pair of positions i < j of each basket: kept columns, i, j,
    antecedent = items[i], consequent = items[j].

    Order matters and repeats count: ``a,b,b`` gives (a,b) twice and (b,b)
    once.  Two nested generators stream the n(n-1)/2 pairs of a basket
    straight into whatever consumes them (usually a partial aggregate), so a
    basket of several hundred items never materialises its pairs as one
    array.  Larger ones are spread over tasks, see ``spread_baskets``.
    """
    keep = list(keep)
    gen, present = posexplode_each("own", "_p", "antecedent")
    first = spread_baskets(baskets, keep, items, large_basket_items, block).select(*keep, "items", "first", gen).where(present)
    first = first.select(*keep, "items", (F.col("first") + F.col("_p")).alias("i"), "antecedent")
    later = F.slice("items", F.col("i") + 2, F.size("items") - F.col("i") - 1)
    gen2, present2 = posexplode_each(later, "_k", "consequent")
    return (
        first.select(*keep, "i", "antecedent", gen2)
        .where(present2)
        .select(*keep, "i", (F.col("i") + F.col("_k") + 1).alias("j"), "antecedent", "consequent")
    )


def item_pairs(baskets: DataFrame) -> DataFrame:
    """Positional pairs with their basket key: source_path, line_no, i, j, antecedent, consequent."""
    return positional_pairs(baskets, keep=LINE_KEY)


def tagged_rows(baskets: DataFrame, with_baskets: bool = False) -> DataFrame:
    """Item records (kind 'fq', consequent null) and pair records (kind
    'rule') of every basket in one pass.

    For each item occurrence one generator emits the item record followed by
    its pairs with every later position.  The kind comes from the generator
    position, never from the item text, so an item such as ``fq:x`` is data.
    ``with_baskets`` adds one record of kind 'baskets' for every basket, which
    has neither item.
    """
    none = F.array(F.lit(None).cast("string"))
    spread = spread_baskets(baskets)
    if with_baskets:
        # Position -1 stands for the basket itself.
        headed = F.when(F.col("own").isNotNull(), F.when(F.col("first") == 0, F.concat(none, "own")).otherwise(F.col("own")))
        spread = spread.withColumns({"own": headed, "first": F.when(F.col("first") == 0, -1).otherwise(F.col("first"))})
    gen, present = posexplode_each("own", "_p", "antecedent")
    first = spread.select("items", "first", gen).where(present).select("items", (F.col("first") + F.col("_p")).alias("i"), "antecedent")
    later = F.concat(none, F.slice("items", F.col("i") + 2, F.size("items") - F.col("i") - 1))
    second = F.when(F.col("i") < 0, none).otherwise(later) if with_baskets else later
    kind = F.when(F.col("_k") > 0, "rule").when(F.col("i") < 0, "baskets").otherwise("fq")
    return first.select("i", "antecedent", F.posexplode_outer(second).alias("_k", "consequent")).select(
        kind.alias("kind"), "antecedent", "consequent"
    )


def filter_by_kind(tagged: DataFrame, kind: str = "rule") -> DataFrame:
    """The tagged records of one kind, columns unchanged, duplicates kept."""
    return tagged.where(F.col("kind") == F.lit(kind))


def sql_item_names(spark: SparkSession, baskets: DataFrame, view: str = "item") -> DataFrame:
    """Register a view of (month, name) item occurrences and select the names through SQL."""
    gen, present = explode_each("items", "name")
    baskets.select("month", gen).where(present).createOrReplaceTempView(view)
    return spark.sql(f"SELECT name FROM `{view}`")


def month_key(baskets: DataFrame) -> DataFrame:
    """Each distinct raw date text, its month bucket and how many baskets carry it."""
    return (
        baskets.groupBy("date_text")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("date_text", month_of_date_text("date_text").alias("month"), "lines")
    )


def basket_count(baskets: DataFrame) -> DataFrame:
    """One row: ``baskets``, the number of baskets (0 for an empty input)."""
    return baskets.agg(F.count(F.lit(1)).alias("baskets"))


def total_item_count(baskets: DataFrame) -> DataFrame:
    """One row: ``total``, the number of item occurrences (0 for an empty input)."""
    return baskets.agg(F.coalesce(F.sum(F.size("items")), F.lit(0)).cast("long").alias("total"))
