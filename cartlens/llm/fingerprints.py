"""Document fingerprints: bottom-k sketches of word shingles.

A sketch holds the ``k`` smallest hashes of a text's shingles.  Sketches of
parts merge into the sketch of the whole, and two sketches estimate how alike
their texts are, how much of one the other contains, and how many distinct
shingles each has.  Everything here is a Spark column expression.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes kept; the standard error of a resemblance is at most 0.5 / sqrt(K).
K = 128
SHINGLE_WORDS = 5

_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def sketch(text: Column, k: int = K, width: int = SHINGLE_WORDS) -> Column:
    """The sketch of a text: its smallest distinct shingle hashes in order.

    A text with fewer words has its whole sequence as one shingle; one
    without words, or null, has the empty sketch.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), _WHITE_SPACE), "")

    def shingles(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - (width - 1), F.lit(1)))
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, width)))
        return F.when(F.size(w) > 0, hashes).otherwise(F.array().cast("array<bigint>"))

    return F.slice(F.sort_array(F.array_distinct(_let(words, shingles))), 1, k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity of the shingle sets; 1 for two empty sketches."""
    return _let(
        merge(a, b, k),
        lambda both: F.when(F.size(both) == 0, 1.0).otherwise(
            F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.greatest(F.size(both), F.lit(1))
        ),
    )


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles, exact below ``k``."""
    largest = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / largest)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of a's shingles that b has too; 1 if a is empty."""
    alike = resemblance(a, b, k)
    shared = alike / (1 + alike) * (distinct_shingles(a, k) + distinct_shingles(b, k))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(shared / F.greatest(distinct_shingles(a, k), F.lit(1.0)), F.lit(1.0)))


def fingerprint(a: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal."""
    return F.array_join(F.transform(a, lambda h: F.hex(h)), " ")


def with_next(rows: DataFrame, key: str) -> tuple[DataFrame, Window]:
    """``rows`` in ranges of ``key``, so that ``lead`` over the returned window reaches the next row overall.

    The first row of each range is repeated at the end of the range before,
    with ``guest`` set (after the last comes the first), and must be dropped
    once used.  ``key`` must not be null.
    """
    spark = rows.sparkSession
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx(key, [i / n for i in range(1, n)], 20 * n)).first()[0]
    bounds = sorted(set(cuts or []))
    step = isqrt(len(bounds)) + 1  # a coarse search, then a fine one
    fine = F.array(*map(F.lit, bounds)).cast("array<bigint>")
    coarse = F.array(*map(F.lit, bounds[step - 1 :: step])).cast("array<bigint>")
    at = lambda found, values: F.size(F.filter(values, lambda b: b <= found))
    ranged = rows.withColumn("_coarse", at(F.col(key), coarse) * step).withColumn(
        "_range", F.col("_coarse") + at(F.col(key), F.slice(fine, F.col("_coarse") + 1, step))
    )
    # One row per range: its size is set by the number of shuffle partitions.
    firsts = ranged.groupBy("_range").agg(F.min(key).alias("_first"))
    ring = Window.orderBy("_range")
    firsts = firsts.select(
        F.col("_first"),
        F.coalesce(F.lag("_range").over(ring), F.max("_range").over(ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("_before"),
    )
    placed = ranged.join(F.broadcast(firsts), F.col(key) == F.col("_first"), "left").withColumn(
        "_place",
        F.explode(
            F.when(F.col("_before").isNull(), F.array(F.struct(F.col("_range").alias("r"), F.lit(False).alias("guest")))).otherwise(
                F.array(F.struct(F.col("_range").alias("r"), F.lit(False).alias("guest")), F.struct(F.col("_before").alias("r"), F.lit(True).alias("guest")))
            )
        ),
    )
    placed = placed.select(*rows.columns, F.col("_place.r").alias("_range"), F.col("_place.guest").alias("guest"))
    return placed, Window.partitionBy("_range").orderBy("guest", key)


def fingerprints_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of all texts and of edited versions of them, with how alike they are.

    In the edited version the last half of the characters is replaced by as
    many from the start of the next document by id (the first follows the
    last).  Columns: ``doc_id, n_chars, edited, fingerprint,
    edited_fingerprint, near_edited, near_next``.  Null texts count as empty.
    Rows without an id come first; rows that share an id are in any order.
    Other columns are not read.
    """
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63))).alias("_key"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    placed, following = with_next(rows, "_key")
    halves = placed.withColumn("_next", F.lead("text").over(following)).withColumn("n_chars", F.length("text").cast("long"))
    edited = F.expr("concat(left(text, int(n_chars - n_chars div 2)), left(coalesce(_next, ''), int(n_chars div 2)))")
    sketched = halves.withColumn("edited", edited).withColumn("_own", sketch(F.col("text"))).withColumn("_edited", sketch(F.col("edited")))
    return (
        sketched.select("doc_id", "_key", "_range", "guest", "n_chars", "edited", "_own", "_edited")
        .withColumn("_following", F.lead("_own").over(following))
        .where(~F.col("guest"))
        .select(
            "doc_id",
            "n_chars",
            "edited",
            fingerprint(F.col("_own")).alias("fingerprint"),
            fingerprint(F.col("_edited")).alias("edited_fingerprint"),
            resemblance(F.col("_own"), F.col("_edited")).alias("near_edited"),
            resemblance(F.col("_own"), F.col("_following")).alias("near_next"),
        )
    )
