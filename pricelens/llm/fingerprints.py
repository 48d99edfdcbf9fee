"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur. For each of ``SAMPLES`` draws,
one word is picked so that two texts pick the same word at the same weight level with a
probability equal to their generalised Jaccard similarity (sum of smaller weights over
sum of larger ones). The share of equal samples therefore estimates that similarity.

The picks rest on two Gamma(2, 1) draws and a uniform one per word and sample. They are
derived from the word's 64-bit hash, so that every word has draws of its own, however many
words the corpus has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.session import new_work_dir

SAMPLES = 64
_BLOCK = 1 << 16


def _draws(term: str, sample: int) -> tuple[Column, Column, Column]:
    """``r`` and ``c`` (both Gamma(2, 1)) and ``b`` (uniform) of a word's hash for one sample."""

    def uniform(part: int, skip: int, bits: int) -> Column:
        number = F.shiftrightunsigned(F.xxhash64(term, F.lit(2 * sample + part)), skip).bitwiseAND(F.lit((1 << bits) - 1).cast("long"))
        return (number + F.lit(0.5)) / F.lit(float(1 << bits))

    return -F.log(uniform(0, 0, 21) * uniform(0, 21, 21)), -F.log(uniform(1, 0, 32) * uniform(1, 32, 32)), uniform(0, 42, 21)


def fingerprint_texts(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` and ``samples`` (array of ``SAMPLES`` numbers) for every text that has a word.

    ``keys`` must tell the rows apart. Words are runs of anything but white space, in
    lower case. If ``texts`` is already distributed by one of the keys, nothing is shuffled.
    """
    words = texts.select(*keys, F.explode(F.split(F.lower(text), r"[\x20\x09-\x0D]+")).alias("word")).where("word <> ''")
    weights = words.groupBy(*keys, F.xxhash64("word").alias("term")).count()
    drawn = weights.withColumn("log_weight", F.log(F.col("count").cast("double")))

    def lowest(k: int) -> Column:
        r, c, b = _draws("term", k)
        level = F.floor(F.col("log_weight") / r + b)
        return F.min(F.log(c) - r * (level - b + 1)).alias(f"s{k}")

    # Equal minima mean the same word at the same level, so a hash of the minimum names the sample.
    picked = drawn.groupBy(*keys).agg(*(lowest(k) for k in range(SAMPLES)))
    return picked.select(*keys, F.array(*(F.pmod(F.xxhash64(f"s{k}"), F.lit(1 << 16)).cast("int") for k in range(SAMPLES))).alias("samples"))


def likeness(a: str, b: str) -> Column:
    """Estimated similarity (0 to 1) of two ``samples`` columns; null stands for a text without words."""
    equal = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, e: s + e) / F.lit(float(SAMPLES))
    return F.when(F.col(a).isNull() & F.col(b).isNull(), 1.0).otherwise(F.coalesce(equal, F.lit(0.0)))


def readable(samples: str) -> Column:
    """The samples as one string of four hexadecimal digits each, empty for a text without words."""
    digits = F.transform(F.coalesce(samples, F.array().cast("array<int>")), lambda s: F.lpad(F.lower(F.hex(s)), 4, "0"))
    return F.array_join(digits, "")


def following_ids(ids: DataFrame) -> DataFrame:
    """``key, next`` for the distinct values of ``key``, in order; the last is followed by the first.

    Neighbours are found within blocks of 65,536 numbers; only each block's first key is
    put in one global order.
    """
    blocks = ids.distinct().withColumn("block", F.floor(F.col("key") / _BLOCK))
    inside = blocks.withColumn("next", F.lead("key").over(Window.partitionBy("block").orderBy("key")))
    firsts = blocks.groupBy("block").agg(F.min("key").alias("first"))
    order = Window.orderBy("block")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = firsts.select("block", F.coalesce(F.lead("first").over(order), F.min("first").over(whole)).alias("later"))
    return inside.join(firsts, "block").select("key", F.coalesce("next", "later").alias("next"))


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (``doc_id``, ``text``) and a half-replaced version of it.

    In the edited text the last half of the code points gives way to as many from the start
    of the next document by ``doc_id``. One row per input row: ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``. Null texts count as empty; texts without words have an empty fingerprint,
    alike only to each other. A null ``doc_id`` comes first in order; where rows share a
    ``doc_id``, the smallest text is their predecessor's next. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "fingerprints")
    least = F.lit(-(1 << 63)).cast("long")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), least).alias("key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = following_ids(texts.select("key"))
    halves = texts.select("key", F.floor(F.length("text") / 2).cast("int").alias("half")).groupBy("key").agg(F.max("half").alias("half"))
    wanted = order.join(halves, "key").select(F.col("next"), F.col("key").alias("before"), "half")
    starts = (
        texts.join(wanted, texts["key"] == wanted["next"])
        .select(F.col("before").alias("key"), F.expr("left(text, half)").alias("start"))
        .groupBy("key").agg(F.min("start").alias("start"))
    )
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - int(floor(length(text) / 2)))"), F.substring(F.col("start"), F.lit(1), half))
    both = (
        texts.join(starts, "key")
        .withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("text")))
        .select("key", "copy", "text", edited.alias("edited"))
    )
    versions = both.select("key", "copy", F.posexplode(F.array("text", "edited")).alias("version", "body"))
    fingerprint_texts(versions, ["key", "copy", "version"], "body").write.parquet(f"{folder}/samples")
    samples = spark.read.parquet(f"{folder}/samples")
    own = samples.where("version = 0").select("key", "copy", F.col("samples").alias("own"))
    changed = samples.where("version = 1").select("key", "copy", F.col("samples").alias("changed"))
    later = own.where("copy = 1").select(F.col("key").alias("next"), F.col("own").alias("later"))
    facts = both.select("key", "copy", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    return (
        facts.join(own, ["key", "copy"], "left").join(changed, ["key", "copy"], "left")
        .join(order, "key").join(later, "next", "left")
        .select(
            F.nullif("key", least).alias("doc_id"), "n_chars", "edited_sha256",
            readable("own").alias("fingerprint"), readable("changed").alias("edited_fingerprint"),
            likeness("own", "changed").alias("near_edited"), likeness("own", "later").alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all of ``documents`` and of their edited texts."""
    return edited_likeness(spark.read.parquet(f"{tables_dir}/documents.parquet"))
