"""Landed offer files: JSON arrays of raw offers, one file per shop, line and day.

Files are rows of a table (``file_id, source, line, path, landed_at, body``).
Bodies are parsed once to VARIANT values, which keep the type of every JSON
value: an array element counts as an offer only if it is an object, so text
that merely looks like one is no offer, and a price counts only if it is a
number. A body that is not one JSON array is reported, never guessed at; so is
one whose objects repeat a field name, as it is unclear which value is meant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

OFFER_COLUMNS = ["file_id", "position", "title", "price", "status", "source", "download"]


def _elements(body: Column) -> Column:
    """Each array element's fields by name, or null for an element that is no object."""
    # Wrapped in one more array, a body with text after its own array no longer parses to one element.
    whole = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    array = F.when(F.size(whole) == 1, F.try_variant_get(whole[0], "$", "array<variant>"))
    return F.transform(array, lambda e: F.try_variant_get(e, "$", "map<string,variant>"))


def _text(fields: Column, name: str) -> Column:
    return F.try_variant_get(F.try_element_at(fields, F.lit(name)), "$", "string")


def _price(fields: Column) -> Column:
    """The Price as a double when it is a JSON number (a numeric string is not)."""
    value = F.try_element_at(fields, F.lit("Price"))
    return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(value, "$", "double"))


def scan_offers(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per object element of every body: file_id, 1-based position in the array,
    title, price (a double only when the JSON value is a number), status, source, download,
    and the file's ``keep`` columns."""
    offers = files.select("file_id", *keep, F.posexplode(_elements(F.col("body"))).alias("_pos", "_offer")).where(
        F.col("_offer").isNotNull())
    offer = F.col("_offer")
    return offers.select(
        "file_id", (F.col("_pos") + 1).cast("int").alias("position"),
        _text(offer, "Title").alias("title"), _price(offer).alias("price"), _text(offer, "Status").alias("status"),
        _text(offer, "Source").alias("source"), _text(offer, "Download").alias("download"), *keep,
    )


def supersession(files: DataFrame) -> DataFrame:
    """Per landed file: whether a later landing of the same path supersedes it (a later
    landed_at, or the same landed_at and a greater file_id). Computed on file metadata
    only, so bodies never move for it."""
    later = Window.partitionBy("path").orderBy(F.col("landed_at").desc(), F.col("file_id").desc())
    return files.select("file_id", "path", "landed_at").select(
        "file_id", (F.row_number().over(later) > 1).alias("superseded"))


def file_checks(files: DataFrame) -> DataFrame:
    """Per landed file: whether it parses as an array of objects, whether a later landing
    of the same path supersedes it, and counts of offers failing basic checks."""
    base = files.select("file_id", "path", _elements(F.col("body")).alias("_offers")).join(
        supersession(files), "file_id", "inner")
    offers = F.col("_offers")
    parsed = F.coalesce(F.forall(offers, lambda o: o.isNotNull()), F.lit(False))
    path_date = F.regexp_extract(F.col("path"), r"(\d{4}-\d{2}-\d{2})\.json$", 1)

    def count(failing):
        return F.when(parsed, F.size(F.filter(offers, failing)).cast("int"))

    return base.select(
        "file_id", "path",
        parsed.alias("parsed"),
        "superseded",
        F.when(parsed, F.size(offers).cast("int")).alias("offers"),
        count(lambda o: _price(o).isNull()).alias("bad_price"),
        count(lambda o: _text(o, "Status").isNull()).alias("bad_status"),
        count(lambda o: _text(o, "Title").isNull()).alias("bad_title"),
        count(lambda o: _text(o, "Download") != path_date).alias("date_mismatch"),
    )


def latest_landings(files: DataFrame) -> DataFrame:
    """Only the newest landing of each path (greatest landed_at, then file_id)."""
    newest = supersession(files).where(~F.col("superseded")).select("file_id")
    return files.join(newest, "file_id", "left_semi")


def _holds_only_objects(body: Column) -> Column:
    return F.coalesce(F.forall(_elements(body), lambda o: o.isNotNull()), F.lit(False))


def loadable_files(files: DataFrame) -> DataFrame:
    """Latest landings whose body is a JSON array of objects."""
    return latest_landings(files).where(_holds_only_objects(F.col("body")))


def unparseable_files(files: DataFrame) -> DataFrame:
    """Landings whose body is not a JSON array of objects, with their path (quarantine list)."""
    return files.where(~_holds_only_objects(F.col("body"))).select("file_id", "path", "landed_at")
