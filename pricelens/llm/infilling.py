"""Fill-in-the-middle training texts: a document's middle moved to the end, behind markers.

Texts are cut into units as Arrow list arrays. The flattened units know their document and
their place in it, so a comparison with two cut places per document gives each unit its role
(prefix, middle or suffix); the units of a role join into one text per document again. All
of it runs on whole columns inside ``mapInArrow``; no row depends on another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.words import text_column

#: Markers before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Bytes of text cut into units at a time, but always whole documents; a unit takes about 40 bytes.
CHUNK_BYTES = 1 << 20
UNITS = ("character", "word", "line")


def split_units(texts: pa.LargeStringArray, unit: str) -> pa.LargeListArray:
    """Each text as a list of its units, which join to exactly that text.

    A unit is a ``character`` (code point), a ``word`` with the space before it (space after
    the last word stands alone), or a ``line`` with its line break.
    """
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if unit == "character":
        begins = (raw & 0xC0) != 0x80
    else:
        ended = raw == 0x0A
        if unit == "word":
            space = (raw == 0x20) | ((raw >= 0x09) & (raw <= 0x0D))
            ended = ~space & np.append(space[1:], False)
        begins = np.append(True, ended[:-1])[: len(raw)]
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(begins)
    units = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(raw))), pa.py_buffer(raw))
    return pa.LargeListArray.from_arrays(pa.array(np.searchsorted(starts, offsets)), units)


def _remainder(value: pa.Array, divisor: pa.Array) -> pa.Array:
    return pc.subtract(value, pc.multiply(pc.divide(value, divisor), divisor))


def rearrange(texts: pa.LargeStringArray, draws: list[pa.Array], unit: str, markers: tuple[str, str, str], moved: int, suffix_first: int) -> list[pa.Array]:
    """``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of each text."""
    units = split_units(texts, unit)
    n = pc.cast(pc.list_value_length(units), pa.int64())
    one, other = (_remainder(draw, pc.add(n, 1)) for draw in draws[:2])
    cuts = [pc.min_element_wise(one, other), pc.max_element_wise(one, other)]
    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units)
    first = pa.array(np.asarray(units.offsets)[:-1])
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), pc.take(first, parent))
    before, inside = (pc.less(ordinal, pc.take(cut, parent)) for cut in cuts)
    roles = [before, pc.and_not(inside, before), pc.invert(inside)]
    sizes = [cuts[0], pc.subtract(cuts[1], cuts[0]), pc.subtract(n, cuts[1])]
    none = pa.scalar("", pa.large_string())
    prefix, middle, suffix = (
        pc.binary_join(pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(size))), pc.filter(flat, role)), none)
        for size, role in zip(sizes, roles, strict=True)
    )
    marked = [pc.match_substring(texts, marker) for marker in markers]
    plain = pc.or_(pc.or_(pc.equal(n, 0), pc.greater_equal(draws[2], moved)), pc.or_(pc.or_(*marked[:2]), marked[2]))
    swapped = pc.less(draws[3], suffix_first)
    p, s, m = (pa.scalar(marker, pa.large_string()) for marker in markers)
    psm = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, none)
    spm = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, none)
    output = pc.if_else(plain, texts, pc.if_else(swapped, spm, psm))
    form = pc.if_else(plain, "plain", pc.if_else(swapped, "spm", "psm"))
    lengths = [pc.if_else(plain, pa.scalar(None, pa.int64()), pc.cast(pc.utf8_length(part), pa.int64())) for part in (prefix, middle)]
    return [n, form, *lengths, output]


def fill_in_middle(
    docs: DataFrame,
    unit: str = "character",
    seed: int = 1,
    moved: int = 90,
    suffix_first: int = 20,
    markers: tuple[str, str, str] = MARKERS,
) -> DataFrame:
    """One training text per row of ``docs`` (``doc_id``, ``text``).

    ``moved`` % of the texts are cut at two places drawn from ``seed`` and ``doc_id``; of
    those, ``suffix_first`` % put the suffix before the prefix (``spm``), the others the
    prefix first (``psm``). The rest, empty texts, and texts that hold a marker stay
    ``plain``. Result: ``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and
    ``middle_chars`` (code points, null if plain), ``output``.

    A null text counts as empty, a null ``doc_id`` draws like an empty one, repeated rows give
    equal results, other columns are ignored, and an empty table gives an empty result. A text
    is cut in memory as a whole.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draw = lambda k: F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"),
        draw(0).alias("one"), draw(1).alias("other"), (draw(2) % 100).alias("move"), (draw(3) % 100).alias("order"),
    )
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch.column(1))
            ends = np.cumsum(pc.binary_length(texts).to_numpy())
            at = 0
            while at < len(texts):
                full = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK_BYTES, side="right"))
                size = max(full, at + 1) - at
                part = batch.slice(at, size)
                columns = rearrange(texts.slice(at, size), part.columns[2:], unit, markers, moved, suffix_first)
                columns[-1] = columns[-1].cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names)
                at += size

    return rows.mapInArrow(cut, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` turned into ``output`` of this ``form``."""
    pattern = "|".join(rf"\Q{marker}\E" for marker in markers)
    parts = F.split(output, pattern, -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def document_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all ``documents`` rearranged by characters, and of the texts rebuilt from that."""
    made = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(original_text(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
