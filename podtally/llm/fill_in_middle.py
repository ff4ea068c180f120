"""Rearrange documents so that a model learns to fill in their middle.

A text is cut into lines, two of its line breaks divide it into prefix, middle
and suffix, and the middle moves to the end.  Where a text is cut, and in which
order its parts stand, follows from a digest of its id alone, so every run
gives the same output.

A batch of texts is rearranged at once by Arrow's own functions: all lines lie in
one flat array beside the row that each belongs to, and a part is the filter of
those lines that is joined again row by row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Rows rearranged at once; their lines take several times the room of their texts.
ROWS = 500
SCHEMA = "n long, form string, prefix_chars long, middle_chars long, output string"


def _rearranged(texts: pa.Array, cut_a: np.ndarray, cut_b: np.ndarray, plain: np.ndarray, suffix_first: np.ndarray) -> list[pa.Array]:
    """The columns of ``SCHEMA`` for ``texts``; the cuts are random numbers."""
    pieces = pc.split_pattern(texts, "\n")
    lines, row = pc.list_flatten(pieces), pc.list_parent_indices(pieces).to_numpy()
    sizes = pc.list_value_length(pieces).to_numpy()
    place = np.arange(len(lines)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    last = place == sizes[row] - 1
    lines = pc.binary_join_element_wise(lines, pc.if_else(pa.array(last), "", "\n"), "")
    # What follows the last line break is a line only if it isn't empty.
    n = sizes - pc.or_(pc.ends_with(texts, "\n"), pc.equal(texts, "")).to_numpy(zero_copy_only=False)
    cuts = np.sort([cut_a % (n + 1), cut_b % (n + 1)], axis=0)

    def part(own: np.ndarray) -> pa.Array:
        ends = np.cumsum(np.bincount(row[own], minlength=len(texts)))
        return pc.binary_join(pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), lines.filter(pa.array(own))), "")

    low, high = cuts[:, row]
    prefix, middle, suffix = part(place < low), part((low <= place) & (place < high)), part(place >= high)
    marked = pc.match_substring_regex(texts, f"{PREFIX}|{SUFFIX}|{MIDDLE}").to_numpy(zero_copy_only=False)
    plain = pa.array(plain | marked | (n == 0))
    joined = lambda *parts: pc.binary_join_element_wise(*parts, "")
    moved = pc.if_else(
        pa.array(suffix_first), joined(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle), joined(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    )
    chars = lambda own: pc.if_else(plain, None, pc.utf8_length(own).cast(pa.int64()))
    form = pc.if_else(plain, "plain", pc.if_else(pa.array(suffix_first), "spm", "psm"))
    return [pa.array(n.astype(np.int64)), form, chars(prefix), chars(middle), pc.if_else(plain, texts, moved)]


def fill_in_middle(docs: DataFrame, salt: str = "7", percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """``doc_id`` and the columns of ``SCHEMA`` for each row of ``docs`` (``doc_id, text``).

    ``n`` counts the text's lines.  ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle; ``suffix_first_percent`` of those rearranged)
    or ``plain``: the text as it is, without part sizes.  Plain are all but
    ``percent`` of the texts, empty and null ones, and those that hold a marker of
    their own.  Rows with one id are cut at the same random numbers; a null id
    counts as empty.  Other columns of ``docs`` are left out."""
    digest = F.sha2(F.concat(F.lit(f"{salt}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = lambda at: F.conv(F.substring("_digest", 8 * at + 1, 8), 16, 10).cast("long")
    drawn = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"), digest.alias("_digest")).select(
        "doc_id", "_text", number(0).alias("_cut_a"), number(1).alias("_cut_b"),
        (number(2) % 100 >= percent).alias("_plain"), (number(3) % 100 < suffix_first_percent).alias("_suffix_first"),
    )

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                ids, texts, *draws = batch.slice(at, ROWS).columns
                columns = _rearranged(texts, *(draw.to_numpy(zero_copy_only=False) for draw in draws))
                yield pa.RecordBatch.from_arrays([ids, *columns], names)

    names = ["doc_id", *(field.split()[0] for field in SCHEMA.split(", "))]
    return drawn.mapInArrow(rearrange, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {SCHEMA}")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` has made ``output`` from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    in_order = lambda *places: F.concat(*(F.get(parts, at) for at in places))
    return F.when(form == "psm", in_order(1, 3, 2)).when(form == "spm", in_order(2, 3, 1)).otherwise(output)
