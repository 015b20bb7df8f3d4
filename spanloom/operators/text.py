"""Extract the text covered by spans.

Joining a long string to each of its spans would copy and scan it once per span, all in one task.
Instead, strings are split into overlapping *tiles* of several widths, and each span is joined to
one tile that is just wide enough for it. The cost per span then scales with the span's length.
Only the strings referenced by spans are shuffled, and only the required tiles are kept.

Offsets are clipped to the string's bounds, so text past its end is empty. If the string is
missing or null, the row is kept with null text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.operators.layout import with_columns_evaluated_once, apply_bloom_filter

# A tile starts at a multiple of its stride and is two strides long. Its ID is its start offset
# plus log2(stride), which is much smaller than any stride.
STRIDE_BITS = (10, 14, 18, 22, 26, 31)
MAX_STRING_LENGTH = 2**31 - 1


def with_text(rows: DataFrame, strings: DataFrame) -> DataFrame:
    """Add the covered ``text`` and ``n_chars``, the length of the whole string."""
    return _with_slices(rows, strings, 0, text=(1, 2))


def with_context(rows: DataFrame, strings: DataFrame, width: int) -> DataFrame:
    """Add ``match_text``, ``width`` characters of context on each side, and ``n_chars``."""
    return _with_slices(
        rows, strings, width, left_text=(0, 1), match_text=(1, 2), right_text=(2, 3)
    )


def hydrate(rows: DataFrame, strings: DataFrame) -> DataFrame:
    """Set the ``text`` property of loaded annotations to their covered text."""
    other_properties = F.map_filter("properties", lambda name, _: name != "text")
    properties = F.map_concat(other_properties, F.create_map(F.lit("text"), "text"))
    return (
        with_text(rows, strings)
        .withColumn("properties", properties)
        .select(*rows.columns)
    )


def _with_slices(
    rows: DataFrame, strings: DataFrame, margin: int, **slices: tuple[int, int]
) -> DataFrame:
    """Add substring columns; each slice indexes into (start - margin, start, end, end + margin)."""
    start = _clip_offset(F.col("start_offset"))
    end = _clip_offset(F.col("end_offset"))
    bounds = [_clip_offset(start - margin), start, end, _clip_offset(end + margin)]
    lower_bound = bounds[0]
    length = bounds[-1] - bounds[0]
    candidate_ids = (
        F.when(length <= 2**bits, lower_bound.bitwiseAND(-(2**bits)) + bits)
        for bits in STRIDE_BITS
    )
    keyed_spans = rows.withColumn("tile_id", F.coalesce(*candidate_ids))
    tile_start = F.col("tile_id") - _stride_bits(F.col("tile_id"))

    def slice_tile(left: Column, right: Column) -> Column:
        return F.substr("tile", _clip_offset(left - tile_start + 1), right - left)

    slice_cols = {
        name: slice_tile(bounds[left], bounds[right])
        for name, (left, right) in slices.items()
    }
    spans_with_tiles = keyed_spans.join(
        get_requested_tiles(keyed_spans, strings), ["doc_id", "tile_id"], "left"
    )
    return with_columns_evaluated_once(spans_with_tiles, **slice_cols).select(
        *rows.columns, "n_chars", *slice_cols
    )


def get_requested_tiles(keyed_spans: DataFrame, strings: DataFrame) -> DataFrame:
    """Return the ``tile`` and ``n_chars`` for each requested ``doc_id`` and ``tile_id``.

    Tiles past the end of a string are empty. Offsets are clipped, so the set of tile IDs per
    document is bounded. All tiles of a stride are extracted in one scan, whereas ``substr``
    would rescan from offset 0 for every tile.
    """
    requested_ids = keyed_spans.groupBy("doc_id").agg(
        F.collect_set("tile_id").alias("tile_ids")
    )
    non_null_strings = strings.select("doc_id", "text").filter(
        F.col("text").isNotNull()
    )
    bits = F.col("bits")
    stride = F.pow(F.lit(2), bits).cast("bigint")
    tile_pattern = F.format_string("(?s)\\G(?=(.{1,%d}+)).{1,%d}+", 2 * stride, stride)
    tiles = F.when(
        stride < F.col("n_chars"), F.regexp_extract_all("text", tile_pattern, 1)
    )

    def get_tile(tile_id: Column) -> Column:
        text = F.coalesce(F.get("tiles", (tile_id / stride).cast("int")), F.lit(""))
        return F.struct(tile_id.alias("tile_id"), text.alias("tile"))

    strings_by_stride = (
        apply_bloom_filter(non_null_strings, keyed_spans, "doc_id")
        .join(requested_ids, "doc_id")
        .withColumn("n_chars", F.length("text").cast("bigint"))
        .withColumn(
            "bits", F.explode(F.array_distinct(F.transform("tile_ids", _stride_bits)))
        )
    )
    stride_tile_ids = F.filter(
        "tile_ids", lambda tile_id: _stride_bits(tile_id) == bits
    )
    tiled_strings = with_columns_evaluated_once(
        strings_by_stride, tiles=tiles.otherwise(F.array("text"))
    )
    return tiled_strings.select(
        "doc_id", "n_chars", F.inline(F.transform(stride_tile_ids, get_tile))
    )


def _stride_bits(tile_id: Column) -> Column:
    return tile_id % 2 ** STRIDE_BITS[0]


def _clip_offset(offset: Column) -> Column:
    return F.greatest(F.least(offset, F.lit(MAX_STRING_LENGTH)), F.lit(0)).cast(
        "bigint"
    )
