"""Deleting runs of lines that the corpus has had before, found by winnowing.

Lines are hashed, neighbouring hashes form grams, and each window of grams chooses its least one as
a fingerprint (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Equal runs of ``min_lines`` lines
are certain to choose the same fingerprint, so only fingerprints are joined. A match is then
extended both ways, as far as the windows reach that chose it. From there the next fingerprint
takes over, and the extensions merge into maximal runs. Repeats too short to fill a window are
found by the hashes of the single lines.

A position is compared with the earliest one of its kind and never with all the others, so a
footer on a third of all pages costs no more per copy than one on two pages. All of it is done by
built-in expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.llm.documents import (
    map_span_gaps,
    covered,
    deduplicate_by_id,
    bind_once,
    merge_spans,
    with_span_results,
)
from spanloom.operators.layout import salted_join
from spanloom.scratch import materialize

_TRIM_CHARS = " \t\v\f\r"


def delete_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    gram_lines: int = 2,
    short_repeats: bool = False,
) -> DataFrame:
    """Delete from ``text`` every run of at least ``min_lines`` lines that also starts earlier.

    Earlier means at a smaller ``doc_id``, or further up in the same text; runs are judged on the
    input. Lines are compared by a 64-bit hash, without the white space at their ends. Blank lines
    neither count nor interrupt a run, and go only from inside one. ``gram_lines`` changes the
    work, never the result.

    With ``short_repeats``, every other line that came earlier goes too unless it is blank, so only
    the first copy of a line stays.

    Adds ``n_lines`` (of the input), ``n_deleted_lines`` and ``deleted_runs``, half-open ranges of
    line numbers; they replace columns of the same names. A null or empty text stays as it is and
    has no lines. Rows are as by ``identified``: one per ``doc_id``.
    """
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must lie between 1 and min_lines")
    corpus = deduplicate_by_id(docs)
    prints = materialize(compute_fingerprints(corpus.texts(), min_lines, gram_lines))
    matches = _duplicates_with_first_position(prints, "fingerprint").drop("earliest")
    extended = materialize(_extend_matches(matches, min_lines))
    later = _duplicate_spans(extended, "extension")
    if short_repeats:
        lines = materialize(_explode_lines(corpus.texts()))
        later = later.unionByName(_duplicate_spans(lines, "hash"))
    return with_span_results(corpus.rows, merge_spans(later), _remove_line_runs)


def compute_fingerprints(docs: DataFrame, min_lines: int, gram_lines: int) -> DataFrame:
    """One row per chosen gram: ``doc_id``, ``fingerprint``, its ``start`` line and its ``reach``.

    The reach holds the number and hash of the lines of all windows that chose the gram.
    """
    grams_per_window = min_lines - gram_lines + 1

    def gram(lines: Column, at: Column) -> Column:
        return F.struct(F.xxhash64(lines["hash"]).alias("hash"), at.alias("at"))

    def window_minima(grams: Column) -> Column:
        return _map_sliding_windows(
            grams, grams_per_window, lambda window, _: F.array_min(window)
        )

    def winnow(lines: Column) -> Column:
        least = bind_once(_map_sliding_windows(lines, gram_lines, gram), window_minima)
        return bind_once(
            least, lambda choices: _distinct_fingerprints(choices, lines, min_lines)
        )

    return docs.select("doc_id", F.inline(bind_once(_hashed_lines(), winnow)))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """One row per line that is not blank: ``doc_id``, ``hash``, ``start`` and ``end``."""
    lines = docs.select("doc_id", F.inline(_hashed_lines()))
    number = F.col("number")
    return lines.select(
        "doc_id", "hash", number.alias("start"), (number + 1).alias("end")
    )


def _hashed_lines() -> Column:
    """The ``number`` and ``hash`` of each line of ``text`` that is not blank."""
    numbered = F.transform(
        F.split("text", "\n"),
        lambda line, number: bind_once(
            F.btrim(line, F.lit(_TRIM_CHARS)),
            lambda bare: F.when(
                bare != "",
                F.struct(number.alias("number"), F.xxhash64(bare).alias("hash")),
            ),
        ),
    )
    return F.array_compact(numbered)


def _map_sliding_windows(items: Column, width: int, summary) -> Column:
    """``summary(window, first place)`` for every window of ``width`` consecutive items."""
    firsts = F.slice(items, 1, F.greatest(F.size(items) - width + 1, F.lit(0)))
    return F.transform(firsts, lambda _, at: summary(F.slice(items, at + 1, width), at))


def _distinct_fingerprints(choices: Column, lines: Column, min_lines: int) -> Column:
    def describe(choice: Column, window: Column) -> Column:
        nearby = F.slice(choices, window + 1, min_lines)
        n_windows = F.size(F.filter(nearby, lambda other: other["at"] == choice["at"]))
        described = F.struct(
            choice["hash"].alias("fingerprint"),
            F.get(lines, choice["at"])["number"].alias("start"),
            F.slice(lines, window + 1, n_windows + min_lines - 1).alias("reach"),
        )
        return F.when(
            ~F.get(choices, window - 1)["at"].eqNullSafe(choice["at"]), described
        )

    return F.array_compact(F.transform(choices, describe))


def _extend_matches(matches: DataFrame, min_lines: int) -> DataFrame:
    """Each way of growing a matched gram to ``min_lines`` by lines above and below it."""

    def describe(lines: Column, _: Column) -> Column:
        return F.struct(
            F.xxhash64("fingerprint", lines["hash"]).alias("extension"),
            lines[0]["number"].alias("start"),
            (lines[min_lines - 1]["number"] + 1).alias("end"),
        )

    return matches.select(
        "doc_id", F.inline(_map_sliding_windows(F.col("reach"), min_lines, describe))
    )


def _position() -> Column:
    return F.struct("doc_id", "start")


def _duplicates_with_first_position(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs more than once, each with the key's ``earliest`` position."""
    repeated = (
        rows.groupBy(key)
        .agg(F.min(_position()).alias("earliest"), F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )
    return salted_join(rows, repeated.drop("n_rows"), [key])


def _duplicate_spans(spans: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of all spans but the earliest of each key."""
    later = _duplicates_with_first_position(spans, key).filter(
        _position() > F.col("earliest")
    )
    return later.select("doc_id", "start", "end")


def _remove_line_runs(runs: Column) -> dict[str, Column]:
    def kept(lines: Column) -> Column:
        gaps = map_span_gaps(
            runs, F.size(lines), lambda a, b: F.slice(lines, a + 1, b - a)
        )
        return F.array_join(F.flatten(gaps), "\n")

    text = F.col("text")
    n_feeds = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return {
        "text": F.when(
            F.size(runs) > 0, bind_once(F.split(text, "\n"), kept)
        ).otherwise(text),
        "n_lines": F.when(text != "", n_feeds + 1).otherwise(0).cast("bigint"),
        "n_deleted_lines": covered(runs),
        "deleted_runs": runs,
    }
