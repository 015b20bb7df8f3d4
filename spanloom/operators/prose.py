"""Sentence splitting that handles abbreviations, initials, quotes and brackets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.operators.layout import spread
from spanloom.operators.segments import (
    NOT_SPACE,
    SPACE,
    WHITE_SPACE,
    as_sentence_annotations,
    split_into_segments,
    merge_segments,
    segment_window,
)

OPENING_PUNCTUATION = "\"'([{‘“«"
CLOSING_PUNCTUATION = "\"')]}’”»"

# Abbreviations that never end a sentence.
LEADING_ABBREVIATIONS = (
    "approx. ca. cf. dr. e.g. i.e. incl. mr. mrs. prof. st. subsp. var. viz. vs."
).split()

# Abbreviations that may also end a sentence or be a word. Not a boundary if a number follows.
NUMBERED_ABBREVIATIONS = (
    "al. ch. eq. eqs. fig. figs. no. nos. p. pp. ref. refs. sec. suppl. tab. vol."
).split()

# Abbreviations that often end a sentence. Only a boundary if a capital letter follows.
TRAILING_ABBREVIATIONS = "al. co. etc. inc. ltd. resp. sp. spp. wt.".split()

# Nouns that take a single-letter label, as in "vitamin D".
LETTERED_NOUNS = (
    "appendix class figure group hepatitis kinase protein table type vitamin".split()
)


def split_sentence_candidates(strings: DataFrame) -> DataFrame:
    """Split at each candidate sentence boundary, adding its ``last_word`` and ``next_word``.

    A candidate boundary follows terminal punctuation and any closing quotes or brackets, and
    precedes whitespace.
    """
    closing_pattern = "[" + CLOSING_PUNCTUATION.replace("]", r"\]") + "]"
    segment_pattern = F.lit(rf"(?s)(?=.).*?(?:[.!?…]{closing_pattern}*+(?={SPACE})|\z)")
    segments = split_into_segments(
        spread(strings, "doc_id"), F.regexp_extract_all("text", segment_pattern, 0)
    )
    tail = F.substring_index("piece", " ", -1)
    normalized_tail = F.translate(tail, WHITE_SPACE, " " * len(WHITE_SPACE))
    first_word = F.regexp_extract("piece", f"{NOT_SPACE}++", 0)
    return segments.withColumns(
        {
            "last_word": F.substring_index(normalized_tail, " ", -1),
            "next_word": F.lead(first_word).over(segment_window()),
        }
    )


def prose_sentences(
    strings: DataFrame, abbreviations: Sequence[str] = LEADING_ABBREVIATIONS
) -> DataFrame:
    """Return sentence annotations that include closing quotes and brackets.

    Sentences are not split after an abbreviation, after an initial (as in a genus or a name), or
    inside parentheses that close in the next segment. ``abbreviations`` must be lowercase and
    never end a sentence.
    """
    word = F.ltrim("last_word", F.lit(OPENING_PUNCTUATION))
    lowercase_word = F.lower(word)
    next_word = F.col("next_word")
    next_is_capitalized = F.ltrim(next_word, F.lit(OPENING_PUNCTUATION)).rlike(
        r"\A\p{Lu}"
    )
    is_ambiguous_end = (
        lowercase_word.isin(TRAILING_ABBREVIATIONS)
        | word.rlike(r"\A(?:\p{L}\.){2,}\z|\.\.\.\z")
        | ~word.rlike(r"[.!?]\z")
    )
    next_segment = F.lead("piece").over(segment_window())
    sentence_continues = (
        lowercase_word.isin(list(abbreviations))
        | (
            lowercase_word.isin(NUMBERED_ABBREVIATIONS)
            & next_word.rlike(r"\A[(\[]?\p{Lu}?[0-9]")
        )
        | (is_ambiguous_end & ~next_is_capitalized)
        | _is_initial(word, next_word)
        | (F.col("piece").rlike(r"\([^()]*+\z") & next_segment.rlike(r"\A[^()]*+\)"))
    )
    return as_sentence_annotations(
        merge_segments(split_sentence_candidates(strings), ~sentence_continues)
    )


def _is_initial(word: Column, next_word: Column) -> Column:
    """Return whether ``word`` is an initial: a single capital letter followed by a period.

    A letter that labels a noun, as in "vitamin D.", only counts if a lowercase letter follows.
    """
    is_noun_label = F.lower("piece").rlike(
        rf"\b(?:{'|'.join(LETTERED_NOUNS)}){SPACE}++.\.\z"
    )
    return word.rlike(r"\A\p{Lu}\.\z") & (next_word.rlike(r"\A\p{Ll}") | ~is_noun_label)
