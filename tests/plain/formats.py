"""Naive reference parsers for properties, caret-delimited text, article XML and plain text."""

import re
import string
from contextlib import suppress
from dataclasses import dataclass, field
from urllib.parse import unquote_plus
from xml.etree import ElementTree

WHITE_SPACE = " \t\r\n"
WORD_CHARACTERS = set(string.ascii_letters + string.digits)


def parse_int64(text: str | None) -> int | None:
    if text is None or not re.fullmatch("[+-]?[0-9]+", text):
        return None
    return int(text) if -(2**63) <= int(text) < 2**63 else None


def parse_stored_properties(other: str | None) -> dict[str, str | None]:
    entries = (entry.partition("=") for entry in (other or "").split("&") if entry)
    return {name: value if separator else None for name, separator, value in entries}


def decode(value: str | None) -> str | None:
    if value is None or re.search("%(?![0-9A-Fa-f]{2})", value):
        return None
    return unquote_plus(value)


def properties(other: str | None) -> dict[str, str | None]:
    return {
        name: decode(value) for name, value in parse_stored_properties(other).items()
    }


def parse_caret_rows(caret_text: str):
    """Yield each valid line as (annot_set, annot_type, start, end, annot_id, other)."""
    for line in [] if caret_text.startswith("***") else caret_text.split("\n"):
        fields = line.rstrip("^").split("^")
        if len(fields) >= 5 and None not in (
            numbers := [parse_int64(fields[i]) for i in (3, 4, 0)]
        ):
            yield fields[1], fields[2], *numbers, (
                fields[5] if len(fields) == 6 else None
            )


def find_sentence_spans(text: str) -> list[tuple[int, int]]:
    spans, start = [], None
    for offset, character in enumerate(text):
        if character not in WHITE_SPACE:
            start = offset if start is None else start
        elif start is not None and text[offset - 1] in ".!?":
            spans.append((start, offset))
            start = None
    return spans if start is None else [*spans, (start, len(text.rstrip(WHITE_SPACE)))]


def find_term_hits(
    text: str, terms: set[str], max_term_length: int
) -> list[tuple[int, int]]:
    starts = [
        i for i in range(len(text)) if i == 0 or text[i - 1] not in WORD_CHARACTERS
    ]
    hits = {
        (start, end)
        for start in starts
        for end in range(start + 1, min(start + max_term_length, len(text)) + 1)
        if text[end : end + 1] not in WORD_CHARACTERS and text[start:end] in terms
    }
    maximal_hits, max_end = [], 0
    for start, end in sorted(hits, key=lambda hit: (hit[0], -hit[1])):
        if end > max_end:
            maximal_hits.append((start, end))
            max_end = end
    return maximal_hits


def tag_spans(
    text: str, base_offset: int, spans: set[tuple[int, int]], tag: str
) -> str:
    """Wrap the spans contained in ``text`` in tags. The text starts at ``base_offset``."""
    valid_spans = []
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        in_bounds = base_offset <= start < end <= base_offset + len(text)
        if in_bounds and not any(
            start < previous_end < end for _, previous_end in valid_spans
        ):
            valid_spans.append((start, end))
    return "".join(
        f"<{tag}>" * sum(start == offset for start, _ in valid_spans)
        + character
        + f"</{tag}>" * sum(end == offset + 1 for _, end in valid_spans)
        for offset, character in enumerate(text, base_offset)
    )


@dataclass
class Mention:
    annot_id: int | None
    annot_type: str
    locations: list[tuple[int | None, int | None]]
    orig: str
    identifier: str

    @property
    def span(self) -> tuple[int, int]:
        return self.locations[0][0], sum(self.locations[0])


@dataclass
class Passage:
    passage_type: str | None
    year: str | None
    start: int | None
    text: str
    mentions: list[Mention]

    @property
    def end(self) -> int | None:
        return None if self.start is None else self.start + len(self.text)


@dataclass
class Article:
    reason: str | None
    passages: list[Passage] = field(default_factory=list)

    def of_type(self, passage_type: str) -> list[Passage]:
        return [
            passage for passage in self.passages if passage.passage_type == passage_type
        ]

    @property
    def title(self) -> Passage:
        return self.of_type("title")[0]

    @property
    def abstract(self) -> Passage:
        return self.of_type("abstract")[0]

    @property
    def text(self) -> str:
        return f"{self.title.text} {self.abstract.text}"

    @property
    def mentions(self) -> list[Mention]:
        return [mention for passage in self.passages for mention in passage.mentions]


def parse_article(raw_xml: str | None) -> Article:
    if raw_xml is None:
        return Article("no_body")
    try:
        root = ElementTree.fromstring(raw_xml)
    except ElementTree.ParseError:
        return Article("malformed")
    if root.tag != "collection" or root.find("document") is None:
        return Article("no_document")
    article = Article(
        None, [_parse_passage(element) for element in root.findall("document/passage")]
    )
    titles = article.of_type("title")
    abstracts = article.of_type("abstract")
    if not titles:
        article.reason = "no_title"
    elif not abstracts:
        article.reason = "no_abstract"
    elif len(titles + abstracts) > 2 or any(
        len(m.locations) > 1 for m in article.mentions
    ):
        article.reason = "not_single"
    elif None in (titles[0].start, abstracts[0].start) or any(
        m.annot_id is None or not m.locations or None in m.locations[0]
        for m in article.mentions
    ):
        article.reason = "bad_number"
    return article


def parse_markup_rows(raw_xml: str | None) -> list[list]:
    """Return [annot_id, parent_id, tag, start, end, text] for each XML element."""
    rows = []

    def visit(element, parent_id: int | None, start: int) -> int:
        text = "".join(element.itertext())
        annot_id = len(rows) + 1
        rows.append([annot_id, parent_id, element.tag, start, start + len(text), text])
        offset = start + len(element.text or "")
        for child in element:
            offset = visit(child, annot_id, offset) + len(child.tail or "")
        return offset

    with suppress(ElementTree.ParseError):
        visit(ElementTree.fromstring(raw_xml or ""), None, 0)
    return rows


def _parse_passage(element) -> Passage:
    mentions = [
        Mention(
            _parse_number(annotation.get("id")),
            (_get_infon(annotation, "type") or "").lower(),
            [
                (
                    _parse_number(location.get("offset")),
                    _parse_number(location.get("length")),
                )
                for location in annotation.findall("location")
            ],
            _get_element_text(annotation, "text") or "",
            _get_infon(annotation, "identifier") or "",
        )
        for annotation in element.findall("annotation")
    ]
    offset = _parse_number(_get_element_text(element, "offset"))
    text = _get_element_text(element, "text") or ""
    return Passage(
        _get_infon(element, "type"), _get_infon(element, "year"), offset, text, mentions
    )


def _get_infon(element, key: str) -> str | None:
    return _get_element_text(element, f"infon[@key='{key}']")


def _get_element_text(element, path: str) -> str | None:
    child = element.find(path)
    return None if child is None else "".join(child.itertext())


def _parse_number(text: str | None) -> int | None:
    return parse_int64(text and text.strip(WHITE_SPACE))
